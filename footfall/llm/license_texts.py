"""Public licence notices and texts that documents are compared with."""

#: Identifier and wording.
LICENSES = {
    "MIT-notice": "Released under the MIT License.",
    "Apache-2.0-notice": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause-notice": "Use of this source code is governed by a BSD-style license.",
    "BSD-notice": "Released under the BSD License.",
    "MPL-2.0-notice": "Licensed under the Mozilla Public License, Version 2.0.",
    "EPL-2.0-notice": "Licensed under the Eclipse Public License, Version 2.0.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions: The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form
must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
either express or implied.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}

LICENSES["BSD-3-Clause"] = LICENSES["BSD-2-Clause"] + """ 3. Neither the name of the copyright holder nor the names of
its contributors may be used to endorse or promote products derived from this software without specific prior written
permission."""

#: Licences of the GNU project: identifier, word before "General", version.
_GNU = [("GPL-1.0", "", "1"), ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"),
        ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]
for _name, _kind, _version in _GNU:
    _full = _version if "." in _version else f"{_version}.0"
    LICENSES[f"{_name}-notice"] = f"Licensed under the GNU {_kind}General Public License v{_full}."
    LICENSES[f"{_name}-short"] = f"Licensed under the GNU {_kind}General Public License, version {_version}."
    LICENSES[_name] = f"""This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {_kind}General Public License as published by the Free Software Foundation, either version {_version} of the
License, or (at your option) any later version."""

#: Creative Commons licences: short and long name, and what follows each version.
_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
            "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_EDITIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}
for _version, _edition in _EDITIONS.items():
    for _name, _kind in _COMMONS.items():
        LICENSES[f"CC-{_name}-{_version}-notice"] = (
            f"This work is licensed under a Creative Commons {_kind} {_version} {_edition} License.")
        LICENSES[f"CC-{_name}-{_version}-short"] = f"Licensed under CC {_name} {_version}."

#: Identifiers that source files name in a line of their own.
IDENTIFIERS = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0", "EPL-2.0", "Unlicense",
               *(name for name, _, _ in _GNU), *(f"CC-{name}-{version}" for version in _EDITIONS for name in _COMMONS)]
for _name in IDENTIFIERS:
    LICENSES[f"{_name}-identifier"] = f"SPDX-License-Identifier: {_name}"

#: Words that name a licence or its owner: what a template has of them, a text must have too.
NAMING = {"mit", "isc", "bsd", "apache", "mozilla", "mpl", "eclipse", "gnu", "cc", "creative", "commons"}
#: Words before "General" or a version that set related licences apart, and what they stand for.
QUALIFIERS = {
    "lesser": "L", "library": "L", "affero": "A",
    "noncommercial": "NC", "commercial": "NC", "nc": "NC",
    "noderivatives": "ND", "noderivs": "ND", "derivatives": "ND", "derivative": "ND", "derivs": "ND", "nd": "ND",
    "sharealike": "SA", "alike": "SA", "sa": "SA",
}
#: Words that may stand between or after those.
FILLERS = {"non", "no", "works", "share", "public", "license", "licence", "version", "v", "international",
           "unported", "generic"}
