"""Licence scan: planted templates, alignment and odd rows."""

import random

from footfall.llm.license_scan import aligned, document_licenses, find_licenses, increasing
from footfall.llm.license_texts import LICENSES


def test_alignment():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.randrange(12) for _ in range(rng.randrange(20))] for _ in range(2))
        pairs = aligned(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p < r and q < s for (p, q), (r, s) in zip(pairs, pairs[1:]))
        assert len(aligned(a, a)) == len(a)
    assert increasing([(3, 0), (1, 1), (2, 2), (9, 3), (4, 4)]) == [(1, 1), (2, 2), (4, 4)]


def test_planted_texts(spark):
    rng, docs = random.Random(5), []
    for number, (name, text) in enumerate(LICENSES.items()):
        words = text.upper().split()
        words[rng.randrange(len(words))] += " é"
        docs.append((number, "Vorwort über. " * 30 + " ".join(words) + " und so the under of" * 40, name))
    rows = find_licenses(spark.createDataFrame(docs, "doc_id long, text string, license string")).collect()
    found = {(r.doc_id, r.license): r for r in rows}
    for number, text, name in docs:
        r = found[number, name]
        assert r.coverage == 1 and text[r.start:r.stop].split()[0] == LICENSES[name].upper().split()[0]


def test_lines_in_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name in ("MIT-notice", "Apache-2.0-notice"):
        want = {r.doc_id for r in docs.where(docs.text.contains(LICENSES[name])).collect()}
        got = {r.doc_id for r in document_licenses(spark, sf001).where(f"license = '{name}'").collect()}
        assert want and want <= got


def test_every_line_in_table(spark, sf001):
    lines = {"Released under the MIT License.": "MIT-notice",
             "Licensed under the Apache License, Version 2.0": "Apache-2.0-notice",
             "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-short",
             "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0-short"}
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    want = {(r.doc_id, name) for line, name in lines.items() for r in docs.where(docs.text.contains(line)).collect()}
    got = {(r.doc_id, r.license) for r in document_licenses(spark, sf001).collect()}
    assert {name for _, name in want} == set(lines.values()) and want == got


def test_short_forms(spark):
    texts = {f"Text. Licensed under CC {kind} {version}. More text.": f"CC-{kind}-{version}-short"
             for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("4.0", "3.0", "2.5")}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in find_licenses(docs).collect()} == set(enumerate(texts.values()))


def test_named_licenses(spark):
    """Notices of one licence are not taken for another, and of other things for none."""
    texts = {
        "Released under the BSD License.": {"BSD-notice"},
        "The album was released under the Sony license in May.": set(),
        "Use of this source code is governed by a MIT-style license.": set(),
        "Licensed under the Eclipse License, Version 2.0.": {"EPL-2.0-notice"},
        "Licensed under the Frobnicate License, Version 2.0.": set(),
        LICENSES["BSD-3-Clause"]: {"BSD-3-Clause"},
        LICENSES["BSD-2-Clause"]: {"BSD-2-Clause"},
        "# SPDX-License-Identifier: MIT": {"MIT-identifier"},
        "// SPDX-License-Identifier: BSD-3-Clause\nimport x": {"BSD-3-Clause-identifier"},
        "SPDX-License-Identifier: CC-BY-NC-4.0": {"CC-BY-NC-4.0-identifier"},
        "SPDX-License-Identifier: Other-1.0": set(),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [set() for _ in texts]
    for r in find_licenses(docs).collect():
        found[r.doc_id].add(r.license)
    assert found == list(texts.values())


def test_related_licenses(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
           "as published by the Free Software Foundation; either version {} of the License, or (at your option) "
           "any later version.")
    commons = "This work is licensed under a Creative Commons {} License."
    texts = {
        gnu.format("General Public License", "3"): "GPL-3.0",
        gnu.format("General Public License", "2"): "GPL-2.0",
        gnu.format("General Public License", "2").replace("program", "library"): "GPL-2.0",
        gnu.format("Library General Public License", "2"): "LGPL-2.0",
        gnu.format("Lesser General Public License", "2.1"): "LGPL-2.1",
        gnu.format("Lesser General Public License", "3"): "LGPL-3.0",
        gnu.format("Affero General Public License", "3"): "AGPL-3.0",
        commons.format("Attribution 4.0 International"): "CC-BY-4.0-notice",
        commons.format("Attribution 3.0 Unported"): "CC-BY-3.0-notice",
        commons.format("Attribution-NonCommercial 4.0 International"): "CC-BY-NC-4.0-notice",
        commons.format("Attribution-NoDerivatives 4.0 International"): "CC-BY-ND-4.0-notice",
        commons.format("Attribution-Share Alike 3.0 Unported"): "CC-BY-SA-3.0-notice",
        commons.format("Attribution-NonCommercial-NoDerivs 2.5 Generic"): "CC-BY-NC-ND-2.5-notice",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in find_licenses(docs).collect() if not r.license.endswith("-short")}
    assert found == set(enumerate(texts.values()))


def test_odd_rows(spark):
    notice = LICENSES["MIT-notice"]
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "!!!"), (None, notice), (4, notice), (4, notice),
                                  (5, "the " * 80000 + notice), (6, "MIT license under")], "doc_id long, text string")
    rows = find_licenses(docs).where("license = 'MIT-notice'").collect()
    assert sorted(str(r.doc_id) for r in rows) == ["4", "4", "5", "None"]
    assert find_licenses(docs.where("false")).count() == 0
