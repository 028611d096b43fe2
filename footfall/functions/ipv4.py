"""IPv4 address expressions on ``long`` columns.

Addresses are kept as unsigned 32-bit values in a ``long``; ``int`` would
overflow above 2^31.  A text is a valid IPv4 address when it is four
dot-separated decimal numbers 0-255 with no leading zeros, signs or spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One octet: 0-255 written without leading zeros.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
# \z rather than $: Java's $ also matches before a trailing line break.
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def is_ipv4(text: Column) -> Column:
    return F.coalesce(text.rlike(IPV4_PATTERN), F.lit(False))


def ipv4_to_long(text: Column) -> Column:
    """The address as an unsigned 32-bit number; NULL unless valid IPv4."""
    parts = [F.regexp_extract(text, IPV4_PATTERN, i).try_cast("long") for i in (1, 2, 3, 4)]
    value = ((parts[0] * 16777216) + (parts[1] * 65536) + (parts[2] * 256) + parts[3])
    return F.when(is_ipv4(text), value)


def network_of(ip: Column, mask: Column) -> Column:
    """``ip`` with its low ``32 - mask`` bits cleared (prefix of length ``mask``)."""
    shift = F.lit(32) - mask
    return F.call_function("shiftleft", F.call_function("shiftright", ip, shift), shift)


def block_size(mask: Column) -> Column:
    """Number of addresses in a block with prefix length ``mask``."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.lit(32) - mask)
