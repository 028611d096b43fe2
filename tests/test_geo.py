"""IPv4 parsing and block matching against Python's ``ipaddress`` as a brute force."""

from __future__ import annotations

import ipaddress
import random

import pytest
from pyspark.sql import functions as F

from footfall.functions.ipv4 import ipv4_to_long, is_ipv4
from footfall.operators.geo import (geolocate_all, geolocate_collapsed, geolocate_matched,
                                    longest_prefix, match_addresses)
from footfall.plans.rollups import geo_blocks_check

BLOCK_SCHEMA = ("network bigint, mask int, country_iso_code string, country_name string, "
                "subdivision_1_name string, city_name string, postal_code string, "
                "latitude double, longitude double")


def block(net: str, mask: int, country: str | None, city: str | None = None,
          state: str | None = None, postal: str | None = None):
    return (int(ipaddress.IPv4Address(net)), mask, None, country, state, city, postal, None, None)


# Made-up blocks: nested (/16 holding a /24), a /32 host, a /9, an unusable /8,
# a block with host bits set, and names that are NULL in some blocks.
BLOCKS = [
    block("10.1.0.0", 16, "Norway", "Oslo", "Oslo"),
    block("10.1.2.0", 24, "Kenya", None, "Nairobi", "00100"),
    block("10.1.2.7", 32, "Chile", "Santiago"),
    block("20.0.0.0", 9, "Japan", "Tokyo"),
    block("30.0.0.0", 8, "Brazil", "Recife"),
    block("40.0.0.5", 24, "India", "Pune"),
    block("50.5.5.0", 24, None, None),
]


@pytest.fixture(scope="module")
def geo(spark):
    return spark.createDataFrame(BLOCKS, BLOCK_SCHEMA)


def brute_matches(ip_text: str):
    """Blocks that match by the rule: mask 9-32 and masked address equals network."""
    try:
        if ip_text.strip() != ip_text or any(len(p) > 1 and p[0] == "0" for p in ip_text.split(".")):
            return None
        addr = int(ipaddress.IPv4Address(ip_text))
    except (ipaddress.AddressValueError, ValueError):
        return None
    out = []
    for b in BLOCKS:
        net, mask = b[0], b[1]
        if 9 <= mask <= 32 and (addr >> (32 - mask)) << (32 - mask) == net:
            out.append(b)
    return out


def test_ipv4_parsing(spark):
    # Made-up address texts, valid and invalid.
    texts = ["0.0.0.0", "255.255.255.255", "10.1.2.7", "01.2.3.4", "1.2.3.4\n", " 1.2.3.4",
             "256.1.1.1", "1.2.3", "1.2.3.4.5", "2001:db8::1", "10.1.2.3, 10.1.2.4", "", None,
             "1.2.3.04", "१.२.३.४"]
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = {r["ip"]: (r["ok"], r["n"]) for r in
           df.select("ip", is_ipv4(F.col("ip")).alias("ok"),
                     ipv4_to_long(F.col("ip")).alias("n")).collect()}
    assert got["0.0.0.0"] == (True, 0)
    assert got["255.255.255.255"] == (True, 4294967295)
    assert got["10.1.2.7"] == (True, 167838215)
    for bad in texts[3:]:
        assert got[bad] == (False, None), bad


def test_match_equals_brute_force(spark, geo):
    rng = random.Random(7)
    texts = ["10.1.2.7", "10.1.2.8", "10.1.99.1", "20.127.255.255", "20.128.0.0", "30.1.1.1",
             "40.0.0.5", "50.5.5.5", "9.9.9.9", "01.1.2.3"]
    texts += [f"10.1.{rng.randrange(256)}.{rng.randrange(256)}" for _ in range(200)]
    texts += [f"20.{rng.randrange(256)}.{rng.randrange(256)}.{rng.randrange(256)}"
              for _ in range(200)]
    texts = sorted(set(texts))
    addrs = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = {}
    for r in match_addresses(addrs, "ip", geo).collect():
        got.setdefault(r["ip"], set()).add((r["network"], r["mask"]))
    for t in texts:
        want = {(b[0], b[1]) for b in (brute_matches(t) or [])}
        assert got.get(t, set()) == want, t


def test_policies(spark, geo):
    # Made-up request rows: repeated address, IPv6, invalid text, NULL, unmatched.
    rows = [(1, "10.1.2.7"), (2, "10.1.2.7"), (3, "2001:db8::1"), (4, "x"), (5, None),
            (6, "9.9.9.9"), (7, "10.1.2.9")]
    df = spark.createDataFrame(rows, "id int, ip string")
    every = geolocate_all(df, "ip", geo).groupBy("id").count().collect()
    counts = {r["id"]: r["count"] for r in every}
    # 10.1.2.7 matches the /16, the /24 and the /32; everything else appears once.
    assert counts == {1: 3, 2: 3, 3: 1, 4: 1, 5: 1, 6: 1, 7: 2}
    collapsed = {r["id"]: (r["country"], r["state"], r["city"])
                 for r in geolocate_collapsed(df, "ip", geo).collect()}
    assert collapsed == {1: ("Chile", "Nairobi", "Oslo"), 2: ("Chile", "Nairobi", "Oslo"),
                         6: (None, None, None), 7: ("Kenya", "Nairobi", "Oslo")}
    matched = geolocate_matched(df, "ip", geo).groupBy("id").count().collect()
    assert {r["id"]: r["count"] for r in matched} == {1: 3, 2: 3, 7: 2}


def test_longest_prefix(spark, geo):
    df = spark.createDataFrame([("10.1.2.7",), ("10.1.2.9",), ("10.1.3.1",), ("9.9.9.9",),
                                ("bad",)], "ip string")
    got = {r["ip"]: (r["mask"], r["country_name"]) for r in longest_prefix(df, "ip", geo).collect()}
    assert got == {"10.1.2.7": (32, "Chile"), "10.1.2.9": (24, "Kenya"),
                   "10.1.3.1": (16, "Norway"), "9.9.9.9": (None, None)}


def test_blocks_check(spark, geo):
    extra = spark.createDataFrame([(-1, 24, None, None, None, None, None, None, None),
                                   (5, 40, None, None, None, None, None, None, None)],
                                  BLOCK_SCHEMA)
    got = {(r["network"], r["mask"], r["problem"])
           for r in geo_blocks_check(geo.unionByName(extra)).collect()}
    def ip(t: str) -> int:
        return int(ipaddress.IPv4Address(t))

    want = {(-1, 24, "range"), (5, 40, "range"),
            (ip("30.0.0.0"), 8, "unreachable"), (ip("40.0.0.5"), 24, "misaligned"),
            (ip("10.1.0.0"), 16, "overlap"), (ip("10.1.2.0"), 24, "overlap"),
            (ip("10.1.2.7"), 32, "overlap")}
    assert got == want


def test_large_block_tables_are_not_broadcast(spark, geo, monkeypatch):
    import footfall.operators.geo as geo_ops
    addrs = spark.createDataFrame([("10.1.2.7",), ("20.0.0.1",)], "ip string")
    monkeypatch.setattr(geo_ops, "MAX_BROADCAST_BUCKETS", 10)
    shuffled = match_addresses(addrs, "ip", geo)
    plan = shuffled._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    monkeypatch.setattr(geo_ops, "MAX_BROADCAST_BUCKETS", 10_000_000)
    broadcast = match_addresses(addrs, "ip", geo)
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, broadcast.collect()))


def test_expanded_size_counts_buckets(spark, geo):
    from footfall.operators.geo import expanded_size, usable_blocks
    assert expanded_size(geo) == usable_blocks(geo).count() == 256 + 1 + 1 + 32768 + 1
