"""Property tests: random inputs against plain-Python statements of the rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.functions.ipv4 import ipv4_to_long
from footfall.operators.geo import match_addresses
from footfall.plans.reports import sum_metrics, unpivot_metrics

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

OCTET = re.compile(r"(0|[1-9][0-9]{0,2})")


def python_ipv4(text):
    """Four dot-separated decimal numbers 0-255, no leading zeros or spaces."""
    if text is None:
        return None
    parts = text.split(".")
    if len(parts) != 4 or not all(OCTET.fullmatch(p) and int(p) <= 255 for p in parts):
        return None
    value = 0
    for p in parts:
        value = value * 256 + int(p)
    return value


def dotted(n: int) -> str:
    return ".".join(str((n >> s) & 255) for s in (24, 16, 8, 0))


texts = st.one_of(
    st.integers(0, 2**32 - 1).map(dotted),
    st.text(alphabet="0123456789. x:\n", max_size=18),
    st.lists(st.integers(0, 300), min_size=3, max_size=5).map(
        lambda xs: ".".join(str(x) for x in xs)),
    st.integers(0, 255).map(lambda x: f"0{x}.1.2.3"))


@SETTINGS
@given(st.lists(texts, min_size=20, max_size=60))
def test_ipv4_parse_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ip string")
    got = [r["n"] for r in df.select(ipv4_to_long(F.col("ip")).alias("n")).collect()]
    assert got == [python_ipv4(v) for v in values]


blocks = st.lists(st.tuples(st.integers(0, 2**32 - 1), st.integers(0, 34), st.booleans()),
                  min_size=1, max_size=25)


@SETTINGS
@given(blocks, st.lists(st.integers(0, 2**32 - 1), min_size=5, max_size=40))
def test_block_matching_matches_rule(spark, raw_blocks, raw_ips):
    rows = []
    for net, mask, align in raw_blocks:
        if align and 0 <= mask <= 32:
            net = (net >> (32 - mask)) << (32 - mask)
        rows.append((net, mask, None, f"c{net}/{mask}", None, None, None, None, None))
    # Addresses near block networks exercise the boundaries.
    ips = set(raw_ips) | {r[0] for r in rows} | {min(r[0] + 1, 2**32 - 1) for r in rows}
    geo = spark.createDataFrame(rows, "network bigint, mask int, country_iso_code string, "
                                      "country_name string, subdivision_1_name string, "
                                      "city_name string, postal_code string, "
                                      "latitude double, longitude double")
    addrs = spark.createDataFrame([(dotted(i),) for i in ips], "ip string")
    got = {(r["ip"], r["network"], r["mask"])
           for r in match_addresses(addrs, "ip", geo, ["country_name"]).collect()}
    want = {(dotted(i), net, mask) for i in ips for net, mask, *_ in rows
            if 9 <= mask <= 32 and (i >> (32 - mask)) << (32 - mask) == net}
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["x", "y"]),
                          st.one_of(st.none(), st.integers(-5, 50)),
                          st.one_of(st.none(), st.floats(0, 100, allow_nan=False))),
                min_size=1, max_size=30))
def test_unpivot_keeps_sums(spark, rows):
    df = spark.createDataFrame(rows, "site string, day string, users bigint, time double")
    long = unpivot_metrics(sum_metrics(df, ["site", "day"], ["users", "time"]),
                           ["site", "day"], {"users": "Users", "time": "Time"}, "aggregate")
    got = {}
    for r in long.collect():
        got[r["metric_name"]] = got.get(r["metric_name"], 0.0) + r["aggregate"]
    kept = [r for r in rows if r[0] is not None]
    groups = {(r[0], r[1]) for r in kept}
    assert long.count() == 2 * len(groups)
    if kept:
        assert abs(got["Users"] - sum(r[2] or 0 for r in kept)) < 1e-6
        assert abs(got["Time"] - sum(r[3] or 0.0 for r in kept)) < 1e-6


query_chars = st.sampled_from(list("ab_Z09-=&%.,x ") + ["é"])


def python_positional(url):
    """Keys (letter/_ runs before '=') paired by position with values after '='."""
    keys = re.findall(r"([a-zA-Z_]+)=", url)
    values = re.findall(r"=([a-zA-Z0-9_\-]+)", url)
    return sorted((k, values[i] if i < len(values) else None) for i, k in enumerate(keys))


def python_pairs(url):
    pieces = url[url.index("?") + 1:].split("&")
    out = []
    for pos, piece in enumerate(pieces, start=1):
        if not piece:
            continue
        if "=" in piece:
            key, value = piece.split("=", 1)
            out.append((pos, key, value or None))
        else:
            out.append((pos, piece, None))
    return out


@SETTINGS
@given(st.lists(st.text(alphabet=query_chars, max_size=30), min_size=5, max_size=20))
def test_search_filter_readers_match_rules(spark, queries):
    import datetime as dt

    from footfall.plans import access_logs as al
    from footfall.sources.schemas import REQUEST_LOG
    t = dt.datetime(2026, 3, 2, 9, 0, 0)
    urls = ["/explore/filters/?" + q for q in queries]
    # Made-up explore-page requests, one per generated query string.
    rows = [(f"e{i}", t, t, "INFO", ("GET", u, 200, 1, "1.1.1.1", None, None, None), t.date())
            for i, u in enumerate(urls)]
    log = spark.createDataFrame(rows, REQUEST_LOG)
    pairs = {}
    for r in al.search_filter_pairs(log).collect():
        pairs.setdefault(r["insertId"], []).append(
            (r["position"], r["filter_type"], r["filter_value"]))
    for i, u in enumerate(urls):
        assert sorted(pairs.get(f"e{i}", [])) == python_pairs(u)
    empty = spark.createDataFrame([], GEO_SCHEMA)
    got = {}
    for r in al.search_filters(log, empty).collect():
        got.setdefault(r["requestUrl"], set()).add((r["filter_type"], r["filter_value"]))
    for u in set(urls):
        assert sorted(got.get(u, set())) == sorted(set(python_positional(u)))


GEO_SCHEMA = ("network bigint, mask int, country_iso_code string, country_name string, "
              "subdivision_1_name string, city_name string, postal_code string, "
              "latitude double, longitude double")
