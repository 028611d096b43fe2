"""Ordered-neighbour operators, sessions and logins against brute-force Python."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from footfall.operators.sequences import next_across_buckets, next_within, previous_across_buckets
from footfall.plans import access_logs as al
from footfall.plans import hits as hv
from footfall.sources.schemas import PAGE_HITS, REQUEST_LOG, TABLES

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def test_neighbours_across_buckets(spark):
    rng = random.Random(3)
    rows = []
    # One hot key with most rows, spread over many buckets, plus a few small keys.
    for i in range(600):
        key = "hot" if i % 4 else f"k{i % 5}"
        rows.append((key, i, rng.randrange(0, 50), rng.randrange(0, 1000)))
    df = spark.createDataFrame(rows, "k string, id int, b int, v int")
    nxt = next_across_buckets(df, ["k"], "b", ["b", "v", "id"], ["id"]).collect()
    prv = previous_across_buckets(df, ["k"], "b", ["b", "v", "id"], ["id"]).collect()
    by_key = {}
    for k, i, b, v in rows:
        by_key.setdefault(k, []).append((b, v, i))
    want_next, want_prev = {}, {}
    for items in by_key.values():
        items.sort()
        for j, (_, _, i) in enumerate(items):
            want_next[i] = items[j + 1][2] if j + 1 < len(items) else None
            want_prev[i] = items[j - 1][2] if j > 0 else None
    assert {r["id"]: r["next_id"] for r in nxt} == want_next
    assert {r["id"]: r["prev_id"] for r in prv} == want_prev


def test_close_successors(spark):
    rng = random.Random(5)
    moments = sorted(rng.sample(range(0, 600_000, 250), 500))
    rows = [(f"k{rng.randrange(2)}", i, T0 + dt.timedelta(milliseconds=ms)) for i, ms in enumerate(moments)]
    df = spark.createDataFrame(rows, "k string, id int, t timestamp")
    for seconds in (3, 90):
        got = {r.id: r.next_id for r in next_within(df, ["k"], "t", ["t", "id"], ["t", "id"], seconds).collect()}
        assert len(got) == len(rows)
        for n, (key, i, t) in enumerate(rows):
            later = next(((j, u) for k, j, u in rows[n + 1:] if k == key), (None, None))
            if later[0] is not None and later[1] - t < dt.timedelta(seconds=seconds + 1):
                assert got[i] == later[0]
            else:
                assert got[i] in (None, later[0])


def brute_sessions(hits, gap=dt.timedelta(minutes=30)):
    """Session start of every hit id, by a plain scan per client."""
    unique = {h[0]: h for h in hits}
    by_client = {}
    for h in unique.values():
        by_client.setdefault((h[1], h[2]), []).append(h)
    out = {}
    for items in by_client.values():
        items.sort(key=lambda h: (h[3], h[0]))
        start, prev = None, None
        for h in items:
            if prev is None or h[3] - prev > gap:
                start = h[3]
            out[h[0]] = start
            prev = h[3]
    return out


def make_hits(spark, hits):
    rows = [(i, p, c, t, t, e, "https://x/" + path, path, path.upper(), None, s, m, "Chile", "desktop")
            for i, p, c, t, e, path, s, m in hits]
    return spark.createDataFrame(rows, PAGE_HITS)


def test_sessions_match_brute_force(spark):
    rng = random.Random(11)
    hits = []
    hid = 0
    for client in ["bot", "a", "b", "c"]:
        t = T0
        n = 400 if client == "bot" else 30
        for _ in range(n):
            # Gaps around the 30-minute limit and across hour boundaries.
            t += dt.timedelta(seconds=rng.choice([5, 59, 600, 1799, 1800, 1801, 3500, 7300]))
            hid += 1
            hits.append((hid, "p1", client, t, "page_view" if hid % 3 else "scroll",
                         rng.choice(["/", "/a", "/b"]), None, None))
    hits.append(hits[5])            # a repeated delivery
    hid += 1
    hits.append((hid, "p1", "a", hits[40][3], "page_view", "/", None, None))  # tie in time
    assigned = hv.assign_sessions(hv.unique_hits(make_hits(spark, hits)))
    got = {r["hit_id"]: r["session_start"] for r in assigned.collect()}
    assert got == brute_sessions(hits)


def test_sessions_total_slots_after_one_shuffle_of_hits(spark):
    """Hits are dealt out once, their totals per slot once more; nothing is joined."""
    at = (lambda minutes: T0 + dt.timedelta(minutes=minutes))
    hits = [
        (1, "p", "a", at(29), "page_view", "/", "news", None),
        (1, "p", "a", at(29), "page_view", "/", "news", None),       # a copy
        (2, "p", "a", at(31), "page_view", "/a", None, "email"),     # the next slot, same session
        (3, "p", "a", at(59), None, "/b", None, None),
        (3, "p", "a", at(59), "page_view", "/b", None, None),        # a repeated id, but no copy
        (4, "p", "a", at(89) + dt.timedelta(seconds=1), "scroll", "/c", None, None),
        (5, "q", "a", at(40), "page_view", "/", None, None),         # another website
        (6, "p", None, at(5), "page_view", "/", None, None),         # no visitor, website or time: no session
        (7, None, "a", at(5), "page_view", "/", None, None),
        (8, "p", "b", None, "page_view", "/", None, None),
    ]
    found = hv.sessions(make_hits(spark, hits))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan
    got = {(r.property_id, r.client_id, r.session_start): (
        r.hits, r.page_views, r.duration_seconds, r.landing_page, r.source, r.medium, r.is_new_user)
        for r in found.collect()}
    assert got == {("p", "a", at(29)): (4, 3, 1800.0, "/", "news", None, True),
                   ("p", "a", at(89) + dt.timedelta(seconds=1)): (1, 0, 0.0, "/c", None, None, False),
                   ("q", "a", at(40)): (1, 1, 0.0, "/", None, None, True)}
    assert hv.sessions(make_hits(spark, [])).count() == 0


def test_reports_shuffle_each_session_once(spark):
    """Total and new users are counted together, not from a copy of the sessions for each."""
    at = (lambda minutes: T0 + dt.timedelta(minutes=minutes))
    hits = [(1, "p", "a", at(0), "page_view", "/", None, "email"),
            (2, "p", "a", at(60), "page_view", "/", None, "email"),      # the same visitor again
            (3, "p", "a", at(120), "page_view", "/", None, "organic"),   # and by another channel
            (4, "p", "b", at(60), "page_view", "/", None, "organic"),
            (5, "q", "a", at(90), "scroll", "/", None, "email"),         # new to another website
            (6, "p", "a", at(1500), "page_view", "/", None, "email")]    # no longer new the next day
    sessions = hv.sessions(make_hits(spark, hits))
    for report in (hv.audience_report(sessions), hv.acquisition_report(sessions)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 4 and "Expand" not in plan
    audience = {(r.property_id, r.session_date.day): (r.totalUsers, r.newUsers, r.sessions)
                for r in hv.audience_report(sessions).collect()}
    assert audience == {("p", 1): (2, 2, 4), ("q", 1): (1, 1, 1), ("p", 2): (1, 0, 1)}
    channels = {(r.property_id, r.session_date.day, r.medium): (r.totalUsers, r.newUsers, r.sessions)
                for r in hv.acquisition_report(sessions).collect()}
    assert channels == {("p", 1, "email"): (1, 1, 2), ("p", 1, "organic"): (2, 1, 2),
                        ("q", 1, "email"): (1, 1, 1), ("p", 2, "email"): (1, 0, 1)}


def log_rows(spark, rows):
    """Made-up portal log rows: (timestamp, method, url, ip)."""
    data = [(f"id{i}", t, t, "INFO", (m, u, 200, 10, ip, None, None, None), t.date())
            for i, (t, m, u, ip) in enumerate(rows)]
    return spark.createDataFrame(data, REQUEST_LOG)


def test_login_rules(spark):
    base = dt.datetime(2026, 3, 2, 10, 0, 0)
    s = dt.timedelta(seconds=1)
    rows = [
        # password login followed by a portal page 3 s later (whole seconds: 0.9 -> 3.5)
        (base + 0.9 * s, "POST", "/accounts/login/", "1.1.1.1"),
        (base + 3.5 * s, "GET", "/explore/", "1.1.1.1"),
        # 0.9 s -> 4.1 s crosses four second boundaries: not a login
        (base + 10.9 * s, "POST", "/accounts/login/", "2.2.2.2"),
        (base + 14.1 * s, "GET", "/users/7/", "2.2.2.2"),
        # federated login whose follow-up crosses the minute boundary
        (base + 58.5 * s, "GET", "/accounts/google/login/callback/?code=x", "3.3.3.3"),
        (base + 60.5 * s, "GET", "/cohorts/5/", "3.3.3.3"),
        # the first login is followed by another login, so only the second one counts
        (base + 20 * s, "POST", "/accounts/login/", "4.4.4.4"),
        (base + 21 * s, "POST", "/accounts/login/", "4.4.4.4"),
        (base + 21.5 * s, "GET", "/explore/", "4.4.4.4"),
        # IPv6 addresses are dropped
        (base + 30 * s, "POST", "/accounts/login/", "2001:db8::1"),
        (base + 31 * s, "GET", "/explore/", "2001:db8::1"),
    ]
    log = log_rows(spark, rows)
    geo = spark.createDataFrame([], "network bigint, mask int, country_iso_code string, "
                                    "country_name string, subdivision_1_name string, "
                                    "city_name string, postal_code string, latitude double, "
                                    "longitude double")
    bucketed = {(r["remoteIp"], r["latency"]) for r in al.portal_logins(log, geo).collect()}
    assert bucketed == {("1.1.1.1", 3), ("4.4.4.4", 0)}
    free = {(r["remoteIp"], r["latency"])
            for r in al.portal_logins(log, geo, within_minute=False).collect()}
    assert free == {("1.1.1.1", 3), ("3.3.3.3", 2), ("4.4.4.4", 0)}


def test_search_filters_unfold_after_all_joins(spark):
    """Each filter repeats its URL, so only requests may be shuffled; equal filters of one count once."""
    t = dt.datetime(2026, 3, 2, 9, 0, 0)
    url = "/explore/filters/?" + "&".join(f"Modality=M{n % 50}" for n in range(200)) + "&empty="
    log = log_rows(spark, [(t, "GET", url, "1.1.1.1")] * 2)  # a made-up request, delivered twice
    geo = spark.createDataFrame([], TABLES["geoip_blocks"])
    filters = al.search_filters(log, geo)
    plan = filters._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join")
    assert sorted((r.filter_type, r.filter_value or "") for r in filters.collect()) == sorted(
        [("Modality", f"M{n}") for n in range(50)] + [("empty", "")])


def test_search_filters_positional_and_pairs(spark):
    t = dt.datetime(2026, 3, 2, 9, 0, 0)
    url = "/explore/filters/?Modality=CT&empty=&age_btw=5&x1=9&Modality=MR"
    log = log_rows(spark, [(t, "GET", url, "1.1.1.1")])
    geo = spark.createDataFrame([], "network bigint, mask int, country_iso_code string, "
                                    "country_name string, subdivision_1_name string, "
                                    "city_name string, postal_code string, latitude double, "
                                    "longitude double")
    pos = sorted((r["filter_type"], r["filter_value"])
                 for r in al.search_filters(log, geo).collect())
    # Keys: Modality, empty, age_btw, Modality ("x1" ends in a digit); values: CT, 5, 9, MR.
    assert pos == sorted([("Modality", "CT"), ("empty", "5"), ("age_btw", "9"),
                          ("Modality", "MR")])
    pairs = [(r["position"], r["filter_type"], r["filter_value"])
             for r in al.search_filter_pairs(log).orderBy("position").collect()]
    assert pairs == [(1, "Modality", "CT"), (2, "empty", None), (3, "age_btw", "5"),
                     (4, "x1", "9"), (5, "Modality", "MR")]


def test_cohort_ids(spark):
    t = dt.datetime(2026, 3, 2, 9, 0, 0)
    urls = ["/cohorts/12/", "/cohorts/-3/", "/cohorts/1.5/", "/cohorts/0x1F/", "/cohorts/ 7/",
            "/cohorts/99999999999999999999/", "/cohorts/12/x/", "/cohorts/12"]
    log = log_rows(spark, [(t, "GET", u, "1.1.1.1") for u in urls])
    got = {r["u"]: r["id"] for r in log.select(
        F.col("httpRequest.requestUrl").alias("u"),
        al.cohort_page_id(F.col("httpRequest.requestUrl")).alias("id")).collect()}
    assert got == {"/cohorts/12/": "12", "/cohorts/-3/": "-3", "/cohorts/1.5/": None,
                   "/cohorts/0x1F/": None, "/cohorts/ 7/": None,
                   "/cohorts/99999999999999999999/": None, "/cohorts/12/x/": None,
                   "/cohorts/12": None}


def test_study_id_on_long_urls(spark):
    import time as _time
    # Made-up viewer URLs, one with a 20 000-character run that has no digit.
    host = al.VIEWER_HOST
    urls = [host + "/viewer/1.2.840.5", host + "/v3/viewer/?StudyInstanceUIDs=2.25.77",
            host + "/slim/studies/" + "A" * 20000 + "/x", host + "/viewer/X.", host + "/viewer/5"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    start = _time.perf_counter()
    got = [r["s"] for r in df.select(al.extract_or_null(F.col("u"), al.STUDY_ID).alias("s"))
           .collect()]
    assert _time.perf_counter() - start < 20
    assert got == ["1.2.840.5", "2.25.77", None, "X.", None]
