"""Approximate summaries stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math

from compare import duckdb_result
from footfall.plans import rollup_jobs
from footfall.plans.oracles import S3_MATCHES_CTE


def test_visitors_within_two_percent(spark, sf001):
    got = {(r["log_name"], r["log_date"].isoformat()): r["visitors"]
           for r in rollup_jobs.approx_daily_visitors(spark, sf001).collect()}
    exact = duckdb_result(sf001, """
        SELECT log_name, CAST(log_date AS VARCHAR) AS d, count(DISTINCT ip) AS n FROM (
          SELECT 'portal' AS log_name, log_date, struct_extract(httpRequest, 'remoteIp') AS ip
          FROM portal_log UNION ALL
          SELECT 'viewer', log_date, struct_extract(httpRequest, 'remoteIp') FROM viewer_log
          UNION ALL
          SELECT 'api', log_date, struct_extract(httpRequest, 'remoteIp') FROM api_log)
        WHERE ip IS NOT NULL GROUP BY ALL""")
    assert len(got) == len(exact)
    for name, d, n in exact.itertuples(index=False):
        assert abs(got[(name, d)] - n) <= 0.02 * n


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    values = duckdb_result(sf001, f"""
        WITH {S3_MATCHES_CTE},
        k AS (SELECT d.* FROM d WHERE d.dicom_file_name IN (SELECT file_name FROM f))
        SELECT CAST(timezone('UTC', "time") AS DATE) AS day, bytes_sent FROM k
        WHERE bytes_sent IS NOT NULL""")
    by_day = {}
    for day, b in values.itertuples(index=False):
        by_day.setdefault(day.date().isoformat() if hasattr(day, "date") else str(day),
                          []).append(int(b))
    rows = rollup_jobs.download_size_quantiles(spark, sf001).collect()
    assert len(rows) == len(by_day)
    for r in rows:
        data = sorted(by_day[r["day"].isoformat()])
        n = len(data)
        assert r["downloads"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(data) if x == v]
            assert ranks, (r, q)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_objects_bounds(spark, sf001):
    exact = duckdb_result(sf001, """
        WITH s AS (SELECT DISTINCT * FROM storage_log),
        g AS (SELECT CAST(timezone('UTC', "time") AS DATE) AS day, cs_object FROM s
              WHERE cs_method = 'GET' AND sc_status IN (200, 206) AND cs_object IS NOT NULL)
        , c AS (SELECT day, cs_object, count(*) AS n FROM g GROUP BY day, cs_object)
        SELECT CAST(day AS VARCHAR) AS day, cs_object, n,
               sum(n) OVER (PARTITION BY day) AS total FROM c""")
    got = {(r["day"].isoformat(), r["cs_object"]): r["est_count"]
           for r in rollup_jobs.approx_top_objects(spark, sf001).collect()}
    for day, obj, n, total in exact.itertuples(index=False):
        if n >= 0.01 * total:
            assert (day, obj) in got
        if n < 0.005 * total:
            assert (day, obj) not in got
        if (day, obj) in got:
            assert abs(got[(day, obj)] - n) <= 0.005 * total


def test_api_latency_percentiles(spark, sf001):
    exact = duckdb_result(sf001, """
        SELECT CAST(CAST(timezone('UTC', "timestamp") AS DATE) AS VARCHAR) AS day,
          CASE WHEN regexp_matches(u, '^/v[0-9]+/about') THEN 'about'
               WHEN regexp_matches(u, '^/v[0-9]+/(versions|collections|analysis_results|attributes)')
                 THEN 'dataModel'
               WHEN regexp_matches(u, '^/v[0-9]+/cohorts') THEN 'cohorts'
               WHEN regexp_matches(u, '^/v[0-9]+/dicomMetadata') THEN 'queries'
               WHEN regexp_matches(u, '^/v[0-9]+/users') THEN 'users' END AS cat,
          TRY_CAST(regexp_extract(lat, '^([0-9]+(\\.[0-9]+)?)s$', 1) AS DOUBLE) AS sec
        FROM (SELECT *, struct_extract(httpRequest, 'requestUrl') AS u,
                        struct_extract(httpRequest, 'latency') AS lat FROM api_log)
        WHERE struct_extract(httpRequest, 'status') = 200 AND regexp_matches(u, '^/v[0-9]+/')
          AND NOT regexp_matches(u, '^/v[0-9]+/swagger')""")
    groups = {}
    for day, cat, sec in exact.itertuples(index=False):
        if cat is None:
            continue
        groups.setdefault((day, cat), []).append(sec)
    got = {(r["day"].isoformat(), r["apiRequestCategory"]): r
           for r in rollup_jobs.api_latency_daily(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, secs in groups.items():
        timed = sorted(s for s in secs if s == s and s is not None)
        row = got[key]
        assert row["calls"] == len(secs) and row["timed_calls"] == len(timed)
        for q, v in ((0.5, row["p50_seconds"]), (0.95, row["p95_seconds"])):
            if not timed:
                assert v is None
                continue
            ranks = [i + 1 for i, x in enumerate(timed) if x == v]
            assert ranks and min(abs(k - math.ceil(q * len(timed))) for k in ranks) <= \
                max(1, 0.01 * len(timed))
