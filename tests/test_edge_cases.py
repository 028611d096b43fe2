"""Edge cases of the enrichment rules on small made-up log rows."""

from __future__ import annotations

import datetime as dt
import ipaddress

from pyspark.sql import functions as F

from footfall.plans import access_logs as al
from footfall.plans import reports as rp
from footfall.sources.schemas import REQUEST_LOG, STORAGE_LOG, STUDY_META

GEO = ("network bigint, mask int, country_iso_code string, country_name string, "
       "subdivision_1_name string, city_name string, postal_code string, latitude double, "
       "longitude double")
T = dt.datetime(2026, 3, 2, 10, 0, 0)


def log(spark, rows):
    """Made-up request log rows: (seconds after 10:00, method, url, ip[, referer])."""
    data = []
    for i, row in enumerate(rows):
        sec, method, url, ip = row[:4]
        referer = row[4] if len(row) > 4 else None
        ts = T + dt.timedelta(seconds=sec)
        data.append((f"e{i}", ts, ts, "INFO", (method, url, 200, 5, ip, referer, None, None),
                     ts.date()))
    return spark.createDataFrame(data, REQUEST_LOG)


def geo(spark, rows=()):
    return spark.createDataFrame(list(rows), GEO)


def test_api_category_rule_order(spark):
    df = log(spark, [(0, "GET", "/v2/cohorts/manifest/nextPage", "1.1.1.1"),
                     (1, "GET", "/v1/swagger/index", "1.1.1.1"),
                     (2, "GET", "/v1/unknown", "1.1.1.1")])
    got = [(r["apiRequestCategory"], r["isPaginatedResult"])
           for r in al.api_requests(df).collect()]
    assert got == [("cohorts", "paginatedResult")]


def test_login_skips_requests_that_are_not_candidates(spark):
    df = log(spark, [(10, "POST", "/accounts/login/", "1.1.1.1"),
                     (11, "GET", "/static/app.js", "1.1.1.1"),
                     (13, "GET", "/explore/", "1.1.1.1"),
                     (59, "POST", "/accounts/login/", "2.2.2.2"),
                     (60, "GET", "/explore/", "2.2.2.2")])
    got = [(r["remoteIp"], r["latency"]) for r in al.portal_logins(df, geo(spark)).collect()]
    assert got == [("1.1.1.1", 3)]


def test_cohort_first_hit_per_address(spark):
    df = log(spark, [(5, "GET", "/cohorts/12/", "1.1.1.1"), (1, "GET", "/cohorts/12/", "1.1.1.1"),
                     (7, "GET", "/cohorts/12/", "2.2.2.2"), (3, "GET", "/cohorts/12/", "2.2.2.2"),
                     (0, "GET", "/cohorts/12", "3.3.3.3")])
    got = {r["remoteIp"]: r["firsttimestamp"]
           for r in al.cohorts_created(df, geo(spark)).collect()}
    assert got == {"1.1.1.1": T + dt.timedelta(seconds=1), "2.2.2.2": T + dt.timedelta(seconds=3)}


def test_filter_values_stop_at_encoding(spark):
    df = log(spark, [(0, "GET", "/explore/filters/?a=x%20y&a=z", "1.1.1.1"),
                     (1, "GET", "/explore/filters/?a=&b=2", "1.1.1.1")])
    got = sorted((r["requestUrl"][-3:], r["filter_type"], r["filter_value"])
                 for r in al.search_filters(df, geo(spark)).collect())
    assert got == sorted([("a=z", "a", "x"), ("a=z", "a", "z"), ("b=2", "a", "2"),
                          ("b=2", "b", None)])


def test_viewer_duplicates_with_two_referers(spark):
    host = al.VIEWER_HOST
    url = host + "/v3/viewer/?StudyInstanceUIDs=1.2.3"
    df = log(spark, [(0, "GET", url, "1.1.1.1", "https://a.example/"),
                     (20, "GET", url, "1.1.1.1", "https://b.example/")])
    meta = spark.createDataFrame([("1.2.3", "s1", "COLL", "coll", "case-1", None),
                                  ("1.2.3", "s2", "COLL", "coll", "case-1", None)], STUDY_META)
    blocks = geo(spark, [(int(ipaddress.IPv4Address("1.1.1.0")), 24, None, "Chile", None,
                          "Santiago", None, None, None)])
    rows = al.viewer_hits(df, meta, blocks).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    r = rows[0]
    assert (r["viewer_type"], r["viewer_with_version"], r["extracted_url"]) == \
        ("ohif", "ohif_v3", "1.2.3")


def test_storage_object_keys(spark):
    rows = [(f"r{i}", T, "1.1.1.1", "GET", None, 200, 10, 1, "b", obj, None)
            for i, obj in enumerate(["d/x.dcm", "d/e/x.dcm", "x.dcm"])]
    df = spark.createDataFrame(rows, STORAGE_LOG)
    got = [r["k"] for r in df.select(al.extract_or_null(F.col("cs_object"),
                                                        al.STORAGE_OBJECT_KEY).alias("k"))
           .collect()]
    assert got == ["x", "e/x", None]


def test_manifest_ids(spark):
    urls = ["/cohorts/download_manifest/7/", "/cohorts/download_manifest/7/?ids=8,9",
            "/cohorts/download_manifest/"]
    df = log(spark, [(i, "GET", u, "1.1.1.1") for i, u in enumerate(urls)])
    got = {r["requestUrl"]: r["cohort_id"]
           for r in al.cohorts_downloaded(df, geo(spark)).collect()}
    assert got == {urls[0]: "7", urls[1]: "8", urls[2]: None}


def test_total_duration_from_means(spark):
    rows = [("site", "p", "20260301", "Kenya", 2, 10.0), ("site", "p", "20260301", "Chile", 1, 40.0)]
    df = spark.createDataFrame(rows, "website string, property_id string, date string, "
                                     "country string, sessions bigint, "
                                     "averageSessionDuration double")
    typed = df.withColumn("totalSessionDuration",
                          F.col("averageSessionDuration") * F.col("sessions"))
    total = rp.sum_metrics(typed, ["website", "date"], ["totalSessionDuration"]).first()
    assert total["totalSessionDuration"] == 60.0
