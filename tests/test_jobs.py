"""Job-level behaviour: idempotent reruns, plan shape, payload quarantine, reports."""

from __future__ import annotations

import datetime as dt
import json

from footfall.plans import access_jobs, repos, usage_jobs
from footfall.plans import reports as rp
from footfall.sources.schemas import REPO_PAYLOADS, REPORT_PAYLOADS
from footfall.sources.sinks import newest_runs


def plan_text(df) -> str:
    """The formatted plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(),
                                                             "formatted")


def test_rerun_replaces_the_day(spark, sf001):
    once = access_jobs.landing_page_views(spark, sf001, day="2026-03-15").count()
    access_jobs.landing_page_views(spark, sf001, day="2026-03-15")
    days = [run for run in newest_runs(spark, sf001, "landing_page_views") if "day=2026-03-15" in run]
    assert len(days) == 1 and spark.read.parquet(*days).count() == once > 0


def test_daily_run_reports_rows(spark, sf001):
    report = {r["table_name"]: r["rows_written"]
              for r in access_jobs.access_logs_daily_run(spark, sf001, day="2026-03-15").collect()}
    assert set(report) == set(access_jobs.DAILY_COMPUTE)
    assert report["landing_page_views"] == access_jobs.compute_landing_page_views(
        spark, sf001, dt.date(2026, 3, 15)).count()


def test_plans_stay_in_the_jvm_and_push_filters(spark, sf001):
    day = dt.date(2026, 3, 15)
    for df in (access_jobs.compute_landing_page_views(spark, sf001, day),
               access_jobs.compute_portal_logins(spark, sf001, day),
               access_jobs.compute_bucket_access(spark, sf001, day),
               access_jobs.compute_s3_downloads(spark, sf001)):
        text = plan_text(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                    "ArrowEvalPython"):
            assert bad not in text
    text = plan_text(access_jobs.compute_landing_page_views(spark, sf001, day))
    assert "EqualTo(log_date,2026-03-15)" in text
    assert "EqualTo(httpRequest.requestUrl,/)" in text


def test_addresses_are_looked_up_before_joins_and_windows(spark, sf001):
    def scans(df, column):
        # Each scan is a leaf of the optimised plan, with the columns it offers.
        files = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        return sum(column in str(files.apply(i).output()) for i in range(files.size()))

    day = dt.date(2026, 3, 15)
    assert scans(access_jobs.compute_s3_downloads(spark, sf001), "aws_url") == 1
    assert scans(access_jobs.compute_portal_logins(spark, sf001, day, within_minute=False), "httpRequest") == 2


def test_repo_payload_validity(spark):
    t = dt.datetime(2026, 3, 2, 7, 0, 0)
    # Made-up landed responses covering every rejection reason.
    rows = [
        (1, "o/r", "clones", 1, t, 200, json.dumps({"count": 1, "uniques": 1, "clones": [
            {"timestamp": "2026-03-01T00:00:00Z", "count": 1, "uniques": 1}]})),
        (2, "o/r", "clones", 1, t, 200, "{}"),
        (3, "o/r", "referrers", 1, t, 403, json.dumps({"message": "rate limited"})),
        (4, "o/r", "referrers", 1, t, 200, json.dumps({"message": "moved"})),
        (5, "o/r", "paths", 1, t, 200, "[{\"path\": \"/a\""),
        (6, "o/r", "paths", 1, t, 200, "[]"),
        (7, "o/r", "contributors", 1, t, 202, "{}"),
        (8, "o/r", "unknown", 1, t, 200, "[]"),
    ]
    df = spark.createDataFrame(rows, REPO_PAYLOADS)
    got = {r["payload_id"]: r["reason"] for r in repos.payload_rejects(df).collect()}
    assert got == {2: "shape", 3: "status", 4: "shape", 5: "unparsable", 7: "status", 8: "shape"}
    # A pull on 2026-03-02 measures 2026-03-01; invalid pages give nothing.
    assert repos.daily_traffic(df, "clones", dt.date(2026, 3, 2), "c", "u").count() == 0
    day = repos.daily_traffic(df, "clones", dt.date(2026, 3, 1), "c", "u")
    assert [(r["repo"], r["c"]) for r in day.collect()] == [("o/r", 1)]


def test_ga4_summary_keeps_sums(spark):
    t = dt.datetime(2026, 3, 2, 6, 0, 0)
    d = dt.date(2026, 3, 1)

    def body(rows):
        return json.dumps({"rows": [{"dimension_values": [{"value": v} for v in dims],
                                     "metric_values": [{"value": m} for m in mets]}
                                    for dims, mets in rows]})

    # Made-up report pages: an early pull replaced by a later one, a non-number.
    early = body([(["20260301", "Kenya"], ["1", "1", "1", "1", "1", "1.0"])])
    late = body([(["20260301", "Kenya"], ["4", "2", "5", "3", "9", "2.5"]),
                 (["20260301", "Chile"], ["1", "(not set)", "2", "1", "3", "10.0"])])
    pages = spark.createDataFrame(
        [(1, "ga4", "p1", "site", "audience", d, d, 1, None, t, early),
         (2, "ga4", "p1", "site", "audience", d, d, 1, None, t + dt.timedelta(hours=5), late)],
        REPORT_PAYLOADS)
    audience = rp.ga4_report_for(pages, rp.GA4_AUDIENCE, d)
    got = {r["country"]: (r["newUsers"], r["totalSessionDuration"]) for r in audience.collect()}
    assert got == {"Kenya": (2, 12.5), "Chile": (None, 20.0)}
    summary = {r["metric_name"]: r["aggregate"]
               for r in rp.ga4_audience_summary(audience).collect()}
    assert summary == {"Total Users": 5.0, "New Users": 2.0, "Sessions": 7.0,
                       "engagedSessions": 4.0, "Screen Page Views": 12.0,
                       "totalSessionDuration": 32.5}
    rejects = {r["payload_id"]: r["reason"] for r in rp.report_rejects(pages).collect()}
    assert rejects == {1: "superseded"}


def test_engagement_ratios_null_on_zero(spark):
    rows = [("s", dt.datetime(2026, 3, 1), "/a", "A", 10.0, 5.0, 4.0, 2.0, 1.0, 30.0, 4.0),
            ("s", dt.datetime(2026, 3, 1), "/b", "B", 3.0, 1.0, 3.0, 0.0, 1.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "website string, date timestamp, pagePath string, "
                                     "pageTitle string, pageviews double, "
                                     "uniquePageviews double, exits double, bounces double, "
                                     "entrances double, TimeOnPage double, sessions double")
    got = {r["pagePath"]: (r["bounce_rate"], r["exit_rate"], r["avg_time_on_page"])
           for r in rp.ua_engagement_ratios(df).collect()}
    assert got == {"/a": (50.0, 40.0, 5.0), "/b": (None, 100.0, None)}


def test_extra_repositories_labelled(spark):
    t = dt.datetime(2026, 3, 2, 7, 0, 0)
    # Made-up listing of one organization.
    body = json.dumps([{"name": "a", "full_name": "org/a", "private": False}])
    df = spark.createDataFrame([(1, "org", "repositories", 1, t, 200, body)], REPO_PAYLOADS)
    got = {r["repo"]: (r["organization"], r["privacy"])
           for r in repos.repositories(df, dt.date(2026, 3, 2), extra=["org/a", "x/b", "x/c"],
                                       private_extra=["x/c"]).collect()}
    assert got == {"org/a": ("org", "public"), "x/b": ("x", "public"), "x/c": ("x", "private")}


def test_cohort_funnel_counts_the_addresses_of_the_daily_jobs(spark, sf001):
    day = "2026-03-27"
    opened, downloaded, logged_in = (
        {r.remoteIp for r in job(spark, sf001, day).select("remoteIp").collect()}
        for job in (access_jobs.cohorts_created, access_jobs.cohorts_downloaded, access_jobs.portal_logins))
    row = usage_jobs.cohort_funnel_daily(spark, sf001).where(f"day = '{day}'").first()
    assert tuple(row)[1:] == (len(opened), len(opened & downloaded), len(opened & downloaded & logged_in),
                              len(downloaded), len(logged_in))
