"""Analytics report jobs over landed report pages, as ``(spark, root)`` entry points.

GA4 jobs cover one day (default: the most recent day of portal traffic) and
replace that day's partition; legacy UA jobs rebuild their whole tables from
the latest full-history pull.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans import hits as hv
from footfall.plans import reports as rp
from footfall.plans.access_jobs import run_report
from footfall.sources.sinks import (
    conform, conform_columns, days_between, replace_table, run_all, write_day, write_day_counted, write_days)
from footfall.sources.tables import as_date, read_table, resolve_day
from footfall.sources.typing import ddl_schema

GA4_AUDIENCE = ddl_schema(
    "website string, property_id string, date timestamp, country string, totalUsers bigint, "
    "newUsers bigint, sessions bigint, engagedSessions bigint, screenPageViews bigint, "
    "averageSessionDuration double, totalSessionDuration double")
GA4_AUDIENCE_SUMMARY = ddl_schema(
    "website string, date timestamp, metric_name string, aggregate double")
GA4_ACQUISITION_SUMMARY = ddl_schema(
    "website string, date timestamp, channelGrouping string, sessionSource string, "
    "metric_name string, kpi string, aggregates double")
GA4_BEHAVIOR_SUMMARY = ddl_schema(
    "website string, date timestamp, pagePath string, pageTitle string, metric_name string, "
    "aggregates double")
UA_AUDIENCE = ddl_schema(
    "website string, viewId string, date timestamp, country string, sessions double, "
    "users double, newUsers double, pageviews double, session_Duration double, bounces double")
UA_ACQUISITION = ddl_schema(
    "website string, viewId string, date timestamp, channelGrouping string, "
    "source_Medium string, source string, medium string, users double, newUsers double, "
    "sessions double, bounces double, pageViews double, sessionDuration double")
UA_BEHAVIOR = ddl_schema(
    "website string, viewId string, date timestamp, pagePath string, pageTitle string, "
    "pageviews double, uniquePageviews double, exits double, bounces double, "
    "entrances double, TimeOnPage double, sessions double")
UA_AUDIENCE_SUMMARY = GA4_AUDIENCE_SUMMARY
UA_ACQUISITION_SUMMARY = ddl_schema(
    "website string, date timestamp, channelGrouping string, source_Medium string, "
    "source string, medium string, metric_name string, kpi string, aggregates double")
UA_BEHAVIOR_SUMMARY = GA4_BEHAVIOR_SUMMARY
UA_ENGAGEMENT_RATIOS = ddl_schema(
    "website string, date timestamp, pagePath string, pageTitle string, bounce_rate double, "
    "exit_rate double, avg_time_on_page double")
AUDIENCE_CONTINUITY = ddl_schema(
    "website string, date timestamp, source string, metric string, value double")
GA4_VS_HITS_RECONCILIATION = ddl_schema(
    "property_id string, day date, metric string, ga4_value double, hits_value double, "
    "difference double")
REPORT_PAYLOAD_REJECTS = ddl_schema(
    "payload_id bigint, api string, property_id string, report string, start_date date, "
    "pulled_at timestamp, reason string")


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_payloads")


def compute_ga4_audience(spark, root, day, end=None) -> DataFrame:
    rows = rp.ga4_report_for(_payloads(spark, root), rp.GA4_AUDIENCE, as_date(day),
                             None if end is None else as_date(end))
    return conform(rows, GA4_AUDIENCE)


def compute_ga4_audience_summary(spark, root, day) -> DataFrame:
    return conform(rp.ga4_audience_summary(compute_ga4_audience(spark, root, day)),
                   GA4_AUDIENCE_SUMMARY)


def compute_ga4_acquisition_summary(spark, root, day) -> DataFrame:
    rows = rp.ga4_report_for(_payloads(spark, root), rp.GA4_ACQUISITION, as_date(day))
    return conform(rp.ga4_acquisition_summary(rows), GA4_ACQUISITION_SUMMARY)


def compute_ga4_behavior_summary(spark, root, day) -> DataFrame:
    rows = rp.ga4_report_for(_payloads(spark, root), rp.GA4_BEHAVIOR, as_date(day))
    return conform(rp.ga4_behavior_summary(rows), GA4_BEHAVIOR_SUMMARY)


GA4_DAILY = {
    "ga4_audience": compute_ga4_audience,
    "ga4_audience_summary": compute_ga4_audience_summary,
    "ga4_acquisition_summary": compute_ga4_acquisition_summary,
    "ga4_behavior_summary": compute_ga4_behavior_summary,
}


def _ga4_daily(name: str, spark: SparkSession, root: str, day) -> DataFrame:
    day = resolve_day(spark, root, day)
    return write_day(GA4_DAILY[name](spark, root, day), root, name, day)


def ga4_audience(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Typed GA4 audience rows of a day per website and country."""
    return _ga4_daily("ga4_audience", spark, root, day)


def ga4_audience_summary(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Six GA4 audience metrics of a day per website, long form."""
    return _ga4_daily("ga4_audience_summary", spark, root, day)


def ga4_acquisition_summary(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Six GA4 acquisition metrics of a day per channel and source, with KPI family."""
    return _ga4_daily("ga4_acquisition_summary", spark, root, day)


def ga4_behavior_summary(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Four GA4 behavior metrics of a day per page path and title, long form."""
    return _ga4_daily("ga4_behavior_summary", spark, root, day)


def ga4_audience_backfill(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """GA4 audience rows for every day of ``[start, end]``, each day replaced.

    Defaults to the whole span of landed GA4 audience pages.  Pages are read
    once for all days; a day whose latest pull has no rows ends empty and
    overlapping reruns keep one copy.
    """
    payloads = _payloads(spark, root)
    if start is None or end is None:
        span = (payloads.where("api = 'ga4' AND report = 'audience'")
                .selectExpr("min(start_date) AS a", "max(start_date) AS b").first())
        start = span["a"] if start is None else start
        end = span["b"] if end is None else end
    if start is None:
        return spark.createDataFrame([], GA4_AUDIENCE)
    start, end = as_date(start), as_date(end)
    return _written_days(spark, root, "ga4_audience", start, end).drop("day")


def ga4_daily_run(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Run the four GA4 report jobs for a day; report rows written per table."""
    day = resolve_day(spark, root, day)

    def job(name: str):
        return lambda: write_day_counted(GA4_DAILY[name](spark, root, day), root, name, day)

    written = run_all((name, job(name)) for name in GA4_DAILY)
    return run_report(spark, [(name, day, rows) for name, rows in written])


def _ua(spark, root, spec, schema) -> DataFrame:
    return conform(rp.ua_report(_payloads(spark, root), spec), schema)


def ua_audience(spark: SparkSession, root: str) -> DataFrame:
    """Full-history legacy audience rows per website and view; table replaced."""
    return replace_table(_ua(spark, root, rp.UA_AUDIENCE, UA_AUDIENCE), root, "ua_audience")


def ua_acquisition(spark: SparkSession, root: str) -> DataFrame:
    """Full-history legacy acquisition rows per website and view; table replaced."""
    return replace_table(_ua(spark, root, rp.UA_ACQUISITION, UA_ACQUISITION), root, "ua_acquisition")


def ua_behavior(spark: SparkSession, root: str) -> DataFrame:
    """Full-history legacy behavior rows per website and view; table replaced."""
    return replace_table(_ua(spark, root, rp.UA_BEHAVIOR, UA_BEHAVIOR), root, "ua_behavior")


def ua_audience_summary(spark: SparkSession, root: str) -> DataFrame:
    """Legacy audience metrics per website and day, long form; table replaced."""
    df = rp.ua_audience_summary(_ua(spark, root, rp.UA_AUDIENCE, UA_AUDIENCE))
    return replace_table(conform(df, UA_AUDIENCE_SUMMARY), root, "ua_audience_summary")


def ua_acquisition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Legacy acquisition metrics per channel, source and medium, with KPI family."""
    df = rp.ua_acquisition_summary(_ua(spark, root, rp.UA_ACQUISITION, UA_ACQUISITION))
    return replace_table(conform(df, UA_ACQUISITION_SUMMARY), root, "ua_acquisition_summary")


def ua_behavior_summary(spark: SparkSession, root: str) -> DataFrame:
    """Legacy behavior metrics per page path and title, long form; table replaced."""
    df = rp.ua_behavior_summary(_ua(spark, root, rp.UA_BEHAVIOR, UA_BEHAVIOR))
    return replace_table(conform(df, UA_BEHAVIOR_SUMMARY), root, "ua_behavior_summary")


def ua_engagement_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Bounce rate, exit rate and mean time on page per website, day and page."""
    df = rp.ua_engagement_ratios(_ua(spark, root, rp.UA_BEHAVIOR, UA_BEHAVIOR))
    return conform(df, UA_ENGAGEMENT_RATIOS)


def audience_continuity(spark: SparkSession, root: str) -> DataFrame:
    """One daily audience series per website across the legacy and current reports."""
    payloads = _payloads(spark, root)
    ua = rp.ua_audience_summary(rp.ua_report(payloads, rp.UA_AUDIENCE))
    ga4 = rp.ga4_audience_summary(rp.ga4_report(payloads, rp.GA4_AUDIENCE))
    return conform(rp.audience_continuity(ua, ga4), AUDIENCE_CONTINUITY)


def report_payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of report pages that carry no usable rows, with the reason."""
    df = conform(rp.report_rejects(_payloads(spark, root)), REPORT_PAYLOAD_REJECTS)
    return replace_table(df, root, "report_payload_rejects")


def ga4_vs_hits_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """GA4 audience metrics per property and day beside the same metrics from raw hits."""
    ga4 = rp.ga4_report(_payloads(spark, root), rp.GA4_AUDIENCE)
    from_hits = hv.audience_report(hv.sessions(read_table(spark, root, "page_hits")))
    return conform(rp.reconcile_audience(ga4, from_hits), GA4_VS_HITS_RECONCILIATION)


HISTORY_LOAD = ddl_schema("table_name string, report_date date, rows_written bigint")


def web_reports_history_load(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Load or repair all ten web-analytics tables from every landed page.

    The four current tables get every start date from ``start`` to ``end`` (default: all
    that landed) in one pass each, days without rows included; the six legacy tables
    are replaced whole.  Reports the rows written per table and date.
    """
    payloads = _payloads(spark, root)
    landed = payloads.where("api = 'ga4'").agg(F.min("start_date"), F.max("start_date")).first()
    start, end = start or landed[0], end or landed[1]
    tasks = []
    if start is not None:
        start, end = as_date(start), as_date(end)
        tasks = [(name, lambda name=name: _rows_by(_written_days(spark, root, name, start, end), F.col("day"))) for name in GA4_BY_DAY]
    tasks += [(job.__name__, lambda job=job: _rows_by(job(spark, root), F.to_date("date"))) for job in LEGACY_TABLES]
    counts = []
    for name, written in run_all(tasks):
        days = days_between(start, end) if name in GA4_BY_DAY else written
        counts += [(name, day, written.get(day, 0)) for day in days]
    return spark.createDataFrame(counts, HISTORY_LOAD)


def _rows_by(df: DataFrame, day: Column) -> dict:
    return {r["day"]: r["count"] for r in df.groupBy(day.alias("day")).count().collect()}


def _written_days(spark: SparkSession, root: str, name: str, start, end) -> DataFrame:
    """Replace the days of a current table, each page read once; returns the rows with their day."""
    spec, summed, schema = GA4_BY_DAY[name]
    rows = rp.ga4_report_for(_payloads(spark, root), spec, start, end)
    if summed:
        rows = summed(rows, ["start_date"])
    rows = rows.select(*conform_columns(rows, schema), F.col("start_date").alias("day"))
    return write_days(rows, root, name, start, end)


#: Current tables: report, summary over its rows if it is one, and columns.
GA4_BY_DAY = {
    "ga4_audience": (rp.GA4_AUDIENCE, None, GA4_AUDIENCE),
    "ga4_audience_summary": (rp.GA4_AUDIENCE, rp.ga4_audience_summary, GA4_AUDIENCE_SUMMARY),
    "ga4_acquisition_summary": (rp.GA4_ACQUISITION, rp.ga4_acquisition_summary, GA4_ACQUISITION_SUMMARY),
    "ga4_behavior_summary": (rp.GA4_BEHAVIOR, rp.ga4_behavior_summary, GA4_BEHAVIOR_SUMMARY),
}
LEGACY_TABLES = (ua_audience, ua_acquisition, ua_behavior, ua_audience_summary, ua_acquisition_summary,
                 ua_behavior_summary)
