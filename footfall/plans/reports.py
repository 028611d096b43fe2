"""Web-analytics reports from landed report pages (GA4 and the legacy UA API).

A report page holds rows of positional dimension and metric values.  Decoding
names them by position, types them, and the summaries sum them per group
(a partial aggregate) before turning them into long ``metric_name`` rows with
``unpivot``.  A later pull of the same day replaces an earlier one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.timefn import parse_yyyymmdd
from footfall.sources.payloads import GA4_BODY, UA_BODY, has_rows, is_json


@dataclass(frozen=True)
class ReportSpec:
    """Positional layout of one report: dimension names, then metric names."""
    report: str
    dimensions: tuple[str, ...]
    metrics: tuple[str, ...]


GA4_AUDIENCE = ReportSpec("audience", ("date", "country"),
                          ("totalUsers", "newUsers", "sessions", "engagedSessions",
                           "screenPageViews", "averageSessionDuration"))
GA4_ACQUISITION = ReportSpec("acquisition", ("date", "channelGrouping", "sessionSource"),
                             ("totalUsers", "newUsers", "sessions", "engagedSessions",
                              "screenPageViews", "averageSessionDuration"))
GA4_BEHAVIOR = ReportSpec("behavior", ("date", "pagePath", "pageTitle"),
                          ("screenPageViews", "averageSessionDuration", "sessions",
                           "engagedSessions"))

UA_AUDIENCE = ReportSpec("audience", ("date", "country"),
                         ("sessions", "users", "newUsers", "pageviews", "session_Duration",
                          "bounces"))
UA_ACQUISITION = ReportSpec("acquisition",
                            ("date", "channelGrouping", "source_Medium", "source", "medium"),
                            ("users", "newUsers", "sessions", "bounces", "pageViews",
                             "sessionDuration"))
UA_BEHAVIOR = ReportSpec("behavior", ("date", "pagePath", "pageTitle"),
                         ("pageviews", "uniquePageviews", "exits", "bounces", "entrances",
                          "TimeOnPage", "sessions"))

#: GA4 count metrics are integers; the mean duration stays a double.
GA4_INTEGER_METRICS = ("totalUsers", "newUsers", "sessions", "engagedSessions",
                       "screenPageViews")


def number(text: Column) -> Column:
    """Metric text as a double; NULL when it is not a number."""
    return text.try_cast("double")


def integer(text: Column) -> Column:
    """Metric text as a whole number; NULL when it is not one."""
    value = number(text)
    return F.when(value == F.floor(value), value.try_cast("bigint"))


def latest_ga4_pages(payloads: DataFrame, report: str) -> DataFrame:
    """GA4 pages of a report, the latest pull per property and start date."""
    rows = payloads.where((F.col("api") == "ga4") & (F.col("report") == report))
    w = Window.partitionBy("property_id", "start_date").orderBy(
        F.col("pulled_at").desc(), F.col("payload_id").desc())
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def decode_ga4(pages: DataFrame, spec: ReportSpec, extra: Sequence[str] = ()) -> DataFrame:
    """One row per report row: website, property_id, dimensions, metric text and page columns ``extra``."""
    body = F.from_json(F.col("body"), GA4_BODY)
    rows = pages.select("website", "property_id", *extra,
                        F.explode(body["rows"]).alias("_r"))
    dims = [F.get(F.col("_r.dimension_values"), i)["value"].alias(d)
            for i, d in enumerate(spec.dimensions)]
    mets = [F.get(F.col("_r.metric_values"), i)["value"].alias(m)
            for i, m in enumerate(spec.metrics)]
    return rows.select("website", "property_id", *dims, *mets, *extra)


def typed_ga4(decoded: DataFrame, spec: ReportSpec) -> DataFrame:
    """Typed GA4 rows with ``totalSessionDuration = averageSessionDuration x sessions``."""
    cols = {"date": parse_yyyymmdd(F.col("date"))}
    for m in spec.metrics:
        cols[m] = integer(F.col(m)) if m in GA4_INTEGER_METRICS else number(F.col(m))
    typed = decoded.withColumns(cols)
    return typed.withColumn("totalSessionDuration",
                            F.col("averageSessionDuration") * F.col("sessions"))


def ga4_report(payloads: DataFrame, spec: ReportSpec) -> DataFrame:
    """Typed GA4 rows of every start date (latest pull per property and date)."""
    return typed_ga4(decode_ga4(latest_ga4_pages(payloads, spec.report), spec), spec)


def ga4_report_for(payloads: DataFrame, spec: ReportSpec, start, end=None) -> DataFrame:
    """Typed GA4 rows of the pages whose start date lies in ``[start, end]``, with ``start_date``."""
    end = start if end is None else end
    pages = latest_ga4_pages(
        payloads.where(F.col("start_date").between(F.lit(start), F.lit(end))), spec.report)
    return typed_ga4(decode_ga4(pages, spec, ["start_date"]), spec)


def latest_ua_pages(payloads: DataFrame, report: str) -> DataFrame:
    """UA pages of a report: all pages of each view's latest pull, each page once."""
    rows = payloads.where((F.col("api") == "ua") & (F.col("report") == report))
    latest = rows.groupBy("property_id").agg(F.max("pulled_at").alias("pulled_at"))
    pages = rows.join(latest, ["property_id", "pulled_at"], "left_semi")
    w = Window.partitionBy("property_id", "page").orderBy(F.col("payload_id"))
    return pages.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def ua_report(payloads: DataFrame, spec: ReportSpec) -> DataFrame:
    """Typed legacy rows: dimensions as text (date parsed), metrics as doubles."""
    pages = latest_ua_pages(payloads, spec.report)
    body = F.from_json(F.col("body"), UA_BODY)
    rows = pages.select("website", F.col("property_id").alias("viewId"),
                        F.explode(F.get(body["reports"], 0)["data"]["rows"]).alias("_r"))
    dims = [F.get(F.col("_r.dimensions"), i).alias(d) for i, d in enumerate(spec.dimensions)]
    values = F.get(F.col("_r.metrics"), 0)["values"]
    mets = [number(F.get(values, i)).alias(m) for i, m in enumerate(spec.metrics)]
    out = rows.select("website", "viewId", *dims, *mets)
    return out.withColumn("date", parse_yyyymmdd(F.col("date")))


def sum_metrics(df: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Per group, each metric summed as a double (0 when all NULL); NULL keys dropped."""
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return present.groupBy(*keys).agg(
        *[F.coalesce(F.sum(F.col(m).cast("double")), F.lit(0.0)).alias(m) for m in metrics])


def unpivot_metrics(df: DataFrame, keys: Sequence[str], labels: Mapping[str, str],
                    value_col: str) -> DataFrame:
    """Wide to long: one row per metric, named by its display label."""
    wide = df.select(*keys, *[F.col(src).alias(label) for src, label in labels.items()])
    return wide.unpivot(list(keys), list(labels.values()), "metric_name", value_col)


def tag_kpi(df: DataFrame, families: Mapping[str, str], default: str = "unknown") -> DataFrame:
    """Add each metric's KPI family from a label-to-family mapping."""
    mapping = F.create_map(*[F.lit(x) for kv in families.items() for x in kv])
    return df.withColumn("kpi", F.coalesce(F.try_element_at(mapping, F.col("metric_name")),
                                           F.lit(default)))


# Display labels of the long summaries, as the dashboards expect them.
GA4_AUDIENCE_LABELS = {"totalUsers": "Total Users", "newUsers": "New Users",
                       "sessions": "Sessions", "engagedSessions": "engagedSessions",
                       "screenPageViews": "Screen Page Views",
                       "totalSessionDuration": "totalSessionDuration"}
GA4_ACQUISITION_LABELS = {"totalUsers": "Total Users", "newUsers": "New Users",
                          "sessions": "Sessions", "engagedSessions": "Engaged Sessions",
                          "screenPageViews": "Screen Page Views",
                          "totalSessionDuration": "Total Session Duration"}
GA4_ACQUISITION_KPI = {"Total Users": "acquisition", "New Users": "acquisition",
                       "Sessions": "acquisition", "Engaged Sessions": "acquisition",
                       "Screen Page Views": "behavior", "Total Session Duration": "behavior"}
GA4_BEHAVIOR_LABELS = {"screenPageViews": "Screen Page Views",
                       "totalSessionDuration": "Total Session Duration",
                       "sessions": "Sessions", "engagedSessions": "Engaged Sessions"}
UA_AUDIENCE_LABELS = {"sessions": "Sessions", "users": "Users", "newUsers": "New Users",
                      "pageviews": "Pageviews", "session_Duration": "Session Duration",
                      "bounces": "Bounces"}
UA_ACQUISITION_LABELS = {"sessions": "Sessions", "users": "Users", "newUsers": "New Users",
                         "bounces": "Bounces", "pageViews": "Pageviews",
                         "sessionDuration": "Session Duration"}
UA_ACQUISITION_KPI = {"Sessions": "acquisition", "Users": "acquisition",
                      "New Users": "acquisition", "Bounces": "behavior",
                      "Pageviews": "behavior", "Session Duration": "behavior"}
UA_BEHAVIOR_LABELS = {"pageviews": "Pageviews", "uniquePageviews": "Unique Pageviews",
                      "exits": "Exits", "bounces": "Bounces", "entrances": "Entrances",
                      "TimeOnPage": "Time on Page", "sessions": "Sessions"}


def summary(df: DataFrame, keys: Sequence[str], labels: Mapping[str, str], value_col: str,
            kpi: Mapping[str, str] | None = None) -> DataFrame:
    """Sum per group, then long form; optionally tagged with KPI families."""
    long = unpivot_metrics(sum_metrics(df, keys, list(labels)), keys, labels, value_col)
    if kpi is None:
        return long
    return tag_kpi(long, kpi).select(*keys, "metric_name", "kpi", value_col)


def ga4_audience_summary(audience: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return summary(audience, ["website", "date", *extra], GA4_AUDIENCE_LABELS, "aggregate")


def ga4_acquisition_summary(acquisition: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return summary(acquisition, ["website", "date", "channelGrouping", "sessionSource", *extra],
                   GA4_ACQUISITION_LABELS, "aggregates", GA4_ACQUISITION_KPI)


def ga4_behavior_summary(behavior: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return summary(behavior, ["website", "date", "pagePath", "pageTitle", *extra],
                   GA4_BEHAVIOR_LABELS, "aggregates")


def ua_audience_summary(audience: DataFrame) -> DataFrame:
    return summary(audience, ["website", "date"], UA_AUDIENCE_LABELS, "aggregate")


def ua_acquisition_summary(acquisition: DataFrame) -> DataFrame:
    keys = ["website", "date", "channelGrouping", "source_Medium", "source", "medium"]
    return summary(acquisition, keys, UA_ACQUISITION_LABELS, "aggregates", UA_ACQUISITION_KPI)


def ua_behavior_summary(behavior: DataFrame) -> DataFrame:
    return summary(behavior, ["website", "date", "pagePath", "pageTitle"],
                   UA_BEHAVIOR_LABELS, "aggregates")


def ua_engagement_ratios(behavior: DataFrame) -> DataFrame:
    """Bounce rate, exit rate and mean time on page per website, day and page.

    Time on page excludes exits: ``TimeOnPage / (pageviews - exits)``, with the
    exit time taken as 0 because it is never fetched.
    """
    keys = ["website", "date", "pagePath", "pageTitle"]
    sums = sum_metrics(behavior, keys, ["bounces", "sessions", "exits", "pageviews",
                                        "TimeOnPage"])

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den != 0, F.try_divide(num, den))

    return sums.select(
        *keys,
        ratio(F.col("bounces") * 100, F.col("sessions")).alias("bounce_rate"),
        ratio(F.col("exits") * 100, F.col("pageviews")).alias("exit_rate"),
        ratio(F.col("TimeOnPage"), F.col("pageviews") - F.col("exits")).alias("avg_time_on_page"))


#: Metrics shared by both analytics generations, under one name.
CONTINUITY_UA = {"Sessions": "sessions", "Users": "users", "New Users": "new_users",
                 "Pageviews": "page_views"}
CONTINUITY_GA4 = {"Sessions": "sessions", "Total Users": "users", "New Users": "new_users",
                  "Screen Page Views": "page_views"}


def audience_continuity(ua_summary: DataFrame, ga4_summary: DataFrame) -> DataFrame:
    """One audience series per website across both generations, common metric names."""

    def part(df: DataFrame, names: Mapping[str, str], source: str) -> DataFrame:
        mapping = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
        return (df.withColumn("metric", F.try_element_at(mapping, F.col("metric_name")))
                .where(F.col("metric").isNotNull())
                .select("website", "date", F.lit(source).alias("source"), "metric",
                        F.col("aggregate").alias("value")))

    return part(ua_summary, CONTINUITY_UA, "ua").unionByName(
        part(ga4_summary, CONTINUITY_GA4, "ga4"))


def report_rejects(payloads: DataFrame) -> DataFrame:
    """Report pages that give no rows, with the first reason that applies."""
    key = ["api", "property_id", "report", "start_date", "end_date", "page"]
    w = Window.partitionBy(*key)
    body = F.col("body")
    fault = F.when(~is_json(body), "unparsable").when(~has_rows(F.col("api"), body), "no_rows")
    # Bodies are large: they are judged before the window and do not pass through it.
    flagged = payloads.select("payload_id", *key, "pulled_at", fault.alias("_fault"))
    superseded = F.max("pulled_at").over(w) > F.col("pulled_at")
    reason = F.coalesce("_fault", F.when(superseded, "superseded"))
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("payload_id", "api", "property_id", "report", "start_date", "pulled_at",
                    "reason"))


#: Audience metrics present in both the GA4 report and the hit-based report.
RECONCILED_METRICS = {"users": "totalUsers", "new_users": "newUsers", "sessions": "sessions",
                      "engaged_sessions": "engagedSessions", "page_views": "screenPageViews"}


def reconcile_audience(ga4_rows: DataFrame, hit_rows: DataFrame) -> DataFrame:
    """GA4 audience totals per property and day beside the same totals from raw hits.

    Both sides are summed over countries the way the GA4 summaries are (a user
    seen in two countries counts twice on both sides).  A side without data
    for a property and day gives a NULL value and difference.
    """

    def long(df: DataFrame, day: Column, side: str) -> DataFrame:
        sums = df.groupBy("property_id", day.alias("day")).agg(
            *[F.sum(src).cast("double").alias(name) for name, src in RECONCILED_METRICS.items()])
        return (sums.unpivot(["property_id", "day"], list(RECONCILED_METRICS), "metric", side))

    g = long(ga4_rows, F.to_date("date"), "ga4_value").withColumn(
        "hits_value", F.lit(None).cast("double"))
    h = long(hit_rows, F.col("session_date"), "hits_value").withColumn(
        "ga4_value", F.lit(None).cast("double"))
    both = (g.unionByName(h).groupBy("property_id", "day", "metric")
            .agg(F.sum("ga4_value").alias("ga4_value"), F.sum("hits_value").alias("hits_value")))
    return both.withColumn("difference", F.col("hits_value") - F.col("ga4_value"))
