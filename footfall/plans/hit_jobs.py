"""Raw-hit analytics jobs as ``(spark, root)`` entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import hits as hv
from footfall.session import staging_scope
from footfall.sources.sinks import conform, replace_table
from footfall.sources.tables import read_table, resolve_day
from footfall.sources.typing import ddl_schema

SESSIONS = ddl_schema(
    "property_id string, client_id string, session_start timestamp, session_end timestamp, "
    "session_date date, hits bigint, page_views bigint, duration_seconds double, "
    "engaged boolean, bounce boolean, landing_page string, source string, medium string, "
    "country string, is_new_user boolean")
DAILY_PAGE_TRAFFIC = ddl_schema(
    "property_id string, page_path string, day date, views bigint, unique_visitors bigint")
AUDIENCE_FROM_HITS = ddl_schema(
    "property_id string, session_date date, country string, totalUsers bigint, "
    "newUsers bigint, sessions bigint, engagedSessions bigint, bounces bigint, "
    "screenPageViews bigint, averageSessionDuration double, totalSessionDuration double")
ACQUISITION_FROM_HITS = ddl_schema(
    "property_id string, session_date date, channelGrouping string, source string, "
    "medium string, totalUsers bigint, newUsers bigint, sessions bigint, "
    "engagedSessions bigint, bounces bigint, screenPageViews bigint, "
    "averageSessionDuration double, totalSessionDuration double")
BEHAVIOR_FROM_HITS = ddl_schema(
    "property_id string, session_date date, page_path string, page_title string, "
    "pageviews bigint, uniquePageviews bigint, entrances bigint, exits bigint, "
    "bounces bigint, timeOnPage double, sessions bigint")
TOP_REFERRERS_14D = ddl_schema(
    "property_id string, rank int, page_referrer string, count bigint, uniques bigint")
TOP_PAGES_14D = ddl_schema(
    "property_id string, rank int, page_path string, count bigint, uniques bigint")


def _hits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_hits")


def sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits built from raw hits, one row per session."""
    return conform(hv.sessions(_hits(spark, root)), SESSIONS)


def daily_page_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Page views and unique visitors per property, page and day."""
    return conform(hv.daily_page_traffic(_hits(spark, root)), DAILY_PAGE_TRAFFIC)


def audience_from_hits(spark: SparkSession, root: str) -> DataFrame:
    """Audience report per property, day and country from raw hits."""
    return conform(hv.audience_report(hv.sessions(_hits(spark, root))), AUDIENCE_FROM_HITS)


def acquisition_from_hits(spark: SparkSession, root: str) -> DataFrame:
    """Acquisition report per property, day, channel, source and medium from raw hits."""
    return conform(hv.acquisition_report(hv.sessions(_hits(spark, root))),
                   ACQUISITION_FROM_HITS)


def behavior_from_hits(spark: SparkSession, root: str) -> DataFrame:
    """Behavior report per property, day, page path and title from raw hits.

    The report is written as a table before its staged page views are removed.
    """
    with staging_scope(spark):
        return replace_table(conform(hv.behavior_report(_hits(spark, root)), BEHAVIOR_FROM_HITS),
                             root, "behavior_from_hits")


def top_referrers_14d(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Top ten referrers per property over the 14 days ending on a day."""
    day = resolve_day(spark, root, day)
    return conform(hv.trailing_top(_hits(spark, root), "page_referrer", day),
                   TOP_REFERRERS_14D)


def top_pages_14d(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Top ten pages per property over the 14 days ending on a day."""
    day = resolve_day(spark, root, day)
    return conform(hv.trailing_top(_hits(spark, root), "page_path", day), TOP_PAGES_14D)
