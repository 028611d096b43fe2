"""Reports on visitors' activity and journeys, as ``(spark, root)`` entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import journeys
from footfall.session import staging_scope
from footfall.sources.sinks import conform, replace_table
from footfall.sources.tables import read_table
from footfall.sources.typing import ddl_schema

ACTIVE_VISITORS_ROLLING = ddl_schema(
    "property_id string, day date, level string, country string, active_1d double, active_7d double, "
    "active_28d double")
FREQUENT_PAGE_PATHS = ddl_schema(
    "property_id string, path string, pages int, visits bigint, share double")
SOURCE_ATTRIBUTION = ddl_schema(
    "property_id string, source string, visits bigint, removal_effect double, credited_downloads double")


def active_visitors_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Active visitors over the last 1, 7 and 28 days, per country and in total.

    The daily sketches are kept in the table ``visitor_sketches``; merge them for the
    visitors of any other period.
    """
    sketches = replace_table(journeys.visitor_sketches(read_table(spark, root, "page_hits")), root,
                             "visitor_sketches")
    return conform(journeys.active_visitors(sketches), ACTIVE_VISITORS_ROLLING)


def frequent_page_paths(spark: SparkSession, root: str, min_visits: int = 5, one_in: int = 100) -> DataFrame:
    """Routes that visitors often take through each website, of any length."""
    with staging_scope(spark):
        paths = journeys.frequent_paths(read_table(spark, root, "page_hits"), min_visits, one_in)
        return replace_table(conform(paths, FREQUENT_PAGE_PATHS), root, "frequent_page_paths")


def source_attribution(spark: SparkSession, root: str) -> DataFrame:
    """How much each traffic source contributes to file downloads on a website."""
    return conform(journeys.source_attribution(read_table(spark, root, "page_hits")), SOURCE_ATTRIBUTION)
