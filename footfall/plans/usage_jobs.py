"""Usage reports over all landed days, as ``(spark, root)`` entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans import usage
from footfall.session import stage, staging_scope
from footfall.sources.sinks import conform, replace_table
from footfall.sources.tables import read_table
from footfall.sources.typing import ddl_schema

COLLECTION_USAGE = ddl_schema(
    "collection_id string, instances bigint, stored_bytes bigint, downloads bigint, "
    "served_bytes bigint, downloaded_instances bigint, last_download timestamp, study_views bigint")
RELATED_COLLECTIONS = ddl_schema(
    "collection_id string, rank int, related_collection_id string, shared_addresses bigint, "
    "similarity double")
DATASET_USAGE_REPORT = ddl_schema(
    "month date, source_doi string, total_requests bigint, unique_requests bigint, "
    "total_investigations bigint, unique_investigations bigint")
SEARCH_FILTER_ASSOCIATIONS = ddl_schema(
    "filter_a string, filter_b string, searches_together bigint, confidence double, lift double")
COHORT_FUNNEL_DAILY = ddl_schema(
    "day date, opened_ips bigint, opened_downloaded_ips bigint, "
    "opened_downloaded_logged_in_ips bigint, downloaded_ips bigint, logged_in_ips bigint")
VIEWER_STUDY_PATHS = ddl_schema(
    "from_collection string, to_collection string, steps bigint, visits bigint, study_pairs bigint")
VISITOR_RETENTION_WEEKLY = ddl_schema(
    "property_id string, first_week date, weeks_later int, visitors bigint, returned bigint, "
    "retention double")
SERVICE_REACH_WEEKLY = ddl_schema(
    "week date, service string, requests bigint, addresses bigint, new_addresses bigint, "
    "countries bigint")

UNMATCHED_DOWNLOADS = ddl_schema(
    "cloud string, bucket string, outcome string, requests bigint, bytes bigint, objects bigint, "
    "last_request timestamp")
UNKNOWN_NAMES = ddl_schema(
    "cloud string, bucket string, name string, requests bigint, bytes bigint, last_request timestamp")
SEARCH_TO_DOWNLOAD = ddl_schema(
    "filter_type string, filter_value string, searches bigint, leading_searches bigint, downloads bigint, "
    "served_bytes bigint")


def _downloads(spark: SparkSession, root: str) -> DataFrame:
    return usage.instance_downloads(*(read_table(spark, root, name)
                                      for name in ("s3_log", "storage_log", "dicom_files")))


def collection_usage(spark: SparkSession, root: str) -> DataFrame:
    """Downloads, share of files fetched and viewer openings of every catalog collection."""
    with staging_scope(spark):
        report = usage.collection_usage(
            stage(_downloads(spark, root), "downloads"), read_table(spark, root, "viewer_log"),
            read_table(spark, root, "dicom_files"))
        return replace_table(conform(report, COLLECTION_USAGE), root, "collection_usage")


def related_collections(spark: SparkSession, root: str) -> DataFrame:
    """For each collection, the ten others most used by the same client addresses."""
    return conform(usage.related_collections(_downloads(spark, root)), RELATED_COLLECTIONS)


def dataset_usage_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly requests and investigations of each published data set."""
    report = usage.dataset_usage(_downloads(spark, root), read_table(spark, root, "viewer_log"),
                                 read_table(spark, root, "study_meta"))
    return conform(report, DATASET_USAGE_REPORT)


def search_filter_associations(spark: SparkSession, root: str, one_in: int = 50) -> DataFrame:
    """Search filters that visitors combine, with confidence and lift."""
    return conform(usage.filter_associations(read_table(spark, root, "portal_log"), one_in),
                   SEARCH_FILTER_ASSOCIATIONS)


def cohort_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Addresses per day that opened a cohort, then downloaded a manifest, then logged in."""
    return conform(usage.cohort_funnel(read_table(spark, root, "portal_log")), COHORT_FUNNEL_DAILY)


def viewer_study_paths(spark: SparkSession, root: str) -> DataFrame:
    """Which collection's study is opened next within a viewer visit."""
    return conform(usage.study_paths(read_table(spark, root, "viewer_log"),
                                     read_table(spark, root, "study_meta")), VIEWER_STUDY_PATHS)


def visitor_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    """How many visitors first seen in a week return in each later week."""
    return conform(usage.visitor_retention(read_table(spark, root, "page_hits")),
                   VISITOR_RETENTION_WEEKLY)


def service_reach_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly requests, addresses, new addresses and countries per service."""
    logs = {name: read_table(spark, root, f"{name}_log") for name in ("portal", "viewer", "api")}
    with staging_scope(spark):
        report = usage.service_reach(logs, read_table(spark, root, "storage_log"),
                                     read_table(spark, root, "s3_log"),
                                     read_table(spark, root, "geoip_blocks"))
        return replace_table(conform(report, SERVICE_REACH_WEEKLY), root, "service_reach_weekly")


def unmatched_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Successful downloads that the catalog cannot attribute, by reason.

    The names that no catalog row has are written to the table ``unknown_names``.
    """
    with staging_scope(spark):
        downloads = stage(usage.unmatched_downloads(*(
            read_table(spark, root, name) for name in ("s3_log", "storage_log", "dicom_files"))), "lookups")
        unknown = downloads.where("outcome = 'unknown'").groupBy("cloud", "bucket", "name").agg(
            F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"), F.max("last_request").alias("last_request"))
        replace_table(conform(unknown, UNKNOWN_NAMES), root, "unknown_names")
        return replace_table(conform(usage.unmatched_report(downloads), UNMATCHED_DOWNLOADS), root,
                             "unmatched_downloads")


def search_to_download(spark: SparkSession, root: str) -> DataFrame:
    """Which search filters lead to data downloads within a day."""
    return conform(usage.search_to_download(read_table(spark, root, "portal_log"), _downloads(spark, root)),
                   SEARCH_TO_DOWNLOAD)
