"""Rollup, summary and data-check jobs as ``(spark, root)`` entry points.

Rollups of a daily table compute that table's rows for the day themselves
(the same transformation the daily job writes), so they never depend on
another job having run first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import access_jobs as aj
from footfall.plans import access_logs as al
from footfall.plans import rollups as ru
from footfall.sources.sinks import conform, new_run
from footfall.sources.tables import read_table, resolve_day
from footfall.sources.typing import ddl_schema

COHORT_ACTIVITY_DAILY = ddl_schema(
    "cohort_id string, opened_ips bigint, downloads bigint, download_ips bigint")
LOGIN_COUNTS_DAILY = ddl_schema(
    "login_method string, country string, logins bigint, distinct_ips bigint")
SEARCH_FILTER_POPULARITY = ddl_schema(
    "filter_type string, filter_value string, uses bigint, distinct_ips bigint, "
    "distinct_urls bigint")
VIEWER_TOP_STUDIES = ddl_schema(
    "collection_name string, rank int, StudyInstanceUID string, hits bigint")
API_USAGE_DAILY = ddl_schema(
    "day date, apiRequestCategory string, calls bigint, distinct_ips bigint, paginated bigint")
COLLECTION_DOWNLOADS_DAILY = ddl_schema(
    "day date, collection_id string, downloads bigint, bytes bigint, distinct_ips bigint, "
    "series bigint")
DOWNLOAD_GEO_SUMMARY = ddl_schema("day date, country string, downloads bigint, bytes bigint")
BUCKET_COLLECTION_DAILY = ddl_schema(
    "collection_id string, accesses bigint, bytes bigint, objects bigint, studies bigint")
EGRESS_BY_BUCKET = ddl_schema(
    "cloud string, bucket string, day date, requests bigint, bytes bigint, distinct_ips bigint")
HTTP_STATUS_SUMMARY = ddl_schema(
    "log_name string, log_date date, status_class string, requests bigint, bytes bigint")
TOP_CLIENT_IPS = ddl_schema(
    "log_name string, log_date date, rank int, remoteIp string, requests bigint, share double")
APPROX_DAILY_VISITORS = ddl_schema("log_name string, log_date date, visitors double")
DOWNLOAD_SIZE_QUANTILES = ddl_schema(
    "day date, downloads bigint, p50 bigint, p90 bigint, p99 bigint")
APPROX_TOP_OBJECTS = ddl_schema("day date, cs_object string, est_count bigint")
REQUEST_LOG_DEDUP = ddl_schema(
    "insertId string, timestamp timestamp, log_date date, requestMethod string, "
    "requestUrl string, status bigint, remoteIp string, copies bigint")
COHORTS_FIRST_SEEN = ddl_schema(
    "cohort_id string, first_seen timestamp, hits bigint, distinct_ips bigint")
IP_GEOLOCATION = ddl_schema(
    "remoteIp string, ip_long bigint, network bigint, mask int, country_name string, "
    "subdivision_1_name string, city_name string, postal_code string")
LONGEST_PREFIX_GEOLOCATION = ddl_schema(
    "remoteIp string, network bigint, mask int, country_name string, "
    "subdivision_1_name string, city_name string, postal_code string")
GEO_BLOCKS_CHECK = ddl_schema("network bigint, mask int, problem string")
API_LATENCY_DAILY = ddl_schema(
    "day date, apiRequestCategory string, calls bigint, timed_calls bigint, "
    "p50_seconds double, p95_seconds double")
API_ERRORS_DAILY = ddl_schema(
    "day date, apiRequestCategory string, status bigint, requests bigint, distinct_ips bigint")
COLLECTION_DOWNLOADS_BY_COUNTRY = ddl_schema(
    "day date, collection_id string, country string, downloads bigint, bytes bigint")
EGRESS_BY_COUNTRY = ddl_schema(
    "day date, cloud string, country string, requests bigint, bytes bigint")

LOG_NAMES = {"portal": "portal_log", "viewer": "viewer_log", "api": "api_log"}


def _logs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {short: read_table(spark, root, table) for short, table in LOG_NAMES.items()}


def _s3_matches(spark: SparkSession, root: str) -> DataFrame:
    return al.s3_catalog_matches(read_table(spark, root, "s3_log"),
                                 read_table(spark, root, "dicom_files"))


def cohort_activity_daily(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Per cohort and day: addresses that opened it and manifest downloads of it."""
    day = resolve_day(spark, root, day)
    opened = aj.compute_cohorts_created(spark, root, day)
    downloaded = aj.compute_cohorts_downloaded(spark, root, day)
    return conform(ru.cohort_activity(opened, downloaded), COHORT_ACTIVITY_DAILY)


def login_counts_daily(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Logins of a day by method and country."""
    day = resolve_day(spark, root, day)
    return conform(ru.login_counts(aj.compute_portal_logins(spark, root, day)),
                   LOGIN_COUNTS_DAILY)


def search_filter_popularity(spark: SparkSession, root: str, day=None) -> DataFrame:
    """How often each search filter key and value was used on a day."""
    day = resolve_day(spark, root, day)
    return conform(ru.filter_popularity(aj.compute_search_filters(spark, root, day)),
                   SEARCH_FILTER_POPULARITY)


def viewer_top_studies(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Ten most viewed studies per collection on a day."""
    day = resolve_day(spark, root, day)
    return conform(ru.viewer_top_studies(aj.compute_viewer_hits(spark, root, day)),
                   VIEWER_TOP_STUDIES)


def api_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    """API calls per day and category with distinct callers and paginated calls."""
    requests = al.api_requests(read_table(spark, root, "api_log"))
    return conform(ru.api_usage(requests), API_USAGE_DAILY)


def collection_downloads_daily(spark: SparkSession, root: str) -> DataFrame:
    """S3 downloads per day and collection: requests, bytes, addresses and series."""
    return conform(ru.collection_downloads(_s3_matches(spark, root)),
                   COLLECTION_DOWNLOADS_DAILY)


def download_geo_summary(spark: SparkSession, root: str) -> DataFrame:
    """S3 downloads per day and country, each download counted once."""
    return conform(ru.download_geo(_s3_matches(spark, root),
                                   read_table(spark, root, "geoip_blocks")),
                   DOWNLOAD_GEO_SUMMARY)


def bucket_collection_daily(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Cloud-storage accesses of a day per catalog collection."""
    day = resolve_day(spark, root, day)
    return conform(ru.bucket_collections(aj.compute_bucket_access(spark, root, day)),
                   BUCKET_COLLECTION_DAILY)


def egress_by_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Bytes served per cloud, bucket and day from both storage logs."""
    return conform(ru.egress(read_table(spark, root, "storage_log"),
                             read_table(spark, root, "s3_log")), EGRESS_BY_BUCKET)


def http_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requests and bytes per request log, shard and status class."""
    return conform(ru.status_summary(ru.request_entries(_logs(spark, root))),
                   HTTP_STATUS_SUMMARY)


def top_client_ips(spark: SparkSession, root: str) -> DataFrame:
    """Ten busiest client addresses per request log and shard."""
    return conform(ru.top_clients(ru.request_entries(_logs(spark, root))), TOP_CLIENT_IPS)


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct client addresses per request log and shard."""
    return conform(ru.approx_visitors(ru.request_addresses(_logs(spark, root))),
                   APPROX_DAILY_VISITORS)


def download_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of bytes sent per S3 download and day."""
    s3 = read_table(spark, root, "s3_log")
    files = read_table(spark, root, "dicom_files").selectExpr(
        "substring_index(aws_url, '/', -1) AS dicom_file_name")
    downloads = al.s3_download_requests(s3).join(files, "dicom_file_name", "left_semi")
    return conform(ru.size_quantiles(downloads), DOWNLOAD_SIZE_QUANTILES)


def approx_top_objects(spark: SparkSession, root: str) -> DataFrame:
    """Most downloaded storage objects per day with their counts."""
    return conform(ru.heavy_objects(read_table(spark, root, "storage_log")),
                   APPROX_TOP_OBJECTS)


def request_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Portal log entries without repeated deliveries, written partitioned by log_date."""
    df = conform(ru.dedup_requests(read_table(spark, root, "portal_log")), REQUEST_LOG_DEDUP)
    path = new_run(spark, root, "request_log_dedup")
    # Rebalance by day before the partitioned write: each day's rows go to few
    # files of the advisory size, and AQE splits a heavy day across tasks.
    df.hint("rebalance", "log_date").write.partitionBy("log_date").parquet(path)
    return spark.read.parquet(path).select(*REQUEST_LOG_DEDUP.fieldNames())


def cohorts_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First-ever hit on each integer cohort page across all history."""
    return conform(ru.cohorts_first_seen(read_table(spark, root, "portal_log")),
                   COHORTS_FIRST_SEEN)


def ip_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct client address of the request logs with all matching blocks."""
    addresses = ru.client_addresses(_logs(spark, root))
    return conform(ru.ip_geolocation(addresses, read_table(spark, root, "geoip_blocks")),
                   IP_GEOLOCATION)


def longest_prefix_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct valid IPv4 client address with its most specific block."""
    addresses = ru.client_addresses(_logs(spark, root))
    return conform(ru.longest_prefix_geolocation(addresses,
                                                 read_table(spark, root, "geoip_blocks")),
                   LONGEST_PREFIX_GEOLOCATION)


def geo_blocks_check(spark: SparkSession, root: str) -> DataFrame:
    """Blocks of the geolocation table that never match, are misaligned or overlap."""
    return conform(ru.geo_blocks_check(read_table(spark, root, "geoip_blocks")),
                   GEO_BLOCKS_CHECK)




def api_latency_daily(spark: SparkSession, root: str) -> DataFrame:
    """API calls per day and category with approximate median and 95th percentile latency."""
    api = read_table(spark, root, "api_log")
    requests = al.api_requests(api.withColumn("latency", api["httpRequest.latency"]),
                               extra=["latency"])
    return conform(ru.api_latency(requests), API_LATENCY_DAILY)


def egress_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Bytes served per day, cloud and country from both storage logs."""
    return conform(ru.egress_country(read_table(spark, root, "storage_log"),
                                     read_table(spark, root, "s3_log"),
                                     read_table(spark, root, "geoip_blocks")),
                   EGRESS_BY_COUNTRY)


def api_errors_daily(spark: SparkSession, root: str) -> DataFrame:
    """API requests with 4xx or 5xx status per day, route category and status."""
    return conform(al.api_errors(read_table(spark, root, "api_log")), API_ERRORS_DAILY)


def collection_downloads_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Downloads and bytes per day, catalog collection and country across both clouds."""
    return conform(ru.collection_downloads_country(read_table(spark, root, "storage_log"),
                                                   read_table(spark, root, "s3_log"),
                                                   read_table(spark, root, "dicom_files"),
                                                   read_table(spark, root, "geoip_blocks")),
                   COLLECTION_DOWNLOADS_BY_COUNTRY)
