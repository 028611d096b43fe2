"""Daily access-log jobs: read a day, enrich it, replace that day's table partition.

Every job takes ``(spark, root)`` plus its parameters, where ``root`` is the
folder holding the input tables.  ``day`` defaults to the most recent day of
portal traffic.  Each job returns the rows it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.ranking import newest_first_within_files
from footfall.plans import access_logs as al
from footfall.session import open_days
from footfall.sources.sinks import (
    conform, conform_columns, days_between, replace_table, run_all, write_day, write_day_counted, write_days)
from footfall.sources.tables import (
    as_date, day_range, days_range, read_log_days, read_log_shard, read_table, resolve_day)
from footfall.sources.typing import ddl_schema

LANDING_PAGE_VIEWS = ddl_schema(
    "rounded_to_minute timestamp, remoteIp string, requestUrl string, country string, "
    "state string, city string")
COHORTS_CREATED = ddl_schema(
    "firsttimestamp timestamp, remoteIp string, requestUrl string, cohort_id string, "
    "country string, state string, city string")
COHORTS_DOWNLOADED = ddl_schema(
    "timestamp timestamp, remoteIp string, requestUrl string, responseSize bigint, "
    "cohort_id string, country string, state string, city string")
SEARCH_FILTERS = ddl_schema(
    "timestamp timestamp, requestUrl string, requestMethod string, filter_type string, "
    "filter_value string, remoteIp string, country string, state string, city string")
PORTAL_LOGINS = ddl_schema(
    "timestamp timestamp, remoteIp string, country string, state string, city string, "
    "requestMethod string, leadingRowRequestMethod string, leadingRowtimestamp timestamp, "
    "requestUrl string, leadingRowrequestUrl string, latency bigint")
VIEWER_HITS = ddl_schema(
    "rounded_to_minute timestamp, viewer_type string, requestUrl string, "
    "extracted_url string, generated_study_url string, status bigint, "
    "collection_name string, StudyInstanceUID string, submitter_case_id string, "
    "remoteIp string, country_name string, city_name string, postal_code string, "
    "viewer_with_version string")
API_CALLS = ddl_schema(
    "timestamp timestamp, requestMethod string, status bigint, requestUrl string, "
    "remoteIp string, apiRequestCategory string, isPaginatedResult string, "
    "country_name string, city_name string, postal_code string")
BUCKET_ACCESS = ddl_schema(
    "time timestamp, sc_status bigint, cs_method string, sc_bytes bigint, cs_bucket string, "
    "cs_object string, extracted_uri string, collection_id string, StudyDescription string, "
    "StudyInstanceUID string, SeriesInstanceUID string, SOPInstanceUID string, "
    "crdc_instance_uuid string")
S3_DOWNLOADS = ddl_schema(
    "time timestamp, collection_id string, StudyDescription string, StudyInstanceUID string, "
    "SeriesInstanceUID string, SOPInstanceUID string, Modality string, bucket string, "
    "remote_ip string, http_status string, operation string, object_size bigint, "
    "bytes_sent bigint, dicom_file_name string, request_uri string, country_name string, "
    "city_name string, postal_code string")
SEARCH_FILTER_PAIRS = ddl_schema(
    "insertId string, timestamp timestamp, remoteIp string, requestUrl string, "
    "position int, filter_type string, filter_value string")


def _geo(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "geoip_blocks")


# Pure "compute" forms: the rows a job writes for a day, without writing.

def compute_landing_page_views(spark, root, day) -> DataFrame:
    return conform(al.landing_page_views(read_log_shard(spark, root, "portal_log", day),
                                         _geo(spark, root)), LANDING_PAGE_VIEWS)


def compute_cohorts_created(spark, root, day) -> DataFrame:
    return conform(al.cohorts_created(read_log_shard(spark, root, "portal_log", day),
                                      _geo(spark, root)), COHORTS_CREATED)


def compute_cohorts_downloaded(spark, root, day) -> DataFrame:
    return conform(al.cohorts_downloaded(read_log_shard(spark, root, "portal_log", day),
                                         _geo(spark, root)), COHORTS_DOWNLOADED)


def compute_search_filters(spark, root, day) -> DataFrame:
    return conform(al.search_filters(read_log_shard(spark, root, "portal_log", day),
                                     _geo(spark, root)), SEARCH_FILTERS)


def compute_portal_logins(spark, root, day, within_minute: bool = True) -> DataFrame:
    return conform(al.portal_logins(read_log_shard(spark, root, "portal_log", day),
                                    _geo(spark, root), within_minute=within_minute),
                   PORTAL_LOGINS)


def compute_viewer_hits(spark, root, day, host: str = al.VIEWER_HOST) -> DataFrame:
    return conform(al.viewer_hits(read_log_shard(spark, root, "viewer_log", day),
                                  read_table(spark, root, "study_meta"), _geo(spark, root),
                                  host=host), VIEWER_HITS)


def compute_api_calls(spark, root, day) -> DataFrame:
    # An entry cannot land before its request, so older shards are not opened.
    api = read_table(spark, root, "api_log").where(
        day_range(F.col("timestamp"), day) & (F.col("log_date") >= F.lit(as_date(day))))
    return conform(al.api_calls(api, _geo(spark, root)), API_CALLS)


def compute_bucket_access(spark, root, day) -> DataFrame:
    storage = read_table(spark, root, "storage_log").where(day_range(F.col("time"), day))
    return conform(al.bucket_access(storage, read_table(spark, root, "dicom_files")),
                   BUCKET_ACCESS)


def compute_s3_downloads(spark, root) -> DataFrame:
    return conform(al.s3_downloads(read_table(spark, root, "s3_log"),
                                   read_table(spark, root, "dicom_files"), _geo(spark, root)),
                   S3_DOWNLOADS)


#: The eight daily access-log jobs, in run order.
DAILY_COMPUTE = {
    "landing_page_views": compute_landing_page_views,
    "cohorts_created": compute_cohorts_created,
    "cohorts_downloaded": compute_cohorts_downloaded,
    "search_filters": compute_search_filters,
    "portal_logins": compute_portal_logins,
    "viewer_hits": compute_viewer_hits,
    "api_calls": compute_api_calls,
    "bucket_access": compute_bucket_access,
}


#: Time column each daily table is ordered by, newest first, within its files.
NEWEST_FIRST = {
    "landing_page_views": "rounded_to_minute",
    "cohorts_created": "firsttimestamp",
    "cohorts_downloaded": "timestamp",
    "search_filters": "timestamp",
    "portal_logins": "timestamp",
    "viewer_hits": "rounded_to_minute",
    "api_calls": "timestamp",
    "bucket_access": "time",
}


def _compute_sorted(name: str, spark: SparkSession, root: str, day) -> DataFrame:
    if name == "search_filters":  # sorted while they are still folded into their requests
        requests = al.search_requests(read_log_shard(spark, root, "portal_log", day), _geo(spark, root))
        return conform(al.unfold_filters(newest_first_within_files(requests, NEWEST_FIRST[name])), SEARCH_FILTERS)
    return newest_first_within_files(DAILY_COMPUTE[name](spark, root, day), NEWEST_FIRST[name])


def _daily(name: str, spark: SparkSession, root: str, day) -> DataFrame:
    day = resolve_day(spark, root, day)
    return write_day(_compute_sorted(name, spark, root, day), root, name, day)


def landing_page_views(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Landing-page views of a day, once per minute, address and URL, located."""
    return _daily("landing_page_views", spark, root, day)


def cohorts_created(spark: SparkSession, root: str, day=None) -> DataFrame:
    """First hit of a day per address and URL on an integer cohort page, located."""
    return _daily("cohorts_created", spark, root, day)


def cohorts_downloaded(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Cohort manifest downloads of a day with the cohort id, located."""
    return _daily("cohorts_downloaded", spark, root, day)


def search_filters(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Search filter key/value pairs of a day's explore-page URLs, located."""
    return _daily("search_filters", spark, root, day)


def portal_logins(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Logins of a day: login request then a portal page within 3 s, same minute."""
    return _daily("portal_logins", spark, root, day)


def viewer_hits(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Viewer hits of a day on known studies, once per minute, with study metadata."""
    return _daily("viewer_hits", spark, root, day)


def api_calls(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Successful API calls of a day by category and pagination, located."""
    return _daily("api_calls", spark, root, day)


def bucket_access(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Distinct storage accesses of a day that name a catalog instance."""
    return _daily("bucket_access", spark, root, day)


def s3_downloads(spark: SparkSession, root: str) -> DataFrame:
    """All-history S3 downloads of catalog files, located; the table is rebuilt."""
    return replace_table(compute_s3_downloads(spark, root), root, "s3_downloads")


def portal_logins_unbucketed(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Logins of a day whose follow-up may cross a minute boundary."""
    day = resolve_day(spark, root, day)
    return compute_portal_logins(spark, root, day, within_minute=False)


def search_filters_pairs(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Search filters of a day read as true ``key=value`` pairs with their position."""
    day = resolve_day(spark, root, day)
    return conform(al.search_filter_pairs(read_log_shard(spark, root, "portal_log", day)),
                   SEARCH_FILTER_PAIRS)


VIEWER_SESSIONS = ddl_schema(
    "remoteIp string, session_start timestamp, session_end timestamp, session_date date, "
    "hits bigint, studies bigint, duration_seconds double")


def viewer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Image-viewer visits per client address with hits and studies opened."""
    return conform(al.viewer_sessions(read_table(spark, root, "viewer_log")), VIEWER_SESSIONS)


RUN_REPORT = ddl_schema("table_name string, run_date date, rows_written bigint")


def access_logs_daily_run(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Run the eight daily access-log jobs for a day; report rows written per table.

    Each job replaces its own day partition, so a rerun or a restart after a
    failure leaves exactly one copy of the day in every table.
    """
    day = resolve_day(spark, root, day)

    def job(name: str):
        return lambda: write_day_counted(_compute_sorted(name, spark, root, day), root, name, day)

    written = run_all((name, job(name)) for name in DAILY_COMPUTE)
    return run_report(spark, [(name, day, rows) for name, rows in written])


def access_logs_backfill(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Run the eight daily access-log jobs for every day from ``start`` to ``end``.

    Defaults to the days that the request logs landed on.  Each job reads its tables
    once for all days and keeps days apart by a key, so every day gets the rows of the
    daily job.  Each is replaced, also where it has no rows now; other days stay as
    they are.  Reports the rows written per day and table.
    """
    if start is None or end is None:
        landed = [read_table(spark, root, name).agg(F.min("log_date"), F.max("log_date")).first()
                  for name in ("portal_log", "viewer_log", "api_log")]
        start = start or min((low for low, _ in landed if low), default=None)
        end = end or max((high for _, high in landed if high), default=None)
    if start is None:
        return run_report(spark, []).select("run_date", "table_name", "rows_written")
    first, last = as_date(start), as_date(end)

    def job(name: str):
        def write() -> dict[dt.date, int]:
            def conformed(rows: DataFrame) -> DataFrame:
                return rows.select(*conform_columns(rows, DAILY_SCHEMA[name]), "day")

            df, day = RANGE_COMPUTE[name](spark, root, first, last)
            df = df.withColumn("day", day)
            if name == "search_filters":
                written = write_days(df, root, name, first, last, NEWEST_FIRST[name],
                                     unfold=lambda rows: conformed(al.unfold_filters(rows, ["day"])))
            else:
                written = write_days(conformed(df), root, name, first, last, NEWEST_FIRST[name])
            return {r["day"]: r["count"] for r in written.groupBy("day").count().collect()}
        return write

    with open_days(spark):
        written = dict(run_all((name, job(name)) for name in DAILY_COMPUTE))
    return run_report(spark, [(name, day, written[name].get(day, 0)) for day in days_between(first, last)
                              for name in DAILY_COMPUTE]).select("run_date", "table_name", "rows_written")


def _shards(plan, log: str, *tables: str):
    """Form of a job on request-log shards for several days: a shard's date keeps its rows apart."""
    def compute(spark, root, first, last) -> tuple[DataFrame, Column]:
        rows = plan(read_log_days(spark, root, log, first, last),
                    *[read_table(spark, root, table) for table in tables], extra=["log_date"])
        return rows, F.col("log_date")
    return compute


def _api_calls_between(spark, root, first, last) -> tuple[DataFrame, Column]:
    api = read_table(spark, root, "api_log").where(
        days_range(F.col("timestamp"), first, last) & (F.col("log_date") >= F.lit(first)))
    return al.api_calls(api, _geo(spark, root)), F.to_date("timestamp")


def _bucket_access_between(spark, root, first, last) -> tuple[DataFrame, Column]:
    storage = read_table(spark, root, "storage_log").where(days_range(F.col("time"), first, last))
    return al.bucket_access(storage, read_table(spark, root, "dicom_files")), F.to_date("time")


#: The daily jobs over several days at once: rows, and the day that each belongs to.  Search
#: filters are still folded into their requests.
RANGE_COMPUTE = {
    "landing_page_views": _shards(al.landing_page_views, "portal_log", "geoip_blocks"),
    "cohorts_created": _shards(al.cohorts_created, "portal_log", "geoip_blocks"),
    "cohorts_downloaded": _shards(al.cohorts_downloaded, "portal_log", "geoip_blocks"),
    "search_filters": _shards(al.search_requests, "portal_log", "geoip_blocks"),
    "portal_logins": _shards(al.portal_logins, "portal_log", "geoip_blocks"),
    "viewer_hits": _shards(al.viewer_hits, "viewer_log", "study_meta", "geoip_blocks"),
    "api_calls": _api_calls_between,
    "bucket_access": _bucket_access_between,
}
DAILY_SCHEMA = {
    "landing_page_views": LANDING_PAGE_VIEWS, "cohorts_created": COHORTS_CREATED,
    "cohorts_downloaded": COHORTS_DOWNLOADED, "search_filters": SEARCH_FILTERS,
    "portal_logins": PORTAL_LOGINS, "viewer_hits": VIEWER_HITS, "api_calls": API_CALLS,
    "bucket_access": BUCKET_ACCESS,
}


def run_report(spark: SparkSession, counts: list[tuple[str, dt.date, int]]) -> DataFrame:
    """The per-table row counts of a run, as a small DataFrame."""
    return spark.createDataFrame(counts, RUN_REPORT)
