"""Declared schemas of every input table.

Reading with a declared schema keeps a job independent of whatever a writer
inferred, and lets Spark prune nested fields of ``httpRequest``.
"""

from pyspark.sql import types as T

HTTP_REQUEST = T.StructType([
    T.StructField("requestMethod", T.StringType()),
    T.StructField("requestUrl", T.StringType()),
    T.StructField("status", T.LongType()),
    T.StructField("responseSize", T.LongType()),
    T.StructField("remoteIp", T.StringType()),
    T.StructField("referer", T.StringType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("latency", T.StringType()),
])

REQUEST_LOG = T.StructType([
    T.StructField("insertId", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("receiveTimestamp", T.TimestampType()),
    T.StructField("severity", T.StringType()),
    T.StructField("httpRequest", HTTP_REQUEST),
    T.StructField("log_date", T.DateType()),
])

STORAGE_LOG = T.StructType([
    T.StructField("s_request_id", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("c_ip", T.StringType()),
    T.StructField("cs_method", T.StringType()),
    T.StructField("cs_uri", T.StringType()),
    T.StructField("sc_status", T.LongType()),
    T.StructField("sc_bytes", T.LongType()),
    T.StructField("time_taken_micros", T.LongType()),
    T.StructField("cs_bucket", T.StringType()),
    T.StructField("cs_object", T.StringType()),
    T.StructField("cs_user_agent", T.StringType()),
])

S3_LOG = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("source_log", T.StringType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("remote_ip", T.StringType()),
    T.StructField("requester", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("request_uri", T.StringType()),
    T.StructField("http_status", T.StringType()),
    T.StructField("error_code", T.StringType()),
    T.StructField("bytes_sent", T.LongType()),
    T.StructField("object_size", T.LongType()),
    T.StructField("total_time", T.LongType()),
    T.StructField("user_agent", T.StringType()),
])

GEOIP_BLOCKS = T.StructType([
    T.StructField("network", T.LongType()),
    T.StructField("mask", T.IntegerType()),
    T.StructField("country_iso_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("subdivision_1_name", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

DICOM_FILES = T.StructType([
    T.StructField("crdc_instance_uuid", T.StringType()),
    T.StructField("SOPInstanceUID", T.StringType()),
    T.StructField("SeriesInstanceUID", T.StringType()),
    T.StructField("StudyInstanceUID", T.StringType()),
    T.StructField("crdc_series_uuid", T.StringType()),
    T.StructField("collection_id", T.StringType()),
    T.StructField("StudyDescription", T.StringType()),
    T.StructField("Modality", T.StringType()),
    T.StructField("instance_size", T.LongType()),
    T.StructField("gcs_url", T.StringType()),
    T.StructField("aws_url", T.StringType()),
])

STUDY_META = T.StructType([
    T.StructField("StudyInstanceUID", T.StringType()),
    T.StructField("SeriesInstanceUID", T.StringType()),
    T.StructField("collection_name", T.StringType()),
    T.StructField("collection_id", T.StringType()),
    T.StructField("submitter_case_id", T.StringType()),
    T.StructField("source_doi", T.StringType()),
])

REPO_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("pulled_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

REPORT_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("api", T.StringType()),
    T.StructField("property_id", T.StringType()),
    T.StructField("website", T.StringType()),
    T.StructField("report", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("page_token", T.StringType()),
    T.StructField("pulled_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PAGE_HITS = T.StructType([
    T.StructField("hit_id", T.LongType()),
    T.StructField("property_id", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("hit_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("page_location", T.StringType()),
    T.StructField("page_path", T.StringType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("page_referrer", T.StringType()),
    T.StructField("traffic_source", T.StringType()),
    T.StructField("traffic_medium", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("device_category", T.StringType()),
])

REPO_COMMITS = T.StructType([
    T.StructField("sha", T.StringType()),
    T.StructField("repo", T.StringType()),
    T.StructField("author_login", T.StringType()),
    T.StructField("author_name", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("additions", T.LongType()),
    T.StructField("deletions", T.LongType()),
    T.StructField("files_changed", T.IntegerType()),
    T.StructField("is_merge", T.BooleanType()),
    T.StructField("message", T.StringType()),
])

#: Input tables by name.
TABLES = {
    "portal_log": REQUEST_LOG,
    "viewer_log": REQUEST_LOG,
    "api_log": REQUEST_LOG,
    "storage_log": STORAGE_LOG,
    "s3_log": S3_LOG,
    "geoip_blocks": GEOIP_BLOCKS,
    "dicom_files": DICOM_FILES,
    "study_meta": STUDY_META,
    "repo_payloads": REPO_PAYLOADS,
    "report_payloads": REPORT_PAYLOADS,
    "page_hits": PAGE_HITS,
    "repo_commits": REPO_COMMITS,
}
