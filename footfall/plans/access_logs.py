"""Enrichment of the portal, viewer, API and storage access logs.

Each function here is a pure DataFrame transformation; :mod:`footfall.plans.jobs`
reads the inputs, runs it for a day and writes the table.  Filters come first
and are written on top-level or nested columns that Parquet can push down;
de-duplication happens before the address lookup so that the lookup and the
join back see as few rows as possible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.ipv4 import is_ipv4
from footfall.functions.text import (char_count, classify, extract_or_null, first_extract,
                                     is_int64_text, segment, starts_with_any)
from footfall.functions.timefn import whole_seconds_between
from footfall.operators.catalog import join_on_any
from footfall.operators.geo import geolocate_all, geolocate_collapsed, geolocate_matched
from footfall.operators.sequences import next_in_bucket, next_within
from footfall.plans.hits import assign_sessions

#: Default host of the image viewer; an argument of the viewer job.
VIEWER_HOST = "https://viewer.imaging.example.org"

REQUEST_FIELDS = ("requestMethod", "requestUrl", "status", "responseSize", "remoteIp",
                  "referer", "userAgent", "latency")


# Jobs over several days pass the shard's date as ``extra``: a column of the log that is
# carried along and keeps equal requests of different shards apart.


def flatten_requests(log: DataFrame, fields: Sequence[str] = REQUEST_FIELDS) -> DataFrame:
    """Top-level log columns plus the chosen ``httpRequest`` fields."""
    return log.select("insertId", "timestamp", "receiveTimestamp", "log_date",
                      *[F.col(f"httpRequest.{f}").alias(f) for f in fields])


# --------------------------------------------------------------------------- portal


def landing_page_views(portal: DataFrame, geo: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """``GET /`` once per minute, address and URL, with location."""
    r = F.col("httpRequest")
    views = (portal.where((r.requestUrl == "/") & (r.requestMethod == "GET"))
             .select(F.date_trunc("minute", "timestamp").alias("rounded_to_minute"),
                     r.remoteIp.alias("remoteIp"), r.requestUrl.alias("requestUrl"), *extra)
             .distinct())
    return geolocate_collapsed(views, "remoteIp", geo).select(
        "rounded_to_minute", "remoteIp", "requestUrl", "country", "state", "city", *extra)


def cohort_page_id(url):
    """Cohort id of ``/cohorts/<id>/``-style URLs (exactly three '/'), else NULL."""
    seg = segment(url, 2)
    ok = url.contains("/cohorts/") & (char_count(url, "/") == 3) & is_int64_text(seg)
    return F.when(ok, seg)


def cohorts_created(portal: DataFrame, geo: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """First hit of the day per address and URL on an integer cohort page."""
    r = F.col("httpRequest")
    hits = (portal.where(r.requestUrl.contains("/cohorts/"))
            .select("timestamp", r.remoteIp.alias("remoteIp"), r.requestUrl.alias("requestUrl"), *extra)
            .withColumn("cohort_id", cohort_page_id(F.col("requestUrl")))
            .where(F.col("cohort_id").isNotNull()))
    first = hits.groupBy("remoteIp", "requestUrl", "cohort_id", *extra).agg(
        F.min("timestamp").alias("firsttimestamp"))
    return geolocate_collapsed(first, "remoteIp", geo).select(
        "firsttimestamp", "remoteIp", "requestUrl", "cohort_id", "country", "state", "city", *extra)


#: Where a manifest URL carries its cohort id: the first ``ids=<digits>`` after
#: the start, else the first ``/<digits>`` from the third '/' on.
MANIFEST_ID_PATTERNS = (r"(?s)^.+?ids=([0-9]+)", r"(?s)^[^/]*/[^/]*/.*?/([0-9]+)")


def is_manifest_download(url):
    """The URL asks for a cohort's manifest."""
    return (url.contains("/cohorts/") & (F.size(F.split(url, "/")) >= 4)
            & (segment(url, 2) == "download_manifest"))


def cohorts_downloaded(portal: DataFrame, geo: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Cohort manifest downloads with the cohort id and location."""
    r = F.col("httpRequest")
    url = r.requestUrl
    rows = (portal.where(is_manifest_download(url))
            .select("timestamp", r.remoteIp.alias("remoteIp"), url.alias("requestUrl"),
                    r.responseSize.alias("responseSize"), *extra)
            .distinct()
            .withColumn("cohort_id", first_extract(F.col("requestUrl"), MANIFEST_ID_PATTERNS)))
    return geolocate_collapsed(rows, "remoteIp", geo).select(
        "timestamp", "remoteIp", "requestUrl", "responseSize", "cohort_id",
        "country", "state", "city", *extra)


SEARCH_PREFIX = "/explore/filters/?"
#: Keys are runs of letters or '_' before '='; values are runs of letters,
#: digits, '_' or '-' after '='.  They are paired by position.
FILTER_KEY = r"([a-zA-Z_]+)="
FILTER_VALUE = r"=([a-zA-Z0-9_\-]+)"


def search_filters(portal: DataFrame, geo: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Search filter key/value pairs of explore-page URLs, paired by position.

    The i-th key takes the i-th value, so an empty value shifts the values of
    later keys; :func:`search_filter_pairs` reads true ``key=value`` pairs.
    """
    return unfold_filters(search_requests(portal, geo, extra), extra)


def search_requests(portal: DataFrame, geo: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Distinct explore-page requests with location, for :func:`unfold_filters`."""
    r = F.col("httpRequest")
    requests = (portal.where(r.requestUrl.startswith(SEARCH_PREFIX))
                .select("timestamp", r.requestUrl.alias("requestUrl"),
                        r.requestMethod.alias("requestMethod"), r.remoteIp.alias("remoteIp"), *extra)
                .distinct())
    return geolocate_collapsed(requests, "remoteIp", geo)


def unfold_filters(requests: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per distinct filter of each request, in the order of the requests.

    Every filter repeats its whole URL, so a long URL grows with the square of its
    length: unfold after all shuffles and sorts.
    """
    url = F.col("requestUrl")
    # A filter is kept as "key=value", or "key" without a value; neither part holds a '='.
    filters = F.zip_with(F.regexp_extract_all(url, F.lit(FILTER_KEY), 1),
                         F.regexp_extract_all(url, F.lit(FILTER_VALUE), 1),
                         lambda key, value: F.when(key.isNotNull(), F.concat_ws("=", key, value)))
    part = F.split("_filter", "=")
    return (requests.select("*", F.explode(F.array_compact(F.array_distinct(filters))).alias("_filter"))
            .select("timestamp", "requestUrl", "requestMethod", F.get(part, F.lit(0)).alias("filter_type"),
                    F.get(part, F.lit(1)).alias("filter_value"), "remoteIp", "country", "state", "city", *extra))


def search_filter_pairs(portal: DataFrame) -> DataFrame:
    """Query strings of explore-page URLs split into true ``key=value`` pieces."""
    r = F.col("httpRequest")
    rows = (portal.where(r.requestUrl.startswith(SEARCH_PREFIX))
            .select("insertId", "timestamp", r.remoteIp.alias("remoteIp"),
                    r.requestUrl.alias("requestUrl")))
    query = F.expr("substr(requestUrl, instr(requestUrl, '?') + 1)")
    pieces = rows.select("*", F.posexplode(F.split(query, "&")).alias("_pos", "_piece"))
    piece = F.col("_piece")
    has_eq = F.instr(piece, "=") > 0
    value = F.expr("substr(_piece, instr(_piece, '=') + 1)")
    return (pieces.where(F.length(piece) > 0)
            .select("insertId", "timestamp", "remoteIp", "requestUrl",
                    (F.col("_pos") + 1).cast("int").alias("position"),
                    F.when(has_eq, F.substring_index(piece, "=", 1)).otherwise(piece)
                    .alias("filter_type"),
                    F.when(has_eq & (value != ""), value).alias("filter_value")))


# ------------------------------------------------------------------------ logins

LOGIN_POST = "/accounts/login/"
LOGIN_CALLBACK = "/accounts/google/login/callback/"
#: Pages that follow a successful login.
LANDING_AFTER_LOGIN = ("/cohorts/", "/users/")


def login_candidates(portal: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Requests that take part in a login sequence, from valid IPv4 addresses.

    ``extra`` names further columns of ``portal`` to carry along.
    """
    r = F.col("httpRequest")
    url, method = r.requestUrl, r.requestMethod
    is_get = method == "GET"
    cond = ((is_get & ((url == "/explore/") | starts_with_any(url, [*LANDING_AFTER_LOGIN,
                                                                   LOGIN_CALLBACK])))
            | ((method == "POST") & (url == LOGIN_POST)))
    return (portal.where(cond)
            .select("timestamp", r.remoteIp.alias("remoteIp"),
                    r.requestMethod.alias("requestMethod"), r.requestUrl.alias("requestUrl"), *extra)
            .where(is_ipv4(F.col("remoteIp"))))


def is_login_request(method, url):
    """The request sends a password or comes back from an outside login."""
    return (((method == "POST") & (url == LOGIN_POST))
            | ((method == "GET") & url.startswith(LOGIN_CALLBACK)))


def login_requests(portal: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Login requests from valid IPv4 addresses, successful or not, with the columns ``extra``."""
    r = F.col("httpRequest")
    return (portal.where(is_login_request(r.requestMethod, r.requestUrl))
            .select("timestamp", r.remoteIp.alias("remoteIp"), *extra).where(is_ipv4(F.col("remoteIp"))))


def logins_from_successors(rows: DataFrame, max_latency: int) -> DataFrame:
    nmethod, nurl = F.col("leadingRowRequestMethod"), F.col("leadingRowrequestUrl")
    is_login = is_login_request(F.col("requestMethod"), F.col("requestUrl"))
    lands = (nmethod == "GET") & ((nurl == "/explore/") | starts_with_any(nurl, LANDING_AFTER_LOGIN))
    latency = whole_seconds_between(F.col("timestamp"), F.col("leadingRowtimestamp"))
    return (rows.where(is_login & lands)
            .withColumn("latency", latency)
            .where(F.col("latency") <= max_latency))


def _rename_successor(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"next_timestamp": "leadingRowtimestamp",
                                  "next_requestUrl": "leadingRowrequestUrl",
                                  "next_requestMethod": "leadingRowRequestMethod"})


LOGIN_ORDER = ("timestamp", "requestUrl", "requestMethod")
LOGIN_COLUMNS = ("timestamp", "remoteIp", "country", "state", "city", "requestMethod",
                 "leadingRowRequestMethod", "leadingRowtimestamp", "requestUrl",
                 "leadingRowrequestUrl", "latency")


def portal_logins(portal: DataFrame, geo: DataFrame, within_minute: bool = True,
                  max_latency: int = 3, extra: Sequence[str] = ()) -> DataFrame:
    """Logins: a login request followed by a portal page within ``max_latency`` s.

    The follow-up is the next candidate request of the same address ordered by
    time, URL and method.  By default it must fall in the same clock minute;
    ``within_minute=False`` lets it cross the minute boundary.
    """
    return logins_from_candidates(login_candidates(portal, extra), geo, within_minute, max_latency, extra)


def logins_from_candidates(cand: DataFrame, geo: DataFrame, within_minute: bool = True,
                           max_latency: int = 3, extra: Sequence[str] = ()) -> DataFrame:
    """Logins among candidate requests (see :func:`portal_logins`), located."""
    logins = unlocated_logins(cand, within_minute, max_latency, ("remoteIp", *extra))
    return geolocate_collapsed(logins.distinct(), "remoteIp", geo, among=cand).select(*LOGIN_COLUMNS, *extra)


def unlocated_logins(cand: DataFrame, within_minute: bool = True, max_latency: int = 3,
                     keys: Sequence[str] = ("remoteIp",)) -> DataFrame:
    """Logins among candidate requests; a follow-up has the same ``keys``."""
    values = ["timestamp", "requestUrl", "requestMethod"]
    if within_minute:
        cand = cand.withColumn("_minute", F.date_trunc("minute", "timestamp"))
        rows = next_in_bucket(cand, keys, "_minute", LOGIN_ORDER, values).drop("_minute")
    else:
        rows = next_within(cand, keys, "timestamp", LOGIN_ORDER, values, max_latency)
    return logins_from_successors(_rename_successor(rows), max_latency)


# ------------------------------------------------------------------------ viewer

#: Study ids: the first run of two or more characters other than '=', a-z and
#: '/' that ends in a digit or a dot.  A match can only start where such a run
#: starts, so the lookbehind lets the engine try each run once (linear time on
#: long URLs) without changing the result.  Viewer kind: first 4-6 lower-case
#: letters followed by '/'.  Version: first '/v<digits>/'.
STUDY_ID = r"(?<![^=a-z/])([^=a-z/]+[0-9.])"
VIEWER_KIND = r"([a-z]{4,6}/)"
VIEWER_VERSION = r"/v([0-9]+)/"
VIEWER_ROUTES = ("/viewer/", "/v3/viewer/", "/slim/studies/")


def viewer_hits(viewer: DataFrame, studies: DataFrame, geo: DataFrame,
                host: str = VIEWER_HOST, extra: Sequence[str] = ()) -> DataFrame:
    """Viewer hits on known studies, once per minute, with type and canonical URL."""
    r = F.col("httpRequest")
    url = F.col("requestUrl")
    hits = (viewer.where(starts_with_any(r.requestUrl, [host + p for p in VIEWER_ROUTES]))
            .select(F.date_trunc("minute", "timestamp").alias("rounded_to_minute"),
                    r.requestUrl.alias("requestUrl"), r.status.alias("status"),
                    r.remoteIp.alias("remoteIp"), r.referer.alias("referer"), *extra))
    kind = extract_or_null(url, VIEWER_KIND)
    version = extract_or_null(url, VIEWER_VERSION)
    study = extract_or_null(url, STUDY_ID)
    typed = hits.select(
        "*",
        study.alias("extracted_url"),
        F.when(kind == "slim/", "slim").when(kind == "viewer/", "ohif").alias("viewer_type"),
        F.when(kind == "slim/", "slim")
        .when(kind == "viewer/", F.when(version.isNotNull(), F.concat(F.lit("ohif_v"), version))
              .otherwise("ohif")).alias("viewer_with_version"),
        F.when(kind == "slim/", F.concat(F.lit(host + "/slim/studies/"), study))
        .when(kind == "viewer/", F.concat(F.lit(host + "/v3/viewer/?StudyInstanceUIDs="), study))
        .alias("generated_study_url"))
    meta = studies.select("StudyInstanceUID", "collection_name", "submitter_case_id").distinct()
    known = typed.join(meta, typed["extracted_url"] == meta["StudyInstanceUID"], "inner")
    cols = ["rounded_to_minute", "viewer_type", "requestUrl", "extracted_url",
            "generated_study_url", "status", "collection_name", "StudyInstanceUID",
            "submitter_case_id", "remoteIp", "viewer_with_version"]
    once = known.select(*cols, "referer", *extra).distinct().drop("referer")
    located = geolocate_matched(once, "remoteIp", geo, among=hits)
    return located.select(*cols[:10], "country_name", "city_name", "postal_code",
                          "viewer_with_version", *extra)


# --------------------------------------------------------------------------- api

API_ROUTE = r"^/v[0-9]+/"
API_SWAGGER = r"^/v[0-9]+/swagger"


def api_category():
    """Category of an API route; rules are tried in order, NULL when none holds."""
    url = F.col("requestUrl")

    def route(p: str):
        return url.rlike(rf"^/v[0-9]+/{p}")

    return classify([
        (route("about"), "about"),
        (route("(versions|collections|analysis_results|attributes)"), "dataModel"),
        (route("cohorts"), "cohorts"),
        (route("dicomMetadata"), "queries"),
        (route("users"), "users"),
    ])


def api_requests(api: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Successful API calls with category and pagination, before location.

    ``extra`` names further columns of ``api`` to carry along.
    """
    r = F.col("httpRequest")
    rows = (api.where((r.status == 200) & r.requestUrl.rlike(API_ROUTE)
                      & ~r.requestUrl.rlike(API_SWAGGER))
            .select("timestamp", r.requestMethod.alias("requestMethod"),
                    r.status.alias("status"), r.requestUrl.alias("requestUrl"),
                    r.remoteIp.alias("remoteIp"), *extra))
    return (rows.withColumn("apiRequestCategory", api_category())
            .where(F.col("apiRequestCategory").isNotNull())
            .withColumn("isPaginatedResult",
                        F.when(F.col("requestUrl").contains("nextPage"), "paginatedResult")
                        .otherwise("notApplicable")))


def api_errors(api: DataFrame) -> DataFrame:
    """API requests answered with a 4xx or 5xx status, per day, route category and status.

    Routes under ``/v<n>/`` take the category rules of the successful calls; all
    other requests, those without a URL included, fall in ``other``.
    """
    r = F.col("httpRequest")
    rows = (api.where(r.status.between(400, 599))
            .select("timestamp", r.status.alias("status"), r.requestUrl.alias("requestUrl"),
                    r.remoteIp.alias("remoteIp")))
    category = F.when(F.col("requestUrl").rlike(API_ROUTE), api_category())
    return (rows.withColumn("apiRequestCategory", F.coalesce(category, F.lit("other")))
            .withColumn("day", F.to_date("timestamp"))
            .groupBy("day", "apiRequestCategory", "status")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("remoteIp").alias("distinct_ips")))


API_COLUMNS = ("timestamp", "requestMethod", "status", "requestUrl", "remoteIp",
               "apiRequestCategory", "isPaginatedResult", "country_name", "city_name",
               "postal_code")


def api_calls(api: DataFrame, geo: DataFrame) -> DataFrame:
    """API calls with location: once per matching block or once with NULLs."""
    return geolocate_all(api_requests(api), "remoteIp", geo).select(*API_COLUMNS)


# ------------------------------------------------------------------- storage logs

#: Object key of a storage-log object name: after the first '/', up to the
#: last '.dcm'.
STORAGE_OBJECT_KEY = r"(?s)^[^/]*/(.*)\.dcm"

BUCKET_ACCESS_COLUMNS = ("time", "sc_status", "cs_method", "sc_bytes", "cs_bucket",
                         "cs_object", "extracted_uri", "collection_id", "StudyDescription",
                         "StudyInstanceUID", "SeriesInstanceUID", "SOPInstanceUID",
                         "crdc_instance_uuid")


def bucket_access(storage: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct storage accesses whose object names a catalog instance by either id."""
    obj = F.col("cs_object")
    log = (storage.where(obj.isNotNull() & (obj != ""))
           .select("time", "sc_status", "cs_method", "sc_bytes", "cs_bucket", "cs_object")
           .distinct()
           .withColumn("extracted_uri", extract_or_null(obj, STORAGE_OBJECT_KEY))
           .where(F.col("extracted_uri").isNotNull()))
    files = catalog.where(F.col("collection_id").isNotNull()).select(
        "collection_id", "StudyDescription", "StudyInstanceUID", "SeriesInstanceUID",
        "SOPInstanceUID", "crdc_instance_uuid")
    joined = join_on_any(log, "extracted_uri", files, ["SOPInstanceUID", "crdc_instance_uuid"])
    return joined.select(*BUCKET_ACCESS_COLUMNS).distinct()


#: File name in an S3 request line: the first '/'-free run holding '.dcm' that
#: ends a word, up to its last such '.dcm'.
S3_FILE_NAME = r"(?:^|/)([^/]*\.dcm)(?![0-9A-Za-z_])"
S3_DOWNLOAD_OPERATION = "REST.GET.OBJECT"
S3_OK_STATUS = ("200", "206")

S3_DOWNLOAD_COLUMNS = ("time", "collection_id", "StudyDescription", "StudyInstanceUID",
                       "SeriesInstanceUID", "SOPInstanceUID", "Modality", "bucket",
                       "remote_ip", "http_status", "operation", "object_size", "bytes_sent",
                       "dicom_file_name", "request_uri")


def s3_download_requests(s3: DataFrame) -> DataFrame:
    """Successful S3 object downloads with the requested DICOM file name."""
    rows = s3.where((F.col("operation") == S3_DOWNLOAD_OPERATION)
                    & F.col("http_status").isin(*S3_OK_STATUS))
    return rows.withColumn("dicom_file_name",
                           extract_or_null(F.col("request_uri"), S3_FILE_NAME))


def s3_catalog_matches(s3: DataFrame, catalog: DataFrame) -> DataFrame:
    """Downloads joined to the catalog by file name, before location lookup."""
    files = catalog.select("collection_id", "StudyDescription", "StudyInstanceUID",
                           "SeriesInstanceUID", "SOPInstanceUID", "Modality",
                           F.substring_index("aws_url", "/", -1).alias("dicom_file_name"))
    downloads = s3_download_requests(s3).where(F.col("dicom_file_name").isNotNull())
    return downloads.join(files, "dicom_file_name", "inner").select(*S3_DOWNLOAD_COLUMNS)


def s3_downloads(s3: DataFrame, catalog: DataFrame, geo: DataFrame) -> DataFrame:
    """All-history S3 downloads of catalog files, with location."""
    located = geolocate_all(s3_catalog_matches(s3, catalog), "remote_ip", geo,
                            among=s3_download_requests(s3))
    return located.select(*S3_DOWNLOAD_COLUMNS, "country_name", "city_name", "postal_code")



def viewer_sessions(viewer: DataFrame, gap_minutes: int = 30,
                    host: str = VIEWER_HOST) -> DataFrame:
    """Image-viewer visits per client address, split at gaps over ``gap_minutes``.

    Each logged entry counts once (repeated deliveries are identical rows).
    A visit lists how many viewer hits it had and how many distinct studies
    (by the study id in the URL) it opened.
    """
    r = F.col("httpRequest")
    hits = (viewer.where(starts_with_any(r.requestUrl, [host + p for p in VIEWER_ROUTES])
                         & r.remoteIp.isNotNull())
            .select("insertId", "timestamp", r.remoteIp.alias("remoteIp"),
                    extract_or_null(r.requestUrl, STUDY_ID).alias("study"))
            .distinct())
    visits = assign_sessions(hits, gap_minutes, keys=["remoteIp"], time="timestamp",
                             tie="insertId")
    return (visits.groupBy("remoteIp", "session_start")
            .agg(F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("hits"),
                 F.count_distinct("study").alias("studies"))
            .select("remoteIp", "session_start", "session_end",
                    F.to_date("session_start").alias("session_date"), "hits", "studies",
                    ((F.unix_micros("session_end") - F.unix_micros("session_start"))
                     / F.lit(1_000_000.0)).alias("duration_seconds")))
