"""Dashboard rollups over the enriched logs, approximate summaries and data checks.

Every rollup is a group-by with partial aggregation, so hot keys (a monitoring
address, a popular object) are combined on the map side before the shuffle.
Distinct counts over several inputs are built as one union followed by one
aggregate instead of joins of separate aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.ipv4 import network_of
from footfall.operators.geo import (BLOCK_COLUMNS, geolocate_collapsed, longest_prefix,
                                    match_addresses)
from footfall.operators.ranking import top_k
from footfall.functions.text import extract_or_null
from footfall.operators.catalog import join_on_any
from footfall.plans.access_logs import (S3_DOWNLOAD_OPERATION, S3_OK_STATUS, STORAGE_OBJECT_KEY,
                                        cohort_page_id, s3_catalog_matches)

def zero() -> Column:
    return F.lit(0).cast("bigint")


def distinct_non_null(c: str) -> Column:
    return F.count_distinct(F.col(c))


def cohort_activity(opened: DataFrame, downloaded: DataFrame) -> DataFrame:
    """Per cohort: addresses that opened it, manifest downloads and their addresses."""
    o = opened.select("cohort_id", F.col("remoteIp").alias("_open_ip"),
                      F.lit(None).cast("string").alias("_dl_ip"), zero().alias("_dl"))
    d = (downloaded.where(F.col("cohort_id").isNotNull())
         .select("cohort_id", F.lit(None).cast("string").alias("_open_ip"),
                 F.col("remoteIp").alias("_dl_ip"), F.lit(1).cast("bigint").alias("_dl")))
    return (o.unionByName(d).groupBy("cohort_id")
            .agg(F.count_distinct("_open_ip").alias("opened_ips"),
                 F.sum("_dl").alias("downloads"),
                 F.count_distinct("_dl_ip").alias("download_ips")))


def login_counts(logins: DataFrame) -> DataFrame:
    """Logins by method (password or federated) and country."""
    method = F.when((F.col("requestMethod") == "POST")
                    & (F.col("requestUrl") == "/accounts/login/"), "password").otherwise("google")
    return (logins.withColumn("login_method", method)
            .groupBy("login_method", "country")
            .agg(F.count(F.lit(1)).alias("logins"), distinct_non_null("remoteIp").alias("distinct_ips")))


def filter_popularity(filters: DataFrame) -> DataFrame:
    """Uses of each search filter key and value."""
    return (filters.groupBy("filter_type", "filter_value")
            .agg(F.count(F.lit(1)).alias("uses"),
                 distinct_non_null("remoteIp").alias("distinct_ips"),
                 distinct_non_null("requestUrl").alias("distinct_urls")))


def viewer_top_studies(hits: DataFrame, k: int = 10) -> DataFrame:
    """Most viewed studies per collection, a view being a distinct minute, address and URL."""
    views = hits.select("collection_name", "StudyInstanceUID", "rounded_to_minute",
                        "remoteIp", "requestUrl").distinct()
    counts = views.groupBy("collection_name", "StudyInstanceUID").agg(
        F.count(F.lit(1)).alias("hits"))
    ranked = top_k(counts, ["collection_name"],
                   [F.col("hits").desc(), F.col("StudyInstanceUID").asc()], k)
    return ranked.select("collection_name", "rank", "StudyInstanceUID", "hits")


def api_usage(requests: DataFrame) -> DataFrame:
    """API calls per day and category with distinct callers and paginated calls."""
    return (requests.withColumn("day", F.to_date("timestamp"))
            .groupBy("day", "apiRequestCategory")
            .agg(F.count(F.lit(1)).alias("calls"),
                 distinct_non_null("remoteIp").alias("distinct_ips"),
                 F.count_if(F.col("isPaginatedResult") == "paginatedResult").alias("paginated")))


def collection_downloads(matches: DataFrame) -> DataFrame:
    """S3 downloads per day and collection: requests, bytes, addresses, series."""
    return (matches.withColumn("day", F.to_date("time"))
            .groupBy("day", "collection_id")
            .agg(F.count(F.lit(1)).alias("downloads"),
                 F.coalesce(F.sum("bytes_sent"), zero()).alias("bytes"),
                 distinct_non_null("remote_ip").alias("distinct_ips"),
                 distinct_non_null("SeriesInstanceUID").alias("series")))


def download_geo(matches: DataFrame, geo: DataFrame) -> DataFrame:
    """S3 downloads per day and country (smallest matching country name)."""
    located = geolocate_collapsed(matches.select("time", "remote_ip", "bytes_sent"),
                                  "remote_ip", geo, {"country": "country_name"},
                                  keep_invalid=True)
    return (located.withColumn("day", F.to_date("time"))
            .groupBy("day", "country")
            .agg(F.count(F.lit(1)).alias("downloads"),
                 F.coalesce(F.sum("bytes_sent"), zero()).alias("bytes")))


def bucket_collections(access: DataFrame) -> DataFrame:
    """Storage accesses per catalog collection."""
    return (access.groupBy("collection_id")
            .agg(F.count(F.lit(1)).alias("accesses"),
                 F.coalesce(F.sum("sc_bytes"), zero()).alias("bytes"),
                 distinct_non_null("cs_object").alias("objects"),
                 distinct_non_null("StudyInstanceUID").alias("studies")))


def gcs_served(storage: DataFrame) -> DataFrame:
    """Rows of the Cloud Storage log that served a file."""
    return storage.where((F.col("cs_method") == "GET") & F.col("sc_status").isin(200, 206))


def s3_served(s3: DataFrame) -> DataFrame:
    """Rows of the S3 log that served an object."""
    return s3.where((F.col("operation") == S3_DOWNLOAD_OPERATION) & F.col("http_status").isin(*S3_OK_STATUS))


def gcs_downloads(storage: DataFrame) -> DataFrame:
    """Successful GET requests of the Cloud Storage log, each request once."""
    return (gcs_served(storage)
            .select("s_request_id", "time", "c_ip", "cs_bucket", "cs_object", "sc_bytes").distinct())


def s3_requests(s3: DataFrame) -> DataFrame:
    """Successful object downloads of the S3 log, each request once."""
    return (s3_served(s3)
            .select("request_id", "time", "bucket", "remote_ip", "bytes_sent").distinct())


def egress(storage: DataFrame, s3: DataFrame) -> DataFrame:
    """Bytes served per cloud, bucket and day from both storage logs."""
    g = gcs_downloads(storage).select(F.lit("gcs").alias("cloud"),
                                      F.col("cs_bucket").alias("bucket"), "time",
                                      F.col("sc_bytes").alias("bytes"),
                                      F.col("c_ip").alias("ip"))
    a = (s3_requests(s3)
         .select(F.lit("s3").alias("cloud"), "bucket", "time",
                 F.col("bytes_sent").alias("bytes"), F.col("remote_ip").alias("ip")))
    return (g.unionByName(a).withColumn("day", F.to_date("time"))
            .groupBy("cloud", "bucket", "day")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("bytes"), zero()).alias("bytes"),
                 distinct_non_null("ip").alias("distinct_ips")))


def request_entries(logs: Mapping[str, DataFrame]) -> DataFrame:
    """The request logs stacked with ``log_name``, each entry once.

    Entries equal in (insertId, timestamp) are identical copies, so a hash
    ``distinct`` over the projected columns removes repeated deliveries.
    """
    parts = []
    for name, log in logs.items():
        parts.append(log.select(F.lit(name).alias("log_name"), "insertId", "timestamp",
                                "log_date", F.col("httpRequest.status").alias("status"),
                                F.col("httpRequest.responseSize").alias("responseSize"),
                                F.col("httpRequest.remoteIp").alias("remoteIp"))
                     .distinct())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def status_summary(entries: DataFrame) -> DataFrame:
    """Requests and bytes per log, shard and status class."""
    status = F.col("status")
    klass = (F.when(status.isNull(), "missing")
             .when(status.between(100, 599),
                   F.concat((status / 100).cast("int").cast("string"), F.lit("xx")))
             .otherwise("other"))
    return (entries.withColumn("status_class", klass)
            .groupBy("log_name", "log_date", "status_class")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("responseSize"), zero()).alias("bytes")))


def top_clients(entries: DataFrame, k: int = 10) -> DataFrame:
    """Busiest client addresses per log and shard, with their share of requests."""
    known = entries.where(F.col("remoteIp").isNotNull())
    counts = known.groupBy("log_name", "log_date", "remoteIp").agg(
        F.count(F.lit(1)).alias("requests"))
    totals = counts.groupBy("log_name", "log_date").agg(F.sum("requests").alias("_total"))
    ranked = top_k(counts, ["log_name", "log_date"],
                   [F.col("requests").desc(), F.col("remoteIp").asc()], k)
    return (ranked.join(totals, ["log_name", "log_date"])
            .select("log_name", "log_date", "rank", "remoteIp", "requests",
                    (F.col("requests") / F.col("_total")).alias("share")))


def request_addresses(logs: Mapping[str, DataFrame]) -> DataFrame:
    """(log_name, log_date, remoteIp) of every request; copies do not change distinct counts."""
    parts = [log.select(F.lit(name).alias("log_name"), "log_date",
                        F.col("httpRequest.remoteIp").alias("remoteIp"))
             for name, log in logs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_visitors(entries: DataFrame, lg_nominal_entries: int = 16) -> DataFrame:
    """Estimated distinct client addresses per log and shard (theta sketch).

    A theta sketch keeps up to ``2 ** lg_nominal_entries`` address hashes per
    group: below that it counts exactly, above it the relative standard error
    is about ``1 / sqrt(2 ** lg_nominal_entries)`` (0.4 % for 16), so a 2 %
    bound holds at five standard deviations.  State per group is bounded and
    sketches merge across partitions.
    """
    sketch = F.theta_sketch_agg("remoteIp", lg_nominal_entries)
    return (entries.where(F.col("remoteIp").isNotNull())
            .groupBy("log_name", "log_date")
            .agg(F.theta_sketch_estimate(sketch).cast("double").alias("visitors")))


def size_quantiles(downloads: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of bytes sent per day.

    ``percentile_approx`` returns values that occur in the data, with a rank
    error of at most ``downloads / accuracy``.
    """
    q = F.percentile_approx("bytes_sent", [0.5, 0.9, 0.99], accuracy)
    return (downloads.where(F.col("bytes_sent").isNotNull())
            .withColumn("day", F.to_date("time"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("downloads"), q.alias("_q"))
            .select("day", "downloads", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def heavy_objects(storage: DataFrame, share: float = 0.0075) -> DataFrame:
    """Most downloaded storage objects per day: those above ``share`` of the day.

    Counts are exact partial aggregates per (day, object), so every object at
    or above 1 % of the day is listed and none below 0.5 %; the threshold sits
    between the two.
    """
    rows = (gcs_downloads(storage).where(F.col("cs_object").isNotNull())
            .withColumn("day", F.to_date("time")))
    counts = rows.groupBy("day", "cs_object").agg(F.count(F.lit(1)).alias("est_count"))
    totals = counts.groupBy("day").agg(F.sum("est_count").alias("_n"))
    return (counts.join(totals, "day")
            .where(F.col("est_count") >= F.col("_n") * F.lit(share))
            .select("day", "cs_object", "est_count"))


def dedup_requests(log: DataFrame) -> DataFrame:
    """One row per logged entry (insertId, timestamp) with its number of copies.

    Copies are identical rows, so grouping by every kept column equals grouping
    by (insertId, timestamp) and runs as a hash aggregate.
    """
    r = F.col("httpRequest")
    return (log.select("insertId", "timestamp", "log_date",
                       r.requestMethod.alias("requestMethod"), r.requestUrl.alias("requestUrl"),
                       r.status.alias("status"), r.remoteIp.alias("remoteIp"))
            .groupBy("insertId", "timestamp", "log_date", "requestMethod", "requestUrl",
                     "status", "remoteIp")
            .agg(F.count(F.lit(1)).alias("copies")))


def cohorts_first_seen(portal: DataFrame) -> DataFrame:
    """First-ever hit, hits and addresses per integer cohort page id."""
    r = F.col("httpRequest")
    rows = (portal.where(r.requestUrl.contains("/cohorts/"))
            .select("timestamp", r.remoteIp.alias("remoteIp"),
                    cohort_page_id(r.requestUrl).alias("cohort_id"))
            .where(F.col("cohort_id").isNotNull()))
    return rows.groupBy("cohort_id").agg(F.min("timestamp").alias("first_seen"),
                                         F.count(F.lit(1)).alias("hits"),
                                         distinct_non_null("remoteIp").alias("distinct_ips"))


def client_addresses(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL client address texts of the request logs."""
    parts = [log.select(F.col("httpRequest.remoteIp").alias("remoteIp")) for log in logs.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("remoteIp").isNotNull()).distinct()


def ip_geolocation(addresses: DataFrame, geo: DataFrame) -> DataFrame:
    """Every address with every matching block, or once with NULL block columns."""
    matches = match_addresses(addresses, "remoteIp", geo, BLOCK_COLUMNS, keep_unmatched=True)
    return matches.select("remoteIp", F.col("_ip_long").alias("ip_long"), "network", "mask",
                          *BLOCK_COLUMNS)


def longest_prefix_geolocation(addresses: DataFrame, geo: DataFrame) -> DataFrame:
    return longest_prefix(addresses, "remoteIp", geo).select(
        "remoteIp", "network", "mask", *BLOCK_COLUMNS)


MAX_ADDRESS = (1 << 32) - 1


def geo_blocks_check(blocks: DataFrame) -> DataFrame:
    """Blocks that can never match, are misaligned, or overlap another block.

    CIDR ranges are either nested or disjoint, so two blocks overlap exactly
    when one's range is the prefix of the other's at the shorter mask.  Each
    block lists its range's ancestors (at most 32 prefixes); semi-joins against
    the set of ranges then flag blocks inside another and blocks containing
    another, without pairing blocks with each other.
    """
    b = blocks.select("network", "mask").distinct()
    net, mask = F.col("network"), F.col("mask")
    in_range = net.between(0, MAX_ADDRESS) & mask.between(0, 32)
    bad_range = b.where(~F.coalesce(in_range, F.lit(False))).select(
        "network", "mask", F.lit("range").alias("problem"))
    ok = b.where(in_range).withColumn("_start", network_of(net, mask))
    unreachable = ok.where(~mask.between(9, 32)).select(
        "network", "mask", F.lit("unreachable").alias("problem"))
    misaligned = ok.where(F.col("_start") != net).select(
        "network", "mask", F.lit("misaligned").alias("problem"))
    ranges = ok.select(F.col("_start").alias("_rs"), F.col("mask").alias("_rm"))
    range_counts = ranges.groupBy("_rs", "_rm").agg(F.count(F.lit(1)).alias("_blocks"))
    ancestors = ok.select("network", "mask", "_start",
                          F.explode(F.sequence(F.lit(0), mask - 1)).alias("_am"))
    ancestors = ancestors.where((F.col("_am") >= 0) & (F.col("_am") < mask)).withColumn(
        "_as", network_of(F.col("_start"), F.col("_am")))
    inside = (ancestors.join(range_counts, (F.col("_as") == F.col("_rs"))
                             & (F.col("_am") == F.col("_rm")), "left_semi")
              .select("network", "mask"))
    containing = (ok.join(ancestors.select(F.col("_as").alias("_rs"), F.col("_am").alias("_rm"))
                          .distinct(),
                          (F.col("_start") == F.col("_rs")) & (F.col("mask") == F.col("_rm")),
                          "left_semi")
                  .select("network", "mask"))
    same = (ok.join(range_counts.where(F.col("_blocks") > 1),
                    (F.col("_start") == F.col("_rs")) & (F.col("mask") == F.col("_rm")),
                    "left_semi")
            .select("network", "mask"))
    overlap = (inside.unionByName(containing).unionByName(same).distinct()
               .withColumn("problem", F.lit("overlap")))
    return bad_range.unionByName(unreachable).unionByName(misaligned).unionByName(overlap)


#: Request latency as logged, e.g. ``0.031s``.
LATENCY_SECONDS = r"^([0-9]+(?:\.[0-9]+)?)s\z"


def api_latency(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Calls and approximate median and 95th percentile latency per day and category.

    ``requests`` are API requests as ``api_requests`` keeps them plus the
    ``latency`` text; unreadable latencies are left out of the percentiles.
    """
    seconds = F.regexp_extract(F.col("latency"), LATENCY_SECONDS, 1).try_cast("double")
    q = F.percentile_approx(F.col("_seconds"), [0.5, 0.95], accuracy)
    return (requests.withColumn("_seconds", F.when(F.col("latency").rlike(LATENCY_SECONDS),
                                                   seconds))
            .withColumn("day", F.to_date("timestamp"))
            .groupBy("day", "apiRequestCategory")
            .agg(F.count(F.lit(1)).alias("calls"), F.count("_seconds").alias("timed_calls"),
                 q.alias("_q"))
            .select("day", "apiRequestCategory", "calls", "timed_calls",
                    F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds")))


def egress_country(storage: DataFrame, s3: DataFrame, geo: DataFrame) -> DataFrame:
    """Bytes served per day, cloud and country (smallest matching country name).

    Requests are those of :func:`egress`; an address that is not IPv4 or matches
    no block falls in the NULL country.
    """
    g = gcs_downloads(storage).select(F.lit("gcs").alias("cloud"), "time",
                                      F.col("sc_bytes").alias("bytes"), F.col("c_ip").alias("ip"))
    a = (s3_requests(s3)
         .select(F.lit("s3").alias("cloud"), "time", F.col("bytes_sent").alias("bytes"),
                 F.col("remote_ip").alias("ip")))
    located = geolocate_collapsed(g.unionByName(a), "ip", geo, {"country": "country_name"},
                                  keep_invalid=True)
    return (located.withColumn("day", F.to_date("time"))
            .groupBy("day", "cloud", "country")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("bytes"), zero()).alias("bytes")))


def collection_downloads_country(storage: DataFrame, s3: DataFrame, catalog: DataFrame,
                                 geo: DataFrame) -> DataFrame:
    """Downloads and bytes per day, catalog collection and country across both clouds.

    Cloud Storage: successful GETs whose object names a catalog instance by
    either id (as in bucket access); S3: successful object downloads matched by
    file name (as in S3 downloads).  Each request counts once; the country is
    the smallest matching block name, NULL when not IPv4 or unmatched.
    """
    g = (gcs_downloads(storage)
         .withColumn("_key", extract_or_null(F.col("cs_object"), STORAGE_OBJECT_KEY))
         .where(F.col("_key").isNotNull())
         .select("time", F.col("c_ip").alias("ip"), F.col("sc_bytes").alias("bytes"), "_key"))
    files = catalog.select("collection_id", "SOPInstanceUID", "crdc_instance_uuid")
    g = join_on_any(g, "_key", files, ["SOPInstanceUID", "crdc_instance_uuid"]).select(
        "time", "ip", "bytes", "collection_id")
    a = s3_catalog_matches(s3.select(
        "request_id", "time", "bucket", "remote_ip", "http_status", "operation", "object_size",
        "bytes_sent", "request_uri").distinct(), catalog).select(
        "time", F.col("remote_ip").alias("ip"), F.col("bytes_sent").alias("bytes"),
        "collection_id")
    located = geolocate_collapsed(g.unionByName(a), "ip", geo, {"country": "country_name"},
                                  keep_invalid=True)
    return (located.withColumn("day", F.to_date("time"))
            .groupBy("day", "collection_id", "country")
            .agg(F.count(F.lit(1)).alias("downloads"),
                 F.coalesce(F.sum("bytes"), zero()).alias("bytes")))
