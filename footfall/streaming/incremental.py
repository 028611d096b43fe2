"""Incremental and streaming forms of the log jobs (Structured Streaming).

Sources are the landed log tables read with the file stream source, so each
run processes only files it has not seen; progress lives in a checkpoint
folder under the shared state folder, and a stopped run resumes from it.

Sinks are written from ``foreachBatch`` into one folder per batch id in
``overwrite`` mode: when a run fails after writing a batch but before
committing it, the restarted run replays the same batch id with the same input
and replaces the folder, so no row is lost or repeated.

Four patterns are used:

* row-wise enrichment (:func:`enrich_incrementally`): each batch is enriched on
  its own; lookups against dimension tables happen inside the batch;
* watermarked de-duplication (:func:`landing_page_views_stream`): the
  de-duplication state is dropped once the watermark passes a minute, and a
  row is final the moment it is first seen;
* final groups (:func:`portal_logins_stream`, :func:`daily_traffic_stream`):
  one clock minute of one address, or one visitor-page-day, is emitted in
  ``append`` mode once the watermark passes it, and its state is dropped;
  groups still open are computed in batch when results are read, from a
  time-pruned read of the source.  State is bounded by the lateness limit;
* interval join (:func:`api_use_after_login_stream`): two streams are joined on the
  address within a time limit; each side is held until the other's watermark says
  that nothing can match it any more.

A first run meets the whole backlog.  Row-wise jobs take it in batches of
``FILES_PER_BATCH`` files.  The stateful jobs take ``max_files`` per batch, by
default all: set it where files land in the order of their events, each covering
less time than the lateness limit.  Otherwise the first file of a landing would
move the watermark past the rows of the next.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions.ipv4 import is_ipv4
from footfall.operators.geo import geolocate_collapsed
from footfall.plans import access_logs as al
from footfall.plans.access_jobs import API_CALLS, LANDING_PAGE_VIEWS, PORTAL_LOGINS, S3_DOWNLOADS
from footfall.plans.hit_jobs import DAILY_PAGE_TRAFFIC
from footfall.sources.sinks import conform
from footfall.session import folder_exists, output_root, state_root
from footfall.sources.schemas import TABLES
from footfall.sources.tables import read_table, source_id, table_path
from footfall.sources.typing import ddl_schema


#: Files that a row-wise job enriches in one batch.
FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed input table as a stream of its files.

    A table stored as a folder streams its files; a table stored as a single
    file is picked out of its parent folder by name.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    local = "://" not in path or path.startswith("file:")
    if local and os.path.isfile(path.replace("file:", "", 1)):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(
            os.path.dirname(path))
    return reader.parquet(path)


def stream_name(name: str, root: str) -> str:
    """Name of a stream's progress and sink folders, specific to its source folder."""
    return f"{name}-{source_id(root)}"


def batch_writer(target: str, transform: Callable[[DataFrame], DataFrame]
                 ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing ``transform(batch)`` to ``target/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch)
        out.write.mode("overwrite").parquet(os.path.join(target, f"batch_id={batch_id}"))

    return write


def run_available(stream: DataFrame, name: str, write: Callable[[DataFrame, int], None],
                  output_mode: str = "append", checkpoint: str | None = None) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    spark = stream.sparkSession
    checkpoint = checkpoint or os.path.join(state_root(spark), name)
    query = (stream.writeStream.queryName(name).foreachBatch(write)
             .outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_batches(spark: SparkSession, target: str, schema) -> DataFrame:
    """Rows written by a batch sink, with the columns of ``schema``.

    Include a ``batch_id int`` field in ``schema`` to read the batch id too.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    if not folder_exists(spark, target):  # no batch had rows to write yet
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


# --------------------------------------------------------------- row-wise jobs


def enrich_incrementally(spark: SparkSession, root: str, source: str, table: str,
                         transform: Callable[[DataFrame], DataFrame],
                         checkpoint: str | None = None, target: str | None = None,
                         max_files: int = FILES_PER_BATCH) -> str:
    """Run a row-wise enrichment over newly landed rows of ``source``; returns the table path."""
    name = stream_name(table, root)
    target = target or os.path.join(output_root(spark), name)
    run_available(read_stream(spark, root, source, max_files), name,
                  batch_writer(target, transform), checkpoint=checkpoint)
    return target


def api_calls_incremental(spark: SparkSession, root: str, checkpoint: str | None = None,
                          target: str | None = None) -> DataFrame:
    """API-call enrichment over newly landed log entries; equals the batch job over all days."""
    geo = read_table(spark, root, "geoip_blocks")
    path = enrich_incrementally(spark, root, "api_log", "api_calls_incremental",
                                lambda b: conform(al.api_calls(b, geo), API_CALLS),
                                checkpoint, target)
    return read_batches(spark, path, API_CALLS)


def s3_downloads_incremental(spark: SparkSession, root: str, checkpoint: str | None = None,
                             target: str | None = None) -> DataFrame:
    """S3 download enrichment over newly landed log rows, appended to the downloads table."""
    geo = read_table(spark, root, "geoip_blocks")
    catalog = read_table(spark, root, "dicom_files")
    path = enrich_incrementally(spark, root, "s3_log", "s3_downloads_incremental",
                                lambda b: conform(al.s3_downloads(b, catalog, geo), S3_DOWNLOADS),
                                checkpoint, target)
    return read_batches(spark, path, S3_DOWNLOADS)


# ----------------------------------------------------------------- stateful jobs


def on_time(df: DataFrame, event: str, arrival: str, lateness: str) -> DataFrame:
    """Rows that arrived no later than ``lateness`` after their event time."""
    return df.where(F.col(arrival) <= F.col(event) + F.expr(f"INTERVAL {lateness}"))


def landing_page_views_stream(spark: SparkSession, root: str, lateness: str = "1 hour",
                              checkpoint: str | None = None,
                              target: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Landing-page views de-duplicated per minute, address and URL, as a stream.

    Rows arriving more than ``lateness`` after their timestamp are dropped; the
    de-duplication state of a minute is released once the watermark passes it.
    """
    geo = read_table(spark, root, "geoip_blocks")
    log = on_time(read_stream(spark, root, "portal_log", max_files), "timestamp",
                  "receiveTimestamp", lateness)
    r = F.col("httpRequest")
    views = (log.where((r.requestUrl == "/") & (r.requestMethod == "GET"))
             .select(F.date_trunc("minute", "timestamp").alias("rounded_to_minute"),
                     r.remoteIp.alias("remoteIp"), r.requestUrl.alias("requestUrl"))
             .where(is_ipv4(F.col("remoteIp")))
             # A minute starts up to a minute before its requests.
             .withWatermark("rounded_to_minute", f"{lateness} 1 minute")
             .dropDuplicates(["rounded_to_minute", "remoteIp", "requestUrl"]))
    name = stream_name("landing_page_views_stream", root)
    target = target or os.path.join(output_root(spark), name)

    def locate(batch: DataFrame) -> DataFrame:
        return conform(geolocate_collapsed(batch, "remoteIp", geo), LANDING_PAGE_VIEWS)

    run_available(views, name, batch_writer(target, locate),
                  checkpoint=checkpoint)
    return read_batches(spark, target, LANDING_PAGE_VIEWS)


def logins_in_minute(groups: DataFrame) -> DataFrame:
    """Logins from per-(address, minute) lists of candidate requests.

    The list is sorted by time, URL and method and each request is paired with
    the next one, exactly as the batch job's window does within a minute.
    """
    ordered = groups.withColumn("_reqs", F.array_sort("_reqs"))
    paired = ordered.select(
        "remoteIp", "_minute",
        F.explode(F.transform("_reqs", lambda r, i: F.struct(
            r.alias("cur"), F.get(F.col("_reqs"), i + 1).alias("nxt")))).alias("_p"))
    rows = paired.select(
        "remoteIp", "_minute",
        F.col("_p.cur.timestamp").alias("timestamp"),
        F.col("_p.cur.requestUrl").alias("requestUrl"),
        F.col("_p.cur.requestMethod").alias("requestMethod"),
        F.col("_p.nxt.timestamp").alias("leadingRowtimestamp"),
        F.col("_p.nxt.requestUrl").alias("leadingRowrequestUrl"),
        F.col("_p.nxt.requestMethod").alias("leadingRowRequestMethod"))
    return al.logins_from_successors(rows, 3)


def portal_logins_stream(spark: SparkSession, root: str, lateness: str = "1 hour",
                         checkpoint: str | None = None,
                         target: str | None = None, max_files: int | None = None) -> DataFrame:
    """Login detection over the portal log as a stream, per address and clock minute.

    Candidate requests are grouped per (address, minute) under a watermark of
    ``lateness``.  In ``append`` mode a minute is emitted once the watermark
    has passed it, so it can no longer change: the sink only ever holds final
    minutes, with one marker row per emitted group beside its logins.

    The result adds the minutes the watermark has not passed yet (the tail of
    the input so far): they are computed in batch from the source rows from
    the last emitted minute on, leaving out groups already emitted.  That read
    is pruned by time, and the tail is not written, so a later run still emits
    those minutes once they are final.
    """
    geo = read_table(spark, root, "geoip_blocks")
    log = on_time(read_stream(spark, root, "portal_log", max_files), "timestamp",
                  "receiveTimestamp", lateness)
    groups = (al.login_candidates(log).withWatermark("timestamp", lateness)
              .groupBy("remoteIp", F.window("timestamp", "1 minute").alias("_w"))
              .agg(F.collect_list(F.struct("timestamp", "requestUrl", "requestMethod"))
                   .alias("_reqs")))
    name = stream_name("portal_logins_stream", root)
    target = target or os.path.join(output_root(spark), name)

    def emit(batch: DataFrame, batch_id: int) -> None:
        # The emitted groups are computed once; a batch that closes no minute
        # (the first one of a run, for instance) writes nothing.
        g = batch.select("remoteIp", F.col("_w.start").alias("_minute"), "_reqs").persist()
        try:
            if not g.isEmpty():
                write_minutes(g, batch_id)
        finally:
            g.unpersist()

    def write_minutes(g: DataFrame, batch_id: int) -> None:
        found = logins_in_minute(g).distinct()
        logins = conform(geolocate_collapsed(found, "remoteIp", geo), PORTAL_LOGINS)
        logins = logins.withColumn("_minute", F.date_trunc("minute", "timestamp"))
        # One marker row (NULL timestamp) per emitted group records that the
        # minute is final, with or without logins.
        marks = g.select(*[F.col("remoteIp") if f.name == "remoteIp"
                           else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in PORTAL_LOGINS.fields], "_minute")
        (logins.unionByName(marks).write.mode("overwrite")
         .parquet(os.path.join(target, f"batch_id={batch_id}")))

    run_available(groups, name, emit, output_mode="append", checkpoint=checkpoint)
    schema = T.StructType(PORTAL_LOGINS.fields + [T.StructField("_minute", T.TimestampType())])
    emitted = read_batches(spark, target, schema)
    final = emitted.where(F.col("timestamp").isNotNull()).select(*PORTAL_LOGINS.fieldNames())
    last = emitted.agg(F.max("_minute").alias("m")).first()["m"]
    source = on_time(read_table(spark, root, "portal_log"), "timestamp", "receiveTimestamp",
                     lateness)
    if last is not None:
        # Earlier minutes are all final.  An entry cannot land before its request.
        source = source.where((F.col("timestamp") >= F.lit(last))
                              & (F.col("log_date") >= F.lit(last.date())))
        emitted = emitted.where(F.col("_minute") >= F.lit(last))
    open_groups = (al.login_candidates(source)
                   .withColumn("_minute", F.date_trunc("minute", "timestamp"))
                   .join(emitted.select("remoteIp", "_minute").distinct(),
                         ["remoteIp", "_minute"], "left_anti")
                   .drop("_minute"))
    tail = conform(al.logins_from_candidates(open_groups, geo), PORTAL_LOGINS)
    return final.unionByName(tail)


def daily_traffic_stream(spark: SparkSession, root: str, lateness: str = "2 days",
                         checkpoint: str | None = None,
                         target: str | None = None, max_files: int | None = None) -> DataFrame:
    """Daily page views and unique visitors per property and page, as a stream.

    Repeated hits are dropped by id until the watermark passes them, and the rest
    are counted per (property, page, day, visitor); in ``append`` mode a
    visitor-day is emitted once the watermark has passed the day, and its state
    is dropped.  The result adds the
    days still open, computed in batch from the hits from the last emitted day
    on (pruned by time, groups already emitted left out), and totals views and
    visitors per property, page and day.
    """
    hits = on_time(read_stream(spark, root, "page_hits", max_files), "hit_time", "received_at",
                   lateness)
    per_visitor = (hits.where(F.col("event_name") == "page_view")
                   .select("property_id", "page_path", "client_id", "hit_id", "hit_time")
                   .withWatermark("hit_time", lateness)
                   .dropDuplicates(["hit_id", "hit_time"])
                   .groupBy("property_id", "page_path", F.window("hit_time", "1 day").alias("_w"),
                            "client_id")
                   .agg(F.count(F.lit(1)).alias("views")))
    name = stream_name("daily_traffic_stream", root)
    target = target or os.path.join(output_root(spark), name)

    def keep(batch: DataFrame) -> DataFrame:
        return batch.select("property_id", "page_path", F.to_date(F.col("_w.start")).alias("day"),
                            "client_id", "views")

    run_available(per_visitor, name, batch_writer(target, keep), checkpoint=checkpoint)
    emitted = read_batches(spark, target, "property_id string, page_path string, day date, "
                                          "client_id string, views bigint")
    last = emitted.agg(F.max("day").alias("d")).first()["d"]
    source = on_time(read_table(spark, root, "page_hits"), "hit_time", "received_at", lateness)
    if last is not None:
        source = source.where(F.col("hit_time") >= F.lit(last).cast("timestamp"))
    at_risk = emitted if last is None else emitted.where(F.col("day") >= F.lit(last))
    key = ["property_id", "page_path", "day", "client_id"]
    open_days = (source.where(F.col("event_name") == "page_view")
                 .select("property_id", "page_path", F.to_date("hit_time").alias("day"),
                         "client_id", "hit_id").distinct()
                 .groupBy(*key).agg(F.count(F.lit(1)).alias("views"))
                 .join(at_risk.select(*key).distinct(), key, "left_anti"))
    totals = (emitted.unionByName(open_days).groupBy("property_id", "page_path", "day")
              .agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("unique_visitors")))
    return conform(totals, DAILY_PAGE_TRAFFIC)


API_USE_AFTER_LOGIN = ddl_schema(
    "insertId string, timestamp timestamp, remoteIp string, api_calls bigint, first_call_at timestamp, "
    "first_category string")
_LOGIN_CALLS = ddl_schema(
    "insertId string, timestamp timestamp, remoteIp string, call_id string, call_at timestamp, category string")


def calls_after_logins(portal: DataFrame, api: DataFrame, within: str = "1 day",
                       lateness: str = "1 hour") -> DataFrame:
    """Pairs of a login request and a successful API call of the same address up to ``within`` later.

    Takes streams as well as tables; of a stream, rows that arrive more than
    ``lateness`` after their timestamp are dropped, as they are here of a table.
    """
    def once(log: DataFrame) -> DataFrame:
        return log.withWatermark("timestamp", lateness).dropDuplicates(["insertId", "timestamp"])

    logins = once(al.login_requests(on_time(portal, "timestamp", "receiveTimestamp", lateness), ["insertId"]))
    calls = once(al.api_requests(on_time(api, "timestamp", "receiveTimestamp", lateness), ["insertId"]))
    calls = calls.select(F.col("insertId").alias("call_id"), F.col("timestamp").alias("call_at"),
                         F.col("remoteIp").alias("call_ip"), F.col("apiRequestCategory").alias("category"))
    return logins.join(calls, (F.col("remoteIp") == F.col("call_ip")) & (F.col("call_at") >= F.col("timestamp"))
                       & (F.col("call_at") <= F.col("timestamp") + F.expr(f"INTERVAL {within}")))


def api_use_after_login_stream(spark: SparkSession, root: str, within: str = "1 day",
                               lateness: str = "1 hour", checkpoint: str | None = None,
                               target: str | None = None, max_files: int | None = None) -> DataFrame:
    """Portal logins that are followed by API calls of the same address, as a stream.

    Shows who moves on from the portal to the API: one row for each login request
    with a call within the limit, with their number and the first one.
    """
    pairs = calls_after_logins(read_stream(spark, root, "portal_log", max_files),
                               read_stream(spark, root, "api_log", max_files), within, lateness)
    name = stream_name("api_use_after_login_stream", root)
    target = target or os.path.join(output_root(spark), name)
    run_available(pairs, name, batch_writer(target, lambda batch: conform(batch, _LOGIN_CALLS)),
                  checkpoint=checkpoint)
    first = F.min(F.struct("call_at", "call_id", "category"))
    rows = read_batches(spark, target, _LOGIN_CALLS).groupBy("insertId", "timestamp", "remoteIp").agg(
        F.count(F.lit(1)).alias("api_calls"), first.alias("_first"))
    return conform(rows.select("*", F.col("_first.call_at").alias("first_call_at"),
                               F.col("_first.category").alias("first_category")), API_USE_AFTER_LOGIN)
