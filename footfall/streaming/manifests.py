"""File requests that follow the download of a cohort manifest, kept up to date as logs arrive.

A file request may land long after the manifest download it follows, or before it,
and always counts.  No watermark can promise that, so what has arrived is kept in a
table by day instead of in the stream's state.  Each batch counts only the pairs that
it completes: new manifest downloads with all file requests so far, and earlier ones
with new file requests.  The counts of all batches add up to the result.

Both tables have one folder per batch.  A batch that is replayed after a failure reads
only earlier folders and replaces its own, so nothing is counted twice.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.text import first_extract
from footfall.plans.access_logs import MANIFEST_ID_PATTERNS, is_manifest_download
from footfall.plans.rollups import gcs_served, s3_served
from footfall.session import output_root
from footfall.sources.sinks import conform
from footfall.sources.typing import ddl_schema
from footfall.streaming.incremental import (
    FILES_PER_BATCH, on_time, read_batches, read_stream, run_available, stream_name)

MANIFEST_DOWNLOADS = ddl_schema(
    "insertId string, timestamp timestamp, remoteIp string, cohort_id string, files bigint, "
    "served_bytes bigint, first_file_at timestamp")
_ARRIVALS = "log string, id string, time timestamp, ip string, cohort_id string, bytes bigint, day date, batch_id int"
_MANIFEST = ("id", "time", "ip", "cohort_id")


def arrivals(portal: DataFrame, storage: DataFrame, s3: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Manifest downloads (``log`` is ``portal``) and file requests of both clouds, row by row.

    Manifest downloads that landed more than ``lateness`` after their time are left
    out, and so are all rows without an address.
    """
    request = F.col("httpRequest")
    manifests = on_time(portal, "timestamp", "receiveTimestamp", lateness).where(
        is_manifest_download(request.requestUrl)).select(
        F.lit("portal").alias("log"), F.col("insertId").alias("id"), F.col("timestamp").alias("time"),
        request.remoteIp.alias("ip"), first_extract(request.requestUrl, MANIFEST_ID_PATTERNS).alias("cohort_id"),
        F.lit(None).cast("long").alias("bytes"))
    nothing = F.lit(None).cast("string").alias("cohort_id")
    gcs = gcs_served(storage).select(
        F.lit("gcs").alias("log"), F.col("s_request_id").alias("id"), "time", F.col("c_ip").alias("ip"), nothing,
        F.col("sc_bytes").alias("bytes"))
    aws = s3_served(s3).select(
        F.lit("s3").alias("log"), F.col("request_id").alias("id"), "time", F.col("remote_ip").alias("ip"), nothing,
        F.col("bytes_sent").alias("bytes"))
    return manifests.unionByName(gcs).unionByName(aws).where(F.trim("ip") != "").withColumn("day", F.to_date("time"))


def files_after(manifests: DataFrame, files: DataFrame) -> DataFrame:
    """``files``, ``served_bytes`` and ``first_file_at`` of the day from each manifest download on.

    Downloads and file requests of a busy address are never paired one by one.  The day
    is put together from 23 whole hours and 59 whole minutes, whose sums are joined, and
    from parts of its first and last minute, where running sums are read off.
    """
    def minute(time: str):
        return F.expr(f"unix_micros({time}) div 60000000")

    sums = (F.sum("files").alias("files"), F.sum("bytes").alias("bytes"), F.min("first").alias("first"))
    files = files.select("ip", "time", minute("time").alias("slot"), F.lit(1).cast("long").alias("files"),
                         F.coalesce("bytes", F.lit(0).cast("long")).alias("bytes"), F.col("time").alias("first"))
    manifests = manifests.select(F.struct(*_MANIFEST).alias("manifest"), "ip", "time", minute("time").alias("start"))

    edges = manifests.select("manifest", "ip", F.inline(F.array(
        F.struct("time", F.col("start").alias("slot"), F.lit(True).alias("opens")),
        F.struct((F.col("time") + F.expr("INTERVAL 24 HOURS")).alias("time"),
                 (F.col("start") + 1440).alias("slot"), F.lit(False).alias("opens")))))
    within = Window.partitionBy("ip", "slot")
    so_far, from_here = [within.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
                         for order in (F.asc("time"), F.desc("time"))]
    parts = files.unionByName(edges, allowMissingColumns=True).select("manifest", *[
        F.when(F.col("opens"), F.expr(f"{how}({name})").over(from_here)).otherwise(
            F.expr(f"{how}({name})").over(so_far)).alias(name)
        for how, name in (("sum", "files"), ("sum", "bytes"), ("min", "first"))]).where("manifest is not null")

    minutes = files.groupBy("ip", "slot").agg(*sums).withColumn("width", F.lit(1))
    hours = minutes.groupBy("ip", F.expr("slot div 60").alias("slot")).agg(*sums).withColumn("width", F.lit(60))
    # Minutes up to the next full hour; the others stand 23 hours later, before the last minute.
    whole = F.expr("""concat(
        transform(sequence(1, 59), k -> struct(1 as width,
            start + k + if((start + k) div 60 > start div 60, 1380, 0) as slot)),
        transform(sequence(1, 23), k -> struct(60 as width, start div 60 + k as slot)))""")
    spans = manifests.select("manifest", "ip", F.inline(whole)).join(
        minutes.unionByName(hours), ["ip", "width", "slot"])
    return parts.unionByName(spans.select(*parts.columns)).groupBy("manifest").agg(*sums).select(
        F.col("manifest.id").alias("insertId"), F.col("manifest.time").alias("timestamp"),
        F.col("manifest.ip").alias("remoteIp"), F.col("manifest.cohort_id").alias("cohort_id"),
        F.coalesce("files", F.lit(0)).alias("files"), F.coalesce("bytes", F.lit(0)).alias("served_bytes"),
        F.col("first").alias("first_file_at"))


def manifest_downloads_stream(spark: SparkSession, root: str, checkpoint: str | None = None,
                              target: str | None = None, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Whether users who download a cohort manifest fetch files from either cloud within a day.

    One row per manifest download with the file requests of the same address up to 24
    hours later.  Files of the logs can land in any order; ``max_files`` of each log make
    a batch.
    """
    logs = [read_stream(spark, root, log, max_files) for log in ("portal_log", "storage_log", "s3_log")]
    name = stream_name("manifest_downloads_stream", root)
    target = target or os.path.join(output_root(spark), name)
    kept, counts = os.path.join(target, "arrivals"), os.path.join(target, "counts")

    def count(batch: DataFrame, batch_id: int) -> None:
        days = {row.day for row in batch.select("day").distinct().collect()}  # calendar days, not rows
        near = sorted({day + dt.timedelta(days=n) for day in days for n in (-1, 0, 1)})
        if not days:
            return
        before = read_batches(spark, kept, _ARRIVALS).where(
            (F.col("batch_id") < batch_id) & F.col("day").isin(near))
        key = ["log", "id", "time"]
        folder = os.path.join(kept, f"batch_id={batch_id}")
        fresh = batch.dropDuplicates(key).join(before.select(*key), key, "left_anti")
        # Few files for each day, and several tasks for a day with many rows.
        fresh.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(folder)
        new = read_batches(spark, kept, _ARRIVALS).where(F.col("batch_id") == batch_id)
        manifest = F.col("log") == "portal"
        found = files_after(new.where(manifest), before.unionByName(new).where(~manifest))
        if batch_id:
            found = found.unionByName(files_after(before.where(manifest), new.where(~manifest)).where("files > 0"))
        found.write.mode("overwrite").parquet(os.path.join(counts, f"batch_id={batch_id}"))

    run_available(arrivals(*logs), name, count, checkpoint=checkpoint)
    return conform(read_batches(spark, counts, MANIFEST_DOWNLOADS).groupBy(
        "insertId", "timestamp", "remoteIp", "cohort_id").agg(
        F.sum("files").alias("files"), F.sum("served_bytes").alias("served_bytes"),
        F.min("first_file_at").alias("first_file_at")), MANIFEST_DOWNLOADS)
