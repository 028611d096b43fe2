"""Writers for output tables.

Output tables are Parquet folders under ``footfall.session.output_root``, apart
for each input folder.  Every run writes a folder of its own,
``<table>/run=<time>`` or, for one day of a daily table,
``<table>/day=<day>/run=<time>``, so a result that somebody still reads stays as
it is.  The newest finished run is the one that counts: :func:`read_output` reads
it per day, so rerunning or restarting a day replaces that day and never
duplicates it, even when the new result is empty.  A backfill writes all its days in
one run, ``<table>/days=<first>.<last>/run=<time>``, which replaces each of them.  Older runs are left to the
retention rules of the shared folder.  The columns are cast and ordered to the
declared output before writing, so readers always see the same schema.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.session import output_root
from footfall.sources.tables import as_date, source_id


def table_dir(spark: SparkSession, root: str, table: str) -> str:
    """Folder of the output table made from the input tables under ``root``."""
    return os.path.join(output_root(spark), source_id(root), table)


def new_run(spark: SparkSession, root: str, table: str, day=None, partition: str = "day") -> str:
    """Path for a new run of a table, or of one of its days; nothing is created yet."""
    folder = table_dir(spark, root, table)
    if day is not None:
        folder = os.path.join(folder, f"{partition}={as_date(day).isoformat()}")
    now = dt.datetime.now(dt.timezone.utc)
    return os.path.join(folder, f"run={now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}")


def newest_runs(spark: SparkSession, root: str, table: str) -> list[str]:
    """The newest finished run of a table, or of each of its days.

    A run over several days stands under ``days=<first>.<last>`` and counts for each of
    them, also for those that it has no rows of.
    """
    folder = table_dir(spark, root, table)
    jvm = spark.sparkContext._jvm
    newest: dict[str, tuple[str, str | None]] = {}
    for pattern in ("run=*/_SUCCESS", "*=*/run=*/_SUCCESS"):
        path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{pattern}")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for found in fs.globStatus(path) or ():
            run = found.getPath().getParent()
            kept = run.getParent().getName()
            if kept.startswith("days="):
                held = {day.getPath().getName() for day in fs.listStatus(run)}
                days = {f"day={day}": day for day in days_between(*kept[len("days="):].split("."))}
                runs = {day: f"{run.toString()}/{day}" if day in held else None for day in days}
            else:
                runs = {kept: run.toString()}
            for day, place in runs.items():
                newest[day] = max(newest.get(day, ("", None)), (run.getName(), place), key=lambda r: r[0])
    return sorted(place for _, place in newest.values() if place)


def read_output(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """An output table as its newest runs left it; no rows if it was never written."""
    runs = newest_runs(spark, root, table)
    return spark.read.schema(schema).parquet(*runs) if runs else spark.createDataFrame([], schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast and order columns to a declared schema."""
    return df.select(*conform_columns(df, schema))


def conform_columns(df: DataFrame, schema: T.StructType) -> list[Column]:
    """The columns of ``df`` that a declared schema names, cast to its types."""
    return [df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _counted(df: DataFrame, path: str) -> int:
    """Write and return the number of rows, observed during the write itself."""
    seen = Observation("rows_written")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return int(seen.get["rows"])


def write_day(df: DataFrame, root: str, table: str, day, partition: str = "day") -> DataFrame:
    """Replace one day of a daily table and return that day as written."""
    return _written(df, new_run(df.sparkSession, root, table, day, partition))


def replace_table(df: DataFrame, root: str, table: str) -> DataFrame:
    """Rebuild a whole table and return it as written."""
    return _written(df, new_run(df.sparkSession, root, table))


def append_rows(df: DataFrame, root: str, table: str) -> None:
    """Plain append, for callers that manage their own keys."""
    df.write.mode("append").parquet(table_dir(df.sparkSession, root, table))


def write_day_counted(df: DataFrame, root: str, table: str, day, partition: str = "day") -> int:
    """Replace one day of a daily table and return the number of rows written."""
    return _counted(df, new_run(df.sparkSession, root, table, day, partition))


def replace_table_counted(df: DataFrame, root: str, table: str) -> int:
    """Rebuild a whole table and return the number of rows written."""
    return _counted(df, new_run(df.sparkSession, root, table))


def days_between(first, last) -> list[dt.date]:
    """All days from ``first`` to ``last``, both included."""
    first, last = as_date(first), as_date(last)
    return [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]


def write_days(df: DataFrame, root: str, table: str, first, last, newest: str | None = None,
               unfold: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Replace the days ``first`` to ``last`` of a daily table in one run; returns them as written.

    The column ``day`` tells where a row belongs.  A day without rows ends up empty.
    Days are dealt out in parts of about equal size, a large day to several tasks, and
    each file is sorted newest first by the column ``newest``.  ``unfold`` turns the dealt
    and sorted rows into those of the table, where these are many more or much larger.
    """
    spark = df.sparkSession
    folder = os.path.join(table_dir(spark, root, table), f"days={as_date(first)}.{as_date(last)}")
    now = dt.datetime.now(dt.timezone.utc)
    path = os.path.join(folder, f"run={now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}")
    order = [F.col("day")] + ([F.col(newest).desc()] if newest else [])
    rows = df.hint("rebalance", F.col("day")).sortWithinPartitions(*order)
    if unfold is not None:
        rows = unfold(rows)
    rows.write.partitionBy("day").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_all(tasks: Iterable[tuple[str, Callable[[], Any]]], workers: int = 8) -> list[tuple[str, Any]]:
    """Run independent write tasks concurrently; Spark schedules their jobs side by side.

    Each task writes its own table and returns its row count or path; the first failure
    is raised after the others finish, and rerunning replaces what was written.
    """
    tasks = list(tasks)
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [(name, pool.submit(task)) for name, task in tasks]
        return [(name, future.result()) for name, future in futures]
