"""Readers for the input tables.

Each table is a Parquet dataset ``<root>/<name>.parquet`` (a file or a folder of
files, optionally partitioned).  Readers apply the declared schema; filters and
projections that callers add afterwards are pushed into the scan by Catalyst.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import prepare
from footfall.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def source_id(root: str) -> str:
    """Short name of an input folder, for what is kept apart per input folder."""
    # A URI names the same folder from everywhere; a local path may be relative.
    source = root.rstrip("/") if "://" in root else os.path.abspath(root)
    return hashlib.sha1(source.encode()).hexdigest()[:12]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema.

    Days are UTC days, so the session is pinned to UTC before any read.
    """
    prepare(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_range(ts: Column, day) -> Column:
    """``ts`` falls on the UTC day ``day``, written as a range so it reaches the scan."""
    return days_range(ts, day, day)


def days_range(ts: Column, first, last) -> Column:
    """``ts`` falls on one of the UTC days ``first`` to ``last``."""
    end = as_date(last) + dt.timedelta(days=1)
    return (ts >= F.lit(as_date(first)).cast("timestamp")) & (ts < F.lit(end).cast("timestamp"))


def read_log_shard(spark: SparkSession, root: str, name: str, day) -> DataFrame:
    """One daily shard of a request log (rows that landed on ``day``)."""
    return read_table(spark, root, name).where(F.col("log_date") == F.lit(as_date(day)))


def read_log_days(spark: SparkSession, root: str, name: str, start, end) -> DataFrame:
    """Daily shards ``start`` through ``end`` of a request log (a backfill range)."""
    return read_table(spark, root, name).where(
        F.col("log_date").between(F.lit(as_date(start)), F.lit(as_date(end))))


#: Log entries land within this many days of their request.
LANDING_DAYS = 7


def latest_traffic_day(spark: SparkSession, root: str) -> dt.date:
    """The most recent UTC day with portal traffic: the default run date.

    Daily jobs measure "yesterday"; on landed data that is the last day that
    has requests.  Only the newest shards are read: an entry cannot land before
    its request, nor more than :data:`LANDING_DAYS` after it.
    """
    log = read_table(spark, root, "portal_log")
    newest = log.agg(F.max("log_date")).first()[0]
    if newest is not None:
        log = log.where(F.col("log_date") >= F.lit(newest - dt.timedelta(days=LANDING_DAYS)))
    day = log.agg(F.max(F.to_date("timestamp"))).first()[0]
    if day is None:
        raise ValueError(f"no portal traffic under {root}")
    return day


def resolve_day(spark: SparkSession, root: str, day) -> dt.date:
    return latest_traffic_day(spark, root) if day is None else as_date(day)
