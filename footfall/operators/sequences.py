"""Ordered-neighbour operators: the next (or previous) row of the same entity.

A window partitioned only by an entity key puts all rows of a busy entity (a
monitoring address, a bot client) into one task.  These operators always
partition the row-level window by ``keys + bucket``, where ``bucket`` is a time
bucket such as the clock minute or hour, so a single task never holds more
than one bucket of one entity.

When the neighbour may lie in another bucket, only the first or last row of
each bucket needs it.  Those rows are patched from a small table with one row
per (entity, bucket): its first and last row.  A window over that table is
bounded by the number of buckets an entity is active in, not by its rows.  The
result equals a window over ``keys`` alone, provided ``bucket`` never
decreases along ``order``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def next_in_bucket(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                   values: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add ``prefix + v``: ``v`` of the next row in the same (keys, bucket)."""
    w = Window.partitionBy(*keys, bucket).orderBy(*_cols(order))
    return df.withColumns({prefix + v: F.lead(v).over(w) for v in values})


def next_within(df: DataFrame, keys: Sequence[str], time: str, order: Sequence[str],
                values: Sequence[str], seconds: int, prefix: str = "next_") -> DataFrame:
    """Add ``prefix + v``: ``v`` of the next row of the same ``keys``, if it is close.

    ``order`` starts with ``time``.  The next row is found wherever it follows
    within ``seconds`` whole seconds; a later one may be given as NULL.  Rows are
    dealt out by time slots of a minute or more, and those at the start of a slot
    are also shown to the slot before, so one pass and one window suffice.
    """
    length = max(60, seconds + 1)
    second = F.unix_seconds(F.col(time))
    copies = F.when(F.pmod(second, F.lit(length)) <= seconds, F.array(F.lit(0), F.lit(1)))
    shown = df.select("*", F.explode(F.coalesce(copies, F.array(F.lit(0)))).alias("_ahead"))
    shown = shown.withColumn("_slot", F.floor(second / length) - F.col("_ahead"))
    return (next_in_bucket(shown, keys, "_slot", order, values, prefix)
            .where(F.col("_ahead") == 0).drop("_ahead", "_slot"))


def next_across_buckets(df: DataFrame, keys: Sequence[str], bucket: str,
                        order: Sequence[str], values: Sequence[str],
                        prefix: str = "next_") -> DataFrame:
    """Add ``prefix + v``: ``v`` of the next row of the same ``keys`` in ``order``.

    Exact, with windows bounded by one bucket of one entity (see module doc).
    """
    w = Window.partitionBy(*keys, bucket).orderBy(*_cols(order))
    fields = list(dict.fromkeys([*order, *values]))
    rows = df.withColumns({prefix + v: F.lead(v).over(w) for v in values}).withColumn(
        "_is_last", F.lead(F.lit(1)).over(w).isNull())
    firsts = df.groupBy(*keys, bucket).agg(F.min(F.struct(*fields)).alias("_first"))
    wb = Window.partitionBy(*keys).orderBy(bucket)
    follow = (firsts.withColumn("_following", F.lead("_first").over(wb))
              .where(F.col("_following").isNotNull()).select(*keys, bucket, "_following"))
    # The window has dealt out and sorted the rows as a merge join needs them, so all of them
    # pass through it; picking out the last ones would compute the window twice.
    return rows.join(follow.hint("merge"), [*keys, bucket], "left").select(*df.columns, *[
        F.when(F.col("_is_last"), F.col(f"_following.{v}")).otherwise(F.col(prefix + v)).alias(prefix + v)
        for v in values])


def previous_across_buckets(df: DataFrame, keys: Sequence[str], bucket: str,
                            order: Sequence[str], values: Sequence[str],
                            prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v``: ``v`` of the previous row of the same ``keys`` in ``order``."""
    w = Window.partitionBy(*keys, bucket).orderBy(*_cols(order))
    fields = list(dict.fromkeys([*order, *values]))
    rows = df.withColumns({prefix + v: F.lag(v).over(w) for v in values}).withColumn(
        "_is_first", F.lag(F.lit(1)).over(w).isNull())
    lasts = df.groupBy(*keys, bucket).agg(F.max(F.struct(*fields)).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy(bucket)
    before = (lasts.withColumn("_preceding", F.lag("_last").over(wb))
              .select(*keys, bucket, "_preceding"))
    inner = rows.where(~F.col("_is_first")).drop("_is_first")
    first = (rows.where(F.col("_is_first")).drop("_is_first", *[prefix + v for v in values])
             .join(before, [*keys, bucket], "left")
             .withColumns({prefix + v: F.col(f"_preceding.{v}") for v in values})
             .drop("_preceding"))
    return inner.unionByName(first)
