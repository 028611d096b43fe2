"""Mixing of sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, as often as they may be
taken.  A copy's virtual finish time is the number of words its source has
queued up to and including it, divided by the source's target.  The mix takes
copies in order of finish time until the total budget is used up, so every
source has come equally far towards its target.

The work is done by SQL functions alone.  Queues are summed in slices of the
shuffled order, so that a source with a third of all documents is spread over
thousands of groups; the cut is found from counts per interval of finish time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.tables import read_corpus
from footfall.session import stage

#: Slices of each source's shuffled order: the upper bits of a document's hash.
SLICE_BITS = 12
#: Intervals of virtual finish time up to 1; later copies share as many again.
INTERVALS = 8192

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights=(3.0, 1.0, 2.0), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code-point order,
    null last, get ``weights`` in turn and divide ``share`` times all words by
    them.  No target exceeds ``most`` times its source; what is over goes to
    the others by weight.  Adds ``target`` (double).
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(place, F.lit(len(weights))) + 1)
    full = sizes.withColumn("weight", turn).withColumn("room", most * F.col("source_size"))
    # Sources fill up in order of room for their weight.  While the level that the
    # others would reach without it is above a source's own, that source is full.
    order = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(everywhere)
             - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return full.withColumn("level", level).withColumn("level", F.max("level").over(everywhere)).select(
        "source", "source_size", F.least("room", F.col("level") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights=(3.0, 1.0, 2.0), share: float = 1.5,
                most: int = 2) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Returns one row for each row: ``doc_id``, ``source``, ``mark`` (a
    hash of the id and text), ``size`` (words), ``source_size``, ``target`` (see
    :func:`source_targets`) and ``copies`` (0 to ``most``).

    A null, empty or blank text has no words; it stands in the queue at its
    place without using budget.  Null is a source of its own.  Repeated rows
    finish together.  The order depends on ids and texts only, so reruns agree.
    """
    mark = F.xxhash64("doc_id", "text")
    sized = stage(docs.select(
        "doc_id", "source", mark.alias("mark"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sized = sized.withColumn("slice", F.shiftrightunsigned("mark", 64 - SLICE_BITS))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             weights, share, most)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = stage(slices.withColumn("earlier", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
                   .join(targets.withColumnRenamed("source", "of"), F.col("of").eqNullSafe(F.col("source")))
                   .select(F.col("source").alias("of"), F.col("slice").alias("part"), "earlier",
                           "source_size", "target"), "slices")
    inside = F.sum("size").over(Window.partitionBy("source", "slice").orderBy("mark").rangeBetween(
        Window.unboundedPreceding, Window.currentRow))
    queued = stage(sized.withColumn("inside", inside).join(
        slices, F.col("of").eqNullSafe(F.col("source")) & (F.col("part") == F.col("slice"))).select(
        "doc_id", "source", "mark", "size", "source_size", "target",
        (F.col("earlier") + F.col("inside")).alias("queued")), "queued")
    finishes = [F.when(F.col("target") > 0, (F.col("queued") + turn * F.col("source_size"))
                       / F.col("target")) for turn in range(most)]
    time, last = _cut(queued.select("size", "mark", F.explode(F.array(*finishes)).alias("finish")),
                      share * (slices.groupBy("of").agg(F.max("source_size").alias("n"))
                               .agg(F.sum("n")).first()[0] or 0))
    taken = [F.coalesce((f < time) | ((f == time) & (F.col("mark") <= last)), F.lit(False)).cast("int")
             for f in finishes]
    return queued.withColumn("copies", sum(taken[1:], taken[0])).drop("queued")


def _cut(queue: DataFrame, budget: float) -> tuple[float, int]:
    """Finish time and mark of the last copy within the budget."""
    interval = F.floor(F.least("finish", F.lit(2.0)) * INTERVALS)
    counts = queue.where("finish is not null").groupBy(interval.alias("interval")).agg(
        F.sum("size").alias("n"))
    total = F.sum("n").over(Window.orderBy("interval"))
    over = counts.withColumn("total", total).where(F.col("total") > budget).orderBy("interval").first()
    if over is None:
        return float("inf"), 0
    # One interval holds the cut; its copies are summed one by one.
    used = F.sum("size").over(Window.orderBy("finish", "mark")) + (over.total - over.n)
    last = queue.where(interval == over.interval).withColumn("used", used).where(
        F.col("used") <= budget).orderBy(F.desc("finish"), F.desc("mark")).first()
    return (last.finish, last.mark) if last else (over.interval / INTERVALS, -1 << 63)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    taken = mix_sources(docs, **options).where("copies > 0").select(
        F.col("mark").alias("_mark"), F.col("source").alias("_source"), F.col("copies").alias("_copies")).distinct()
    # The rows travel as one column, so that theirs can have any names.
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.xxhash64("doc_id", "text").alias("_own"))
    same = (F.col("_own") == F.col("_mark")) & F.col("_row.source").eqNullSafe(F.col("_source"))
    return rows.hint("merge").join(taken, same).select(
        "_row", F.explode(F.sequence(F.lit(1), "_copies"))).select("_row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of every document of the whole ``documents`` table in a mix of its sources."""
    return mix_sources(read_corpus(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
