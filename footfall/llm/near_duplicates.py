"""Groups of near-duplicate documents, by MinHash with tensored banding.

A document's set holds its distinct runs of a few lower-cased words; two
documents are linked when the Jaccard similarity of their sets reaches a
threshold.  Classic banding needs a new group of MinHash values for every hash
table.  Here each table's key is a pair of one group from a left and one from a
right collection, so 14 + 14 groups of three values serve 196 tables.  Two sets
of similarity 0.8 miss every table with a probability under 1 in 10,000.

Documents that meet in a table only become candidates.  Candidates that hang
together form a family, and inside a family every pair is checked on the full
sets, in blocks, so that no task holds a whole large family and no pair is
written out.  Of the links found, a task returns one for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.components import connected_components
from footfall.llm.tables import read_corpus
from footfall.llm.words import chunks, distinct_in_rows, mix, shingles, words_of
from footfall.session import stage

#: Groups in each collection, and MinHash values in a group.
GROUPS, VALUES = 14, 3
#: Pairs of similar sets share far more tables than this; chance pairs seldom do.
TABLES_SHARED = 4
#: Documents of a family that a task compares with as many others.
BLOCK = 400

_FACTORS = mix(np.arange(1, 2 * GROUPS * VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def near_duplicates(docs: DataFrame, size: int = 2, percent: int = 80) -> DataFrame:
    """Near-duplicate group of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``size``
    is the number of words in a run and ``percent`` the least similarity of a
    link.  Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles``
    (size of its set), ``component_id`` (smallest id reachable over links) and
    ``kept`` (true for one document of each group, the one with that id).

    A text with fewer words than ``size`` has its whole sequence as its set. A
    null, empty or blank text has an empty set and no links.  Rows that repeat
    a ``doc_id`` count as one document with the links of all their texts.  Rows
    without ``doc_id`` are kept, with a null ``component_id``.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stage(docs.mapInArrow(
        lambda batches: _signatures(batches, size),
        "doc_id long, n_shingles long, set_a long, set_b long, left array<long>, right array<long>"),
        "signatures")
    # One node for all documents with the same set.
    real = signed.where("doc_id is not null and n_shingles > 0")
    nodes = stage(real.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node")), "nodes")
    first = real.join(nodes.withColumnRenamed("node", "doc_id"), ["doc_id", "set_a", "set_b"])
    families = connected_components(_candidates(first.dropDuplicates(["doc_id", "set_a", "set_b"])))
    links = _linked(docs, families, size, percent)
    # An id that comes with several texts ties their sets together.
    several = real.groupBy("doc_id").agg(F.min("set_a").alias("a"), F.max("set_a").alias("b"))
    repeated = real.join(several.where("a < b").select("doc_id"), "doc_id").join(
        nodes, ["set_a", "set_b"]).select("doc_id", "node")
    groups = connected_components(links.union(repeated))
    ids = nodes.join(groups, "node", "left").select(
        "set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    return signed.join(stage(ids, "groups"), ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        (F.col("doc_id").isNull() | F.col("component_id").isNull()
         | (F.col("component_id") == F.col("doc_id"))).alias("kept"))


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Size and fingerprint of each document's set, and its two MinHash collections."""
    for batch in chunks(batches):
        values, bounds = distinct_in_rows(*shingles(words_of(batch["text"], lower=True), size))
        count = np.diff(bounds)
        some = np.flatnonzero(count)
        groups = np.zeros((2 * GROUPS, batch.num_rows), np.uint64)
        prints = np.zeros((2, batch.num_rows), np.uint64)
        if len(some):
            at = bounds[:-1][some]
            for group in range(2 * GROUPS):
                key = np.full(len(some), group, np.uint64)
                for factor in _FACTORS[group * VALUES:(group + 1) * VALUES]:
                    key = mix(key * factor + np.minimum.reduceat(values * factor, at))
                groups[group, some] = key
            prints[0, some] = np.add.reduceat(mix(values + np.uint64(1)), at)
            prints[1, some] = np.add.reduceat(mix(values ^ _FACTORS[0]), at)
        rows = np.arange(0, GROUPS * batch.num_rows + 1, GROUPS, dtype=np.int32)
        half = [pa.ListArray.from_arrays(rows, part.T.ravel().view(np.int64))
                for part in (groups[:GROUPS], groups[GROUPS:])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(count), *map(pa.array, prints.view(np.int64)), *half],
            ["doc_id", "n_shingles", "set_a", "set_b", "left", "right"])


def _candidates(signed: DataFrame) -> DataFrame:
    """Links that join all documents meeting in a table, without writing all pairs."""
    halves = signed.select("doc_id", F.explode("left").alias("half"))
    # Only where a left group is shared can one of its tables be.
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    places = stage(halves.join(shared, "half").join(signed.select("doc_id", "right"), "doc_id").select(
        "doc_id", "half", F.explode("right").alias("other")).select(
        "doc_id", F.xxhash64("half", "other").alias("place")), "places")
    met = stage(places.groupBy("place").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("n > 1"), "met")
    pairs = met.where("n = 2").groupBy("high", "low").count().where(
        F.col("count") >= TABLES_SHARED).select("high", "low")
    stars = places.join(met.where("n > 2").select("place", "low"), "place").select(
        F.col("doc_id").alias("high"), "low").distinct()
    return pairs.union(stars)


def _linked(docs: DataFrame, families: DataFrame, size: int, percent: int) -> DataFrame:
    """Links inside families, confirmed on full sets."""
    families = stage(families, "families")
    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    units = stage(families.join(blocks, "component").select(
        F.col("node").alias("doc_id"), "component", own.alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "doc_id", F.xxhash64("component", F.least("own", "other"),
                             F.greatest("own", "other")).alias("unit")), "units")
    # The members of families grow with the corpus: the join is the same at every size.
    return docs.hint("merge").join(units, "doc_id").repartition("unit").sortWithinPartitions("unit").mapInArrow(
        lambda batches: _compare(batches, size, percent), "high long, low long")


def _compare(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """For each document of a unit, the smallest id that links inside the unit lead to."""
    for unit in units_of(batches, "unit"):
        values, ids = [], []
        for part in chunks(iter(unit)):
            found, bounds = distinct_in_rows(*shingles(words_of(part["text"], lower=True), size))
            values += np.split(found, bounds[1:-1])
            ids.append(part["doc_id"].to_numpy())
        ids = np.concatenate(ids)
        linked = similar(values, percent)
        label = ids.copy()
        while True:
            lower = np.where(linked, label, np.iinfo(np.int64).max).min(axis=1)
            lower = np.minimum(lower, label)
            if (lower == label).all():
                break
            label = lower
        moved = label < ids
        if moved.any():
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(label[moved])],
                                             ["high", "low"])


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets reach a Jaccard similarity of ``percent`` hundredths."""
    sizes = np.array([len(s) for s in sets], np.int64)
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.where(count > 1, np.cumsum(count > 1) - 1, -1)  # others are in no intersection
    column = number[column]
    row, column = row[column >= 0], column[column >= 0]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 4096
    for low in range(0, int(number.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, (low, low + width))
        part = np.zeros((len(sets), width), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        part = part[:, :column[b - 1] - low + 1]
        common += part @ part.T
    common = common.astype(np.int64)
    return (100 * common >= percent * (sizes[:, None] + sizes - common)) & (common > 0)


def units_of(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[list[pa.RecordBatch]]:
    """Runs of rows with one value of ``column``, from rows that are sorted by it."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[column].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and keys[a] != last:
                yield held
                held = []
            held.append(batch.slice(a, b - a))
            last = keys[a]
    if held:
        yield held


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: runs of two words, 80 %."""
    return near_duplicates(read_corpus(spark, root, "documents"))
