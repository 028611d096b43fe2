"""Ranked search of all documents for many text items at once, sharing their common parts.

Items are long queries that share many words.  Pairs of terms that several items
hold are found first, then pairs of such pairs, and so on: a graph in which every
shared term set is one node.  For some documents at a time, each node's partial
scores are computed once from the two nodes below it, and an item's score is the
sum of the few nodes that make it up.

All scores are whole numbers, so sums do not depend on their order.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.tables import read_corpus
from footfall.llm.words import chunks, words_of
from footfall.session import stage

#: Words of the items that are searched for in one pass over the documents.
BLOCK_WORDS = 1_000_000
#: Partial scores held at once inside a task.
CELLS = 4 << 20
#: Tasks' best documents are ranked in so many parts before the last ranking.
PARTS = 1000
_LAST = (1 << 63) - 1


class SharedTerms(NamedTuple):
    """Items as sums over a graph of shared term sets."""

    terms: np.ndarray    #: hashes of all terms, ascending: the first nodes
    levels: list[tuple[np.ndarray, np.ndarray]]  #: further nodes, each the sum of two earlier ones
    parts: np.ndarray    #: nodes that make up the items, item after item
    bounds: np.ndarray   #: where each item's begin, and the end


def search(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` highest-scoring documents of every item, among all documents.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z are
    folded.  A document scores for each term of the item, repeats included, by how
    often it holds the term, how rare the term is and how long the document is.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``; other
    columns are ignored.  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and
    ``score`` (above 0); equal scores rank by ``doc_id``, rows without one last.  An
    item or document that is null, empty or has no term is in no result.  Every row
    of ``docs`` is a document of its own.  Rows of ``items`` with one ``item_id`` are
    one item with all their different texts.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.where("text is not null").groupBy(F.col("item_id").cast("long")).agg(
        F.concat_ws("\n", F.sort_array(F.collect_set("text"))).alias("text"))
    blocks, ids, words, held = [], [], [], 0
    for item in items.toLocalIterator():
        found = words_of(pa.array([item.text]), plain=True).hash
        if not len(found):
            continue
        if held and held + len(found) > BLOCK_WORDS:
            blocks.append(stage(_ranked(docs, ids, words, best), "ranked"))
            ids, words, held = [], [], 0
        ids.append(item.item_id)
        words.append(found)
        held += len(found)
    result = _ranked(docs, ids, words, best)
    for block in blocks:
        result = result.union(block)
    return result


def shared_terms(items: list[np.ndarray]) -> SharedTerms:
    """Find the term sets that items share; ``items`` holds the hashes of each one's words."""
    terms = np.unique(np.concatenate([*items, np.zeros(0, np.uint64)]))
    lists = [np.searchsorted(terms, item).tolist() for item in items]
    nodes, levels = len(terms), []
    while True:
        # Frequent nodes first, so that items with common terms have them side by side.
        often = Counter(node for nodes_of in lists for node in set(nodes_of))
        lists = [sorted(nodes_of, key=lambda node: (-often[node], node)) for nodes_of in lists]
        pairs = Counter(pair for nodes_of in lists for pair in set(zip(nodes_of, nodes_of[1:])))
        made: dict[tuple[int, int], int] = {}
        for i, nodes_of in enumerate(lists):
            left, at = [], 0
            while at < len(nodes_of):
                pair = tuple(nodes_of[at:at + 2])
                if pairs[pair] > 1:
                    left.append(made.setdefault(pair, nodes + len(made)))
                    at += 2
                else:
                    left.append(nodes_of[at])
                    at += 1
            lists[i] = left
        if not made:
            break
        levels.append(tuple(np.array(side) for side in zip(*made)))
        nodes += len(made)
    return SharedTerms(terms, levels, np.array([node for nodes_of in lists for node in nodes_of], np.int64),
                       np.cumsum([0, *map(len, lists)]))


def item_scores(shared: SharedTerms, partial: np.ndarray) -> np.ndarray:
    """Scores of all items (rows) from those of all terms (rows), for some documents (columns)."""
    size = len(shared.terms) + sum(len(low) for low, _ in shared.levels)
    scores = np.empty((size, partial.shape[1]), np.int64)
    scores[:len(partial)] = partial
    done = len(partial)
    for a, b in shared.levels:
        np.add(scores[a], scores[b], out=scores[done:done + len(a)])
        done += len(a)
    return np.stack([scores[shared.parts[a:b]].sum(axis=0)
                     for a, b in zip(shared.bounds[:-1], shared.bounds[1:])])


def _ranked(docs: DataFrame, ids: list[int | None], words: list[np.ndarray], best: int) -> DataFrame:
    """Rank all documents for the items with these ids and word hashes."""
    shared = shared_terms(words)
    counts = {row.term: row.n for row in docs.mapInArrow(
        lambda batches: _counts(batches, shared.terms), "term long, n long")
        .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    documents, length = counts.pop(-1, 0), counts.pop(-2, 0)
    weight = np.zeros(len(shared.terms), np.int64)
    for term, n in counts.items():
        weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
    tops = docs.mapInArrow(
        lambda batches: _best(batches, ids, shared, weight, documents, length, best),
        "part int, item_id long, doc_id long, score long")
    order = F.desc("score"), F.asc_nulls_last("doc_id")
    for keys in (["item_id", "part"], ["item_id"]):
        tops = tops.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(
            F.col("rank") <= best)
    return tops.select("item_id", "rank", "doc_id", "score")


def _postings(batch: pa.RecordBatch, terms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Length of each row in terms; row, number and count of each of the ``terms`` in it."""
    words = words_of(batch["text"], plain=True)
    at = np.searchsorted(terms, words.hash)
    at[at == len(terms)] = 0
    known = np.flatnonzero(terms[at] == words.hash) if len(terms) else np.zeros(0, np.int64)
    row = np.searchsorted(words.first, known, "right") - 1
    place, count = np.unique(row * max(1, len(terms)) + at[known], return_counts=True)
    return np.diff(words.first), *np.divmod(place, max(1, len(terms))), count


def _counts(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents with each term; under -1 those with any, under -2 the terms of all."""
    holding, documents, length = np.zeros(len(terms), np.int64), 0, 0
    for batch in chunks(batches):
        size, _, term, _ = _postings(batch, terms)
        holding += np.bincount(term, minlength=len(terms))
        documents += int((size > 0).sum())
        length += int(size.sum())
    some = np.flatnonzero(holding)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(some, [-1, -2])), pa.array(np.append(holding[some], [documents, length]))],
        ["term", "n"])


def _best(batches: Iterator[pa.RecordBatch], ids: list[int | None], shared: SharedTerms, weight: np.ndarray,
          documents: int, length: int, best: int) -> Iterator[pa.RecordBatch]:
    """The task's best documents of every item."""
    nodes = len(shared.terms) + sum(len(low) for low, _ in shared.levels)
    width = max(1, CELLS // max(1, nodes))
    item, score, doc = (np.zeros(0, np.int64) for _ in range(3))
    least = np.ones(len(ids), np.int64)  # a document needs at least this score
    for batch in chunks(batches):
        size, row, term, count = _postings(batch, shared.terms)
        names = pc.fill_null(batch["doc_id"], _LAST).to_numpy()
        longer = 25 + 75 * size * documents // max(1, length)
        value = weight[term] * (1_000_000_000 * count // (1000 * count + 8 * longer[row]))
        for low in range(0, batch.num_rows, width):
            high = min(low + width, batch.num_rows)
            a, b = np.searchsorted(row, (low, high))
            if a == b:
                continue
            partial = np.zeros((len(shared.terms), high - low), np.int64)
            partial[term[a:b], row[a:b] - low] = value[a:b]
            scores = item_scores(shared, partial)
            which, column = np.nonzero(scores >= least[:, None])
            if not len(which):
                continue
            item = np.concatenate([item, which])
            score = np.concatenate([score, scores[which, column]])
            doc = np.concatenate([doc, names[low + column]])
            order = np.lexsort((doc, -score, item))
            item, score, doc = item[order], score[order], doc[order]
            place = np.arange(len(item)) - np.searchsorted(item, item)
            full = place == best - 1
            least[item[full]] = score[full]
            item, score, doc = (column[place < best] for column in (item, score, doc))
    part = np.full(len(item), TaskContext.get().partitionId() % PARTS, np.int32)
    yield pa.RecordBatch.from_arrays(
        [pa.array(part), pa.array(ids, pa.int64()).take(pa.array(item)),
         pa.array(doc, mask=doc == _LAST), pa.array(score)], ["part", "item_id", "doc_id", "score"])


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-matching documents of the whole ``documents`` table for every ``benchmark`` item."""
    return search(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
