"""Removal of passages that repeat anywhere in the corpus, by level-wise doubling.

A long window can only repeat where a window of half its length does.  So
half-length windows are compared first, and only those that repeat are extended
to the full length.  Of all half-length windows inside a full one, the one with
the smallest hash stands for it: equal windows have equal stand-ins, and about
one half-length window in six has to be compared.

Doubling ends at the length that removal asks for: the words of any longer
repeated window are covered by repeated windows of that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tables import read_corpus
from footfall.llm.words import Words, chunks, in_rows, window_hashes, words_of
from footfall.session import stage

_LAST = (1 << 63) - 1


def drop_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """Remove words covered by a window of ``length`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or in the same
    document at an earlier word.  Windows are judged on the texts as given, so
    the first copy of a passage always stays.  ``docs`` needs ``doc_id`` and
    ``text``; other columns are ignored.  Returns one row for each row of
    ``docs``: ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the words left,
    joined by one space, as UTF-8 bytes).

    A null, empty or blank text has no words; one with fewer than ``length``
    words loses none.  Rows with the same ``doc_id`` count as one document, and
    so do rows without one, which come after all others.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"),
                       "text")
    # Of exact copies, all but the first lose every window; they need no search.
    copies = docs.groupBy(F.md5("text").alias("copy")).agg(F.min("id").alias("id"))
    originals = stage(copies.select("id").distinct(), "originals")
    halves = stage(docs.select("id", "text").mapInArrow(
        lambda batches: _stand_ins(batches, length), "id long, at int, n int, half long"), "halves")
    again = stage(halves.groupBy("half").count().where("count > 1").select("half"), "again")
    extended = stage(halves.join(again, "half").groupBy("id").agg(
        F.collect_list(F.struct("at", "n")).alias("runs")).join(originals, "id"), "extended")
    # The text side is the larger one at every size, so neither side is sent to all tasks.
    windows = docs.select("id", "text").hint("merge").join(extended, "id").mapInArrow(
        lambda batches: _windows(batches, length), "id long, at int, window long")
    first = windows.groupBy("window").agg(F.min(F.struct("id", "at")).alias("first")).groupBy(
        F.col("first.id").alias("id")).agg(F.collect_list(F.struct("first.at", "window")).alias("firsts"))
    found = stage(originals.join(extended, "id", "left").join(first, "id", "left")
                  .withColumn("original", F.lit(True)), "found")
    return docs.hint("merge").join(found, "id", "left").select(
        "doc_id", "text", "original", "runs", "firsts").mapInArrow(
        lambda batches: _cut(batches, length),
        "doc_id long, n_words long, n_removed long, kept binary")


def _stand_ins(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows with the same stand-in: first window, number, hash of the stand-in."""
    half = max(1, length // 2)
    for batch in chunks(batches):
        words = words_of(batch["text"])
        starts = in_rows(words.first, length)
        if not len(starts):
            continue
        hashes = window_hashes(words.hash, half)
        bits = np.uint64(max(24, len(hashes).bit_length()))
        placed = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
        chosen = (sliding_min(placed, length - half + 1) & ((np.uint64(1) << bits) - np.uint64(1)))[starts]
        row = np.searchsorted(words.first, starts, "right") - 1
        cut = np.flatnonzero(np.concatenate(
            ([True], (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1]))))
        row = row[cut]
        yield pa.RecordBatch.from_arrays(
            [batch["id"].take(pa.array(row)), pa.array((starts[cut] - words.first[row]).astype(np.int32)),
             pa.array(np.diff(np.append(cut, len(starts))).astype(np.int32)),
             pa.array(hashes[chosen[cut].astype(np.int64)].view(np.int64))], ["id", "at", "n", "half"])


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of the ``size`` values from each place on."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _marked(batch: pa.RecordBatch, words: Words, length: int) -> np.ndarray:
    """Words from which a window was extended from a repeated half."""
    runs = batch["runs"]
    row = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(runs), 0))
    flat = runs.flatten()
    at = flat.field("at").to_numpy() + words.first[row]
    marked = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(marked, np.minimum(at, words.first[row + 1]), 1)
    np.add.at(marked, np.minimum(at + flat.field("n").to_numpy(), words.first[row + 1]), -1)
    fits = np.zeros(len(words.hash), bool)
    fits[in_rows(words.first, length)] = True
    return (np.cumsum(marked)[:-1] > 0) & fits


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Hash and place of the candidate windows, the first of each in a batch."""
    for batch in chunks(batches):
        words = words_of(batch["text"])
        starts = np.flatnonzero(_marked(batch, words, length))
        row = np.searchsorted(words.first, starts, "right") - 1
        at, ids = starts - words.first[row], batch["id"].to_numpy()[row]
        order = np.lexsort((at, ids))
        hashes, first = np.unique(window_hashes(words.hash, length)[starts[order]], return_index=True)
        first = order[first]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[first]), pa.array(at[first].astype(np.int32)), pa.array(hashes.view(np.int64))],
            ["id", "at", "window"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Leave out the words of all windows that are not the first of their kind."""
    for batch in chunks(batches):
        words = words_of(batch["text"])
        later = _marked(batch, words, length)
        firsts = batch["firsts"]
        row = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(firsts), 0))
        flat = firsts.flatten()
        at, hashes = flat.field("at").to_numpy() + words.first[row], window_hashes(words.hash, length)
        # Rows with one id can have several texts: the window must be there as well.
        fits = at < np.minimum(words.first[row + 1], len(hashes))
        at, kind = at[fits], flat.field("window").to_numpy()[fits].view(np.uint64)
        later[at[hashes[at] == kind]] = False
        starts = in_rows(words.first, length)
        row = np.searchsorted(words.first, starts, "right") - 1
        copy = ~pc.fill_null(batch["original"], False).to_numpy(zero_copy_only=False)
        later[starts[copy[row]]] = True
        cover = np.zeros(len(words.hash) + 1, np.int64)
        cover[:-1] += later
        cover[length:] -= later[:len(cover) - length]
        stays = np.cumsum(cover[:-1]) == 0
        left = np.concatenate(([0], np.cumsum(stays)))[words.first]
        count = np.diff(words.first)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(count), pa.array(count - np.diff(left)),
             _joined(words, np.flatnonzero(stays), left)], ["doc_id", "n_words", "n_removed", "kept"])


def _joined(words: Words, stays: np.ndarray, left: np.ndarray) -> pa.Array:
    """Each row's remaining words with one space between them."""
    start, stop = words.start[stays], words.end[stays]
    inner = np.ones(len(stays), bool)
    inner[left[1:][np.diff(left) > 0] - 1] = False  # no space after a row's last word
    data = words.data.copy()
    data[stop[inner]] = 0x20
    stop = stop + inner
    edge = np.zeros(len(data) + 1, np.int8)
    edge[start] += 1
    edge[stop] -= 1
    sizes = np.concatenate(([0], np.cumsum(stop - start)))[left]
    data = data[np.cumsum(edge[:-1], dtype=np.int8).view(bool)]
    return pa.Array.from_buffers(pa.large_binary(), len(left) - 1, [
        None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Whole ``documents`` table without repeated 20-word windows, as counts and digests."""
    return drop_repeated_passages(read_corpus(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
