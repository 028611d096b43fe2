"""Removal of byte strings that occur more than once in the corpus, by suffix arrays.

One suffix array over all texts would not fit any machine, so texts are cut into
shards by content: every window of the length in question goes with the smallest
hash of the shorter strings inside it, its stem.  Equal windows have equal stems and
meet in one shard.  Neighbouring windows mostly share a stem and travel as one piece
of text, and only pieces whose stem occurs again are looked at.

A task sorts the suffixes of its shard (see :mod:`footfall.llm.suffix_arrays`); a
window that begins like its neighbour in that order occurs twice.  Equal pieces are
merged before they are sent and sorted once.  A stem with more different pieces than
a task should hold, such as the edges of a passage that a third of all texts quote,
is compared window by window instead, which spreads it over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.near_duplicates import units_of
from footfall.llm.repeated_passages import sliding_min
from footfall.llm.suffix_arrays import common_prefixes, suffix_array
from footfall.llm.tables import read_corpus
from footfall.llm.words import chunks, mix, powers, text_bytes
from footfall.session import stage

#: Text whose suffixes are sorted at once, in bytes.
SHARD_BYTES = 2 << 20
#: Bytes that a task hashes at once; longer texts take several turns.
HASHED_BYTES = 1 << 20
#: Different pieces of one stem that a shard takes.
PIECES = 2000
#: A byte that UTF-8 never has.
_END = b"\xff"

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASES = 0xD6E8FEB86659FD93, 0xA0761D6478BD642F
_RUNS = "array<struct<at: int, n: int>>"


def drop_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove bytes covered by a string of ``length`` bytes that starts anywhere else too.

    Anywhere else is another place in the same text or any place in another row, so
    of a repeated passage no copy stays.  Strings are judged on the texts as given.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    for each row of ``docs``: ``doc_id``, ``n_bytes`` and ``n_removed`` (of the text in
    UTF-8), ``n_spans`` (removed runs) and ``kept`` (the bytes left).

    A null text counts as empty; one shorter than ``length`` loses nothing.  Repeated
    rows, also with the same or no ``doc_id``, are copies of each other.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
                       F.xxhash64("text").alias("print"), "text")
    runs = stage(docs.select("id", "print", "text").mapInArrow(
        lambda batches: _runs(batches, length), "id long, print long, at int, n int, stem long, places int"), "runs")
    again = runs.groupBy("stem").agg(F.sum("places").alias("places")).where("places > 1").select("stem")
    wanted = runs.join(again, "stem").groupBy("id", "print").agg(
        F.collect_set(F.struct("at", "n", "stem")).alias("runs"))
    # The text side is the larger one at every size, so neither side is sent to all tasks.
    pieces = stage(docs.select("id", "print", "text").hint("merge").join(wanted, ["id", "print"]).mapInArrow(
        lambda batches: _pieces(batches, length), "id long, print long, at int, stem long, piece binary")
        .withColumn("mark", F.unhex(F.md5("piece"))), "pieces")
    crowded = stage(pieces.select("stem", "mark").distinct().groupBy("stem").count().where(
        F.col("count") > PIECES).select("stem"), "crowded")
    sorted_ = _kinds(pieces.join(crowded, "stem", "left_anti")).repartition("stem").sortWithinPartitions(
        "stem").mapInArrow(lambda batches: _repeats(batches, length), f"mark binary, runs {_RUNS}")
    repeats = stage(sorted_.union(_counted(_kinds(pieces.join(crowded, "stem")), length)), "repeats")
    found = pieces.select("id", "print", F.col("at").alias("start"), "mark").join(repeats, "mark").select(
        "id", "print", "start", F.inline("runs")).groupBy("id", "print").agg(
        F.collect_set(F.struct((F.col("start") + F.col("at")).alias("at"), "n")).alias("runs"))
    return docs.hint("merge").join(found, ["id", "print"], "left").select("doc_id", "text", "runs").mapInArrow(
        lambda batches: _cut(batches, length),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _kinds(pieces: DataFrame) -> DataFrame:
    """Different pieces with the number of their copies."""
    return pieces.groupBy("stem", "piece").agg(F.count("*").alias("copies")).select(
        "stem", F.unhex(F.md5("piece")).alias("mark"), "piece", "copies")


def _counted(kinds: DataFrame, length: int) -> DataFrame:
    """Repeated windows of the pieces, found by counting equal windows."""
    windows = stage(kinds.mapInArrow(
        lambda batches: _windows(batches, length), "mark binary, at int, a long, b long, copies long"), "windows")
    again = windows.groupBy("a", "b").agg(F.sum("copies").alias("copies")).where("copies > 1")
    return windows.join(again.select("a", "b"), ["a", "b"]).groupBy("mark").agg(
        F.collect_list(F.struct("at", F.lit(1).alias("n"))).alias("runs"))


def _hashes(data: np.ndarray, size: int, base: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each place on."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    table = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    np.cumsum(table[data] * powers(base, len(data)), out=total[1:])
    out = total[size:] - total[:-size]
    out *= powers(pow(base, -1, 1 << 64), len(out))
    return mix(out)


def _starts(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places from which ``length`` bytes fit into their row, and those rows."""
    count = np.maximum(np.diff(offsets) - length + 1, 0)
    row = np.repeat(np.arange(len(count)), count)
    return np.arange(len(row)) + (offsets[:-1] - np.cumsum(count) + count)[row], row


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows with the same stem: first window, number, stem and its places.

    Equal windows of one run have their stem at different places, so a stem with one
    place in the corpus needs no comparison.
    """
    part = max(1, length // 4)
    for batch in chunks(batches, most=HASHED_BYTES):
        whole, offsets = text_bytes(batch["text"])
        for low in range(0, len(whole), HASHED_BYTES):
            data = whole[low:low + HASHED_BYTES + length - 1]
            start, row = _starts(np.clip(offsets - low, 0, len(data)), length)
            if not len(start):
                continue
            hashes = _hashes(data, part, _BASES[0])
            bits = np.uint64(max(24, len(hashes).bit_length()))
            placed = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
            place = (sliding_min(placed, length - part + 1) & ((np.uint64(1) << bits) - np.uint64(1)))[start]
            stem = hashes[place.astype(np.int64)]
            cut = np.flatnonzero(np.concatenate(([True], (stem[1:] != stem[:-1]) | (row[1:] != row[:-1]))))
            places = np.add.reduceat(np.concatenate(([1], place[1:] != place[:-1])), cut, dtype=np.int32)
            places[1:] += place[cut[1:]] == place[cut[1:] - 1]
            row = row[cut]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(row)), batch["print"].take(pa.array(row)),
                 pa.array((start[cut] + low - offsets[row]).astype(np.int32)),
                 pa.array(np.diff(np.append(cut, len(start))).astype(np.int32)),
                 pa.array(stem[cut].view(np.int64)), pa.array(places)],
                ["id", "print", "at", "n", "stem", "places"])


def _flat(batch: pa.RecordBatch, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.StructArray]:
    """Row, first byte and number of windows of all runs in the batch."""
    row = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(batch["runs"]), 0))
    runs = batch["runs"].flatten()
    return row, runs.field("at").to_numpy() + offsets[row], runs.field("n").to_numpy(), runs


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Text of each run of windows."""
    for batch in chunks(batches):
        data, offsets = text_bytes(batch["text"])
        row, at, count, runs = _flat(batch, offsets)
        raw, rows = data.tobytes(), pa.array(row)
        pieces = [raw[a:b] for a, b in zip(at.tolist(), (at + count + length - 1).tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch["id"].take(rows), batch["print"].take(rows), runs.field("at"), runs.field("stem"),
             pa.array(pieces, pa.binary())], ["id", "print", "at", "stem", "piece"])


def _repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of each piece, from pieces that are sorted by stem."""
    held, size = [], 0
    for unit in units_of(batches, "stem"):
        held += unit
        size += sum(batch["piece"].nbytes for batch in unit)
        if size >= SHARD_BYTES:
            yield _sorted_repeats(pa.Table.from_batches(held), length)
            held, size = [], 0
    if held:
        yield _sorted_repeats(pa.Table.from_batches(held), length)


def _sorted_repeats(pieces: pa.Table, length: int) -> pa.RecordBatch:
    """Sort the suffixes of all pieces and compare neighbours."""
    texts = pieces["piece"].to_pylist()
    data = np.frombuffer(_END.join([*texts, b""]), np.uint8)
    end = np.cumsum([len(text) + 1 for text in texts])
    ends = np.repeat(end - 1, np.diff(end, prepend=0))
    order = suffix_array(data)
    found = common_prefixes(data, order, ends) >= length
    found[order[:-1]] |= found[order[1:]]
    copied = np.repeat(pieces["copies"].to_numpy() > 1, np.diff(end, prepend=0))
    found |= copied & (np.arange(len(data)) + length <= ends)
    edge = np.diff(np.concatenate(([False], found, [False])).astype(np.int8))
    first, last = np.flatnonzero(edge > 0), np.flatnonzero(edge < 0)
    piece = np.searchsorted(end, first, "right")
    begin = np.concatenate(([0], end[:-1]))[piece]
    runs = pa.StructArray.from_arrays(
        [pa.array((first - begin).astype(np.int32)), pa.array((last - first).astype(np.int32))], ["at", "n"])
    some, at = np.unique(piece, return_index=True)
    return pa.RecordBatch.from_arrays(
        [pieces["mark"].combine_chunks().take(pa.array(some)),
         pa.ListArray.from_arrays(pa.array(np.append(at, len(piece)).astype(np.int32)), runs)], ["mark", "runs"])


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Two hashes of every window of the pieces."""
    for batch in chunks(batches, "piece", HASHED_BYTES):
        texts = batch["piece"].to_pylist()
        offsets = np.cumsum([0, *map(len, texts)])
        data = np.frombuffer(b"".join(texts), np.uint8)
        start, row = _starts(offsets, length)
        rows = pa.array(row)
        yield pa.RecordBatch.from_arrays(
            [batch["mark"].take(rows), pa.array((start - offsets[row]).astype(np.int32)),
             *(pa.array(_hashes(data, length, base)[start].view(np.int64)) for base in _BASES),
             batch["copies"].take(rows)], ["mark", "at", "a", "b", "copies"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Leave out the bytes of all repeated windows."""
    for batch in chunks(batches):
        data, offsets = text_bytes(batch["text"])
        _, at, count, _ = _flat(batch, offsets)
        cover = np.zeros(len(data) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + count + length - 1, -1)
        gone = np.cumsum(cover[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        first = offsets[:-1][offsets[:-1] < offsets[1:]]  # a run ends with its text
        begins[first] = gone[first]
        spans, removed = (np.diff(np.concatenate(([0], np.cumsum(part)))[offsets]) for part in (begins, gone))
        size = np.diff(offsets)
        kept = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [
            None, pa.py_buffer(np.concatenate(([0], np.cumsum(size - removed))).astype(np.int64)),
            pa.py_buffer(data[~gone])]).cast(pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(size), pa.array(removed), pa.array(spans), kept],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def document_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Whole ``documents`` table without repeated strings of 200 bytes, as counts and digests."""
    return drop_repeated_bytes(read_corpus(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
