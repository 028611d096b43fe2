"""Token ids of a corpus as flat binary files that training jobs map into memory.

Every part of the corpus has three files of little-endian unsigned integers:

* ``<part>.ids`` holds the token ids of its documents, one after another, in 16
  bits where the vocabulary allows it and else in 32;
* ``<part>.ends`` holds, for each document, the 64-bit number of ids up to its
  end, counted from the start of the part;
* ``<part>.docs`` holds the 64-bit ``doc_id`` of each document.

A table lists the parts in order.  The ids before a part, its base, are the sum
of the counts of earlier parts, so parts are written independently.  A task that
runs again writes files of new names, and the table lists those of the run that
counted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.tables import read_corpus
from footfall.llm.words import chunks, words_of
from footfall.session import fresh_folder, stage

#: Words whose ids a worker remembers.
KNOWN_WORDS = 1_000_000


class WordIds:
    """Token ids of words, for tokenizers that never join text across white space.

    Each different word is encoded once and remembered, up to a fixed number.
    """

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.end_id = end_id
        self.clear()

    def clear(self) -> None:
        self.known, self.start = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.count, self.ids = np.zeros(0, np.int64), np.array([self.end_id], self.dtype)

    def learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        count = np.fromiter(map(len, encoded), np.int64, len(encoded))
        start = len(self.ids) + np.cumsum(count) - count
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.start, self.count = np.insert(self.start, at, start), np.insert(self.count, at, count)
        flat = np.fromiter((i for ids in encoded for i in ids), self.dtype, int(count.sum()))
        self.ids = np.concatenate((self.ids, flat))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by the end id, and the end of each."""
        words = words_of(texts)
        hashes, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > KNOWN_WORDS:
            self.clear()
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        new = self.known[at] != hashes if len(self.known) else np.ones(len(hashes), bool)
        if new.any():
            data = words.data.tobytes()
            self.learn(hashes[new], [data[a:b].decode() for a, b in zip(
                words.start[first[new]], words.end[first[new]])])
        at = np.searchsorted(self.known, hashes)[which]
        # A document's words, then the end id, which is the first id remembered.
        start = np.insert(self.start[at], words.first[1:], 0)
        count = np.insert(self.count[at], words.first[1:], 1)
        total = np.cumsum(count)
        places = np.repeat(start - total + count, count) + np.arange(total[-1] if len(total) else 0)
        return self.ids[places], total[words.first[1:] + np.arange(len(texts))]


_ENCODERS: dict[tuple, WordIds] = {}


def _encoder(path: str, end_id: int) -> WordIds:
    """This worker's encoder, with the words that earlier tasks have met."""
    if (path, end_id) not in _ENCODERS:
        _ENCODERS[path, end_id] = WordIds(path, end_id)
    return _ENCODERS[path, end_id]


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:"):].lstrip("/")
    return (fs.LocalFileSystem(), folder) if folder.startswith("/") else fs.FileSystem.from_uri(folder)


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 1) -> DataFrame:
    """Write the token ids of ``docs`` to ``folder`` in ascending order of ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a file of the ``tokenizers`` library that every
    machine has; its tokens must not span white space.  ``folder`` must be
    shared by all machines.  Returns the table of parts: ``part``, ``files``
    (their common path), ``width`` (bytes of an id), ``n_docs``, ``n_tokens``
    and ``base``.

    ``end_id`` follows every document, so a null or empty text has one id.  Rows
    without ``doc_id`` come first and have -1 as theirs; rows that repeat one
    follow each other.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, path = _opened(folder)
        encoder, docs, tokens = _encoder(tokenizer, end_id), 0, 0
        path = f"{path}/part-{part:06d}-{uuid.uuid4().hex}"
        store.create_dir(os.path.dirname(path), recursive=True)
        with (store.open_output_stream(f"{path}.ids") as ids_file,
              store.open_output_stream(f"{path}.ends") as ends_file,
              store.open_output_stream(f"{path}.docs") as docs_file):
            for batch in chunks(batches):
                ids, ends = encoder.encode(batch["text"])
                ids_file.write(ids.tobytes())
                ends_file.write((ends + tokens).astype("<u8").tobytes())
                docs_file.write(batch["doc_id"].fill_null(-1).to_numpy().astype("<i8").tobytes())
                docs, tokens = docs + len(ends), tokens + len(ids)
        yield pa.RecordBatch.from_pylist([{
            "part": part, "name": os.path.basename(path), "width": encoder.dtype.itemsize,
            "n_docs": docs, "n_tokens": tokens}])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    parts = stage(ordered.mapInArrow(
        write, "part long, name string, width long, n_docs long, n_tokens long"), "token-parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.where("n_docs > 0").select(
        "part", F.concat(F.lit(folder.rstrip("/") + "/"), "name").alias("files"), "width", "n_docs",
        "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))


def read_tokens(parts: DataFrame) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            store, path = _opened(part["files"])
            ids, ends, docs = (np.frombuffer(_mapped(store, f"{path}.{kind}"), dtype) for kind, dtype in (
                ("ids", f"<u{part['width']}"), ("ends", "<u8"), ("docs", "<i8")))
            ends = ends.astype(np.int64)
            starts = np.concatenate(([0], ends[:-1]))
            done = 0
            while done < len(docs):
                stop = max(done + 1, int(np.searchsorted(ends, starts[done] + (1 << 20), "right")))
                flat = ids[starts[done]:ends[stop - 1]].astype("<u4")
                bounds = 4 * (np.append(starts[done:stop], ends[stop - 1]) - starts[done])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[done:stop], mask=docs[done:stop] == -1), pa.array(starts[done:stop] + part["base"]),
                     pa.array(ends[done:stop] - starts[done:stop]),
                     pa.Array.from_buffers(pa.large_binary(), stop - done, [
                         None, pa.py_buffer(bounds), pa.py_buffer(flat)]).cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])
                done = stop

    # One task for each part; a number that is given keeps small rows from being merged.
    return parts.select("files", "width", "base").repartition(max(1, parts.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")


def _mapped(store: fs.FileSystem, path: str) -> pa.Buffer:
    """A file's bytes: mapped into memory where the machine's own file system has it."""
    if isinstance(store, fs.LocalFileSystem):
        with pa.memory_map(path) as file:
            return file.read_buffer()
    with store.open_input_file(path) as file:
        return file.read_buffer()


def token_digests(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the shared area and sum up what they hold.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    parts = write_tokens(docs, tokenizer, fresh_folder(spark, "tokens"))
    return read_tokens(parts).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of each document of ``documents`` in its token files."""
    return token_digests(spark, read_corpus(spark, root, "documents"))
