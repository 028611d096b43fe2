"""Benchmark items that leaked into documents, also with some words edited.

An item leaks where a passage of a document differs from it in at most a fifth
of the item's words (inserted, left out or replaced).  Long items are cut into pieces;
as edits add up, one of them has at most its share.  Three steps find an item:

1. So few edits leave a run of the piece's words intact.  Every such run in a
   document gives a window of the piece's size, placed as the run is in the piece.
2. The CGK embedding turns edit distance into Hamming distance: a walk over the
   words writes out its current word at each step and moves on if a random
   function of step and word says so.  Windows and pieces that agree in a few
   sampled places of the walk are candidates.  This is repeated with other
   random functions, as often as pieces of that length need for the wanted recall.
3. The edit distance of the whole item from the text around each candidate is computed.

Items are sent to the tasks in blocks of fixed size, each with a pass of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tables import read_corpus
from footfall.llm.words import chunks, in_rows, mix, window_hashes, words_of

#: Items that tasks hold at a time.
BLOCK = 10_000
#: Shorter items match by chance; they are looked for on request, as exact copies.
LEAST_WORDS = 5
#: Most words of a piece.
PIECE_WORDS = 64
#: Places in a text that are looked at together.
SLICE = 1 << 20
#: Places of a walk that have to agree.
SAMPLED = 3
_PADDING = np.uint64(0)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def allowed_edits(words: int, percent: int) -> int:
    return words * (100 - percent) // 100


def walk_marks(windows: np.ndarray, sizes: np.ndarray, repetition: int) -> np.ndarray:
    """Hash of the sampled places of each window's walk.

    ``windows`` has the word hashes of a window in each row, with padding from
    ``sizes`` on and at least one column of it.
    """
    chance = np.random.default_rng(repetition)
    seed = chance.integers(1, 1 << 63, dtype=np.uint64)
    places = np.floor(chance.random(SAMPLED)[:, None] * 2 * sizes).astype(np.int64)
    row, at = np.arange(len(windows)), np.zeros(len(windows), np.int64)
    marks = np.zeros(len(windows), np.uint64)
    for step in range(2 * int(sizes.max(initial=0))):
        word = windows[row, at]
        for place in places:
            hit = place == step
            marks[hit] = mix(marks[hit] * _ODD + word[hit])
        moves = mix(word ^ seed ^ (np.uint64(step + 1) * _ODD)) & np.uint64(1)
        at = np.minimum(at + moves.astype(np.int64), sizes)
    return marks


class Items:
    """A block of benchmark items, ready to be looked for."""

    def __init__(self, ids: list, texts: list[str], percent: int, recall: float,
                 least_words: int = LEAST_WORDS):
        words = words_of(pa.array(texts, pa.string()), lower=True)
        found = [(i, words.hash[a:b]) for i, a, b in zip(ids, words.first[:-1], words.first[1:])
                 if b - a >= max(least_words, 1)]
        self.ids, self.words = [i for i, _ in found], [w for _, w in found]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.edits = np.array([allowed_edits(n, percent) if n >= LEAST_WORDS else 0 for n in self.sizes], np.int64)
        cut = [np.array_split(w, -(-len(w) // PIECE_WORDS)) for w in self.words]
        self.pieces = [piece for pieces in cut for piece in pieces]
        #: Item of each piece, its place in it, its length and its share of the edits.
        self.item = np.repeat(np.arange(len(cut)), [len(pieces) for pieces in cut])
        self.lengths = np.array([len(piece) for piece in self.pieces], np.int64)
        self.offset = np.cumsum(self.lengths) - self.lengths
        self.offset -= self.offset[np.searchsorted(self.item, self.item)]
        spare = np.minimum(allowed_edits(self.lengths, percent), self.edits[self.item])
        runs = -(-(self.lengths - spare) // (spare + 1))
        self.runs = {}
        for run in map(int, np.unique(runs)):
            at = [(h, piece, place) for piece in np.flatnonzero(runs == run)
                  for place, h in enumerate(window_hashes(self.pieces[piece], run))]
            at.sort()
            hashes = np.array([h for h, _, _ in at], np.uint64)
            maybe = np.zeros(1 << 20, bool)
            maybe[hashes & np.uint64(0xFFFFF)] = True
            self.runs[run] = maybe, hashes, np.array([(i, p) for _, i, p in at], np.int64)
        self.repetitions = np.zeros(len(self.pieces), np.int64)
        classes = np.frexp(self.lengths)[1]  # one for each doubling
        for length in np.unique(classes):
            alike = np.flatnonzero(classes == length)
            self.repetitions[alike] = self._needed(alike, spare, recall)
        self.width = int(self.lengths.max(initial=0)) + 1
        self.padded = np.full((len(self.pieces), self.width), _PADDING)
        for row, piece in enumerate(self.pieces):
            self.padded[row, :len(piece)] = piece
        self.marks = [walk_marks(self.padded, self.lengths, r) for r in range(self.repetitions.max(initial=0))]

    def _needed(self, alike: np.ndarray, spare: np.ndarray, recall: float) -> int:
        """Repetitions that find these pieces with all allowed edits at the wanted recall."""
        chance = np.random.default_rng(0)
        some = chance.choice(alike, 300)
        sizes = self.lengths[some]
        plain = np.full((len(some), int(sizes.max()) + 1), _PADDING)
        edited = plain.copy()
        for row, piece in enumerate(some):
            words = self.pieces[piece].tolist()
            plain[row, :len(words)] = words
            for _ in range(spare[piece]):
                at, kind = int(chance.integers(len(words))), int(chance.integers(3))
                words[at:at + (kind > 0)] = [int(chance.integers(1 << 62))] if kind < 2 else []
            words = words[:sizes[row]]
            edited[row, :len(words)] = words
        found = np.zeros(len(some), bool)
        for tries in count():
            found |= walk_marks(edited, sizes, tries) == walk_marks(plain, sizes, tries)
            if found.mean() >= recall:
                return tries + 1


def find_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 80, recall: float = 0.99,
               least_words: int = LEAST_WORDS) -> DataFrame:
    """Documents that contain benchmark items, with the closest passage for each item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id``, ``item_id``,
    ``edits`` (words to change) and ``n_words`` (of the item), a row for each
    row of ``docs`` and item found in it.  Words are compared without regard to
    the case of A-Z.  ``recall`` is that of step 2 for passages with all edits
    allowed; exact copies are always found.

    Null, empty and blank texts match nothing, and items of fewer than
    ``least_words`` words are not looked for.  Of those with fewer than
    :data:`LEAST_WORDS`, only exact copies count.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    blocks = []
    for block in batched(benchmark.select(F.col("item_id").cast("long"), "text").where(
            "text is not null").toLocalIterator(), BLOCK):
        items = docs.sparkSession.sparkContext.broadcast(
            Items([r.item_id for r in block], [r.text for r in block], percent, recall, least_words))
        blocks.append(docs.mapInArrow(_search(items), "doc_id long, item_id long, edits long, n_words long"))
    nothing = docs.where("false").selectExpr("doc_id", "doc_id item_id", "doc_id edits", "doc_id n_words")
    return reduce(DataFrame.union, blocks) if blocks else nothing


def _search(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in chunks(batches):
            words = words_of(batch["text"], lower=True)
            found = {}
            for row, item, low, high in _candidates(words, items):
                best = found.get((row, item), items.edits[item] + 1)
                if best:
                    spare = items.edits[item]
                    text = words.hash[max(words.first[row], low - spare):
                                      min(words.first[row + 1], high + items.sizes[item] + spare)]
                    found[row, item] = min(best, passage_edits(items.words[item], text))
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": batch["doc_id"][row].as_py(), "item_id": items.ids[item], "edits": int(edits),
                  "n_words": int(items.sizes[item])}
                 for (row, item), edits in found.items() if edits <= items.edits[item]],
                pa.schema([(name, pa.int64()) for name in ("doc_id", "item_id", "edits", "n_words")]))
    return search


def _candidates(words, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """Row, item, and between which words a passage like the item may begin."""
    agreed = [np.zeros((0, 3), np.int64)]
    for run, (maybe, hashes, where) in items.runs.items():
        starts = in_rows(words.first, run)
        own = window_hashes(words.hash, run)[starts]
        hit = np.flatnonzero(maybe[own & np.uint64(0xFFFFF)])
        low = np.searchsorted(hashes, own[hit])
        times = np.searchsorted(hashes, own[hit], "right") - low
        # A word that fills both text and item gives many places: take a few hits at a time.
        total, done = np.cumsum(times), 0
        while done < len(hit):
            stop = max(done + 1, int(np.searchsorted(total, total[done] - times[done] + SLICE, "right")))
            part = times[done:stop]
            at = np.repeat(low[done:stop] - np.cumsum(part) + part, part) + np.arange(part.sum())
            start = np.repeat(starts[hit[done:stop]], part)
            row = np.searchsorted(words.first, start, "right") - 1
            piece, place = where[at].reshape(-1, 2).T
            # A window may begin before its text where words are missing.
            start = np.maximum(start - place, words.first[row])
            piece, start = np.divmod(np.unique(piece * len(words.hash) + start), len(words.hash))
            row = np.searchsorted(words.first, start, "right") - 1
            agreed += _agreed(words, items, np.stack((row, piece, start), axis=1))
            done = stop
    row, piece, start = np.unique(np.concatenate(agreed), axis=0).T
    found = np.stack((row, items.item[piece], start - items.offset[piece]), axis=1)
    yield from _ranges(np.unique(found, axis=0), items)


def _agreed(words, items: Items, placed: np.ndarray) -> Iterator[np.ndarray]:
    """Those of the places (row, piece, first word) whose walk agrees with the piece's."""
    for low in range(0, len(placed), 20_000):
        row, piece, start = placed[low:low + 20_000].T
        reach = start[:, None] + np.arange(items.width)
        inside = reach < np.minimum(start + items.lengths[piece], words.first[row + 1])[:, None]
        windows = np.where(inside, words.hash[np.minimum(reach, len(words.hash) - 1)], _PADDING)
        agree = np.zeros(len(row), bool)
        for repetition, marks in enumerate(items.marks):
            left = np.flatnonzero(~agree & (items.repetitions[piece] > repetition))
            agree[left] = walk_marks(windows[left], items.lengths[piece[left]], repetition) == marks[piece[left]]
        yield placed[low:low + 20_000][agree]


def _ranges(found: np.ndarray, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """Join neighbouring places of an item, so that a text is not compared again for each."""
    begin = None
    for at in map(tuple, found.tolist()):
        if begin and at[:2] == begin[:2] and at[2] <= begin[2] + items.sizes[at[1]]:
            end = at[2]
            continue
        if begin:
            yield *begin, end
        begin, end = at, at[2]
    if begin:
        yield *begin, end


def passage_edits(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest edits that turn the item into some passage of the text."""
    place = np.arange(len(item) + 1)
    edits, best = place.copy(), len(item)
    for word in text:
        now = np.minimum(edits + 1, np.append(0, edits[:-1] + (item != word)))
        now[0] = 0
        edits = np.minimum.accumulate(now - place) + place
        best = min(best, int(edits[-1]))
    return best


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without those whose ``doc_id`` has a leak; others stay.

    Items of fewer than ``least_words`` words (see :func:`find_leaks`) remove none.
    """
    leaks = find_leaks(docs, benchmark, **options).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Items of ``benchmark`` in the whole ``documents`` table, short ones too."""
    return find_leaks(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"), least_words=1)
