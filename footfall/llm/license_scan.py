"""Licence notices and texts in documents, by patience alignment.

Words that occur once in both a text and a template are anchors.  The longest
run of anchors that keeps its order in both is aligned, and the gaps between
them are aligned in the same way.  The share of the template's words that find a
partner is its coverage.

Related licences differ in a word or two of many.  So the words that name a licence
("MIT"), its version and what qualifies it ("Lesser", "NonCommercial") have to agree
as well, and where one text fits two templates, the one with more words in common counts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Set

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.license_texts import FILLERS, LICENSES, NAMING, QUALIFIERS
from footfall.llm.tables import read_corpus
from footfall.llm.words import Words, chunks, words_of


def aligned(text: list, template: list) -> list[tuple[int, int]]:
    """Pairs of places with equal words, ascending in both lists."""
    pairs, jobs = [], [(0, len(text), 0, len(template))]
    while jobs:
        a, b, c, d = jobs.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        once = Counter(text[a:b])
        here = {word: at for at, word in enumerate(text[a:b], a) if once[word] == 1}
        twice = Counter(template[c:d])
        anchors = increasing([(here[word], at) for at, word in enumerate(template[c:d], c)
                              if twice[word] == 1 and word in here])
        if anchors:
            pairs += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            jobs += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(edges, edges[1:])]
    return sorted(pairs)


def increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence with ascending first numbers."""
    tops, ends, before = [], [], [-1] * len(pairs)
    for number, (at, _) in enumerate(pairs):
        pile = bisect_left(tops, at)
        before[number] = ends[pile - 1] if pile else -1
        tops[pile:pile + 1], ends[pile:pile + 1] = [at], [number]
    out, number = [], ends[-1] if ends else -1
    while number >= 0:
        out.append(pairs[number])
        number = before[number]
    return out[::-1]


def word(words: Words, at: int) -> str:
    return words.data[words.start[at]:words.end[at]].tobytes().decode(errors="replace").lower()


def telling(words: Words, low: int, high: int) -> list[int]:
    """Places between ``low`` and ``high`` of versions and of the word "General"."""
    return [at for at in range(low, high) if (name := word(words, at)) == "general" or (
        name.removeprefix("v").isdecimal() and (
            name[0] == "v" or _minor(words, at, high) or at > low and word(words, at - 1) in ("version", "v")))]


def trait(words: Words, at: int, low: int, high: int, known: Set[int]) -> tuple:
    """A version or the word "General", with the qualifiers before it.

    Words that are not ``known`` from any template, such as comment signs, are
    passed over.  ``low`` and ``high`` bound the words to look at.
    """
    name, minor, kinds = word(words, at), _minor(words, at, high), set()
    while at > low and ((before := word(words, at - 1)) in QUALIFIERS or before in FILLERS
                        or int(words.hash[at - 1]) not in known):
        kinds.add(QUALIFIERS.get(before))
        at -= 1
    return name, minor or "0", frozenset(kinds - {None})


def _minor(words: Words, at: int, high: int) -> str:
    """The number that follows a version after a point, or nothing."""
    joined = at + 1 < high and words.data[words.end[at]:words.start[at + 1]].tobytes() == b"."
    return after if joined and (after := word(words, at + 1)).isdecimal() else ""


def naming(words: Words, low: int, high: int) -> set[int]:
    """Words from ``low`` to ``high`` that a text must have: names, and all of an identifier line."""
    names = [word(words, at) for at in range(low, high)]
    return {at for at, name in enumerate(names) if name in NAMING or names[0] == "spdx"}


def unrivalled(found: list[tuple]) -> list[tuple]:
    """Leave out a licence where another has more words in common with most of the same text.

    Entries hold the licence, the common words, the coverage, the start and the stop.
    """
    beaten, near = set(), []
    found = sorted(found, key=lambda one: one[3])
    for number, one in enumerate(found):
        near = [other for other in near if found[other][4] > one[3]]
        for other in near:
            less, more = sorted((number, other), key=lambda n: found[n][1])
            shared = min(found[less][4], found[more][4]) - max(found[less][3], found[more][3])
            if found[less][1] < found[more][1] and 2 * shared > found[less][4] - found[less][3]:
                beaten.add(less)
        near.append(number)
    return [one for number, one in enumerate(found) if number not in beaten]


def find_licenses(docs: DataFrame, templates: Mapping[str, str] = LICENSES, percent: int = 80) -> DataFrame:
    """Licences that each document holds with a coverage of ``percent`` hundredths.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    a row for each row and template found: ``doc_id``, ``license``,
    ``coverage``, ``start`` and ``stop`` (characters of the best place).

    Case and ASCII punctuation do not count.  Names, versions and qualifiers of the
    template have to be the same in the document.  A template is looked for where a
    stretch of one and a half times its length has enough words that it has
    too.  Null and empty texts hold none.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = words_of(pa.array(templates.values(), pa.string()), plain=True)
        known = [wanted.hash[a:b] for a, b in zip(wanted.first[:-1], wanted.first[1:])]
        every = set(wanted.hash.tolist())
        traits = [{at - a: trait(wanted, at, a, b, every) for at in telling(wanted, a, b)}
                  for a, b in zip(wanted.first[:-1], wanted.first[1:])]
        names = [naming(wanted, a, b) for a, b in zip(wanted.first[:-1], wanted.first[1:])]
        for batch in chunks(batches):
            words, found = words_of(batch["text"], plain=True), []
            starts = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
            places = _places(words.hash, wanted.hash, np.arange(len(words.hash)))
            for name, template, told, named in zip(templates, known, traits, names):
                need, reach = -(-percent * len(template) // 100), 3 * len(template) // 2 + 1
                for row, low, high in _dense(words, places, template, need, reach):
                    pairs = aligned(words.hash[low:high].tolist(), template.tolist())
                    if len(pairs) >= need and named <= {c for _, c in pairs} and set(told.values()) <= {
                            trait(words, low + a, low, high, every) for a, c in pairs if c in told}:
                        begin = starts[words.offsets[row]]
                        found.append((row, name, len(pairs), len(pairs) / len(template),
                                      int(starts[words.start[low + pairs[0][0]]] - begin),
                                      int(starts[words.end[low + pairs[-1][0]]] - begin)))
            best = {}
            for row, *place in found:
                best.setdefault(row, []).append(place)
            rows = []
            for row, places in sorted(best.items()):
                kept = {}
                for name, _, *place in unrivalled(places):
                    kept[name] = max(kept.get(name, [0]), place)
                rows += [(row, name, *place) for name, place in sorted(kept.items())]
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": batch["doc_id"][row].as_py(), "license": name, "coverage": coverage,
                  "start": start, "stop": stop} for row, name, coverage, start, stop in rows],
                pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()),
                           ("start", pa.int64()), ("stop", pa.int64())]))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, license string, coverage double, start long, stop long")


def _places(hashes: np.ndarray, wanted: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Those of the places that hold a wanted word."""
    maybe = np.zeros(1 << 16, bool)
    maybe[wanted & np.uint64(0xFFFF)] = True
    places = places[maybe[hashes[places] & np.uint64(0xFFFF)]]
    return places[np.isin(hashes[places], wanted)]


def _dense(words: Words, places: np.ndarray, template: np.ndarray, need: int,
           reach: int) -> Iterator[tuple[int, int, int]]:
    """Row, first and last word of stretches with enough words of the template.

    ``places`` are those of the words that any template has.
    """
    places = _places(words.hash, template, places)
    if len(places) < need:
        return
    # Places that begin `need` of the template's words within reach, in one row.
    first, last = places[:len(places) - need + 1], places[need - 1:]
    row = np.searchsorted(words.first, first, "right") - 1
    full = np.flatnonzero((last - first < reach) & (last < words.first[row + 1]))
    done = -1
    for at in full:
        if first[at] >= done:  # a stretch also covers those that begin in its first part
            low = max(words.first[row[at]], first[at] - 1)
            high = min(words.first[row[at] + 1], first[at] + 2 * reach)
            yield int(row[at]), int(low), int(high)
            done = first[at] + reach // 2


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences in the whole ``documents`` table."""
    return find_licenses(read_corpus(spark, root, "documents"))
