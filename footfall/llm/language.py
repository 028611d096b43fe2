"""Language identification by sparse multinomial logistic regression.

Texts are seen as runs of one to three characters, with letters in lower case
and everything else as one separator.  A run's weight in a text is its share of
the text's runs times its inverse document frequency over all training texts.
The regression is trained by follow-the-regularised-leader with an elastic-net
penalty on a bounded sample for each language, and its probabilities are
calibrated by a temperature on texts of the sample that training left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.tables import read_corpus
from footfall.llm.words import chunks, text_bytes

#: Runs are hashed to this many bits.
BITS = 16
SIZES = (1, 2, 3)
UNKNOWN = "und"

_FOLDED: list[np.ndarray] = []


def _folded(codes: np.ndarray) -> np.ndarray:
    """Letters in lower case; 0 for all other characters."""
    if not _FOLDED:
        table = np.zeros(0x110000, np.uint32)
        for code in range(0x110000):
            if (char := chr(code)).isalpha():
                table[code] = ord(low) if len(low := char.lower()) == 1 else code
        _FOLDED.append(table)
    return _FOLDED[0][codes]


def runs(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashed runs of each size at every character, row bounds, and letters in each row.

    Runs of separators only, and those that would cross a row's end, get the
    value ``1 << BITS``, which stands for nothing.
    """
    data, offsets = text_bytes(column)
    first = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    codes = _folded(np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32))
    letters = np.diff(np.concatenate(([0], np.cumsum(codes > 0)))[first])
    out, joined, some = [], np.zeros(len(codes), np.uint32), np.zeros(len(codes), bool)
    for size in SIZES:
        shifted = np.append(codes[size - 1:], np.zeros(min(size - 1, len(codes)), np.uint32))
        joined = (joined + shifted + np.uint32(1)) * np.uint32(0x9E3779B1)
        joined ^= joined >> np.uint32(15)
        some = some | (shifted > 0)
        hashed = np.where(some, (joined * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS), 1 << BITS)
        for back in range(1, size):
            at = first[1:] - back
            hashed[at[at >= first[:-1]]] = 1 << BITS
        out.append(hashed)
    return out, first, letters


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  #: for each language, of each hashed run and of none
    bias: np.ndarray
    temperature: float

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and probability of each text; ``und`` and 0 without letters."""
        hashed, first, letters = runs(column)
        some = np.flatnonzero(letters)
        names, scores = np.full(len(column), UNKNOWN, object), np.zeros(len(column))
        if len(some) and self.languages:
            at = first[:-1][some]
            count = sum(np.add.reduceat(h < 1 << BITS, at, dtype=np.int64) for h in hashed)
            sums = np.array([sum(np.add.reduceat(w[h], at, dtype=np.float64) for h in hashed)
                             for w in self.weights])
            chance = softmax((sums / count + self.bias[:, None]).T / self.temperature)
            names[some] = np.array(self.languages, object)[chance.argmax(axis=1)]
            scores[some] = chance.max(axis=1)
        return names, scores


def softmax(values: np.ndarray) -> np.ndarray:
    grown = np.exp(values - values.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def train(labelled: DataFrame, sample: int = 1000) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows that lack either are left out.

    Document frequencies cover every row.  The regression is fitted on up to
    ``sample`` texts of each language, those with the smallest hashes.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    frequency = np.zeros((1 << BITS) + 1)
    total = 0
    for row in labelled.select("text").mapInArrow(_frequencies, "run int, n long").groupBy("run").agg(
            F.sum("n").alias("n")).toLocalIterator():
        if row.run < 0:
            total = row.n
        else:
            frequency[row.run] = row.n
    rarity = np.log((1 + total) / (1 + frequency)) + 1
    rarity[-1] = 0
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    # Twice the sample by hash, whatever a language's size, goes to the ranking.  The
    # counts have a row for each language, as the model has, so tasks can hold them.
    share = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 30)) / (1 << 30) * F.col("count")
    chosen = labelled.join(F.broadcast(labelled.groupBy("lang").count()), "lang").where(
        share < 2 * sample).withColumn("rank", rank).where(F.col("rank") <= sample).select("text", "lang")
    rows = chosen.mapInArrow(_counted, "lang string, mark long, run array<int>, n array<int>").toArrow()
    texts = []
    for batch in rows.to_batches():
        for row in range(batch.num_rows):
            run, n = (batch[name][row].values.to_numpy() for name in ("run", "n"))
            texts.append((batch["mark"][row].as_py(), batch["lang"][row].as_py(),
                          (run, (n / n.sum() * rarity[run]).astype(np.float32))))
    return _fit(sorted(texts, key=lambda text: text[:2]), rarity)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of texts that hold each run; at -1, of all texts."""
    found, total = np.zeros((1 << BITS) + 1, np.int64), 0
    for batch in chunks(batches):
        hashed, first, _ = runs(batch["text"])
        total += batch.num_rows
        for a, b in zip(first[:-1], first[1:]):
            found += np.bincount(np.concatenate([h[a:b] for h in hashed]), minlength=len(found)) > 0
    at = np.flatnonzero(found[:-1])
    yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1).astype(np.int32)),
                                      pa.array(np.append(found[at], total))], ["run", "n"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different runs of each text and how often it has them; ``mark`` orders texts."""
    for batch in chunks(batches):
        hashed, first, letters = runs(batch["text"])
        for row in np.flatnonzero(letters):
            own = np.concatenate([h[first[row]:first[row + 1]] for h in hashed])
            run, n = np.unique(own[own < 1 << BITS], return_counts=True)
            mark = int(np.dot(run + 1, n * 2654435761 % 1000003) % 1000003)
            yield pa.RecordBatch.from_pylist(
                [{"lang": batch["lang"][row].as_py(), "mark": mark, "run": run.tolist(), "n": n.tolist()}],
                pa.schema([("lang", pa.string()), ("mark", pa.int64()), ("run", pa.list_(pa.int32())),
                           ("n", pa.list_(pa.int32()))]))


def _fit(rows: list, rarity: np.ndarray, rounds: int = 3, rate: float = 1.0, sparse: float = 1e-3,
         smooth: float = 1e-3) -> LanguageModel:
    """Follow the regularised leader over the texts, then find the temperature.

    ``sparse`` and ``smooth`` weigh the absolute and squared parts of the penalty.
    """
    languages = sorted({lang for _, lang, _ in rows})
    width = (1 << BITS) + 1  # the last place has the bias
    lead, power = np.zeros((len(languages), width)), np.zeros((len(languages), width))

    def weights(at):
        z, n = lead[:, at], power[:, at]
        return -np.sign(z) * np.maximum(np.abs(z) - sparse, 0) / ((1 + np.sqrt(n)) / rate + smooth)

    def text(row: tuple) -> tuple:
        _, lang, (run, value) = row
        return np.append(run, width - 1), np.append(10 * value, 1.0), languages.index(lang)

    aside = rows[::5]
    for _ in range(rounds):
        for place, row in enumerate(rows):
            if place % 5 == 0:
                continue
            at, value, label = text(row)
            now = weights(at)
            wrong = softmax(now @ value)
            wrong[label] -= 1
            slope = wrong[:, None] * value
            more = power[:, at] + slope ** 2
            lead[:, at] += slope - (np.sqrt(more) - np.sqrt(power[:, at])) / rate * now
            power[:, at] = more
    final = weights(slice(None))
    temperature = 1.0
    if aside:
        margins = [(final[:, at] @ value, label) for at, value, label in map(text, aside)]
        temperature = min(np.geomspace(0.05, 20, 121), key=lambda t: -sum(
            np.log(max(softmax(m / t)[label], 1e-300)) for m, label in margins))
    bias = final[:, -1].copy()
    scaled = (10 * final * rarity).astype(np.float32)
    return LanguageModel(languages, scaled, bias, float(temperature))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of each row of ``docs``, from ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text when nothing was learned.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            names, scores = model.predict(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language is known with a probability of ``least`` or more."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            names, scores = model.predict(batch["text"])
            yield batch.filter(pa.array((scores >= least) & (names != UNKNOWN)))

    return docs.mapInArrow(keep, docs.schema)


#: Every fourth document, by this rule, is left out of training.
HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 4 = 2, false)"


def train_on(docs: DataFrame) -> LanguageModel:
    """Learn from the documents that are not held out."""
    return train(docs.where(f"not {HELD_OUT}"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document of ``documents``, learned from those not held out."""
    docs = read_corpus(spark, root, "documents")
    return identify(docs, train_on(docs)).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score")
