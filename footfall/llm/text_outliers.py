"""Quality rules: text statistics, fixed limits and robust multivariate outliers.

For each language and source the minimum-covariance-determinant method finds
the centre and spread of the tightest three quarters of its documents, and a
document far from that centre in Mahalanobis distance is an outlier.  From several
starts, the subset is improved until it settles, each step over all documents: distances are counted in narrow
intervals to find the closest three quarters, whose sums give the next centre
and covariance.  All of this combines partial sums, so a source with a third of
all documents needs no task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.tables import read_corpus
from footfall.llm.words import chunks, in_rows, text_bytes, window_hashes, words_of
from footfall.session import stage

#: Share of a group's documents that its centre and spread are taken from.
CORE = 0.75
#: Improvement ends when no group's determinant falls by more than this share.
SETTLED = 1e-3
#: Weights of the statistics in the first distances: one start for each row.
STARTS = [[1.0, 1.0, 1.0, 1.0], [1e-2, 1.0, 1.0, 1.0], [1.0, 1e-2, 1e-2, 1.0]]
#: Words for which a text's statistics are as sure as its group's own variety.
SURE = 300
#: Least spread of each transformed statistic, where most documents agree.
LEAST = 0.03
#: Chance for a document that follows its group to be called an outlier.
CHANCE = 1e-3

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper"]
#: Statistics as they are compared: shares, and the logarithm of the word length.
COMPARED = {
    "length": "ln(word_chars / n_words)",
    "symbols": "sqrt(n_symbols / word_chars)",
    "repeats": "n_repeat_words / n_words",
    "upper": "n_upper / word_chars",
}
_SIZE = len(COMPARED)
_PAIRS = [(i, j) for i in range(_SIZE) for j in range(i, _SIZE)]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the :data:`STATISTICS` of each row's whole text.

    ``word_chars`` counts characters in words, ``n_symbols`` those of ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier line,
    ``n_repeat_words`` words in 5-word windows that the text has twice or more,
    and ``n_upper`` the letters A to Z.  A null text has zeros.
    """
    return docs.select(F.col("doc_id").cast("long"), "lang", "source", "text").mapInArrow(
        _measured, "doc_id long, lang string, source string, "
        + ", ".join(f"{name} long" for name in STATISTICS))


_SYMBOL, _UPPER = np.zeros(256, bool), np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER[ord("A"):ord("Z") + 1] = True


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words = words_of(batch["text"])
        data, bounds = text_bytes(batch["text"])

        def in_each(flags: np.ndarray, at: np.ndarray = bounds) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(flags)))[at])

        starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        lengths = starts[words.end] - starts[words.start]
        columns = [np.diff(words.first), in_each(lengths, words.first), in_each(_SYMBOL[data]),
                   [_repeated_lines(text.as_py()) for text in batch["text"]],
                   in_each(_repeated(words.hash, words.first), words.first), in_each(_UPPER[data])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["lang"], batch["source"],
             *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "lang", "source", *STATISTICS])


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def _repeated(hashes: np.ndarray, first: np.ndarray, size: int = 5) -> np.ndarray:
    """Words covered by windows that their row has more than once."""
    starts = in_rows(first, size)
    row = np.searchsorted(first, starts, "right").astype(np.uint64)
    window = window_hashes(hashes, size)[starts] + row * np.uint64(0x9E3779B97F4A7C15)
    _, which, count = np.unique(window, return_inverse=True, return_counts=True)
    again = starts[count[which] > 1]
    cover = np.zeros(len(hashes) + 1, np.int64)
    cover[again] += 1
    cover[again + size] -= 1
    return np.cumsum(cover[:-1]) > 0


def judge_quality(docs: DataFrame) -> DataFrame:
    """:func:`text_statistics` with ``base_failed``, ``distance`` and ``kept``.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; null is a
    language and a source of its own.  A text fails the base rules with fewer
    than 10 words, or with more than a fifth of its words in repeated windows.
    ``distance`` is the squared Mahalanobis distance from the group's centre,
    null without words.  Texts that fail or lie too far out are not kept.
    """
    group = F.to_json(F.struct("lang", "source"))
    measured = stage(text_statistics(docs).withColumn("group", group), "statistics")
    compared = measured.where("n_words > 0").selectExpr(
        "*", *(f"{rule} as raw_{name}" for name, rule in COMPARED.items()))
    centres = stage(compared.groupBy("group").agg(*(
        F.percentile_approx(f"raw_{name}", 0.5, 1000).alias(f"mid_{name}") for name in COMPARED)), "centres")
    # Short texts scatter more: their distance from the median counts less.
    points = stage(compared.join(centres, "group").select("group", *(
        (F.sqrt(F.col("n_words") / (F.col("n_words") + SURE))
         * (F.col(f"raw_{name}") - F.col(f"mid_{name}"))).alias(f"x{i}")
        for i, name in enumerate(COMPARED))), "points")
    shapes = _settled(points)
    limit = chi_square_limit(1 - CHANCE, _SIZE)
    place = [F.sqrt(F.col("n_words") / (F.col("n_words") + SURE)) * (F.expr(rule) - F.col(f"mid_{name}"))
             for name, rule in COMPARED.items()]
    far = F.when(F.col("n_words") > 0, _distance(place))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.join(centres.join(shapes, "group"), "group", "left").select(
        "doc_id", "lang", "source", *STATISTICS, failed.alias("base_failed"), far.alias("distance")
    ).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= limit))


def _settled(points: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each group's tightest core, found from several starts."""
    starts = F.array(*(F.struct(F.lit(start).alias("start"), *(F.lit(0.0).alias(f"m{i}") for i in range(_SIZE)), *(
        F.lit(weights[i] if i == j else 0.0).alias(f"a{i}{j}") for i, j in _PAIRS), F.lit(math.inf).alias("volume"))
        for start, weights in enumerate(STARTS)))
    shapes = points.select("group").distinct().select("group", F.inline(starts))
    lowest = shapes.select("group", "start", F.col("volume").alias("lowest"))
    while True:
        shapes = stage(_improved(points, shapes), "shapes")
        # Compared with the lowest so far, so that going to and fro ends it too.
        lowest = stage(shapes.join(lowest, ["group", "start"]).select(
            "group", "start", F.least("volume", "lowest").alias("lowest"),
            (F.col("volume") < (1 - SETTLED) * F.col("lowest")).alias("falls")), "lowest")
        if lowest.where("falls").isEmpty():
            break
    best = F.row_number().over(Window.partitionBy("group").orderBy("volume", "start"))
    return stage(shapes.withColumn("best", best).where("best = 1").drop("best", "start", "volume"), "best-shapes")


def _distance(place: list) -> F.Column:
    """Squared Mahalanobis distance; the columns ``m`` and ``a`` have centre and inverse."""
    off = [x - F.col(f"m{i}") for i, x in enumerate(place)]
    terms = [(1 if i == j else 2) * F.col(f"a{i}{j}") * off[i] * off[j] for i, j in _PAIRS]
    return sum(terms[1:], terms[0])


def _improved(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Centre and inverse covariance of the documents closest by the last ones."""
    place = [F.col(f"x{i}") for i in range(_SIZE)]
    interval = F.floor(16 * F.log2(_distance(place) + 1e-12)).alias("interval")
    near = points.join(shapes, "group").select("group", "start", interval, *place)
    sums = stage(near.groupBy("group", "start", "interval").agg(
        F.count("*").alias("n"), *(F.sum(x).alias(f"s{i}") for i, x in enumerate(place)),
        *(F.sum(place[i] * place[j]).alias(f"p{i}{j}") for i, j in _PAIRS)), "sums")
    ordered = Window.partitionBy("group", "start").orderBy("interval")
    before = F.sum("n").over(ordered) - F.col("n")
    core = sums.withColumn("before", before).withColumn(
        "all", F.sum("n").over(Window.partitionBy("group", "start"))).where(F.col("before") < CORE * F.col("all"))
    names = ["n", *(f"s{i}" for i in range(_SIZE)), *(f"p{i}{j}" for i, j in _PAIRS)]
    total = core.groupBy("group", "start").agg(*(F.sum(name).cast("double").alias(name) for name in names))
    # Three quarters of a normal cloud are tighter than the whole.
    wider = CORE / chi_square(chi_square_limit(CORE, _SIZE), _SIZE + 2)

    def inverted(frames):
        for frame in frames:
            n = frame["n"].to_numpy()
            centre = np.stack([frame[f"s{i}"] / n for i in range(_SIZE)], axis=1)
            spread = np.zeros((len(frame), _SIZE, _SIZE))
            for i, j in _PAIRS:
                spread[:, i, j] = spread[:, j, i] = wider * (frame[f"p{i}{j}"] / n - centre[:, i] * centre[:, j])
            spread += LEAST ** 2 * np.eye(_SIZE)
            inverse = np.linalg.inv(spread)
            out = frame[["group", "start"]].copy()
            for i in range(_SIZE):
                out[f"m{i}"] = centre[:, i]
            for i, j in _PAIRS:
                out[f"a{i}{j}"] = inverse[:, i, j]
            out["volume"] = np.linalg.det(spread)
            yield out

    return total.mapInPandas(inverted, shapes.schema)


def chi_square(value: float, freedom: int) -> float:
    """Chance of a chi-square variable to be at most ``value``."""
    half, term, total, k = freedom / 2, 1.0, 1.0, 1
    while term > 1e-16 * total:
        term *= value / 2 / (half + k)
        total, k = total + term, k + 1
    return total * math.exp(half * math.log(value / 2) - value / 2 - math.lgamma(half + 1))


def chi_square_limit(chance: float, freedom: int) -> float:
    """Value that a chi-square variable stays below with the given chance."""
    low, high = 1e-9, 1e3
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, freedom) < chance else (low, middle)
    return low


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document of the whole ``documents`` table."""
    return judge_quality(read_corpus(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")
