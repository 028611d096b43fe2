"""Removal of repeated byte strings against a dictionary of all windows; suffix arrays against sorting."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from footfall.llm import repeated_bytes
from footfall.llm.repeated_bytes import document_bytes, drop_repeated_bytes
from footfall.llm.suffix_arrays import common_prefixes, suffix_array


def test_suffix_arrays():
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, letters, size) for letters in (1, 2, 3, 300) for size in (0, 1, 2, 9, 40, 70)]
    texts += [np.tile(text[:7], 9) for text in texts] + [np.repeat(text, 5) for text in texts]
    for text in texts:
        order = suffix_array(text)
        values = text.tolist()
        assert order.tolist() == sorted(range(len(text)), key=lambda i: values[i:])
        text = text.astype(np.uint8)
        ends = np.full(len(text), len(text))
        shared = common_prefixes(text, suffix_array(text), ends) if len(text) else []
        for a, b in zip(suffix_array(text), suffix_array(text)[1:]):
            both = zip(text[a:].tolist(), text[b:].tolist())
            assert shared[b] == next((i for i, (x, y) in enumerate(both) if x != y), len(text) - max(a, b))


def brute(docs, length):
    texts = [(text or "").encode() for _, text in docs]
    seen = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    out = []
    for (doc_id, _), text in zip(docs, texts):
        gone, reach = [], 0
        for i in range(len(text)):
            if i + length <= len(text) and seen[text[i:i + length]] > 1:
                reach = i + length
            gone.append(i < reach)
        out.append((doc_id, len(text), sum(gone), sum(k for k, _ in groupby(gone)),
                    bytes(byte for byte, g in zip(text, gone) if not g)))
    return sorted(out, key=repr)


def found(spark, docs, length):
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    rows = drop_repeated_bytes(df, length).collect()
    return sorted((tuple(r[:4]) + (bytes(r.kept),) for r in rows), key=repr)


@pytest.mark.parametrize("pieces", [2000, 2])
def test_matches_all_windows(spark, monkeypatch, pieces):
    """Also where nearly all stems count as crowded."""
    monkeypatch.setattr(repeated_bytes, "PIECES", pieces)
    monkeypatch.setattr(repeated_bytes, "SHARD_BYTES", 5000)
    monkeypatch.setattr(repeated_bytes, "HASHED_BYTES", 100)
    rng = random.Random(pieces)
    passages = ["".join(rng.choices("abé ", k=rng.choice([10, 30, 40, 41, 80, 200]))) for _ in range(20)]
    docs = [(i, "".join(rng.choice(passages) if rng.random() < 0.4 else "".join(rng.choices("xyzü\n", k=30))
                        for _ in range(rng.randrange(6)))) for i in range(150)]
    docs += [(200 + i, docs[i][1]) for i in range(20)]  # exact copies
    docs += [(300 + i, f"{i:05}" + passages[0] * 2 + f"{i * 7:05}") for i in range(50)]
    rng.shuffle(docs)
    assert found(spark, docs, 40) == brute(docs, 40)


def test_odd_rows(spark):
    words = "".join(f"é{i}" for i in range(90))
    docs = [(1, None), (2, ""), (3, " "), (4, "a" * 199), (5, "b" * 200), (6, "c" * 201), (7, words), (7, words),
            (None, words), (None, "x" + words), (None, None), (8, "ü" * 30_000), (9, "ab" * 9000), (10, "\0" * 500)]
    assert found(spark, docs, 200) == brute(docs, 200)
    empty = spark.createDataFrame([], "id int, text string, doc_id long, runs string, print long")
    assert drop_repeated_bytes(empty).count() == 0


def test_whole_table_digests(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    want = {row[:4] + (hashlib.sha256(row[4]).hexdigest(),) for row in brute(docs, 200)}
    assert {tuple(r) for r in document_bytes(spark, sf001).collect()} == want
