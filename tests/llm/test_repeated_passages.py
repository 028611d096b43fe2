"""Passage removal against a dictionary of all windows."""

import hashlib
import random
import re

import pytest

from footfall.llm.repeated_passages import document_passages, drop_repeated_passages

LAST = 1 << 63


def brute(docs, length):
    texts = [(LAST if d is None else d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in docs]
    first = {}
    for d, words in texts:
        for i in range(len(words) - length + 1):
            key = tuple(words[i:i + length])
            first[key] = min(first.get(key, (d, i)), (d, i))
    out = []
    for (doc_id, _), (d, words) in zip(docs, texts):
        gone = set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i:i + length])] < (d, i):
                gone |= set(range(i, i + length))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=repr)


def found(spark, docs, length):
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    rows = drop_repeated_passages(df, length).collect()
    return sorted(((r.doc_id, r.n_words, r.n_removed, bytes(r.kept).decode()) for r in rows), key=repr)


@pytest.mark.parametrize("length", [20, 7])
def test_matches_all_windows(spark, length):
    rng = random.Random(length)
    passages = [[f"w{rng.randrange(50)}" for _ in range(rng.choice([6, 19, 20, 21, 45, 90]))] for _ in range(25)]
    docs = []
    for i in range(150):
        words = []
        for _ in range(rng.randrange(5)):
            words += rng.choice(passages) if rng.random() < 0.6 else [f"u{rng.random()}" for _ in range(9)]
        docs.append((i, rng.choice([" ", "\n", " \t "]).join(words)))
    docs += [(200 + i, docs[i][1]) for i in range(20)]  # exact copies
    rng.shuffle(docs)
    assert found(spark, docs, length) == brute(docs, length)


def test_odd_rows(spark):
    words = " ".join(f"é{i}" for i in range(25))
    docs = [(1, None), (2, ""), (3, " \n"), (4, "a " * 60), (5, "one"), (6, words), (6, words), (7, words),
            (None, words), (None, "x " + words), (8, "ü" * 70000), (9, "b " * 30000), (-3, "a " * 30)]
    assert found(spark, docs, 20) == brute(docs, 20)
    empty = spark.createDataFrame([], "id int, text string, doc_id long, runs string, half long")
    assert drop_repeated_passages(empty).count() == 0


def test_whole_table_digests(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    want = {(d, n, gone, hashlib.sha256(text.encode()).hexdigest()) for d, n, gone, text in brute(docs, 20)}
    assert {tuple(r) for r in document_passages(spark, sf001).collect()} == want
