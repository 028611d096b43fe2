"""Ranked search against scores that are worked out term by term."""

import math
import random
import re
from collections import Counter

import numpy as np

from footfall.llm import lexical_search
from footfall.llm.lexical_search import benchmark_matches, item_scores, search, shared_terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def brute(docs, items, best=10):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [(doc_id, found) for doc_id, found in held if found]
    n_docs, length = len(held), sum(found.total() for _, found in held)
    holding = Counter(term for _, found in held for term in found)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, found in held:
            m, score = 25 + 75 * found.total() * n_docs // length, 0
            for term in terms(text):
                if found[term]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                    score += w * (1_000_000_000 * found[term] // (1000 * found[term] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -score)
                for rank, (score, _, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=repr)


def found(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_shared_term_sets():
    rng = np.random.default_rng(3)
    items = [rng.integers(0, 40, rng.integers(0, 60)).astype(np.uint64) for _ in range(30)]
    shared = shared_terms(items)
    assert shared.levels and len(shared.parts) < sum(map(len, items)) / 2
    partial = rng.integers(0, 1000, (len(shared.terms), 7))
    want = [partial[np.searchsorted(shared.terms, item)].sum(axis=0) for item in items]
    assert (item_scores(shared, partial) == np.array(want)).all()


def test_whole_table(spark, sf001):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{sf001}/{name}.parquet").select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert found(benchmark_matches(spark, sf001)) == brute(docs, items)


def test_odd_rows(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["a", "B", "b", "é", "É", "x1", "ein-haus", "_", "…", "日本"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(30)))) for i in range(80)]
    docs += [(100, None), (101, ""), (102, "-- !"), (None, "a b é x1"), (103, "b " * 50_000)] + docs[:30]
    items = [(1, "A b É"), (2, None), (3, ""), (4, "nowhere"), (5, "b b b 日本"), (None, "x1 haus"), (6, "…")]
    frames = (spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id").repartition(3),
              spark.createDataFrame(items + items[:2], "item_id int, text string"))
    want = brute(docs, items)
    assert found(search(*frames)) == want
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", 4)  # several passes
    monkeypatch.setattr(lexical_search, "CELLS", 50)
    assert found(search(*frames)) == want
    assert search(frames[0].where("false"), frames[1]).count() == 0
    assert search(frames[0], frames[1].where("false")).count() == 0
