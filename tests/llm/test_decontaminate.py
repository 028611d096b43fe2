"""Leaks of benchmark items: planted passages, recall of edited ones, clean texts."""

import random

import numpy as np

from footfall.llm.decontaminate import document_leaks, drop_leaks, find_leaks, passage_edits

DOCS, ITEMS = "doc_id long, text string, item_id int", "item_id long, text string, doc_id int"


def plain_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_edits_match_plain_distance():
    rng = np.random.default_rng(1)
    for _ in range(60):
        item, text = rng.integers(4, size=rng.integers(1, 12)), rng.integers(4, size=rng.integers(15))
        assert passage_edits(item, text) == plain_edits(item.tolist(), text.tolist())


def test_planted_passages(spark):
    rng = random.Random(2)
    common = ["the", "of", "and", "a", "to"]

    def prose(n):
        return [rng.choice(common) if rng.random() < 0.5 else f"w{rng.randrange(4000)}" for _ in range(n)]

    items = [prose(rng.choice([8, 15, 30, 59])) for _ in range(30)]
    docs, want = [], {}
    for doc in range(600):
        words = prose(rng.choice([5, 80, 300]))
        if doc % 3 == 0:
            item = rng.randrange(30)
            passage = list(items[item])
            for _ in range(rng.randrange(len(passage) // 5 + 1)):
                at = rng.randrange(len(passage))
                passage[at:at + rng.randrange(2)] = rng.choice([[], ["changed"]])
            words[len(words) // 2:len(words) // 2] = passage
        docs.append((doc, " ".join(words).replace("w1", "W1"), 0))
        for number, item in enumerate(items):
            if (edits := plain_edits(item, words)) <= len(item) // 5:
                want[doc, number] = edits
    benchmark = spark.createDataFrame([(i, " ".join(w), 0) for i, w in enumerate(items)], ITEMS)
    rows = find_leaks(spark.createDataFrame(docs, DOCS).repartition(3), benchmark).collect()
    got = {(r.doc_id, r.item_id): r.edits for r in rows}
    assert len(rows) == len(got) and got.keys() <= want.keys() and len(got) >= 0.97 * len(want)
    assert all(got[k] >= want[k] for k in got) and all(k in got for k, edits in want.items() if not edits)


def test_long_items_with_all_edits(spark):
    rng = random.Random(7)
    items = [[f"w{rng.randrange(4000)}" for _ in range(n)] for n in [20] * 300 + [100, 300, 1000] * 10]
    docs = []
    for number, item in enumerate(items[300:], 300):
        words = list(item)
        for at in sorted(rng.sample(range(len(item)), len(item) // 5), reverse=True):
            words[at:at + rng.randrange(2)] = rng.choice([[], ["changed"]])
        docs.append((number, " ".join(["before"] * 50 + words + ["after"] * 50), 0))
    benchmark = spark.createDataFrame([(i, " ".join(w), 0) for i, w in enumerate(items)], ITEMS)
    found = {(r.doc_id, r.item_id) for r in find_leaks(spark.createDataFrame(docs, DOCS), benchmark).collect()}
    assert found <= {(d, d) for d, _, _ in docs}
    assert {d for d, _ in found if len(items[d]) >= 300} == {d for d, _, _ in docs if len(items[d]) >= 300}
    assert len(found) >= 29


def test_short_items(spark, tmp_path):
    spark.createDataFrame([(1, "Why now?", 0), (2, "name four big rivers", 0), (3, "", 0)], ITEMS).write.parquet(
        f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "he asked why now? twice", 0), (2, "name four rivers", 0),
                                  (3, "name four big rivers", 0), (4, "why not now?", 0)], DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {(r.doc_id, r.item_id) for r in document_leaks(spark, str(tmp_path)).collect()} == {(1, 1), (3, 2)}
    assert drop_leaks(docs, spark.read.parquet(f"{tmp_path}/benchmark.parquet")).count() == 4


def test_odd_rows(spark):
    text = "one two three four five six"
    items = spark.createDataFrame([(1, text, 0), (2, None, 0), (3, "", 0), (4, "the", 0), (None, text, 0)], ITEMS)
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, text, 0), (3, text, 0), (None, "x " + text.upper(), 0),
                                  (5, "the " * 70000 + text, 0), (6, "one two", 0)], DOCS)
    got = find_leaks(docs, items).collect()
    assert sorted((str(r.doc_id), str(r.item_id), r.edits) for r in got) == sorted(
        (doc, item, 0) for doc in ("3", "3", "None", "5") for item in ("1", "None"))
    assert sorted(r.doc_id or 0 for r in drop_leaks(docs, items).collect()) == [0, 1, 2, 6]
    assert find_leaks(docs, items.where("false")).count() == find_leaks(docs.where("false"), items).count() == 0
