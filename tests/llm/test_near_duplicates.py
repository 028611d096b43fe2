"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest

from footfall.llm.components import connected_components
from footfall.llm.near_duplicates import near_duplicates


def brute(docs, size=2, percent=80):
    """Component of each row by comparing every pair of sets."""
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    label = [d for d, _ in docs]
    links = [(i, j) for i in range(len(docs)) for j in range(i)
             if docs[i][0] == docs[j][0] or (both := len(sets[i] & sets[j])) and
             100 * both >= percent * len(sets[i] | sets[j])]
    while True:
        before = list(label)
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
        if label == before:
            return {(d, len(s), c) for (d, _), s, c in zip(docs, sets, label)}


def found(spark, docs, **options):
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    rows = near_duplicates(df, **options).collect()
    assert len(rows) == len(docs)
    assert all(r.kept == (r.component_id is None or r.component_id == r.doc_id) for r in rows)
    return {(r.doc_id, r.n_shingles, r.component_id) for r in rows}


def edited(rng, words, share):
    return [rng.choice(["red", "blue", f"w{rng.random()}"]) if rng.random() < share else w for w in words]


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    docs, number = [], 0
    for _ in range(40):  # families of edited copies, some large enough for several blocks
        base = [f"v{rng.randrange(3000)}" for _ in range(rng.choice([3, 12, 60, 150]))]
        for _ in range(rng.choice([1, 2, 5, 30])):
            docs.append((number, " ".join(edited(rng, base, rng.choice([0, 0.02, 0.05, 0.09])))))
            number += 1
    rng.shuffle(docs)
    assert found(spark, docs) == brute(docs)


def test_large_family_is_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(6)
    base = [f"v{i}" for i in range(80)]
    docs = [(i, " ".join(edited(rng, base, rng.choice([0.01, 0.05, 0.08])))) for i in range(120)]
    monkeypatch.setattr("footfall.llm.near_duplicates.BLOCK", 20)
    assert found(spark, docs) == brute(docs)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "One\x0btwo"),
            (8, "x " * 50000), (9, "X x"), (10, "éa É"), (11, "Éa É"), (12, "one"), (12, "one"),
            (13, "a b c"), (13, "one two")]
    assert found(spark, docs) == brute(docs)
    rows = near_duplicates(spark.createDataFrame([(None, "a b"), (1, "a b")], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in rows} == {(None, None, True), (1, 1, True)}
    empty = spark.createDataFrame([], "text string, component_id int, doc_id long, node string, unit long")
    assert near_duplicates(empty).count() == 0


@pytest.mark.parametrize("length", [1, 2, 40])
def test_components_of_chains(spark, length):
    links = [(i + 1, i) for i in range(length)] + [(100, 101), (101, 100), (7000, 7000)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.component) for r in got} == {
        *((i, 0) for i in range(length + 1)), (100, 100), (101, 100)}
    assert len(got) == length + 3
