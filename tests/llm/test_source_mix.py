"""Source mix against targets found step by step and a queue kept in order."""

import random
import re

import pytest
from pyspark.sql import functions as F

from footfall.llm.source_mix import mix_sources, mixed_documents


def targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full, left = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in full]
        level = left / sum(weight[s] for s in open_) if open_ else 0
        over = [s for s in open_ if level * weight[s] > most * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in open_}
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


def documents(rng, count=600):
    sources = [None, "a", "b", "B", "é", "hot", "", "tiny"]
    return [(i, " ".join(["w"] * rng.choice([0, 1, 3, 20, 40])),
             rng.choices(sources, [1, 2, 9, 3, 3, 30, 4, 0.2])[0], i) for i in range(count)]


SCHEMA = "doc_id long, text string, source string, size long"


def test_targets_and_order(spark):
    docs = documents(random.Random(1))
    df = spark.createDataFrame(docs, SCHEMA).repartition(4)
    rows = mix_sources(df).collect()
    assert sorted(rows, key=repr) == sorted(mix_sources(df.repartition(7)).collect(), key=repr)
    sizes = {}
    for _, text, source, _ in docs:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text))
    want = targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in rows:
        assert (r.source_size, r.target) == (sizes[r.source], pytest.approx(want[r.source]))
        assert 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
    assert all(abs(taken[s] - want[s]) <= 40 for s in sizes)
    assert sum(taken.values()) <= 1.5 * sum(sizes.values())
    mixed = mixed_documents(df)
    assert mixed.columns == df.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {
        r.doc_id: r.copies for r in rows if r.copies}


def test_odd_rows(spark):
    docs = [(1, None, "a", 1), (None, "x y", None, 1), (2, "x", "a", 1), (2, "x", "a", 1), (3, "", None, 1),
            (4, "w " * 90000, "b", 1)]
    rows = mix_sources(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted(r.size for r in rows) == [0, 0, 1, 1, 2, 90000]
    none = spark.createDataFrame([(1, None, "a", 1), (2, " ", None, 1)], SCHEMA)
    assert [r.copies for r in mix_sources(none).collect()] == [0, 0]
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mixed_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_python_in_plan(spark):
    df = spark.createDataFrame(documents(random.Random(2), 20), SCHEMA)
    plan = mix_sources(df.withColumn("text", F.upper("text")))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
