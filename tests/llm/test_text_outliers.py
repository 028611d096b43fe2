"""Quality statistics against plain counting, and the outliers found."""

import random
import re

import pytest

from footfall.llm.text_outliers import chi_square, chi_square_limit, document_quality, judge_quality

SCHEMA = "doc_id long, text string, lang string, source string, distance int"


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = text.split("\n")
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines)),
            len(again), len(words) < 10 or 100 * len(again) > 20 * len(words))


def test_statistics_and_labels(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_quality(spark, sf001).collect()
    assert len(rows) == len(docs)
    for r in rows:
        if len(docs[r.doc_id]) < 5000:
            assert tuple(r)[1:7] == counted(docs[r.doc_id])
    good = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    judged = [r for r in rows if r.doc_id in good and not r.base_failed]
    clean = [r.kept for r in judged if good[r.doc_id]]
    junk = [r.kept for r in judged if not good[r.doc_id]]
    assert sum(clean) >= 0.99 * len(clean) and sum(junk) <= 0.1 * len(junk)


def test_odd_rows(spark):
    rng = random.Random(3)
    docs = [(i, " ".join(rng.choice(["lorem", "ipsum", "dolor", "sit", "amet"]) + str(rng.randrange(99))
                         for _ in range(60)), rng.choice(["la", None]), rng.choice(["a", None]), 0)
            for i in range(80)]
    odd = [None, "", " \n \n", "x", "é é é é é\né é é é é", "a\n\na\n\n a\na", "#$ | " * 40000,
           "\r\n".join(["one two"] * 3)]
    docs += [(100 + i, text, None, "z", 0) for i, text in enumerate(odd)] + [(None, "w" * 70000, "la", "a", 0)]
    docs.append((200, " ".join(f"***{i}" for i in range(60)), "la", "a", 0))
    rows = {r.doc_id: r for r in judge_quality(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert len(rows) == len(docs)
    for doc_id, text, *_ in docs:
        if len(text or "") < 80000:
            r = rows[doc_id]
            assert (*tuple(r)[3:8], r.base_failed) == counted(text)
    assert all(rows[i].kept for i in range(80)) and not rows[200].kept and not rows[200].base_failed
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0


def test_chi_square():
    assert chi_square(chi_square_limit(0.95, 3), 3) == pytest.approx(0.95)
    assert chi_square_limit(0.95, 3) == pytest.approx(7.8147, abs=1e-3)
