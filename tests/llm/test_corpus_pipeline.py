"""The corpus pipeline, stage by stage."""

import os

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from footfall.llm.decontaminate import find_leaks
from footfall.llm.tables import read_corpus


def test_stages(spark, sf001):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = read_corpus(spark, sf001, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for _, function in STAGES[:3]:
        docs = function(spark, docs, sf001).persist()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[1] >= 0.95 * sizes[0] and sizes[1] > sizes[2] > sizes[3] > 0.5 * sizes[0]
    assert find_leaks(docs, read_corpus(spark, sf001, "benchmark")).count() == 0
    mix = STAGES[3][1](spark, docs, sf001)
    tokens = run(spark, sf001)
    assert tokens.count() == mix.count() and mix.join(docs, "doc_id", "left_anti").count() == 0
    docs.unpersist()


#: Columns that stages use for themselves.
EXTRA = ["copies", "mark", "kept", "size", "target", "id", "lang_pred", "item_id", "component_id", "n_tokens", "node",
         "finish", "row"]


@pytest.mark.parametrize("name, function", STAGES)
def test_odd_rows(spark, sf001, name, function):
    """Nulls in every column, blank and very long texts, repeated rows, clashing columns and no rows."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    given = spark.read.parquet(f"{sf001}/documents.parquet").limit(300)
    text = given.first().text
    odd = [(None, None, None, None, None), (-1, None, "en", "web", 0), (-2, "", None, None, 0), (-3, " \n\t", "en", "web", 3),
           (-4, "word " * 200_000, "en", None, 1), (-5, text, None, "web", 1), (-5, text, None, "web", 1),
           (None, text + " more", None, "web", 1)]
    docs = given.select("doc_id", "text", "lang", "source", "n_chars").union(spark.createDataFrame(
        odd, "doc_id long, text string, lang string, source string, n_chars long"))
    docs = docs.select("*", *(F.lit(number).alias(extra) for number, extra in enumerate(EXTRA)))
    result = function(spark, docs, sf001)
    if name != "token files":
        assert result.columns == docs.columns
        assert result.distinct().exceptAll(docs.distinct()).isEmpty()
    assert result.count() > 100
    assert function(spark, docs.where("false"), sf001).count() == 0
