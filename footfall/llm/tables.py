"""Readers for the corpus tables under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.session import prepare
from footfall.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
}


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``documents``, ``pages``, ``benchmark`` or ``embeddings`` with its declared schema."""
    prepare(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
