"""Corpus pipeline: from raw documents to token files, one stage after another.

Each stage is a function of the session, the documents left by the stage before
and the data folder.  All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.llm.decontaminate import drop_leaks
from footfall.llm.language import keep_identified, train_on
from footfall.llm.near_duplicates import near_duplicates
from footfall.llm.source_mix import mixed_documents
from footfall.llm.tables import read_corpus
from footfall.llm.token_files import token_digests
from footfall.session import stage, staging_scope


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    return keep_identified(docs, train_on(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: runs of five words, 80 % alike."""
    groups = near_duplicates(docs, size=5, percent=80)
    dropped = groups.where("not kept").select("doc_id").distinct()
    return docs.hint("merge").join(dropped, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(
        docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    return drop_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixed_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents: place, length and checksum of each."""
    return token_digests(spark, docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("source mix", mixed),
    ("token files", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each one's result is written and read again.

    What a stage writes for itself is removed as soon as its result is there.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for name, function in STAGES:
        with staging_scope(spark):
            docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"), keep=True)
    return docs
