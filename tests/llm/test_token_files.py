"""Token files against plain encoding of each text."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from footfall.llm.token_files import token_digests, write_tokens


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(docs, tokenizer):
    encoder, start, out = Tokenizer.from_file(tokenizer), 0, []
    for doc_id, text in docs:
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_round_trip(spark, tokenizer, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    want = expected(sorted((r.doc_id, r.text) for r in docs.collect()), tokenizer)
    assert sorted(map(tuple, token_digests(spark, docs.repartition(5), tokenizer).collect())) == want


def test_odd_rows(spark, tokenizer):
    docs = [(None, "first"), (-7, "É é x  <|endoftext|>y"), (1, None), (2, ""), (3, " \n"),
            (4, "ΟΔΟΣ it's 12\x0b34 😀"), (5, "same"), (5, "same"), (6, "q" * 40000), (7, "a b " * 90000)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = sorted(map(tuple, token_digests(spark, df, tokenizer).collect()), key=lambda r: r[1])
    assert got == expected(docs, tokenizer)
    assert token_digests(spark, df.where("false"), tokenizer).count() == 0


def test_files(spark, tokenizer, tmp_path):
    df = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    parts = write_tokens(df, tokenizer, f"file://{tmp_path}/out").orderBy("part").collect()
    path = parts[0].files.removeprefix("file://")
    ids, ends = np.memmap(f"{path}.ids", "<u2"), np.memmap(f"{path}.ends", "<u8")
    assert ids[ends[0] - 1] == 1 and ends[-1] == len(ids) == parts[0].n_tokens
