"""Secrets in texts, and how many repositories and owners share each.

Three rules find credentials by their form.  A fourth proposes long mixed
tokens, which are secrets only if they belong to somebody: over the whole
corpus, the hash of every candidate is counted by distinct repositories and
owners.  A value that many owners have is an example copied around; one that
stays with an owner looks live.  No candidate leaves its task but as a hash.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tables import read_corpus
from footfall.llm.words import chunks
from footfall.session import stage

#: Kinds of spans, in the order in which those with one start are listed.
KINDS = ["assign", "access", "hex", "token"]

#: Owners from which on a value counts as a copied example.
MANY_OWNERS = 3

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind, end and value of every candidate in a text, ordered by start."""
    found = []
    folded = text.lower()
    if any(name in folded for name in _NAMES):
        found += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    for kind, rule in ((1, _ACCESS), (2, _HEX)):
        found += [(m.start(), kind, m.end(), m[0]) for m in rule.finditer(text)]
    taken = [(start, end) for start, _, end, _ in found]
    for m in _TOKEN.finditer(text):
        if (re.search("[0-9]", m[0]) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0])
                and not any(a < m.end() and m.start() < b for a, b in taken)):
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32()), ("value", pa.string())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        spans = [[dict(zip(("start", "kind", "stop", "value"),
                           (*span[:3], hashlib.sha256(span[3].encode()).hexdigest())))
                  for span in candidates(text or "")] for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["repository"], batch["owner"], pa.array(spans, pa.list_(_SPAN))],
            ["doc_id", "repository", "owner", "spans"])


def scan_secrets(docs: DataFrame, repository: str = "repository", owner: str = "owner") -> DataFrame:
    """Spans of secrets in each row's whole ``text``.

    ``docs`` needs ``doc_id``, ``text`` and the columns named by ``repository``
    and ``owner``.  Returns one row for each row: ``doc_id`` and ``spans``, an
    array of ``start``, ``kind`` (place in :data:`KINDS`), ``stop``, ``value``
    (SHA-256), ``repositories`` and ``owners`` (how many have the value) and
    ``live`` (fewer than :data:`MANY_OWNERS` owners).  Starts and stops count
    characters.  Copied examples of the fourth kind are left out.

    A null or empty text has no spans.  Rows without repository or owner share
    an unnamed one.
    """
    scanned = stage(docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), "text").mapInArrow(
        _scan, "doc_id long, repository string, owner string, "
               "spans array<struct<start:int,kind:int,stop:int,value:string>>")
        .withColumn("row", F.monotonically_increasing_id()), "scanned")
    spans = scanned.where(F.size("spans") > 0).select("row", "repository", "owner", F.inline("spans"))
    uses = spans.select("value", "repository", "owner").distinct().groupBy("value", "owner").count()
    shared = stage(uses.groupBy("value").agg(
        F.sum("count").alias("repositories"), F.count("*").alias("owners")), "shared")
    judged = spans.join(shared, "value").withColumn("live", F.col("owners") < MANY_OWNERS).where(
        (F.col("kind") < KINDS.index("token")) | F.col("live"))
    by_row = judged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "start", "kind", "stop", "value", "repositories", "owners", "live"))).alias("spans"))
    return scanned.select("doc_id", "row").join(by_row, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(by_row.schema["spans"].dataType)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document of ``documents``, a document being a repository of its source."""
    found = scan_secrets(read_corpus(spark, root, "documents"), "doc_id", "source")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("token"))
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
