"""Secret spans and their owners.  All credentials here are made up for the tests."""

import hashlib
import re

from footfall.llm.secret_scan import document_secrets, scan_secrets


def base_spans(text):
    """The three rules by form, written out plainly."""
    assign = re.compile(
        r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD])|(?:[pP][aA][sS][sS][wW][dD])|(?:[sS][eE][cC][rR][eE][tT])"""
        r"""|(?:[tT][oO][kK][eE][nN])|(?:[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{['assign', 'access', 'hex'][k]}:{a}:{b}" for a, k, b in sorted(found))


def test_whole_table(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_secrets(spark, sf001).collect()
    assert len(rows) == len(docs)
    for r in rows:
        base = base_spans(docs[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(base.count(k) for k in ("assign", "access", "hex"))
        assert set(filter(None, base.split(","))) <= set(r.spans.split(","))
    assert any(r.n_assign for r in rows)


def test_owners_separate_live_from_copied(spark):
    shared, own = "Xk29fjQ0plmZ81hdYw72", "Zq81LmPo02kdHs73Tt55"
    docs = [(i, f"é see {shared}", f"r{i}", f"o{i}") for i in range(4)]
    docs += [(10, f"a {own}", "r", "me"), (11, f"b {own} password=hunter22", "s", "me"), (12, None, None, None),
             (None, "", "r", "me"), (13, "token: abc password = abcdef", "x", "y"),
             (14, "paſſword=abcdefg " * 9000, "x", "y")]
    df = spark.createDataFrame(docs, "doc_id long, text string, repository string, owner string")
    rows = {r.doc_id: r.spans for r in scan_secrets(df.withColumn("row", df.doc_id)).collect()}
    assert len(rows) == len(docs) and not any(rows[i] for i in (0, 1, 2, 3, 12, 14, None))
    assert [(s.start, s.kind, s.stop, s.repositories, s.owners, s.live) for s in rows[10]] == [(2, 3, 22, 2, 1, True)]
    assert [(s.kind, s.start) for s in rows[11]] == [(3, 2), (0, 23)]
    assert [(s.kind, s.start, s.stop) for s in rows[13]] == [(0, 11, 28)]
    assert scan_secrets(df.where("false")).count() == 0
