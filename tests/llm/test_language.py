"""Language identification: held-out accuracy, calibration and odd texts."""

import pyarrow as pa

from footfall.llm.language import document_languages, identify, keep_identified, runs, train


def test_held_out_accuracy(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_languages(spark, sf001).collect()
    assert len(rows) == len(truth)
    held = [r for r in rows if r.held_out]
    right = [r.lang_pred == truth[r.doc_id] for r in held]
    assert len(held) > 150 and sum(right) / len(held) >= 0.98
    assert abs(sum(r.score for r in held) / len(held) - sum(right) / len(held)) < 0.05
    assert all(0 <= r.score <= 1 for r in rows)


def test_runs():
    hashed, first, letters = runs(pa.array(["Aé", None, "aÉ", "1 !", "𝔘b"]))
    assert first.tolist() == [0, 2, 2, 4, 7, 9] and letters.tolist() == [2, 0, 2, 0, 2]
    assert all((h[:2] == h[2:4]).all() for h in hashed) and all((h[4:7] == 1 << 16).all() for h in hashed)


def test_odd_rows(spark):
    texts = [("the cat sat on the mat", "en"), ("le chat est sur la table", "fr")] * 20
    model = train(spark.createDataFrame([*texts, (None, "en"), ("hm", None), ("", "en"), ("12", "xx")],
                                        "text string, lang string"))
    assert model.languages == ["en", "fr"]
    docs = spark.createDataFrame(
        [(1, None, 0), (None, "the mat", 0), (3, "", 0), (4, "123 !?", 0), (5, "la table " * 90000, 0), (5, "LE CHAT", 0)],
        "doc_id long, text string, score int")
    got = identify(docs, model).collect()
    assert [r.lang_pred for r in got] == ["und", "en", "und", "und", "fr", "fr"]
    kept = keep_identified(docs, model)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [None, 5, 5]
    nothing = train(docs.select("text").selectExpr("text", "cast(null as string) lang"))
    assert {r.lang_pred for r in identify(docs, nothing).collect()} == {"und"}
    assert identify(docs.where("false"), model).count() == 0
