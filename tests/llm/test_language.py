import os

from pulsegrid.llm import language


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = language.document_languages(spark, sf001).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert len(found) > 200
    assert sum(r.lang_pred == r.lang for r in found) / len(found) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(spark):
    rows = [(None, "en"), ("", "en"), ("the cat and the dog " * 400, "en"), ("der Hund und die Katze", "de"), ("unlabelled", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language.fit(docs)
    assert model.languages == ["de", "en"]
    texts = spark.createDataFrame([(None,), ("",), ("123 !?",), ("THE DOG",), ("die Katze",), ("é",)], "text string")
    found = [r.p for r in texts.select(language.predict(spark, "text", model).alias("p")).collect()]
    assert [p.lang for p in found][:5] == ["und", "und", "und", "en", "de"]
    assert [p.score for p in found][:3] == [0, 0, 0]
    nothing = language.fit(docs.limit(0))
    assert {r.p.lang for r in texts.select(language.predict(spark, "text", nothing).alias("p")).collect()} == {"und"}
