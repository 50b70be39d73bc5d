"""Held-out accuracy of the quality scores, and odd texts."""

import pytest
from pyspark.sql import functions as F

from contrail.llm.queries import document_quality
from contrail.llm.text_classifier import fit_text_classifier, label_probability


def test_held_out_documents(spark, data_dir):
    scores = document_quality(spark, f"{data_dir}/sf0.1")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", "quality")
    held_out = scores.filter("held_out").join(labels, "doc_id").toPandas()
    right = held_out.predicted == held_out.quality
    assert right[held_out.quality == 1].mean() > 0.98
    assert right[held_out.quality == 0].mean() > 0.95


def test_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(4, "good"), (9, "bad"), (9, None), (None, "bad"), (6, "good"), (6, "bad")], "doc_id int, label string")
    model = fit_text_classifier(odd_documents, labels)
    assert model.labels == ["bad", "good"]
    scored = odd_documents.select("doc_id", "text", label_probability(F.col("text"), model, "good").alias("p")).collect()
    assert len(scored) == odd_documents.count() and all(0 <= r.p <= 1 for r in scored)
    by_text = {r.text: r.p for r in scored}
    assert by_text[None] == by_text[""] == by_text[" \t\n "]
    assert by_text["word " * 20_000] < 0.5 < by_text["Same words here in both copies of this text."]
    assert label_probability(F.col("text"), model, "good") is not None
    assert no_documents.select(label_probability(F.col("text"), model, "good")).isEmpty()


@pytest.mark.parametrize("known, chance", [([], 0.0), ([(4, 1)], 1.0), ([(4, 0)], 0.0)])
def test_few_labels(spark, odd_documents, known, chance):
    model = fit_text_classifier(odd_documents, spark.createDataFrame(known, "doc_id int, label int"))
    assert {r[0] for r in odd_documents.select(label_probability(F.col("text"), model, 1)).collect()} == {chance}
