"""The pipeline from raw documents to packed sequences."""

from collections import Counter

import corpus_pipeline
from contrail.llm.tokenizer import Tokenizer


def test_stages_over_the_corpus(spark, data_dir, documents):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "test-stage")
        assert docs.columns == columns
        left.append(docs.count())
    assert left[0] >= left[1] > left[2] >= left[3] > 0
    text = {d.doc_id: d.text for d in documents}
    mixed = Counter(r.doc_id for r in docs.collect())
    assert max(mixed.values()) == 2
    assert len({text[i].lower() for i in mixed}) == len(mixed)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(mixed)
    assert isinstance(corpus_pipeline.load_tokenizer("byte_bpe_50k.json"), Tokenizer)


def test_unlabelled_documents_with_letters_stay(spark, tmp_path):
    texts = [(1, "Some words"), (2, "слово"), (3, "12 + 3 = 15"), (4, ""), (5, None)]
    docs = spark.createDataFrame([(i, t, None, "a") for i, t in texts], "doc_id bigint, text string, lang string, source string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_stages_with_odd_and_no_rows(spark, odd_documents, no_documents, tmp_path):
    for docs in (odd_documents, no_documents):
        columns = docs.columns
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), "test-stage")
            assert docs.columns == columns
        assert (corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() > 0) == (docs.count() > 0)
