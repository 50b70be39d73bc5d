"""Nearest vectors against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import vector_search
from contrail.llm.queries import nearest_embeddings
from contrail.llm.vector_search import nearest_vectors, segment_statistics


def brute(rows, step, k):
    usable = {i: np.floor(256 * np.array(v, np.float64)) for i, v in rows if v is not None and None not in v and np.isfinite(v).all()}
    found = []
    for q in sorted(i for i in usable if i % step == 0):
        scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:k]
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return found


def test_nearest_of_the_corpus(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    assert sorted(map(tuple, nearest_embeddings(spark, folder).collect())) == brute(rows, 50, 5)


def test_odd_vectors(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.integers(-2, 3, 6).astype(float).tolist()) for i in range(300)]
    rows += [(300, None), (301, [None] * 6), (302, [float("nan")] * 6), (310, [float("inf")] * 6), (320, [0.0] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("rank", F.lit("x"))
    got = nearest_vectors(vectors.repartition(5), F.col("vec_id") % 10 == 0, k=7).collect()
    assert sorted(map(tuple, got)) == brute(rows, 10, 7)
    few = vectors.filter("vec_id < 3 or vec_id >= 300")
    assert sorted(map(tuple, nearest_vectors(few, F.col("vec_id") == 0).collect())) == brute(
        [r for r in rows if r[0] < 3 or r[0] >= 300], 1000, 5
    )
    assert nearest_vectors(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_blocks_of_queries_are_searched_one_by_one(spark, monkeypatch):
    steps = []

    def noted(name):
        step = getattr(vector_search, name)
        monkeypatch.setattr(vector_search, name, lambda *a: steps.append(name) or step(*a))

    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 20)
    noted("_search_block")
    noted("written")
    rows = [(i, [float(i % 7), float(i % 5)]) for i in range(60)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert sorted(map(tuple, nearest_vectors(vectors, F.lit(True)).collect())) == brute(rows, 1, 5)
    assert steps == ["_search_block", "written"] * 3


@pytest.mark.parametrize("segments", [1, 4, 16])
def test_bound_is_never_below_the_product(segments):
    x = np.random.default_rng(1).normal(size=(200, 64))
    s = segment_statistics(x, segments)
    assert (s @ s.T + 1e-9 >= x @ x.T).all()
