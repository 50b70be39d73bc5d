"""Exact nearest vectors by inner product, pruned with segment statistics.

A vector is cut into segments.  From their means and deviations follows an upper
bound of an inner product (a lower bound of the distance).  Few long segments
are compared first, then more and shorter ones; only pairs whose bound reaches
the k-th best score so far are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.work_tables import written

SEGMENTS = (1, 4, 16)
# Queries sent to the executors at a time: 16 MB at 64 dimensions.
QUERIES_PER_BLOCK = 1 << 15
TILE = 1024, 4096


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations per segment, scaled so that their product bounds the inner product."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    columns = [f(p, axis=1) * np.sqrt(p.shape[1]) for p in parts for f in (np.mean, np.std)]
    return np.stack(columns, axis=1)


class _Best:
    """The ``k`` best rows found so far for every query of a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.levels = [segment_statistics(vectors, s) for s in SEGMENTS]
        self.floor = np.full(len(ids), -np.inf)  # k-th best score
        self.found = [np.empty(0, np.int64)] * 3  # query's place, id, score

    def update(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        levels = [segment_statistics(vectors, s) for s in SEGMENTS]
        new = [self.found]
        for q in range(0, len(self.ids), TILE[0]):
            for c in range(0, len(ids), TILE[1]):
                rows, columns = slice(q, q + TILE[0]), np.arange(c, min(c + TILE[1], len(ids)))
                new.append(self._survivors(rows, columns, ids, vectors, levels))
        place, found, score = (np.concatenate(x) for x in zip(*new))
        order = np.lexsort((found, -score, place))
        place, found, score = place[order], found[order], score[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        best = rank < self.k
        self.found = [place[best], found[best], score[best]]
        last = rank == self.k - 1
        self.floor[place[last]] = score[last]

    def _survivors(self, rows: slice, columns: np.ndarray, ids, vectors, levels) -> list[np.ndarray]:
        floor = self.floor[rows, None]
        for own, other in zip(self.levels, levels):
            bound = own[rows] @ other[columns].T
            # Leaves room for rounding, so no true match is lost.
            near = bound * (1 + 1e-9 * np.sign(bound)) + 1e-3 >= floor
            kept = near.any(axis=0)
            columns, near = columns[kept], near[:, kept]
        score = self.vectors[rows] @ vectors[columns].T
        score[~near | (self.ids[rows, None] == ids[columns])] = -np.inf
        if score.shape[1] > self.k:
            floor = np.maximum(floor, np.partition(score, -self.k, axis=1)[:, [-self.k]])
        place, column = np.nonzero((score >= floor) & (score > -np.inf))
        return [place + rows.start, ids[columns[column]], score[place, column].astype(np.int64)]


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` best other rows for every query: ``query_id``, ``rank``, the id and ``score``.

    Components become ``floor(scale * x)`` and the score is the integer inner
    product; equal scores go by the smaller id.  Queries are the rows for which
    ``is_query`` holds.  They are sent out in blocks of bounded size, one after
    another, so the driver holds a single block at a time.  Every task keeps only
    the best rows of its part of the table for each query.

    Vectors that are null or hold a null, NaN or infinite component take no
    part; the others must have one length.  A query never meets rows with its
    own id.  It gets all other rows if there are fewer than ``k``.  An empty
    table gives no rows; other columns are ignored.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    rows = usable.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    queries = usable.filter(is_query).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    found = reduce(
        DataFrame.unionByName,
        (
            written(_search_block(rows, queries.filter(block == b).toArrow(), k, scale), "nearest-vectors")
            for b in range(blocks)
        ),
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def _search_block(rows: DataFrame, queries: pa.Table, k: int, scale: int) -> DataFrame:
    """The best rows of every task's part of the table, for one block of queries."""
    ids = queries.column("id").to_numpy()
    wanted = _integers(queries.column("vector").combine_chunks(), scale)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(ids, wanted, k)
        for batch in batches:
            if batch.num_rows and len(ids):
                best.update(batch.column(0).to_numpy(), _integers(batch.column(1), scale))
        place, found, score = best.found
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[place], found, score)], names=["query_id", "id", "score"])

    return rows.mapInArrow(search, "query_id bigint, id bigint, score bigint")


def _integers(column: pa.Array, scale: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * flat).reshape(len(column), len(flat) // max(1, len(column)))
