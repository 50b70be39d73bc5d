"""Surrogate keys that never change once written.

A global ``row_number()`` would pull every row into one task.  Instead rows
are range-partitioned and sorted on the natural key, numbered within their
partition, and shifted by the row count of all earlier partitions (one small
row per partition).  The numbered rows are checkpointed before the offsets
are applied, so a lost executor cannot renumber them.  Keys are dense,
``base + 1 ..``, in natural-key order.

Rows that share a natural key are neighbours then, so they are found without
another shuffle, and fail the numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REPEATED = "natural key repeated"
_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in the low 33 bits


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest key already written (0 for an empty table): one scalar."""
    v = df.agg(F.max(key_col).alias("m")).collect()[0]["m"]
    return int(v) if v is not None else 0


def assign_surrogate_keys(
    df: DataFrame,
    key_col: str,
    order: list[str | Column],
    base: int = 0,
    one_window: bool = False,
    in_ranges: bool = False,
) -> DataFrame:
    """Add ``key_col`` numbering the rows ``base + 1 ..`` in ``order``.

    ``order`` must identify a row (the natural key), so the numbering does
    not depend on how the input happens to be partitioned and a recomputed
    numbering is the same.  ``one_window`` is for reference data of fixed size: one window over all
    rows, no checkpoint, no search for repeated keys.  ``in_ranges`` tells that the rows already are
    range-partitioned on the first columns of ``order``.
    """
    if one_window:
        w = Window.orderBy(*order)
        return df.select((F.lit(base) + F.row_number().over(w)).cast("bigint").alias(key_col), *df.columns)
    repeated = F.row_number().over(Window.partitionBy(*order).orderBy(*order)) > 1
    numbered = (
        (df if in_ranges else df.repartitionByRange(*order))
        .withColumn("_repeated", repeated)
        .where(F.when(F.col("_repeated"), F.raise_error(F.lit(REPEATED)).cast("boolean")).otherwise(F.lit(True)))
        .drop("_repeated")
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", 33))
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    cols = [c for c in df.columns]
    return numbered.join(F.broadcast(offsets), "_pid").select(
        (F.lit(base) + F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
        .cast("bigint")
        .alias(key_col),
        *cols,
    )
