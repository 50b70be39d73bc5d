"""Shared steps of the operators: written work tables, frequent keys and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import new_work_path

# Rows whose order is settled in one window, and totals merged per level above it.
ROWS_PER_SLOT = 1024


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows as a table in the shared work folder.

    Later steps read the files, so a lost executor costs no recomputation,
    and Spark knows the size of the table when it plans joins.
    """
    path = new_work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_width(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def frequent_keys(keys: DataFrame, column: str) -> DataFrame:
    """Keys that hold a large part of a fair partition, as (item, parts).

    ``parts`` says over how many pieces to spread the key's rows.  With P
    partitions at most 4P keys can hold more than a quarter of a fair share,
    so the list stays small.  Counting is spread over all shuffle partitions.
    """
    share = max(1, keys.count() // (4 * shuffle_width(keys)))
    counts = keys.groupBy(F.col(column).alias("item")).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > share)
    return written(counts.select("item", F.ceil(F.col("n") / share).alias("parts")), "frequent-keys")


def totals_before(totals: DataFrame, groups: list[str], slot: str, amount: str) -> DataFrame:
    """Adds ``before``: the sum of ``amount`` over the lower slots of the same group.

    Slots are first summed in runs of ROWS_PER_SLOT, so no window sees more
    than a thousandth of them.
    """
    run = F.floor(F.col(slot) / ROWS_PER_SLOT).alias("slot_run")
    below = Window.partitionBy(*groups, "slot_run").orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    runs = totals.groupBy(*groups, run).agg(F.sum(amount).alias("run_amount"))
    earlier = Window.partitionBy(*groups).orderBy("slot_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        *groups, "slot_run", F.coalesce(F.sum("run_amount").over(earlier), F.lit(0)).alias("run_before")
    )
    inner = totals.withColumn("slot_run", run).withColumn(
        "slot_before", F.coalesce(F.sum(amount).over(below), F.lit(0))
    )
    return inner.join(runs, [*groups, "slot_run"]).select(
        *totals.columns, (F.col("run_before") + F.col("slot_before")).alias("before")
    )


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only; other letters stay as they are.

    Texts of ASCII characters alone have no other letters, and ``lower`` is much faster.
    """
    translated = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(translated)
