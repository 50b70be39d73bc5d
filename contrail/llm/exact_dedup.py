"""Exact duplicates by sorting documents on their content.

Documents are range-partitioned on the normalised text (Spark samples the
splitters), sorted within the partitions, and each is compared in full with its
neighbours.  The splitters hold the first characters and a digest of the text,
so they stay small however long the texts are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.work_tables import ascii_lower, frequent_keys, shuffle_width

SPLITTER_CHARACTERS = 16


def exact_duplicates(
    docs: DataFrame, keep_largest: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups documents whose texts are identical after lower-casing A-Z.

    Returns one row per document: ``document`` (all its columns), ``keep_id``
    (the smallest id of its group, or the largest with ``keep_largest``),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    A null text counts as empty.  Exactly one row of a group is kept, even if
    rows repeat the kept id; a null id is kept only if the group has no other.
    An empty table gives no rows.

    The copies of a very frequent text are sorted in several pieces, after
    their common id and number have been aggregated.
    """
    best = F.max if keep_largest else F.min
    rows = docs.select(F.struct("*").alias("document"))
    document_id = F.col("document")[id_col]
    content = F.coalesce(F.col("document")[text_col], F.lit(""))
    text = ascii_lower(content)
    keyed = rows.withColumn("text_sha256", F.sha2(text.cast("binary"), 256))

    frequent = frequent_keys(keyed, "text_sha256")
    totals = (
        keyed.join(F.broadcast(frequent), F.col("text_sha256") == F.col("item"))
        .groupBy("item", "parts")
        .agg(best(document_id).alias("total_id"), F.count(F.lit(1)).alias("total_size"))
    )
    # At most four rows per shuffle partition, see frequent_keys.
    spread = keyed.join(F.broadcast(totals), F.col("text_sha256") == F.col("item"), "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64(document_id), "parts"), F.lit(0))
    )

    first = ascii_lower(F.substring(content, 1, SPLITTER_CHARACTERS))
    placed = spread.repartitionByRange(shuffle_width(docs), first, F.col("text_sha256"), F.col("part"))
    order = document_id.desc_nulls_last() if keep_largest else document_id.asc_nulls_last()
    equal = Window.partitionBy(first, "text_sha256", "part", text).orderBy(order)
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    grouped = placed.select(
        "document",
        "text_sha256",
        "total_id",
        "total_size",
        F.first(document_id).over(whole).alias("part_id"),
        F.count(F.lit(1)).over(whole).alias("part_size"),
        F.row_number().over(equal).alias("place"),
        "part",
    )
    keep_id = F.when(F.col("total_size").isNotNull(), F.col("total_id")).otherwise(F.col("part_id"))
    # Rows without an id all fall into one part, so one of them is first there.
    return grouped.select(
        "document",
        keep_id.alias("keep_id"),
        F.coalesce("total_size", "part_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("part_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )
