"""Lines repeated across documents, dropped from all documents but the first.

Only hashes of the lines are shuffled.  They are range-partitioned and sorted by
document and position, so one pass sees the first document of every line.  The
result is a sparse bitmap of kept lines per document; texts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.work_tables import ascii_lower, frequent_keys, shuffle_width, written

BLANKS = " \t\n\x0b\x0c\r"


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty one has a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_line_bitmaps(
    docs: DataFrame, min_length: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Which lines to keep, for every document that loses any.

    Lines are compared without blanks at their ends and with A-Z lower-cased.
    A line of at least ``min_length`` characters found in several documents
    stays only in the one with the smallest id, there as often as it occurs.

    Returns ``id``, ``content`` (hash of the text) and ``keep``: a map from the
    number of a group of 64 lines to a word with a bit per kept line.  Groups
    without a dropped line, and documents that keep everything, are left out.

    Rows that share an id count as one document when lines are compared, as do
    all rows without an id, which come last.  An empty table gives no rows.
    """
    lines = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("content"),
        F.posexplode(text_lines(ascii_lower(F.col(text_col)))).alias("line", "text"),
    ).withColumn("text", F.btrim("text", F.lit(BLANKS)))
    # Two hashes with different seeds make a 128-bit key.
    hashes = written(
        lines.filter(F.length("text") >= min_length).select(
            "id", "content", "line", F.xxhash64("text").alias("high"), F.xxhash64(F.lit(1), "text").alias("low")
        ),
        "line-hashes",
    )

    frequent = frequent_keys(hashes, "high")
    totals = (
        hashes.join(F.broadcast(frequent), F.col("high") == F.col("item"))
        .groupBy("high", "low", "parts")
        .agg(F.min("id").alias("total_first"))
    )
    # The frequent keys are a short list, see frequent_keys.
    spread = hashes.join(F.broadcast(totals), ["high", "low"], "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64("id"), "parts"), F.lit(0))
    )
    placed = spread.repartitionByRange(shuffle_width(docs), "high", "low", "part")
    seen = (
        Window.partitionBy("high", "low", "part")
        .orderBy(F.col("id").asc_nulls_last(), "line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first = F.when(F.col("parts").isNotNull(), F.col("total_first")).otherwise(F.first("id").over(seen))
    dropped = placed.withColumn("first", first).filter(~F.col("id").eqNullSafe(F.col("first")))

    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("line") % 64).cast("int"))
    words = dropped.groupBy("id", "content", F.floor(F.col("line") / 64).cast("int").alias("word")).agg(
        F.bitwise_not(F.bit_or(bit)).alias("bits")
    )
    return words.groupBy("id", "content").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep")
    )


def kept_lines(text: Column, keep: Column) -> Column:
    """The lines of a text that its bitmap keeps; without a bitmap all of them."""

    def is_kept(_: Column, line: Column) -> Column:
        word = F.try_element_at(keep, F.floor(line / 64).cast("int"))
        return F.coalesce(F.getbit(word, (line % 64).cast("int")), F.lit(1)) == 1

    lines = text_lines(text)
    return F.when(keep.isNull(), lines).otherwise(F.filter(lines, is_kept))


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id``, ``text``, ``keep``) of every document; ``keep`` is null where nothing is dropped."""
    left = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
    return left.join(
        bitmaps.hint("shuffle_hash"),
        F.col("doc").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("content")),
        "left",
    ).select(F.col("doc").alias("id"), "text", "keep")
