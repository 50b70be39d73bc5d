"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated as often
as allowed.  A document finishes at the virtual time "words of its source up to
its end, divided by the source's target".  All queues together, in order of
finish time, are cut where the total budget is used up; by then each source has
come to about its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.work_tables import ROWS_PER_SLOT, totals_before, written

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """Adds ``number``, ``target`` to (source, source_size, ...), one row per source.

    Sources in code point order, null last, get the weights in turn and share
    ``share`` times the total size by weight.  No source gets more than
    ``repeats`` times its size; the excess goes to the others by weight.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sizes.withColumn("number", number).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    )
    # Sources sorted by the level of "target per weight" at which they are full.
    most = F.col("source_size") * repeats
    by_level = Window.orderBy(most / F.col("weight"), "number")
    full = F.coalesce(F.sum(most).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) * share - full) / others)
    open_level = F.max(F.when(F.col("level") < most / F.col("weight"), F.col("level"))).over(everything)
    return levels.withColumn(
        "target", F.least(most.cast("double"), F.coalesce(open_level * F.col("weight"), most.cast("double")))
    ).drop("weight", "level")


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes every document; sizes are counted in words.

    Returns one row per document: its id, ``size``, ``source_size``, ``target``
    (both of its source), ``taken`` (words, repeats counted) and ``turns``, the
    virtual finish times at which the mix takes it (none to ``repeats``).

    A null text has no words, and a null source is a source of its own.
    Documents with the same finish time are taken together.  The order is drawn
    from ids and ``seed``, so reruns agree.  Rows with null or repeated ids are
    queued one by one.  An empty table gives no rows; other columns are ignored.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 1)
    items = written(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            draw.alias("draw"),
        ),
        "mix-items",
    )
    sizes = items.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    targets = written(source_targets(sizes, weights, share, repeats), "mix-targets")
    documents, budget = targets.agg(F.sum("documents"), F.sum("target")).first()

    # Queue position within the source: slots of the shuffled order, then rows in a slot.
    slots = F.ceil(F.col("documents") / ROWS_PER_SLOT)
    queued = items.join(
        targets.withColumnRenamed("source", "target_source"), F.col("source").eqNullSafe(F.col("target_source"))
    ).withColumn("slot", F.floor(F.col("draw") / float(1 << 63) * slots))
    slot_sizes = queued.groupBy("number", "slot").agg(F.sum("size").alias("amount"))
    before = written(totals_before(slot_sizes, ["number"], "slot", "amount"), "mix-slots")
    in_slot = Window.partitionBy("number", "slot").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("before") + F.sum("size").over(in_slot)
    timed = written(
        queued.join(before.drop("amount"), ["number", "slot"]).select(
            "id", "size", "source_size", "target", reached.alias("reached")
        ),
        "mix-times",
    )

    def finish(turn: Column) -> Column:
        return (turn * F.col("source_size") + F.col("reached")) / F.nullif(F.col("target"), F.lit(0.0))

    # Equal ranges of virtual time hold about equal numbers of words.
    ranges = max(1, (documents or 0) * repeats // ROWS_PER_SLOT)
    turns = F.sequence(F.lit(0), F.lit(repeats - 1))
    queue = timed.select("id", "size", F.explode(F.transform(turns, finish)).alias("finish")).withColumn(
        "range", F.floor(F.col("finish") * ranges)
    )
    range_sizes = queue.filter("finish is not null").groupBy("range").agg(F.sum("size").alias("amount"))
    over = totals_before(range_sizes, [], "range", "amount").filter(F.col("before") + F.col("amount") > (budget or 0.0))
    cut, used = over.agg(F.min("range"), F.min_by("before", "range")).first()
    if cut is None:
        chosen = Column.isNotNull
    else:
        ordered = Window.orderBy("finish", "id").rowsBetween(Window.unboundedPreceding, 0)
        at_cut = queue.filter(F.col("range") == cut).withColumn("total", F.lit(used) + F.sum("size").over(ordered))
        last = at_cut.filter(F.col("total") <= budget).agg(F.coalesce(F.max("finish"), F.lit(-1.0))).first()[0]

        def chosen(time: Column) -> Column:
            return (F.floor(time * ranges) < cut) | (time <= last)

    taken = F.filter(F.transform(turns, finish), lambda time: chosen(time))
    return timed.withColumn("turns", taken).select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (F.size("turns") * F.col("size")).alias("taken"),
        "turns",
    )


def mixed_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, in order of virtual time.

    Rows that share an id follow the largest of their decisions, null ids too.
    """
    decisions = mix.groupBy(F.col(id_col).alias("mixed_id")).agg(F.max_by("turns", F.size("turns")).alias("turns"))
    rows = docs.select(F.struct("*").alias("document"))
    return (
        rows.join(decisions.hint("shuffle_hash"), F.col("document")[id_col].eqNullSafe(F.col("mixed_id")))
        .select("document", F.explode("turns").alias("turn"))
        .repartitionByRange("turn")
        .sortWithinPartitions("turn")
        .select("document.*")
    )
