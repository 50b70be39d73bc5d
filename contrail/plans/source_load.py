"""Batch-by-batch upsert of the twelve source tables, expressed as set operations.

An extract batch is every row, of every table, sharing one ``extracted_at``.
Batches apply in time order and a batch is rejected whole when one of its rows
breaks a rule.  Applying ~700 batches one after another would be ~700
sequential jobs; instead the final state is computed declaratively:

1. Row rules and keys repeated within a batch do not depend on earlier state;
   one pass per table finds the batches they reject.
2. Unique names, emails and airport pairs must stay unique after each merge.
   That does depend on earlier state.  Each key's accepted history of such a
   value is cut into runs ``[start, end)``; a batch clashes when a run it
   starts overlaps a run of another key with the same value.  The earliest
   clash under the current guess is certainly a real one (everything before
   it is settled), so it is rejected and the check repeats until no clash is
   left.  Each round is a small job over a compact (key, value, batch) table;
   the number of rounds is the number of batches rejected only for a clash.
3. The stored state is, per key, the row of the latest accepted batch holding
   it: one aggregate with partial (map-side) combining.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators import checks
from contrail.session import written
from contrail.specs import SOURCE_TABLES, TableSpec, spark_type
from contrail.sources.extracts import BATCH
from contrail.sources.store import BUCKET, bucket_of

LOADED_AT = "loaded_at"  # batch that last wrote a stored row (kept for bookkeeping)
FAR_FUTURE = "9999-12-31 00:00:00"
TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def ts_text(c):
    """A timestamp as UTC text, exact to the microsecond (session zone is UTC)."""
    return F.date_format(c, TS_FORMAT)


def ts_lit(text: str):
    return F.to_timestamp(F.lit(text), TS_FORMAT)


def batch_in(texts: list[str]):
    """``extracted_at`` is one of the batches given as UTC text."""
    if not texts:
        return F.lit(False)
    return ts_text(F.col(BATCH)).isin(texts)


def batch_flags(raw: dict[str, DataFrame]) -> DataFrame:
    """Every extract batch, flagged ``broken`` if a row of it breaks a row rule
    or repeats a key of its table.

    Keys hardly ever repeat within a batch, so rows are dealt out by batch and
    key before they are counted: tasks then hold shuffled partitions of limited
    size, not all keys of an input file.  The union has one row per table and batch.
    """
    parts = []
    for spec in SOURCE_TABLES:
        rows = raw[spec.name].select(BATCH, *spec.key, checks.row_is_broken(spec).alias("bad"))
        per_key = rows.repartition(BATCH, *spec.key).groupBy(BATCH, *spec.key).agg(
            F.count(F.lit(1)).alias("n"),
            F.max("bad").alias("bad"),
        )
        parts.append(
            per_key.groupBy(BATCH).agg(F.max((F.col("n") > 1) | F.col("bad")).alias("broken"))
        )
    return reduce(lambda a, b: a.unionByName(b), parts).groupBy(BATCH).agg(
        F.max("broken").alias("broken")
    )


def unique_constraints() -> list[tuple[TableSpec, list[str]]]:
    return [
        (spec, [c for c in spec.names if c in ucols])
        for spec in SOURCE_TABLES
        for ucols in spec.unique
    ]


def unique_value_versions(raw: dict[str, DataFrame]) -> DataFrame:
    """(cid, pk, value, batch) for every unique-constrained value of every row of the given tables."""
    parts = [
        raw[spec.name]
        .where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ucols]))
        .select(
            F.lit(f"{spec.name}:{','.join(ucols)}").alias("cid"),
            checks.key_string(list(spec.key)).alias("pk"),
            checks.key_string(ucols).alias("value"),
            F.col(BATCH),
        )
        for spec, ucols in unique_constraints()
        if spec.name in raw
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def value_runs(versions: DataFrame) -> DataFrame:
    """Per key, consecutive versions holding one value, as runs ``[start, end)``.

    ``versions`` holds accepted (cid, pk, value, batch) rows; ``end`` is the
    next batch in which the key holds another value (far future if none).
    Runs of one key never overlap.  The window is partitioned by key, and a
    key has at most one version per accepted batch, so a window holds at most
    one row per batch however large the data grows.
    """
    by_key = Window.partitionBy("cid", "pk").orderBy(BATCH)
    return (
        versions.withColumn("prev", F.lag("value").over(by_key))
        .where(F.col("prev").isNull() | (F.col("prev") != F.col("value")))
        .withColumn("end", F.lead(BATCH).over(by_key))
        .select(
            "cid",
            "pk",
            "value",
            F.col(BATCH).alias("start"),
            F.coalesce(F.col("end"), F.to_timestamp(F.lit(FAR_FUTURE))).alias("end"),
        )
    )


def clash_starts(versions: DataFrame) -> DataFrame:
    """Batches at which, merging in time order, two keys would share one unique value.

    A run that starts while a run of another key with the same value is
    still open is a clash at its start.
    """
    by_value = (
        Window.partitionBy("cid", "value")
        .orderBy("start", "pk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        value_runs(versions)
        .withColumn("open_until", F.max("end").over(by_value))
        .where(F.col("open_until") > F.col("start"))
        .select(F.col("start").alias(BATCH), "cid", "pk", "value")
    )


def contested_keys_only(versions: DataFrame) -> DataFrame:
    """Versions of the keys that ever hold a value some other key also holds.

    Only such keys can clash, and each keeps its whole history so its runs
    end where they really end.  Values held by one key only (nearly all of
    them) drop out before the fixpoint rounds, so the rounds work on a
    small table however large the data grows.  Both lists are written, so that
    Spark knows them to be small and does not shuffle all versions to meet them.
    """
    contested = (
        versions.groupBy("cid", "value")
        .agg(F.min("pk").alias("low"), F.max("pk").alias("high"))
        .where(F.col("low") != F.col("high"))
        .select("cid", "value")
    )
    involved = versions.join(written(contested), ["cid", "value"], "left_semi").select("cid", "pk").distinct()
    return versions.join(written(involved), ["cid", "pk"], "left_semi")


@dataclass
class Verdicts:
    """Accepted and rejected batches, with why a batch was rejected."""

    batches: DataFrame  # extracted_at, accepted
    clash_rejected: list[str]  # batches rejected only for a clash, as UTC text, in order
    count: int  # number of batches decided


def decide_batches(spark: SparkSession, raw: dict[str, DataFrame], held: DataFrame | None = None) -> Verdicts:
    """Accept or reject every extract batch of ``raw``.

    ``held`` has the stored versions of the unique values that ``raw`` brings:
    only a key that holds one of them can clash with a new row.

    Batches are few (one or two a day), so the verdict table and the list of
    clash-rejected batches are bounded by the calendar, not by data volume.
    """
    candidates = batch_flags(raw).checkpoint(eager=True)

    ok = candidates.where(~F.col("broken")).select(BATCH)
    versions = unique_value_versions(raw).join(F.broadcast(ok), BATCH, "left_semi")
    if held is not None:
        versions = versions.unionByName(held)
    versions = contested_keys_only(versions).checkpoint(eager=True)

    rejected: list[str] = []
    while True:
        live = versions.where(~batch_in(rejected))
        first = clash_starts(live).agg(ts_text(F.min(BATCH)).alias("b")).collect()[0]["b"]
        if first is None:
            break
        rejected.append(first)

    clash = batch_in(rejected)
    verdicts = candidates.select(
        BATCH, (~F.col("broken") & ~clash).alias("accepted")
    ).checkpoint(eager=True)
    return Verdicts(verdicts, rejected, verdicts.count())


def stored_schema(spec: TableSpec) -> T.StructType:
    fields = {c.name: T.StructField(c.name, spark_type(c.dtype), c.nullable) for c in spec.columns}
    for name, (dtype, _) in spec.filled_on_insert.items():
        fields[name] = T.StructField(name, spark_type(dtype), False)
    return T.StructType([*map(fields.get, spec.stored_names), T.StructField(LOADED_AT, T.TimestampType(), False)])


def typed(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast validated extract columns to the stored types (they fit: limits passed)."""
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns], BATCH)


def key_bucket(spec: TableSpec, buckets: int) -> Column:
    """The bucket of a row, by the first column of its key.

    Rows that share it, such as the service lines of a ticket, are stored side by
    side: they take less space, and a task counts them before they are shuffled.
    """
    return bucket_of([spec.key[0]], buckets)


def merge_table(
    spec: TableSpec,
    rows: DataFrame,
    prior: DataFrame | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert accepted extract rows into a stored table.

    Per key the latest batch wins and replaces every value, nulls included;
    keys are never deleted.  Columns the extract omits are filled on insert
    and kept on update.

    With ``buckets`` the rows carry their bucket and are dealt out by it, so
    each bucket is merged and written by one task.
    """
    values = spec.value_cols
    cur, first = typed(rows, spec), BATCH
    if prior is not None:
        p = prior.withColumnRenamed(LOADED_AT, BATCH)
        if "created_at" in spec.filled_on_insert:
            first = "_first"
            cur, p = cur.withColumn(first, F.col(BATCH)), p.withColumn(first, F.col("created_at"))
        cur = cur.unionByName(p.select(cur.columns))
    by = list(spec.key)
    if buckets:
        cur = cur.withColumn(BUCKET, key_bucket(spec, buckets)).repartition(buckets, BUCKET)
        by.insert(0, BUCKET)
    agg = cur.groupBy(*by).agg(
        F.max(F.struct(F.col(BATCH), *[F.col(v) for v in values])).alias("_latest"),
        F.min(first).alias("_first"),
    )
    out = [F.col(k) for k in spec.key] + [F.col(f"_latest.{v}").alias(v) for v in values]
    for name, (dtype, how) in spec.filled_on_insert.items():
        if how == "zero":
            out.append(F.lit(0).cast(dtype).alias(name))
        else:
            out.append(F.col("_first").cast(dtype).alias(name))
    out.append(F.col(f"_latest.{BATCH}").alias(LOADED_AT))
    kept = [BUCKET] if buckets else []
    return agg.select(*kept, *out).select(*kept, *spec.stored_names, LOADED_AT)
