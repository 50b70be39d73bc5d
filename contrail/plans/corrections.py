"""Bringing a stale warehouse in line with one built afresh.

Loads only ever append, so a warehouse keeps what was true when a row came
in.  A correction changes such rows in place: each table is written anew from
the rows of both versions and committed as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.keys import assign_surrogate_keys, max_key
from contrail.plans.warehouse import LOADS, SCHEMAS, LoadRejected, TableLoad, WarehouseStore, check_part, conform, rejecting_failures
from contrail.plans.warehouse_drift import compared_values, surrogate_references, with_codes
from contrail.sources.store import EMPTY, SNAPSHOT

ADDED, UPDATED, UNCHANGED, UNMATCHED = "rows_added", "rows_updated", "rows_unchanged", "rows_unmatched"
OUTCOMES = (ADDED, UPDATED, UNCHANGED, UNMATCHED)
OUTCOME_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), *(T.StructField(o, T.LongType()) for o in OUTCOMES)]
)


def matched_rows(load: TableLoad, stale: dict[str, DataFrame], target: dict[str, DataFrame]) -> DataFrame:
    """Rows of both versions side by side: the stored row, the target's with codes, and what becomes of them."""
    key = list(load.natural_key)
    values = F.struct(*compared_values(load).values())

    def version(tables: dict[str, DataFrame], row: str) -> DataFrame:
        df = tables[load.name].withColumn("_stored", F.struct(*SCHEMAS[load.name].names))
        coded = with_codes(df, load, tables)
        kept = F.col("_stored") if row == "stored" else F.struct(*SCHEMAS[load.name].names)
        return coded.select(*key, kept.alias(row), values.alias(f"{row}_values"))

    same = F.col("stored_values").eqNullSafe(F.col("target_values"))
    if "is_current" in SCHEMAS[load.name].names:
        same &= F.col("stored.is_current")  # a closed version that holds again is opened
    outcome = (
        F.when(F.col("stored").isNull(), ADDED)
        .when(F.col("target").isNull(), UNMATCHED)
        .when(same, UNCHANGED)
        .otherwise(UPDATED)
    )
    both = version(stale, "stored").join(version(target, "target"), key, "full")
    return both.select("stored", "target", outcome.alias("outcome"))


def with_keys(df: DataFrame, load: TableLoad, warehouse: dict[str, DataFrame]) -> DataFrame:
    """Codes replaced by the surrogate keys they have in the warehouse; a passport by its current version's."""
    for column, parent in surrogate_references(load).items():
        rows = warehouse[parent.name]
        if "is_current" in rows.columns:
            rows = rows.where("is_current")
        keys = rows.select(F.col(parent.natural_key[0]).alias(column), F.col(parent.surrogate).alias("_key"))
        df = df.join(keys, column, "left").drop(column).withColumnRenamed("_key", column)
    return df


def correct_table(store: WarehouseStore, load: TableLoad, target: dict[str, DataFrame], as_of: str) -> dict[str, int]:
    """Correct one table, all or nothing; returns rows per outcome.

    Parents must have been corrected before.  Stored rows keep their surrogate
    keys, and rows that the target lacks stay; a passenger's version is closed
    on ``as_of``.  Nothing is written when no row changes.
    """
    name, schema = load.name, SCHEMAS[load.name]
    warehouse = store.tables()
    rows = matched_rows(load, warehouse, target).checkpoint()
    counts = dict.fromkeys(OUTCOMES, 0) | dict(map(tuple, rows.groupBy("outcome").count().collect()))

    kept = rows.where(F.col("outcome").isin(UNCHANGED, UNMATCHED)).select("stored.*", "outcome")
    closed = 0
    if "is_current" in schema.names:
        superseded = (F.col("outcome") == UNMATCHED) & F.col("is_current")
        closed = kept.where(superseded).count()
        kept = kept.withColumns(
            {
                "valid_to": F.when(superseded, F.lit(as_of).cast("date")).otherwise(F.col("valid_to")),
                "is_current": F.col("is_current") & ~superseded,
            }
        )
    if not counts[ADDED] + counts[UPDATED] + closed:
        return counts

    updated = rows.where(F.col("outcome") == UPDATED)
    added = rows.where(F.col("outcome") == ADDED).select("target.*")
    if load.surrogate:
        own = F.col(f"stored.{load.surrogate}").alias("_own")
        updated = updated.select("target.*", own).drop(load.surrogate).withColumnRenamed("_own", load.surrogate)
        last = max_key(warehouse[name], load.surrogate)
        with rejecting_failures(name):
            added = assign_surrogate_keys(
                added.drop(load.surrogate), load.surrogate, list(load.natural_key), last, one_window=load.fixed_size
            )
    else:
        updated = updated.select("target.*")
    changed = with_keys(updated.unionByName(added), load, warehouse)
    path = store.store.write_part(name, conform(kept, schema).unionByName(conform(changed, schema)))

    part = store.spark.read.schema(schema).parquet(path)
    n, problems = check_part(name, part, load, warehouse, part.limit(0))
    if problems:
        raise LoadRejected(f"{name}: " + "; ".join(problems))
    parts: dict[str, tuple] = {name: (SNAPSHOT, path, n)}
    for child in LOADS:
        if child.rows_of == name:  # its next load reads all rows of the new part
            parts[child.waiting] = (EMPTY, schema.json(), 0)
    store.store.commit(f"correct:{name}:0", parts)
    return counts


def correct_warehouse(
    spark: SparkSession, store: WarehouseStore, target: dict[str, DataFrame], as_of: str
) -> DataFrame:
    """Correct all tables, parents first; one row per table with its rows by outcome.

    A run that stops part-way leaves whole tables behind; running again goes
    through all of them and changes what is left.
    """
    found = [(load.name, correct_table(store, load, target, as_of)) for load in LOADS]
    return spark.createDataFrame([(name, *(n[o] for o in OUTCOMES)) for name, n in found], OUTCOME_SCHEMA)
