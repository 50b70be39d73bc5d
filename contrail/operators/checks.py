"""Source rules as Spark expressions, and checks that return the violations.

Every check is a DataFrame job.  Per-column counts are aggregated per batch
first (one partial aggregate per task) and only then unpivoted, so the
intermediate data is one row per batch, not one row per value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.specs import (
    MONEY_LIMIT,
    SMALLINT_MAX,
    SMALLINT_MIN,
    TableSpec,
)

# Rule names, as reported on quarantined rows.
NOT_NULL = "not_null"
ENUM = "enum"
RANGE = "range"
LENGTH = "length"
INTEGER_LIMIT = "integer_limit"
MONEY_LIMIT_RULE = "money_limit"
REPEATED_KEY = "repeated_key"
SHARED_UNIQUE = "shared_unique"


def _true(c: SparkColumn) -> SparkColumn:
    """A predicate where NULL counts as not violated."""
    return F.coalesce(c, F.lit(False))


def not_null_violations(spec: TableSpec) -> dict[str, SparkColumn]:
    return {c: F.col(c).isNull() for c in spec.required}


def enum_violations(spec: TableSpec) -> dict[str, SparkColumn]:
    return {c: _true(~F.col(c).isin(*vals)) for c, vals in spec.enums.items()}


def range_violations(spec: TableSpec) -> dict[str, SparkColumn]:
    out = {c: _true(F.col(c) <= 0) for c in spec.positive}
    out.update({c: _true(F.col(c) < 0) for c in spec.non_negative})
    return {c: out[c] for c in spec.names if c in out}


def length_violations(spec: TableSpec) -> dict[str, SparkColumn]:
    return {c.name: _true(F.length(F.col(c.name)) > c.length) for c in spec.texts}


def integer_limit_violations(spec: TableSpec) -> dict[str, SparkColumn]:
    return {
        c: _true((F.col(c) < SMALLINT_MIN) | (F.col(c) > SMALLINT_MAX)) for c in spec.small_ints
    }


def money_limit_violations(spec: TableSpec) -> dict[str, SparkColumn]:
    limit = F.lit(MONEY_LIMIT).cast("decimal(10,2)")
    return {c: _true(F.abs(F.col(c)) > limit) for c in spec.money}


def type_limit_violations(spec: TableSpec) -> dict[str, SparkColumn]:
    """Text too long, integers beyond 16 bits and money beyond 10 digits, per column."""
    out = {}
    out.update(length_violations(spec))
    out.update(integer_limit_violations(spec))
    out.update(money_limit_violations(spec))
    return {c: out[c] for c in spec.names if c in out}


def cross_violations(spec: TableSpec) -> dict[str, SparkColumn]:
    return {r.name: _true(F.expr(r.violation)) for r in spec.cross}


def row_rules(spec: TableSpec) -> SparkColumn:
    """Sorted array of the row-level rules a raw row breaks (empty when clean)."""
    groups: list[tuple[str, dict[str, SparkColumn]]] = [
        (NOT_NULL, not_null_violations(spec)),
        (ENUM, enum_violations(spec)),
        (RANGE, range_violations(spec)),
        (LENGTH, length_violations(spec)),
        (INTEGER_LIMIT, integer_limit_violations(spec)),
        (MONEY_LIMIT_RULE, money_limit_violations(spec)),
    ]
    flags = [F.when(reduce(lambda a, b: a | b, preds.values()), F.lit(name))
             for name, preds in groups if preds]
    flags += [F.when(pred, F.lit(name)) for name, pred in cross_violations(spec).items()]
    return F.array_sort(F.array_compact(F.array(*flags)))


def row_is_broken(spec: TableSpec) -> SparkColumn:
    preds = []
    for d in (
        not_null_violations(spec),
        enum_violations(spec),
        range_violations(spec),
        type_limit_violations(spec),
        cross_violations(spec),
    ):
        preds.extend(d.values())
    return reduce(lambda a, b: a | b, preds)


def count_per_batch(
    df: DataFrame, table: str, preds: dict[str, SparkColumn], label: str, batch: str
) -> DataFrame | None:
    """(table_name, <label>, batch, violations) for every non-zero count.

    Aggregates every predicate per batch in one pass, then unpivots the
    small per-batch result.
    """
    if not preds:
        return None
    names = list(preds)
    sums = [F.sum(F.when(p, 1).otherwise(0)).alias(f"v{i}") for i, p in enumerate(preds.values())]
    per_batch = df.groupBy(batch).agg(*sums)
    stacked = per_batch.select(
        F.col(batch),
        F.explode(
            F.array(
                *[F.struct(F.lit(n).alias("name"), F.col(f"v{i}").cast("bigint").alias("n"))
                  for i, n in enumerate(names)]
            )
        ).alias("x"),
    )
    return stacked.where(F.col("x.n") > 0).select(
        F.lit(table).alias("table_name"),
        F.col("x.name").alias(label),
        F.col(batch),
        F.col("x.n").alias("violations"),
    )


def union_all(dfs: list[DataFrame | None]) -> DataFrame:
    dfs = [d for d in dfs if d is not None]
    return reduce(lambda a, b: a.unionByName(b), dfs)


def key_string(cols: list[str]) -> SparkColumn:
    """Key values joined by ``|``, a null written as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def enum_value_counts(df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """(table_name, column_name, value, violations) for out-of-list enumeration values."""
    parts = []
    for c, pred in enum_violations(spec).items():
        parts.append(
            df.where(pred)
            .groupBy(F.col(c).alias("value"))
            .agg(F.count(F.lit(1)).alias("violations"))
            .select(
                F.lit(spec.name).alias("table_name"),
                F.lit(c).alias("column_name"),
                "value",
                "violations",
            )
        )
    return union_all(parts) if parts else None


def duplicate_keys(df: DataFrame, spec: TableSpec, batch: str) -> DataFrame:
    """Primary keys and unique values held more than once within one batch.

    Returns (table_name, key_columns, key_value, batch, copies).  For the
    primary key, copies counts rows; for other unique keys it counts distinct
    primary keys.  Rows with a null in the key never match.
    """
    out = []
    key = list(spec.key)
    nonnull = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    pk = (
        df.where(nonnull)
        .groupBy(batch, *key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(
            F.lit(spec.name).alias("table_name"),
            F.lit(",".join(key)).alias("key_columns"),
            key_string(key).alias("key_value"),
            F.col(batch),
            "copies",
        )
    )
    out.append(pk)
    for ucols in spec.unique:
        ucols = [c for c in spec.names if c in ucols]
        unn = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ucols + key])
        u = (
            df.where(unn)
            .select(batch, *ucols, *key)
            .distinct()
            .groupBy(batch, *ucols)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(
                F.lit(spec.name).alias("table_name"),
                F.lit(",".join(ucols)).alias("key_columns"),
                key_string(ucols).alias("key_value"),
                F.col(batch),
                "copies",
            )
        )
        out.append(u)
    return union_all(out)


def orphans(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """Stored child rows whose non-null reference has no stored parent.

    Returns (child_table, child_key, reference, missing_value), one row per
    child row and reference.
    """
    parts = []
    for spec in specs.values():
        for ref in spec.references:
            child = tables[spec.name]
            parent = tables[ref.parent].select(
                *[F.col(p).alias(c) for p, c in zip(ref.parent_cols, ref.cols)]
            )
            nonnull = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ref.cols])
            parts.append(
                child.where(nonnull)
                .join(parent, list(ref.cols), "left_anti")
                .select(
                    F.lit(spec.name).alias("child_table"),
                    key_string(list(spec.key)).alias("child_key"),
                    F.lit(",".join(ref.cols)).alias("reference"),
                    key_string(list(ref.cols)).alias("missing_value"),
                )
            )
    return union_all(parts)
