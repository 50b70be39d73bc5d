"""One run of the warehouse jobs over a folder of raw extracts.

The pipeline loads the source tables once, writes them to a table store, and
builds the warehouse from the stored tables once; every report reads the
stored tables.  Pipelines are kept per Spark session and extract folder so
that reports in one session share one load.
"""

from __future__ import annotations

import hashlib
import os
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.plans import source_load as sl
from contrail.session import apply_job_conf, work_dir, written
from contrail.sources.extracts import BATCH, read_extracts
from contrail.sources.store import APPEND, BUCKET, SNAPSHOT, TableStore, bucket_of
from contrail.specs import GROWING_TABLES, SOURCE_TABLES, SPECS, TABLE_NAMES

VERDICTS = "_batches"
VERDICT_SCHEMA = T.StructType(
    [T.StructField(BATCH, T.TimestampType(), False), T.StructField("accepted", T.BooleanType(), False)]
)


# Which key holds each value that must be unique, in buckets by value.
UNIQUE_VALUES = "_unique_values"
UNIQUE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), False) for c in ("cid", "pk", "value")]
    + [T.StructField(BATCH, T.TimestampType(), False)]
)


class LateBatches(RuntimeError):
    """Extract batches older than the last decided one were never decided."""


class SourceStore:
    """The twelve stored source tables plus the verdict of every batch applied.

    Growing tables are kept in buckets by key, and a load rewrites only the
    buckets that it brings rows for.  Their number is set when the store is
    created: by default as many as the session has shuffle partitions.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.store = TableStore(spark, root)
        self._new_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def create(self) -> None:
        """Create the twelve empty typed tables (once)."""
        if any(label.startswith("create") for label in self.store.labels()):
            return
        schemas = {s.name: sl.stored_schema(s) for s in SOURCE_TABLES}
        schemas |= {VERDICTS: VERDICT_SCHEMA, UNIQUE_VALUES: UNIQUE_SCHEMA}
        self.store.create_empty(f"create:{self._new_buckets}", schemas)

    @property
    def buckets(self) -> int:
        return next(int(label.split(":")[1]) for label in self.store.labels() if label.startswith("create:"))

    def reset(self) -> None:
        """Replace the twelve tables (and the batch verdicts) with empty typed ones.

        Nothing is deleted: earlier parts are simply no longer referenced.
        """
        self.create()
        schemas = {s.name: sl.stored_schema(s) for s in SOURCE_TABLES}
        schemas |= {VERDICTS: VERDICT_SCHEMA, UNIQUE_VALUES: UNIQUE_SCHEMA}
        self.store.create_empty("reset", schemas)

    def table(self, name: str, buckets: set[int] | None = None) -> DataFrame:
        if name == VERDICTS:
            return self.store.read(VERDICTS, VERDICT_SCHEMA)
        return self.store.read(name, sl.stored_schema(SPECS[name]), buckets)

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in TABLE_NAMES}

    def row_count(self, name: str) -> int | None:
        return self.store.row_count(name)

    def watermark(self) -> str | None:
        """The last batch decided, as UTC text (None before the first load)."""
        return self.table(VERDICTS).agg(sl.ts_text(F.max(BATCH)).alias("w")).collect()[0]["w"]

    def refresh_date(self, before: str = sl.FAR_FUTURE):
        """UTC date of the latest accepted batch before a moment (None when nothing was accepted)."""
        acc = self.table(VERDICTS).where(F.col("accepted") & (F.col(BATCH) < F.to_timestamp(F.lit(before))))
        return acc.agg(F.date_format(F.max(BATCH), "yyyy-MM-dd").alias("d")).collect()[0]["d"]

    def apply(self, raw: dict[str, DataFrame]) -> sl.Verdicts | None:
        """Apply every extract batch newer than the last one decided.

        All twelve tables and the verdicts are committed together, so a
        failure leaves the previous state in place; a rerun on the same input
        finds no new batch and changes nothing.  Batches are applied in order,
        so one that arrives after a later one was decided is an error.
        """
        self.create()
        after = self.watermark()
        if after is not None:
            self.refuse_late_batches(raw, after)
            raw = {t: d.where(F.col(BATCH) > sl.ts_lit(after)) for t, d in raw.items()}
        verdicts = sl.decide_batches(self.spark, raw, None if after is None else self._held_values(raw))
        if verdicts.count == 0:
            return verdicts
        # One row per batch: broadcast to filter the extracts.
        accepted = F.broadcast(verdicts.batches.where("accepted").select(BATCH))
        rows = {t: df.join(accepted, BATCH, "left_semi") for t, df in raw.items()}
        touched = None if after is None else self._touched_buckets(rows)

        parts: dict[str, tuple] = {}
        for spec in SOURCE_TABLES:
            name, growing = spec.name, spec.name in GROWING_TABLES
            if touched is not None and name not in touched:
                continue
            prior = None if touched is None else self.table(name, touched[name] if growing else None)
            merged = sl.merge_table(spec, rows[name], prior, self.buckets if growing else None)
            write = self.store.bucketed_part if growing else partial(self.store.counted_part, kind=SNAPSHOT)
            parts[name] = write(name, merged)
        if index := self._index_part(rows, parts, touched):
            parts[UNIQUE_VALUES] = index
        parts[VERDICTS] = (APPEND, self.store.write_part(VERDICTS, verdicts.batches), verdicts.count)
        self.store.commit("load", parts)
        return verdicts

    def _touched_buckets(self, rows: dict[str, DataFrame]) -> dict[str, set[int]]:
        """Buckets that rows fall into, by table; tables without rows are left out (one small job)."""
        found = [
            df.select(F.lit(t).alias("t"), sl.key_bucket(SPECS[t], self.buckets).alias("b")).distinct()
            for t, df in rows.items()
        ]
        touched: dict[str, set[int]] = {}
        for t, b in reduce(DataFrame.unionByName, found).collect():
            touched.setdefault(t, set()).add(b)
        return touched

    def _value_buckets(self, values: DataFrame) -> set[int]:
        """The buckets of the index that (cid, value) rows fall into."""
        return {r.b for r in values.select(bucket_of(["cid", "value"], self.buckets).alias("b")).distinct().collect()}

    def _held_values(self, raw: dict[str, DataFrame]) -> DataFrame:
        """Stored holders of the unique values that new rows bring."""
        asked = sl.unique_value_versions(raw).select("cid", "value").distinct()
        held = self.store.read(UNIQUE_VALUES, UNIQUE_SCHEMA, self._value_buckets(asked))
        return held.join(asked, ["cid", "value"], "left_semi")

    def _index_part(
        self, rows: dict[str, DataFrame], parts: dict[str, tuple], touched: dict[str, set[int]] | None
    ) -> tuple | None:
        """The changed buckets of the index of unique values; None if no such table has new rows."""
        names = [s.name for s in SOURCE_TABLES if s.unique and s.name in parts]
        if not names:
            return None
        written = {t: self.spark.read.schema(sl.stored_schema(SPECS[t])).parquet(parts[t][1]) for t in names}
        entries = sl.unique_value_versions({t: df.withColumnRenamed(sl.LOADED_AT, BATCH) for t, df in written.items()})
        rewritten: set[int] = set()
        if touched is not None:
            before = {t: self.table(t, touched[t] if t in GROWING_TABLES else None) for t in names}
            before = {t: df.withColumnRenamed(sl.LOADED_AT, BATCH) for t, df in before.items()}
            changed = sl.unique_value_versions({t: rows[t] for t in names}).select("cid", "pk").distinct()
            changed = changed.checkpoint()
            entries, gone = (
                x.join(changed, ["cid", "pk"], "left_semi") for x in (entries, sl.unique_value_versions(before))
            )
            rewritten = self._value_buckets(entries.unionByName(gone))
            kept = self.store.read(UNIQUE_VALUES, UNIQUE_SCHEMA, rewritten).join(changed, ["cid", "pk"], "left_anti")
            # Untouched entries of the same buckets are written again with the new ones.
            entries = entries.unionByName(kept)
        bucket = bucket_of(["cid", "value"], self.buckets)
        placed = entries.withColumn(BUCKET, bucket).repartition(self.buckets, BUCKET)
        return self.store.bucketed_part(UNIQUE_VALUES, placed, rewritten)

    def refuse_late_batches(self, raw: dict[str, DataFrame], after: str) -> None:
        """Raise LateBatches if rows up to ``after`` belong to a batch that was never decided."""
        old = [df.where(F.col(BATCH) <= sl.ts_lit(after)).select(BATCH) for df in raw.values()]
        batches = reduce(DataFrame.unionByName, old).distinct()
        late = batches.join(self.table(VERDICTS), BATCH, "left_anti").select(sl.ts_text(F.col(BATCH))).collect()
        if late:
            raise LateBatches(f"never decided, but older than {after}: " + ", ".join(sorted(r[0] for r in late)))


class Pipeline:
    def __init__(self, spark: SparkSession, raw_root: str):
        self.spark = spark
        self.raw_root = os.path.abspath(raw_root) if "://" not in raw_root else raw_root
        tag = hashlib.sha1(self.raw_root.encode()).hexdigest()[:12]
        app = spark.sparkContext.applicationId
        self.root = f"{work_dir(spark)}/contrail-{app}-{tag}"
        self.warehouse_root = f"{self.root}/warehouse"
        self._raw: dict[str, DataFrame] | None = None
        self._source: SourceStore | None = None
        self._warehouse = None

    @property
    def raw(self) -> dict[str, DataFrame]:
        if self._raw is None:
            self._raw = read_extracts(self.spark, self.raw_root)
        return self._raw

    @property
    def source(self) -> SourceStore:
        if self._source is None:
            store = SourceStore(self.spark, f"{self.root}/source")
            store.apply(self.raw)
            self._source = store
        return self._source

    def stored(self, name: str) -> DataFrame:
        """A stored source table with its declared columns (bookkeeping dropped)."""
        spec = SPECS[name]
        return self.source.table(name).select(*spec.stored_names)

    def verdicts(self) -> DataFrame:
        return self.source.table(VERDICTS)

    def stored_before(self, moment: str) -> dict[str, DataFrame]:
        """The source tables as the accepted batches before a moment (UTC text) left them.

        Batches are decided in order, so the verdicts on earlier ones hold and
        only the rows are merged again.
        """
        earlier = F.col("accepted") & (F.col(BATCH) < F.to_timestamp(F.lit(moment)))
        accepted = F.broadcast(self.verdicts().where(earlier).select(BATCH))
        tables = {}
        for spec in SOURCE_TABLES:
            rows = self.raw[spec.name].join(accepted, BATCH, "left_semi")
            buckets = self.source.buckets if spec.name in GROWING_TABLES else None
            tables[spec.name] = written(sl.merge_table(spec, rows, buckets=buckets).drop(BUCKET))
        return tables

    @property
    def warehouse(self):
        if self._warehouse is None:
            from contrail.plans.warehouse import WarehouseStore

            wh = WarehouseStore(self.spark, self.warehouse_root)
            wh.refresh(self.source.tables(), self.source.refresh_date())
            self._warehouse = wh
        return self._warehouse


_PIPELINES: dict[tuple[str, str], Pipeline] = {}


def pipeline(spark: SparkSession, raw_root: str) -> Pipeline:
    apply_job_conf(spark)
    key = (spark.sparkContext.applicationId, os.path.abspath(raw_root))
    if key not in _PIPELINES:
        _PIPELINES[key] = Pipeline(spark, raw_root)
    return _PIPELINES[key]


__all__ = ["Pipeline", "pipeline", "SourceStore", "SOURCE_TABLES"]
