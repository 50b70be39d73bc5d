"""Ingest the extract tables as a continuous stream of change rows.

The stream is one change feed carrying rows of all twelve tables in
``extracted_at`` order: ``(table_name, extracted_at, row)``, where ``row``
is the source row as JSON.  Each micro-batch is parsed and staged (idempotently,
keyed by its epoch) and then every *complete* extract batch is applied with the
rules, rejection and upsert of the batch load.  A batch is complete once a
row of a later batch has been seen, or when the stream ends.  A batch that
arrives after a later one was decided stops the stream with an error.

Progress lives in the source store's commit log (the last batch decided,
committed together with the tables), and the stream's own checkpoint tracks
which input files were read.  A restart therefore neither repeats nor skips
a batch, and a batch is applied whole or not at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.plans import source_load as sl
from contrail.plans.pipeline import LateBatches, SourceStore
from contrail.sources.extracts import BATCH, trim_codes
from contrail.sources.external import declared_schema
from contrail.sources.store import APPEND, SNAPSHOT, TableStore
from contrail.specs import SPECS, TABLE_NAMES

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField(BATCH, T.TimestampType(), False),
        T.StructField("row", T.StringType(), False),
    ]
)
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
STAGED = "envelope"


def row_schema(table: str) -> T.StructType:
    """The columns of a change-feed row's JSON."""
    return T.StructType([f for f in declared_schema(table).fields if f.name != BATCH])


# A staged row has its values in the column of its table; a load reads only that column.
STAGED_SCHEMA = T.StructType([*ENVELOPE_SCHEMA.fields[:2], *(T.StructField(t, row_schema(t)) for t in TABLE_NAMES)])


def to_envelope(df: DataFrame, table: str) -> DataFrame:
    """Rows of one source table as change-feed rows."""
    spec = SPECS[table]
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(BATCH),
        F.to_json(F.struct(*spec.names), JSON_OPTIONS).alias("row"),
    )


def parsed(env: DataFrame) -> DataFrame:
    """Change-feed rows with their JSON parsed, once, into the column of their table."""
    values = (F.when(F.col("table_name") == t, F.from_json("row", row_schema(t), JSON_OPTIONS)).alias(t) for t in TABLE_NAMES)
    return env.select("table_name", BATCH, *values)


def staged_rows(staged: DataFrame, table: str) -> DataFrame:
    """One table's raw rows back from staged rows, codes trimmed."""
    return trim_codes(staged.where(F.col("table_name") == table).select(f"{table}.*", BATCH), SPECS[table])


class ExtractStreamLoader:
    """Stages change-feed micro-batches and applies completed extract batches.

    ``checkpoint`` is the stream's checkpoint folder.  It holds the stream's id,
    which tells its micro-batches from those of another stream into the same store.
    """

    def __init__(self, spark: SparkSession, root: str, checkpoint: str):
        self.spark = spark
        self.source = SourceStore(spark, f"{root}/source")
        self.staging = TableStore(spark, f"{root}/staging")
        self._metadata = f"{checkpoint}/metadata"

    def stage(self, micro: DataFrame, epoch_id: int) -> None:
        """``foreachBatch`` sink: stage once per epoch, then apply complete batches.

        A row of a batch that is already decided comes too late to count, so it
        stops the stream.
        """
        stream = self.spark.read.json(self._metadata).first()["id"]
        label = f"epoch:{stream}:{epoch_id}"
        if label not in self.staging.labels():
            after = self.source.watermark()
            if after is not None:
                late = micro.where(F.col(BATCH) <= sl.ts_lit(after)).select(sl.ts_text(F.col(BATCH))).first()
                if late:
                    raise LateBatches(f"rows of {late[0]} arrived after {after} was decided")
            path = self.staging.write_part(STAGED, parsed(micro))
            self.staging.commit(label, {STAGED: (APPEND, path)})
        self.apply_complete(final=False)

    def apply_complete(self, final: bool) -> sl.Verdicts | None:
        """Apply staged batches that are complete (all of them when ``final``)."""
        staged = complete = self.staging.read(STAGED, STAGED_SCHEMA)
        after = self.source.watermark()
        if after is not None:
            # Another load into the same store may have overtaken staged batches.
            self.source.refuse_late_batches({STAGED: staged}, after)
            complete = complete.where(F.col(BATCH) > sl.ts_lit(after))
        if not final:
            last = complete.agg(sl.ts_text(F.max(BATCH)).alias("m")).collect()[0]["m"]
            if last is None:
                return None
            complete = complete.where(F.col(BATCH) < sl.ts_lit(last))
        verdicts = self.source.apply({t: staged_rows(complete, t) for t in TABLE_NAMES})
        if verdicts and verdicts.count:
            # What is applied need not be read again.
            rest = staged.where(F.col(BATCH) > sl.ts_lit(self.source.watermark()))
            self.staging.commit("applied", {STAGED: (SNAPSHOT, self.staging.write_part(STAGED, rest))})
        return verdicts

    def tables(self) -> dict[str, DataFrame]:
        return self.source.tables()


def change_feed(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The streaming change feed read from Parquet files landing in ``landing``.

    ``files_per_trigger`` caps the files per micro-batch; by default a
    micro-batch takes every file that has landed.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def run_available(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> ExtractStreamLoader:
    """Process every file landed so far, then stop (the stream can be restarted later)."""
    loader = ExtractStreamLoader(spark, root, checkpoint)
    query = (
        change_feed(spark, landing, files_per_trigger)
        .writeStream.foreachBatch(loader.stage)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return loader


def stored_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        tables[t].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in TABLE_NAMES
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


__all__ = ["ExtractStreamLoader", "change_feed", "run_available", "to_envelope"]
