"""Stored tables as Parquet parts made visible by commit records.

Plain Parquet cannot be overwritten while it is read, and a job can die
half-way through a write.  So every write goes to a fresh directory, and a
small commit record, written afterwards by one task, makes it visible.  A
commit record either exists whole or not at all; parts that no record names
are never read.  One commit may cover several tables, so a set of tables
changes together or not at all.  A table can also be committed empty with
its schema alone, without writing a part.

A large table can be kept in buckets by its key.  A commit then names only the
buckets it writes, and the files of all others stay as they are.

Commit records are few (one per load), so the store keeps them on the driver
and rereads them only after it commits; one writer per store is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT = "snapshot"  # the part replaces everything committed before
APPEND = "append"  # the part adds rows to what is committed
EMPTY = "empty"  # the table is (re)set to no rows; ``path`` holds its schema
BUCKETS = "buckets"  # the part replaces the buckets it holds

BUCKET = "_bucket"
COMPRESSION = "zstd"  # a quarter smaller than Spark's default

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("commit_id", T.StringType(), False),
        T.StructField("committed_at", T.StringType(), False),
        T.StructField("label", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("row_count", T.LongType(), True),
        # Rows per bucket that the part holds
        T.StructField("buckets", T.ArrayType(T.StructType([
            T.StructField("bucket", T.IntegerType(), False),
            T.StructField("rows", T.LongType(), False),
        ])), True),
    ]
)


def bucket_of(columns: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: list[dict] | None = None
        self._frames: dict[tuple, DataFrame] = {}

    # -- commit log ---------------------------------------------------------
    def commits(self) -> list[dict]:
        if self._commits is None:
            try:
                df = (
                    self.spark.read.schema(_COMMIT_SCHEMA)
                    .option("recursiveFileLookup", "true")
                    .json(f"{self.root}/_commits")
                )
                rows = [r.asDict() for r in df.collect()]
            except AnalysisException as err:
                if err.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []  # nothing committed yet
            self._commits = sorted(rows, key=lambda r: (r["committed_at"], r["commit_id"]))
        return self._commits

    def labels(self) -> set[str]:
        return {r["label"] for r in self.commits()}

    def _live(self, table: str) -> dict[object, tuple[str, int | None]]:
        """Path and rows of each bucket, or of each part that is not in buckets."""
        live: dict[object, tuple[str, int | None]] = {}
        for r in self.commits():
            if r["table_name"] != table:
                continue
            if r["kind"] in (SNAPSHOT, EMPTY):
                live = {}
            if r["kind"] == BUCKETS:
                for bucket, rows in r["buckets"]:
                    live.pop(bucket, None)
                    if rows:
                        live[bucket] = (f"{r['path']}/{BUCKET}={bucket}", rows)
            elif r["kind"] != EMPTY:
                live[r["path"]] = (r["path"], r["row_count"])
        return live

    def parts(self, table: str, buckets: set[int] | None = None) -> list[str]:
        return [path for k, (path, _) in self._live(table).items() if buckets is None or k in buckets]

    def row_count(self, table: str) -> int | None:
        """Rows committed, from the commit records (None if a count is unknown)."""
        counts = [rows for _, rows in self._live(table).values()]
        return None if any(c is None for c in counts) else sum(counts)

    # -- reads and writes ---------------------------------------------------
    def read(
        self, table: str, schema: T.StructType | None = None, buckets: set[int] | None = None
    ) -> DataFrame:
        """The committed rows, or only those of some buckets."""
        paths = self.parts(table, buckets)
        memo = (table, tuple(paths), schema.json() if schema is not None else None)
        if memo not in self._frames:
            self._frames[memo] = self._read(table, paths, schema)
        return self._frames[memo]

    def _read(self, table: str, paths: list[str], schema: T.StructType | None) -> DataFrame:
        if not paths:
            if schema is None:
                empty = [r["path"] for r in self.commits() if r["table_name"] == table and r["kind"] == EMPTY]
                if not empty:
                    raise KeyError(f"table {table} has no committed data")
                schema = T.StructType.fromJson(json.loads(empty[-1]))
            # Spark drops joins with a table that it knows to be empty, and does not shuffle their other side.
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def write_part(self, table: str, df: DataFrame) -> str:
        path = f"{self.root}/{table}/part-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        return path

    def commit(self, label: str, parts: dict[str, tuple]) -> None:
        """Make written parts visible together.

        ``parts`` maps table -> (kind, path[, row_count[, rows per bucket]]);
        for ``EMPTY`` the path is the table's schema as JSON.
        """
        cid = uuid.uuid4().hex
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        rows = []
        for t, entry in parts.items():
            kind, path, count, buckets = (*entry, None, None)[:4]
            rows.append((cid, now, label, t, kind, path, count, buckets))
        (
            self.spark.createDataFrame(rows, _COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self.root}/_commits/{now.replace(':', '')}-{cid}")
        )
        self._commits = None

    def create_empty(self, label: str, schemas: dict[str, T.StructType]) -> None:
        """Create (or reset) tables with no rows, recording only their schemas."""
        self.commit(label, {t: (EMPTY, s.json(), 0) for t, s in schemas.items()})

    def counted_part(self, table: str, df: DataFrame, kind: str) -> tuple[str, str, int]:
        """Write a part and count its rows from the written files' footers."""
        path = self.write_part(table, df)
        return kind, path, self.spark.read.parquet(path).count()

    def bucketed_part(
        self, table: str, df: DataFrame, replaced: set[int] = frozenset()
    ) -> tuple[str, str, int, list[tuple[int, int]]]:
        """Write a part whose rows carry their bucket, one folder per bucket, and count them.

        Buckets of ``replaced`` for which there are no rows become empty.
        """
        path = f"{self.root}/{table}/part-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").partitionBy(BUCKET).parquet(path, compression=COMPRESSION)
        schema = T.StructType([*df.drop(BUCKET).schema.fields, T.StructField(BUCKET, T.IntegerType())])
        found = self.spark.read.schema(schema).parquet(path).groupBy(BUCKET).count().collect()
        counts = dict.fromkeys(replaced, 0) | dict(map(tuple, found))
        return BUCKETS, path, sum(counts.values()), list(counts.items())

    def write_tables(self, label: str, tables: dict[str, DataFrame], kind: str) -> None:
        """Write several tables, then commit them together."""
        parts = {t: self.counted_part(t, df, kind) for t, df in tables.items()}
        self.commit(label, parts)
