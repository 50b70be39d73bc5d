"""Raw extract tables of the booking system.

Each table is one Parquet dataset of row versions; ``extracted_at`` names the
extract batch a row came in.  Fixed-width codes are right-trimmed on read,
since their trailing blanks carry no meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.specs import MONEY, SPECS, TABLE_NAMES, TableSpec, spark_type

BATCH = "extracted_at"


# Types that extracts hold in a wider form than the stored tables, so that limits can be checked.
_WIDER = {"smallint": "int", MONEY: "decimal(12,2)"}


def declared_schema(table: str) -> T.StructType:
    """The columns of a raw extract with their declared types."""
    fields = [T.StructField(c.name, spark_type(_WIDER.get(c.dtype, c.dtype))) for c in SPECS[table].columns]
    return T.StructType([*fields, T.StructField(BATCH, T.TimestampType())])


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def trim_codes(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Right-trim the blanks of fixed-width code columns."""
    return df.withColumns({c: F.rtrim(F.col(c)) for c in spec.fixed if c in df.columns})


def read_extract(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One raw extract table under its declared schema, codes trimmed.

    A file that holds another type, such as a finer decimal, fails the read.
    """
    df = spark.read.schema(declared_schema(table)).parquet(table_path(root, table))
    return trim_codes(df, SPECS[table])


def read_extracts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_extract(spark, root, t) for t in TABLE_NAMES}
