"""Token counts through a cache of content digests.

A text is encoded only if no earlier run has counted the same content under
the same tokenizer file, and then once, however many documents hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.tokenizer import Tokenizer
from contrail.llm.work_tables import written

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens bigint"


def read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    """The stored counts; a cache that does not exist yet is empty."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokens of every whole text: the id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Content is normalised only as far as counts cannot change: a null text
    counts as empty.  Its SHA-256 and the digest of the tokenizer file are the
    cache key.  Counts that are missing are appended to ``cache_path``, a
    folder that all executors can reach.

    Only one document per missing content sends its text through a shuffle,
    keyed by document, so contents with very many copies load no single task.
    Null and repeated ids are kept, one row each.  An empty table gives no
    rows; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = F.unhex(F.sha2(text.cast("binary"), 256))
    digests = written(
        docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), content.alias("content")),
        "content-digests",
    )

    def stored() -> DataFrame:
        known = read_cache(docs.sparkSession, cache_path).filter(F.col("tokenizer") == tokenizer.version)
        return known.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    contents = digests.groupBy("content").agg(F.min("id").alias("first_id"))
    missing = contents.join(stored(), "content", "left_anti").withColumnRenamed("content", "missing_content")
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), content.alias("content"))
    chosen = texts.join(
        missing.hint("shuffle_hash"),
        F.col("id").eqNullSafe(F.col("first_id")) & (F.col("content") == F.col("missing_content")),
        "left_semi",
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = tokenizer.encoder()
        for batch in batches:
            n = np.fromiter(map(len, counted(t.as_py() for t in batch.column(1))), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n)], names=["content", "n_tokens"])

    (
        chosen.select("content", "text")
        .mapInArrow(encode, "content binary, n_tokens bigint")
        .select(F.lit(tokenizer.version).alias("tokenizer"), "content", "n_tokens")
        .write.mode("append")
        .parquet(cache_path)
    )
    counts = written(contents.join(stored(), "content").select("content", "n_tokens"), "content-counts")
    return digests.join(counts, "content").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
