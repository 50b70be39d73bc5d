"""From raw documents to packed training sequences.

Every stage works on what the one before it kept.  Stages take a session, the
documents and the data folder; all but the last return the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.exact_dedup import exact_duplicates
from contrail.llm.language_id import UNDETERMINED, detected_language, fit_language_model, vocabulary_pieces
from contrail.llm.mixing import mix_sources, mixed_documents
from contrail.llm.packing import pack_sequences
from contrail.llm.queries import load_tokenizer
from contrail.llm.simhash import without_near_duplicates
from contrail.llm.work_tables import written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any recognisable language: those that hold no letter.

    If no document has a label, no language can be learned, and the letters alone decide.
    """
    model = fit_language_model(docs, vocabulary_pieces(load_tokenizer("piece_bpe_32k.model")))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(detected_language(F.col("text"), model)["lang"] != UNDETERMINED)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of equal texts."""
    return exact_duplicates(docs).filter("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return without_near_duplicates(docs, shingle=3, distance=2)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents, some twice, so that sources come to their target shares."""
    return mixed_documents(docs, mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the mix into sequences of 2048 tokens."""
    return pack_sequences(docs, load_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder, writing each result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
