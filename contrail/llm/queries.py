"""The operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.exact_dedup import exact_duplicates
from contrail.llm.html_text import extracted_text
from contrail.llm.language_id import detected_language, fit_language_model, vocabulary_pieces
from contrail.llm.line_dedup import kept_lines, repeated_line_bitmaps, text_lines, with_bitmaps
from contrail.llm.mixing import mix_sources
from contrail.llm.packing import pack_sequences
from contrail.llm.secret_scan import secret_spans
from contrail.llm.simhash import near_duplicates
from contrail.llm.source_divergence import source_divergence
from contrail.llm.text_classifier import fit_text_classifier, label_probability
from contrail.llm.token_counts import count_tokens
from contrail.llm.tokenizer import Tokenizer
from contrail.llm.vector_search import nearest_vectors
from contrail.session import new_work_path

CONTEXT = 1024  # tokens a document may have before it counts as long
GOOD = 0.7  # probability from which a document counts as of good quality


def load_tokenizer(name: str) -> Tokenizer:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return Tokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, one row per piece."""
    pieces = pack_sequences(_documents(spark, sf_dir), load_tokenizer("byte_bpe_50k.json"))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    return mix_sources(_documents(spark, sf_dir)).select("doc_id", "size", "source_size", "target", "taken")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    cache = new_work_path(spark, "token-cache")
    counts = count_tokens(_documents(spark, sf_dir), load_tokenizer("byte_bpe_50k.json"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: how many stand alone, and where all of them lie."""
    found = secret_spans(_documents(spark, sf_dir))
    single = ("assign", "access", "hex")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*single))
    return found.select(
        "doc_id", *map(number, single), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates(_documents(spark, sf_dir)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of equal texts of every document; the largest id stays."""
    docs = _documents(spark, sf_dir).select("doc_id", "text")
    return exact_duplicates(docs, keep_largest=True).select(
        "document.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines that every document loses to an earlier one, and a digest of what stays."""
    docs = _documents(spark, sf_dir)
    kept = kept_lines(F.col("text"), F.col("keep"))
    n_lines = F.size(text_lines(F.col("text"))).cast("long")
    return with_bitmaps(docs, repeated_line_bitmaps(docs)).select(
        F.col("id").alias("doc_id"),
        n_lines.alias("n_lines"),
        (n_lines - F.size(kept)).alias("n_dropped"),
        F.sha2(F.array_join(kept, "\n").cast("binary"), 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _documents(spark, sf_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    pieces = vocabulary_pieces(load_tokenizer("piece_bpe_32k.model"))
    model = fit_language_model(docs.filter(~held_out), pieces)
    return docs.select(
        "doc_id", held_out.alias("held_out"), detected_language(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The visible text of every web page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return pages.select("page_id", "url", extracted_text(F.col("html")).alias("text"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from three quarters of the labelled ones."""
    docs = _documents(spark, sf_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out)
    model = fit_text_classifier(docs.filter(~held_out), labels, label_col="quality")
    return docs.select(
        "doc_id", held_out.alias("held_out"), label_probability(F.col("text"), model, 1).alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def source_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set each apart."""
    return source_divergence(_documents(spark, sf_dir))
