"""A text classifier on learned embeddings of words and character n-grams.

Words and the n-grams inside them are hashed to buckets, and every bucket has a
learned vector.  A document is the mean of its vectors; a softmax over a linear
layer gives its labels' probabilities.  As both steps are linear, a fitted model
needs one number per bucket and label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
LONGEST_NGRAM = 4
BASE = np.uint64(0x9E3779B97F4A7C15)
# Characters turned into features at a time.
SLICE_CHARACTERS = 1_000_000


def _bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
    """Buckets of hashes; each kind of feature has its own."""
    mixed = (hashes ^ np.uint64(kind * 0x632BE59BD9B4E019 & (2**64 - 1))) * BASE
    mixed ^= mixed >> np.uint64(29)
    return ((mixed * BASE) >> np.uint64(64 - 18)).astype(np.int64)


def _text_features(text: str) -> Iterator[np.ndarray]:
    """Buckets of the words and n-grams of a text, slice by slice.

    Words are runs of characters above U+0020, with letter case and signs.  An
    n-gram may hold the blank before or after a word.  A word that repeats the
    one before it also gives a bucket of its own, the same for all words.
    """
    for k in range(0, len(text), SLICE_CHARACTERS):
        slice_ = f" {text[k : k + SLICE_CHARACTERS]} "
        codes = np.frombuffer(slice_.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        blank = codes <= 32
        codes[blank] = 32
        starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
        if not len(starts):
            continue
        stops = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
        # Characters count by their place in the word, so equal words have equal sums.
        place = np.arange(len(codes)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(codes)]))
        weighted = (codes + np.uint64(1)) * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1)) * BASE
        weighted ^= weighted >> np.uint64(31)
        total = np.cumsum(weighted * BASE, dtype=np.uint64)
        words = total[stops - 1] - total[starts - 1]
        yield _bucket(words, 0)
        yield _bucket(np.zeros(np.count_nonzero(words[1:] == words[:-1]), np.uint64), 1)
        grams, inner = codes, np.zeros(len(codes), bool)
        for n in range(2, LONGEST_NGRAM + 1):
            if len(codes) < n:
                break
            # An n-gram is the shorter one and the next character; blanks may stand at its ends only.
            grams = grams[:-1] * np.uint64(0x100000001B3) + codes[n - 1 :]
            yield _bucket(grams[~(inner[:-1] | (blank[: 1 - n] & blank[n - 1 :]))], n)
            inner = inner[:-1] | blank[n - 1 :]


@dataclass(frozen=True)
class TextClassifier:
    """Scores against the first label: ``weights[k]`` and ``bias[k]`` are those of label k + 1."""

    labels: list
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, text: str | None) -> np.ndarray:
        """The probability of every label for a whole text; a text without words has the labels' shares."""
        totals, count = np.zeros(len(self.weights)), 0
        for buckets in _text_features(text or ""):
            totals += [own[buckets].sum(dtype=np.float64) for own in self.weights]
            count += len(buckets)
        scores = np.r_[0, self.bias + totals / max(count, 1)]
        chances = np.exp(scores - scores.max())
        return chances / chances.sum()


def _sample(docs: DataFrame, labels: DataFrame, texts_per_label: int) -> DataFrame:
    """(``label``, ``text``) of about ``texts_per_label`` different texts of each label, drawn by their hash."""
    known = (
        docs.select("id", F.xxhash64("text").alias("content"))
        .join(labels, "id")
        .groupBy("content", "label")
        .agg(F.min("id").alias("id"))
    )
    sizes = known.groupBy("label").agg(F.count(F.lit(1)).alias("texts"))
    draw = F.pmod(F.xxhash64("content", F.lit("draw")), F.lit(1_000_000)) * F.col("texts")
    # The list is short: what is drawn is a parameter, and each entry has one id.
    drawn = known.join(F.broadcast(sizes), "label").filter(draw < texts_per_label * 1_000_000)
    texts = docs.withColumn("content", F.xxhash64("text")).join(F.broadcast(drawn), ["id", "content"])
    return texts.dropDuplicates(["content", "label"]).select("label", "texts", "text")


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different buckets of every text and their share in it."""
    for batch in batches:
        for k in range(batch.num_rows):
            text = batch.column(2)[k].as_py() or ""
            buckets = np.concatenate([np.empty(0, np.int64), *_text_features(text)])
            found, counts = np.unique(buckets, return_counts=True)
            shares = (counts / max(1, len(buckets))).astype(np.float32)
            arrays = [pa.array([found.astype(np.int32)]), pa.array([shares])]
            yield pa.RecordBatch.from_arrays(
                [*(c.slice(k, 1) for c in batch.columns[:2]), *arrays], names=["label", "texts", "buckets", "shares"]
            )


def fit_text_classifier(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 1500,
    dimensions: int = 8,
    epochs: int = 12,
    rate: float = 20.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "label",
) -> TextClassifier:
    """Learns the labels of texts by stochastic gradient descent.

    ``labels`` has the id of a document and its label.  Rows without an id or a
    label are left out; ids may repeat, also with different labels.  About
    ``texts_per_label`` different texts of each label are used, whole; only
    their buckets reach the driver.  Labels weigh as often as they occur.
    Without any labelled text the model knows no label.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna().distinct()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = known.schema["label"].dataType.simpleString()
    bags = (
        _sample(rows, known, texts_per_label)
        .mapInArrow(_bags, f"label {kind}, texts bigint, buckets array<int>, shares array<float>")
        .toArrow()
        .sort_by([("label", "ascending")])
    )
    given = bags["label"].to_pylist()
    names = sorted(set(given))
    if not names:
        return TextClassifier([], np.zeros((0, BUCKETS), np.float32), np.zeros(0))
    targets = np.array([names.index(x) for x in given])
    found = [x.values.to_numpy() for x in bags["buckets"]]
    shares = [x.values.to_numpy() for x in bags["shares"]]

    random = np.random.default_rng(0)
    # The order of rows depends on the shuffle, so they are put into one of their own.
    fixed = sorted(range(len(given)), key=lambda k: (targets[k], len(found[k]), found[k].tobytes(), shares[k].tobytes()))
    vectors = random.uniform(-1, 1, (BUCKETS, dimensions)).astype(np.float32) / dimensions
    layer, bias = np.zeros((dimensions, len(names)), np.float32), np.zeros(len(names), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in random.permutation(fixed):
            mean = shares[k] @ vectors[found[k]]
            scores = mean @ layer + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[targets[k]] -= 1
            back = layer @ error
            layer -= 0.05 * step * np.outer(mean, error)
            bias -= 0.005 * step * error
            vectors[found[k]] -= step * shares[k][:, None] * back
    drawn = np.bincount(targets)
    all_texts = np.array([next(n for x, n in zip(given, bags["texts"].to_pylist()) if x == name) for name in names])
    bias = bias + np.log(all_texts / drawn)
    weights = np.ascontiguousarray((vectors @ (layer[:, 1:] - layer[:, :1])).T)
    return TextClassifier(names, weights, bias[1:] - bias[0])


def label_probability(text: Column, model: TextClassifier, label: object) -> Column:
    """The probability of a label for each whole text, null counting as empty; 0 for a label never seen."""
    place = model.labels.index(label) if label in model.labels else None

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = (0.0 if place is None else model.probabilities(text)[place] for text in batch)
            yield pd.Series(found, index=batch.index, dtype="float64")

    return probability(text)
