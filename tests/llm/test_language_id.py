"""Language identification: held-out accuracy, and sums over segmentations by enumeration."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from contrail.llm.language_id import (
    LanguageModel,
    _expected_counts,
    _Lattice,
    _Scorer,
    detected_language,
    fit_language_model,
)
from contrail.llm.queries import document_languages

PIECES = ["▁", "▁a", "a", "b", "ab", "ba", "aba"]


def model():
    chances = np.random.default_rng(2).random((len(PIECES) + 2, 2))
    chances[-1] = 0
    return LanguageModel(["x", "y"], PIECES, chances / chances.sum(axis=0))


def segmentations(word):
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        at = [0, *(k + 1 for k, c in enumerate(cuts) if c), len(word)]
        yield [word[a:b] for a, b in itertools.pairwise(at)]


def chance(piece, lang, m):
    if piece in PIECES:
        return m.probabilities[PIECES.index(piece), lang]
    return m.probabilities[len(PIECES), lang] if len(piece) == 1 else 0


def test_scores_sum_over_all_segmentations():
    m, words = model(), ["ab", "abab", "aczb", "b"]
    want = [[np.log(sum(np.prod([chance(p, k, m) for p in s]) for s in segmentations("▁" + w))) for k in (0, 1)] for w in words]
    assert np.allclose(_Scorer(m).word_scores(words), want)


def test_expected_counts_by_enumeration():
    m, want = model(), np.zeros(len(PIECES) + 2)
    ways = [(np.prod([chance(p, 0, m) for p in s]), s) for s in segmentations("▁abab")]
    for weight, s in ways:
        for p in s:
            if weight:
                want[PIECES.index(p)] += 3 * weight / sum(w for w, _ in ways)
    got = _expected_counts(_Lattice(PIECES), ["abab"], np.array([3.0]), m.probabilities[:, [0]])
    assert np.allclose(got, want)


def test_parts_that_begin_no_piece_are_not_made_longer():
    class Counting(dict):
        asked = 0

        def get(self, *key):
            Counting.asked += 1
            return super().get(*key)

    lattice = _Lattice([*PIECES, "a" * 30])
    lattice.parts = Counting(lattice.parts)
    ((_, n, cuts),) = lattice.by_length(["z" * 31])
    assert n == 32 and [(a, b) for a, b, _ in cuts] == [(k, k + 1) for k in range(32)]
    assert Counting.asked == 33  # every character, and the second of the word's mark


def test_held_out_accuracy(spark, data_dir, documents):
    lang = {d.doc_id: d.lang for d in documents}
    rows = document_languages(spark, f"{data_dir}/sf0.01").collect()
    held_out = [r for r in rows if r.held_out]
    assert len(rows) == len(documents) and 250 < len(held_out) < 420
    assert sum(r.lang_pred == lang[r.doc_id] for r in held_out) > 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(odd_documents, no_documents, spark):
    m = fit_language_model(odd_documents, PIECES)
    assert m.languages == ["en", "fr"]
    found = odd_documents.select("doc_id", detected_language(F.col("text"), m).alias("f")).collect()
    assert {r.doc_id: r.f.lang for r in found if r.f.lang == "und"} == {1: "und", 2: "und", 3: "und"}
    none = fit_language_model(no_documents, PIECES)
    texts = spark.createDataFrame([("a b",), ("½ 12 _",), ("x" * 100_000,)], "text string")
    assert {r[0].lang for r in texts.select(detected_language(F.col("text"), none)).collect()} == {"und"}
    assert [r[0].lang == "und" for r in texts.select(detected_language(F.col("text"), m)).collect()] == [False, True, False]
