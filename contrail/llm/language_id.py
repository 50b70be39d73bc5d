"""Language identification with unigram pieces, summed over all segmentations.

Every language has probabilities for the pieces of one fixed public vocabulary.
A word can be cut into pieces in many ways; its probability is the sum over all
of them, which a forward pass over the word computes.  The probabilities are
fitted by expectation maximisation on labelled documents.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, repeat
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.tokenizer import Tokenizer
from contrail.llm.work_tables import written

UNDETERMINED = "und"
# Longer runs of letters are scored in parts, so that probabilities stay within a double's range.
LONGEST_WORD = 32
SMOOTHING = 0.1
CACHED_WORDS = 500_000
SLICE_CHARACTERS = 4_000_000


# Runs of letters, and a few signs such as fractions that also count as alphanumeric.
WORDS = re.compile(rf"[^\W\d_]{{1,{LONGEST_WORD}}}")


def split_words(text: str | None) -> list[str]:
    """The lower-cased words of a text; none if it has no letter."""
    words = WORDS.findall((text or "").lower())
    return words if any(c.isalpha() for w in words for c in w) else []


def vocabulary_pieces(tokenizer: Tokenizer) -> list[str]:
    """The text pieces of a sentencepiece file; a word's first piece starts with U+2581."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.data)
    ids = range(model.get_piece_size())
    return [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class _Lattice:
    """All ways to cut words into pieces."""

    def __init__(self, pieces: list[str]):
        self.ids = {p: i for i, p in enumerate(pieces)}
        self.longest = max(map(len, pieces))
        self.unknown, self.none = len(pieces), len(pieces) + 1  # an unlisted character; no piece
        # Beginnings of pieces too: a part that begins none need not be made longer.
        self.parts = {p[:k]: self.none for p in pieces for k in range(1, len(p))} | self.ids

    def by_length(self, words: list[str]) -> Iterator[tuple[np.ndarray, int, list]]:
        """Places of equally long words, their length, and (start, stop, piece ids) in order of stop."""
        marked = ["▁" + w for w in words]
        lengths = np.fromiter(map(len, marked), np.int64, len(marked))
        for n in np.unique(lengths).tolist():
            places = np.flatnonzero(lengths == n)
            group = [marked[p] for p in places]
            cuts = []
            for start in range(n):
                going, rows = group, np.arange(len(group))
                for stop in range(start + 1, min(n, start + self.longest) + 1):
                    parts = map(itemgetter(slice(start, stop)), going)
                    found = np.fromiter(map(self.parts.get, parts, repeat(-1)), np.int64, len(going))
                    known = found >= 0
                    ids = np.full(len(group), self.none)
                    ids[rows[known]] = found[known]
                    if stop - start == 1:
                        ids[ids == self.none] = self.unknown
                    if (ids != self.none).any():
                        cuts.append((start, stop, ids))
                    going, rows = list(compress(going, known.tolist())), rows[known]
                    if not going:
                        break
            cuts.sort(key=itemgetter(1, 0))
            yield places, n, cuts


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Languages and, per piece, its probability in each; two last rows: unlisted characters, no piece."""

    languages: list[str]
    pieces: list[str]
    probabilities: np.ndarray

    @functools.cached_property
    def version(self) -> str:
        """Digest of the content; copies sent to the tasks of one job share it."""
        names = repr((self.languages, self.pieces)).encode()
        return hashlib.sha256(names + self.probabilities.tobytes()).hexdigest()

    def __eq__(self, other: object) -> bool:
        return isinstance(other, LanguageModel) and self.version == other.version

    def __hash__(self) -> int:
        return hash(self.version)


class _Scorer:
    """Scores texts with a model and remembers the scores of words."""

    def __init__(self, model: LanguageModel):
        self.model, self.lattice = model, _Lattice(model.pieces)
        self.places: dict[str, int] = {}
        self.scores = np.empty((0, len(model.languages)))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of every word in every language, all segmentations together."""
        scores = np.empty((len(words), len(self.model.languages)))
        for places, n, cuts in self.lattice.by_length(words):
            forward = _forward(cuts, n, len(places), self.model.probabilities)
            scores[places] = np.log(forward[n])
        return scores

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The most probable language of each whole text and its posterior probability."""
        found = list(map(split_words, texts))
        new = list({w for words in found for w in words}.difference(self.places))
        if len(self.places) + len(new) > CACHED_WORDS:
            self.places.clear()
            self.scores = self.scores[:0]
            new = list({w for words in found for w in words})
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        self.scores = np.concatenate([self.scores, self.word_scores(new)])
        return [self._language(words) for words in found]

    def _language(self, words: list[str]) -> tuple[str, float]:
        if not words or not self.model.languages:
            return UNDETERMINED, 0.0
        rows = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        total = self.scores[rows].sum(axis=0)
        weight = np.exp(total - total.max())
        best = int(total.argmax())
        return self.model.languages[best], float(weight[best] / weight.sum())


@functools.lru_cache(maxsize=1)
def _scorer(model: LanguageModel) -> _Scorer:
    """One scorer per worker process, so that later tasks find the words of earlier ones."""
    return _Scorer(model)


def _forward(cuts: list, n: int, words: int, probabilities: np.ndarray) -> np.ndarray:
    """Probability of each beginning of the words: forward[stop][word][language]."""
    forward = np.zeros((n + 1, words, probabilities.shape[1]))
    forward[0] = 1
    for start, stop, ids in cuts:
        forward[stop] += forward[start] * probabilities[ids]
    return forward


def _expected_counts(lattice: _Lattice, words: list[str], weights: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the words of one language, over all segmentations."""
    counts = np.zeros(len(probabilities))
    for places, n, cuts in lattice.by_length(words):
        forward = _forward(cuts, n, len(places), probabilities)[..., 0]
        backward = np.zeros_like(forward)
        backward[n] = 1
        for start, stop, ids in reversed(cuts):
            backward[start] += backward[stop] * probabilities[ids, 0]
        share = weights[places] / forward[n]
        for start, stop, ids in cuts:
            expected = forward[start] * backward[stop] * probabilities[ids, 0] * share
            counts += np.bincount(ids, expected, len(counts))
    return counts


def fit_language_model(
    labelled: DataFrame,
    pieces: list[str],
    documents_per_language: int = 1500,
    rounds: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fits the piece probabilities of every language found in ``labelled``.

    About ``documents_per_language`` documents of each language are used, drawn
    by their ids; rows without a language are not.  What reaches the driver has
    a row per language and piece at most.
    """
    labelled = labelled.filter(F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], pieces, np.empty((len(pieces) + 2, 0)))
    rate = F.create_map(*(F.lit(x) for k in languages for x in (k, documents_per_language / sizes[k])))
    draw = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) / 1_000_000
    word = F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(rf"\p{{L}}{{1,{LONGEST_WORD}}}"), F.lit(0)))
    words = written(
        labelled.filter(draw < rate[F.col(lang_col)])
        .select(F.col(lang_col).alias("lang"), word.alias("word"))
        .groupBy("lang", "word")
        .count(),
        "language-words",
    )

    probabilities = np.full((len(pieces) + 2, len(languages)), 1 / len(pieces))
    probabilities[-1] = 0
    for _ in range(rounds):
        counts = np.full(probabilities.shape, SMOOTHING)
        for lang, piece, count in _count_pieces(words, pieces, languages, probabilities).collect():
            counts[piece, lang] += count
        counts[-1] = 0
        probabilities = counts / counts.sum(axis=0)
    return LanguageModel(languages, pieces, probabilities)


def _count_pieces(words: DataFrame, pieces: list[str], languages: list[str], probabilities: np.ndarray) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _Lattice(pieces)
        for batch in batches:
            langs, texts, weights = (np.array(c.to_pylist()) for c in batch.columns)
            for k in range(len(languages)):
                own = np.flatnonzero(langs == languages[k])
                counts = _expected_counts(lattice, texts[own].tolist(), weights[own], probabilities[:, [k]])
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(used), k, np.int32)), pa.array(used), pa.array(counts[used])],
                    names=["lang", "piece", "expected"],
                )

    found = words.mapInArrow(count, "lang int, piece bigint, expected double")
    return found.groupBy("lang", "piece").agg(F.sum("expected"))


def detected_language(text: Column, model: LanguageModel) -> Column:
    """The language of each whole text, as a struct of ``lang`` and ``score``.

    ``score`` is the posterior probability of the language, with equal priors.
    A text that is null or has no letter gets ``und`` and 0, as does every text
    under a model without languages.
    """

    @F.pandas_udf("lang string, score double")
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _scorer(model)
        for batch in batches:
            found = [x for part in _slices(batch.tolist()) for x in scorer.predict(part)]
            yield pd.DataFrame(found, columns=["lang", "score"])

    return detect(text)


def _slices(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Consecutive texts of about SLICE_CHARACTERS together, so that few are split into words at a time."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= SLICE_CHARACTERS:
            yield part
            part, size = [], 0
    yield part
