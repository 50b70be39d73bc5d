"""Source mixes against a step-by-step resharing of the excess."""

from collections import defaultdict

import pytest

from contrail.llm.mixing import mix_sources, mixed_documents
from contrail.llm.queries import source_mix


def brute_targets(sizes, weights=(5, 2, 1), share=1.5, repeats=2):
    """Gives out the words by weight, and the excess of full sources again, until none is above."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full = {}
    while True:
        left = share * sum(sizes.values()) - sum(full.values())
        open_weight = sum(w for s, w in weight.items() if s not in full)
        given = {s: left * w / open_weight for s, w in weight.items() if s not in full}
        above = {s: repeats * sizes[s] for s, t in given.items() if t > repeats * sizes[s]}
        if not above:
            return full | given
        full |= above


def test_mix_of_the_corpus(spark, data_dir, documents):
    import re

    word = re.compile(r"[^\x20\x09-\x0D]+")
    size = {d.doc_id: len(word.findall(d.text or "")) for d in documents}
    source = {d.doc_id: d.source for d in documents}
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, s in source.items():
        sizes[s] += size[i]
    rows = source_mix(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == len(documents)
    targets = brute_targets(sizes)
    for r in rows:
        assert (r["size"], r.source_size) == (size[r.doc_id], sizes[source[r.doc_id]])
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[source[r.doc_id]] += r.taken
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= 2 * max(size[i] for i in size if source[i] == s)
    assert sorted(rows) == sorted(source_mix(spark, f"{data_dir}/sf0.01").collect())


def test_one_source_much_larger(spark):
    rows = [(i, "w " * (i % 7 + 1), "big" if i % 3 else f"s{i % 4}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, s in rows:
        sizes[s] += len(text) // 2
    source = {i: s for i, _, s in rows}
    mix = mix_sources(docs, weights=(1, 9))
    for r in mix.collect():
        taken[source[r.doc_id]] += r.taken
    for s, target in brute_targets(sizes, (1, 9)).items():
        assert abs(taken[s] - target) <= 20
    drawn = mixed_documents(docs, mix)
    assert sum(len(r.text) // 2 for r in drawn.collect()) == sum(taken.values())


def test_mix_of_odd_rows(odd_documents, no_documents):
    assert mix_sources(no_documents).count() == 0
    assert mixed_documents(no_documents, mix_sources(no_documents)).count() == 0
    mix = mix_sources(odd_documents)
    assert mix.count() == odd_documents.count()
    assert [r.taken for r in mix.filter("doc_id in (1, 2, 3)").collect()] == [0, 0, 0]
    assert mixed_documents(odd_documents, mix).columns == odd_documents.columns
