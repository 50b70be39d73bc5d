"""Exact, near and line duplicates against brute force."""

import hashlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.exact_dedup import exact_duplicates
from contrail.llm.line_dedup import kept_lines, repeated_line_bitmaps, with_bitmaps
from contrail.llm.queries import exact_duplicate_documents, near_duplicate_documents, repeated_lines
from contrail.llm.simhash import covering_masks, near_duplicates, without_near_duplicates
from contrail.llm.work_tables import ascii_lower

LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
BLANKS = " \t\n\x0b\x0c\r"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_groups_of_the_corpus(spark, data_dir, documents):
    groups = defaultdict(list)
    for d in documents:
        groups[(d.text or "").translate(LOWER)].append(d.doc_id)
    want = {i: (max(g), len(g), i == max(g), sha(t)) for t, g in groups.items() for i in g}
    got = exact_duplicate_documents(spark, f"{data_dir}/sf0.01").collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want
    assert len(got) == len(documents)


def test_only_ascii_letters_are_lower_cased(spark):
    texts = ["ABC xyz", "ÀÉ İI ΣΑΣ A", "K Kelvin \u212a", "Ⅷ Ǆ Z", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", ascii_lower(F.col("text")).alias("low"))
    assert {r.text: r.low for r in rows.collect()} == {t: t and t.translate(LOWER) for t in texts}


def test_very_frequent_text_is_whole(spark):
    text = F.when(F.col("id") % 3 > 0, "Copied").otherwise(F.concat(F.lit("own "), "id"))
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), text.alias("text"))
    got = exact_duplicates(docs).filter("text_sha256 = sha2('copied', 256)")
    assert got.agg(F.min("keep_id"), F.max("keep_id"), F.min("group_size"), F.count("*")).first() == (1, 1, 2000, 2000)
    assert [r.document.doc_id for r in got.filter("kept").collect()] == [1]


def test_exact_groups_of_odd_rows(odd_documents, no_documents):
    assert exact_duplicates(no_documents).count() == 0
    kept = exact_duplicates(odd_documents).filter("kept").select("document.*")
    assert kept.columns == odd_documents.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 3, 4, 7, 8, 9, None])
    largest = exact_duplicates(odd_documents, keep_largest=True).filter("kept and group_size = 4")
    assert [r.document.doc_id for r in largest.collect()] == [6]


def simhash(text, size):
    words = (text or "").translate(LOWER)
    for blank in BLANKS:
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, distance):
    """Smallest reachable id per id, by comparing all pairs."""
    least = {i: i for i in prints}

    def find(i):
        while least[i] != i:
            i = least[i]
        return i

    ids = sorted(prints)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                least[y] = x
    return {i: find(i) for i in ids}


def test_near_duplicates_of_the_corpus(spark, data_dir, documents):
    got = near_duplicate_documents(spark, f"{data_dir}/sf0.01").collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got}
    short = [d for d in documents if len(d.text or "") < 2500]
    assert {d.doc_id: prints[d.doc_id] for d in short} == {d.doc_id: simhash(d.text, 3) for d in short}
    assert {r.doc_id: r.component_id for r in got} == brute_components(prints, 2)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_within_the_distance(spark, distance):
    """Made-up one-word texts are too random to be close, so close fingerprints are given directly."""
    import random

    from contrail.llm.simhash import _close_links

    draw = random.Random(distance)
    prints = {}
    for start in range(12):
        value = draw.getrandbits(64)
        for step in range(12):
            prints[100 * start + step] = value
            for bit in draw.sample(range(64), draw.randint(1, distance + 2)):
                value ^= 1 << bit
    signed = [(p - (1 << 64) if p >> 63 else p, i) for i, p in prints.items()]
    links = _close_links(spark.createDataFrame(signed, "fingerprint bigint, node bigint"), distance)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {i: found.get(i, i) for i in prints} == brute_components(prints, distance)


def test_masks_cover_all_pairs_of_bits():
    masks = covering_masks(2)
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(a))


def test_components_of_long_chains_and_stars(spark):
    edges = [(k + 1, k) for k in range(300)] + [(k, 1000) for k in range(1001, 1400)] + [(5001, 5000)]
    got = connected_components(spark.createDataFrame(edges, "high bigint, low bigint")).collect()
    assert {r.node: r.component for r in got} == {k: 0 for k in range(1, 301)} | {
        k: 1000 for k in range(1001, 1400)
    } | {5001: 5000}


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    assert near_duplicates(no_documents).count() == 0
    got = {r.doc_id: r for r in near_duplicates(odd_documents).collect()}
    assert {got[i].component_id for i in (1, 2, 3)} == {1} and got[3].fingerprint == 0
    assert {got[i].component_id for i in (4, 5, 6)} == {4}
    kept = without_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 4, 7, 8, 9, None])


def brute_lines(rows):
    """(lines, dropped, kept text) per id, from the rule itself."""
    holders = defaultdict(set)
    lines = {i: (t or "").split("\n") for i, t in rows}
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    for i, own in lines.items():
        for line in own:
            holders[key(line)].add(i)
    kept = {
        i: [x for x in own if len(key(x)) < 10 or min(holders[key(x)]) == i] for i, own in lines.items()
    }
    return {i: (len(own), len(own) - len(kept[i]), "\n".join(kept[i])) for i, own in lines.items()}


def test_repeated_lines_of_the_corpus(spark, data_dir, documents):
    want = brute_lines([(d.doc_id, d.text) for d in documents])
    got = repeated_lines(spark, f"{data_dir}/sf0.01").collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == {i: (n, k, sha(t)) for i, (n, k, t) in want.items()}
    assert sum(r.n_dropped for r in got) > 0


def test_lines_of_long_documents_and_a_frequent_line(spark):
    rows = [(i, "\n".join(f"line {k // (i % 3 + 1)} in text" for k in range(150)) + "\nshared by all of them") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    text = F.array_join(kept_lines(F.col("text"), F.col("keep")), "\n")
    got = with_bitmaps(docs, repeated_line_bitmaps(docs)).select("id", text).collect()
    assert dict(map(tuple, got)) == {i: t for i, (_, _, t) in brute_lines(rows).items()}


def test_lines_of_odd_rows(odd_documents, no_documents):
    assert repeated_line_bitmaps(no_documents).count() == 0
    lost = repeated_line_bitmaps(odd_documents).collect()
    assert {r.id for r in lost} == {5, 6, 8}
    left = with_bitmaps(odd_documents, repeated_line_bitmaps(odd_documents))
    assert left.count() == odd_documents.count()
    assert left.filter("id = 8").select(kept_lines(F.col("text"), F.col("keep"))).first()[0] == ["first"]
