"""Token counts and packing against the tokenizers library itself."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from contrail.llm.packing import pack_sequences
from contrail.llm.queries import document_token_counts, load_tokenizer, packed_documents
from contrail.llm.token_counts import count_tokens, read_cache
from contrail.session import new_work_path


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aeTs '\"\n\t\x1c\x85 　.,09é漢<|endoftext|>"), max_size=40) | st.text())
def test_ids_equal_the_library(byte_bpe, library, text):
    for t in (text, f"{text} <|endoftext|>\n {text}"):
        assert next(iter(byte_bpe.encoder()([t]))).tolist() == ids_of(library, t)


def test_very_long_run_of_blanks(byte_bpe, library):
    text = "a" + " " * 1_200_000 + "b"
    assert next(iter(byte_bpe.encoder()([text]))).tolist() == ids_of(library, text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizer_files(name):
    ids = next(iter(load_tokenizer(name).encoder()(["Two words"])))
    assert len(ids) >= 2


def test_counts_of_the_corpus(spark, data_dir, documents, library):
    got = {r.doc_id: r for r in document_token_counts(spark, f"{data_dir}/sf0.01").collect()}
    assert len(got) == len(documents)
    for d in documents:
        n = len(ids_of(library, d.text))
        row = got[d.doc_id]
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((d.text or "").encode()), n, n > 1024)


def test_counts_come_from_the_cache(spark, odd_documents, no_documents, byte_bpe, library):
    cache = new_work_path(spark, "test-cache")
    assert count_tokens(no_documents, byte_bpe, cache).count() == 0
    want = sorted((str(r.doc_id), len(ids_of(library, r.text))) for r in odd_documents.collect())
    for _ in range(2):
        got = count_tokens(odd_documents, byte_bpe, cache).collect()
        assert sorted((str(r.doc_id), r.n_tokens) for r in got) == want
        assert read_cache(spark, cache).count() == len({r.text or "" for r in odd_documents.collect()})
    # Counts of another tokenizer file are kept apart.
    other = load_tokenizer("word_bpe_49k.json")
    assert count_tokens(odd_documents, other, cache).agg({"n_tokens": "sum"}).first()[0] != sum(n for _, n in want)


def check_packing(pieces, expected, length):
    """Every token in exactly one piece, sequences without gaps; returns the padding."""
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert by_document.keys() == expected.keys()
    for doc_id, parts in by_document.items():
        ids, at = expected[doc_id], 0
        for p in sorted(parts, key=lambda p: p.start):
            own = np.array(ids[at : at + p.length], "<u4").tobytes()
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(own))
            at += p.length
        assert at == len(ids)
    padding = 0
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= length
        padding += length - at if at & (at - 1) else 0
    return padding


def test_packing_of_the_corpus(spark, data_dir, documents, library):
    pieces = packed_documents(spark, f"{data_dir}/sf0.01").collect()
    expected = {d.doc_id: [*ids_of(library, d.text), 1] for d in documents}
    assert check_packing(pieces, expected, 2048) == 0


def test_costs_are_balanced(spark, documents, byte_bpe):
    docs = spark.createDataFrame([(d.doc_id, d.text) for d in documents], "doc_id bigint, text string").coalesce(1)
    cost = defaultdict(int)
    for p in pack_sequences(docs, byte_bpe, length=32_768).select("sequence_id", "length").collect():
        cost[p.sequence_id] += p.length * (6 * 1024 + p.length)
    full = sorted(cost.values())[len(cost) // 4 :]
    assert max(full) < 2 * min(full)


def test_packing_of_odd_rows(odd_documents, no_documents, byte_bpe, library):
    assert pack_sequences(no_documents, byte_bpe).count() == 0
    packed = pack_sequences(odd_documents, byte_bpe, length=64).collect()
    tokens = sum(len(ids_of(library, r.text)) + 1 for r in odd_documents.collect())
    assert sum(p.length for p in packed) == tokens
    assert [p.doc_tokens for p in packed if p.doc_id == 1] == [1]
