"""Word frequencies of sources against a count of everything in memory."""

import re
from collections import Counter

from contrail.llm import source_divergence as sd
from contrail.llm.queries import source_differences

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def expected(rows, min_documents=30, top=50):
    counts, documents = {}, {}
    for text, lang, source in rows:
        lang = lang or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(UPPER, LOWER)))
        counts.setdefault(lang, {}).setdefault(source or "", Counter()).update(terms)
        documents.setdefault(lang, Counter()).update(set(terms))
    found = []
    for lang, sources in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]

        def shares(own, kept=kept):
            total = sum(own[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (own[t] + 5) // total for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        share = {s: shares(own) for s, own in sources.items()}
        for s, own in share.items():
            pairs = [(sum(abs(own[t] - share[o][t]) for t in kept), o) for o in share if o != s]
            terms = [(own[t] - whole[t], t) for t in kept if sources[s][t] and own[t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                found += [(lang, s, part, item, value, k) for k, (value, item) in enumerate(ranked, 1)]
    return sorted(found)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_corpus(spark, data_dir, documents):
    assert rows_of(source_differences(spark, f"{data_dir}/sf0.01")) == expected([d[1:] for d in documents])


def test_odd_rows_and_full_blocks(odd_documents, no_documents, monkeypatch):
    monkeypatch.setattr(sd, "ENTRIES_IN_MEMORY", 3)
    rows = [tuple(r) for r in odd_documents.select("text", "lang", "source").collect()]
    assert rows_of(sd.source_divergence(odd_documents, min_documents=2)) == expected(rows, 2)
    assert rows_of(sd.source_divergence(odd_documents, min_documents=99)) == expected(rows, 99)
    assert sd.source_divergence(no_documents).isEmpty()
