"""The trie of conversations against one built from nested lists."""

import hashlib
import random

import numpy as np
import pytest

from contrail.llm.conversation_trie import conversation_trie
from contrail.llm.parentheses import Parentheses

TURNS = "conv_id bigint, turn int, role string, text string"


def expected(rows, others=()):
    conversations = {c: [] for c in others}
    for c, turn, role, text in rows:
        if c is not None:
            conversations.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(turns)] for c, turns in conversations.items()}
    members = {}
    for c, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(c)
    found = []
    for node, own in members.items():
        depth = len(node)
        below = [n for n in members if n[:depth] == node]
        children = [n for n in below if len(n) == depth + 1]
        leaves = [n for n in below if not any(len(m) > len(n) and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in own if len(paths[c]) == depth)
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.append((own[0], depth, parent, len(own), len(children), len(leaves), saved, digest))
    return sorted(found, key=lambda x: x[:2])


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=lambda x: x[:2])


@pytest.mark.parametrize("unit_turns", [20_000, 40, 0])
def test_random_conversations(spark, unit_turns):
    """Made-up turns: conversations of very different lengths, many with the same beginning or content."""
    draw = random.Random(unit_turns)
    rows = [(c, k, draw.choice(["user", None]), "é" * draw.randrange(2)) for c in range(60) for k in range(draw.randrange(7))]
    rows += [(c, k, "user", "same") for c in range(100, 130) for k in range(4)]
    rows += [(c, k, "user", str(k // 50)) for c in (200, 201) for k in range(300 + c % 2)]
    draw.shuffle(rows)
    assert rows_of(conversation_trie(spark.createDataFrame(rows, TURNS), unit_turns=unit_turns)) == expected(rows)


def test_odd_rows(spark):
    """Made-up turns with nulls, repeated rows, shared numbers and clashing column names."""
    rows = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "b"), (2, 0, "user", "a")]
    rows += [(None, 0, "user", "x"), (-7, 3, "user", None), (3, 1, "user", "long " * 50_000)]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 AS id", "2 AS depth", "3 AS high", "4 AS part")
    ids = spark.createDataFrame([(1,), (9,), (None,)], "conv_id bigint")
    assert rows_of(conversation_trie(turns, ids)) == expected(rows, [9])
    assert conversation_trie(turns.limit(0)).isEmpty()


def test_parentheses():
    """A chain, many leaves and a comb, long enough for several blocks."""
    for signs in ("(" * 500 + ")" * 500, "()" * 300, "(()" * 200 + ")" * 200):
        tree = Parentheses(np.array([s == "(" for s in signs], np.uint8))
        waiting, closes = [], {}
        for place, sign in enumerate(signs):
            if sign == "(":
                waiting.append(place)
            else:
                closes[waiting.pop()] = place
        assert tree.closes().tolist() == [closes[o] for o in tree.opens]
