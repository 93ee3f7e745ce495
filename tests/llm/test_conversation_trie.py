"""The peeled trie equals one made turn by turn."""

import hashlib
import random

import pytest

from tablewright.llm import conversation_trie as trie

COLUMNS = "conv_id long, turn long, role string, text string"


def _expected(conversations):
    """A node for each beginning, with the conversations that have it."""
    members, ends, children = {}, {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], set()).add(conv_id)
            if depth:
                children.setdefault(turns[: depth - 1], set()).add(turns[:depth])
        ends.setdefault(turns, []).append(conv_id)

    def row(node):
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        checksum = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        leaves = sum(n not in children for n in below)
        return min(members[node]), len(node), parent, len(members[node]), len(children.get(node, ())), leaves, saved, checksum

    return sorted(map(row, members), key=str)


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.mark.parametrize(("chunk_turns", "last_paths"), [(1 << 20, 2000), (3, 20)])
def test_trie_of_random_conversations(spark, monkeypatch, chunk_turns, last_paths):
    monkeypatch.setattr(trie, "LAST_PATHS", last_paths)
    draw = random.Random(5)
    # Made-up turns; a third of the conversations are copies of one, and one is long.
    told = {c: tuple((draw.choice(["user", "", "bot"]), draw.choice(["a", "é", ""])) for _ in range(draw.randrange(6))) for c in range(-20, 180)}
    told |= {c: (("user", "a"),) * 3 for c in range(10_000, 10_100)} | {500: (("user", "a"),) * 70}
    rows = [(c, k, *turn) for c, turns in told.items() for k, turn in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in told], "conv_id long")
    assert _rows(trie.conversation_trie(spark.createDataFrame(rows, COLUMNS), ids, chunk_turns)) == _expected(told)


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (1, 0, "user", None), (1, 0, "user", None), (2, 5, "", "x"), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "'p' AS path", "1 AS depth")
    assert _rows(trie.conversation_trie(turns)) == _expected({1: (("", "x"), ("user", ""), ("user", "")), 2: (("", "x"),)})
    assert trie.conversation_trie(turns.limit(0)).count() == 0
