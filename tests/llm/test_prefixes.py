"""The prefix trie against one of plain tuples."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tripflow.llm import prefixes as p

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"


def plain(turns):
    conversations, members, children = {}, {}, {}
    for conv_id, turn, role, text, *_ in turns:
        conversations.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id, rows in conversations.items():
        conversations[conv_id] = path = tuple((role, text) for *_, role, text in sorted(rows))
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv_id)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        parts = [below(child) for child in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(leaves for leaves, _ in parts) or 1, own + sum(saved for _, saved in parts)

    return sorted(((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children.get(node, [])), *below(node),
                    hashlib.sha256(",".join(str(i) for i in sorted(ids) if conversations[i] == node).encode()).hexdigest())
                   for node, ids in members.items()), key=str)


@pytest.mark.parametrize("shard", [5, 40, 1 << 17])
def test_equals_plain_trie(spark, monkeypatch, shard):
    monkeypatch.setattr(p, "SHARD_TURNS", shard)  # small shards, so that many nodes lie in several
    # Made-up turns: most conversations share beginnings, many are equal, one is long, and one goes on where others end.
    rng, rows = random.Random(3), []
    for conv_id in range(120):
        for turn in range(0 if conv_id < 40 else rng.randrange(1, 6), -1, -1):
            rows.append((conv_id, turn, rng.choice(["user", None]), rng.choice(["é", "b b", None, ""]) if turn else "hello", "x", "y"))
    rows += [(500, None if turn == 9 else turn, "user", f"t{turn}" * (50_000 if turn == 3 else 1), "x", "y") for turn in range(300)]
    rows += rows[-2:] + [(-7, 0, "user", "hello", "x", "y"), (-7, 0, "user", "hello", "x", "y")]
    found = p.prefix_digests(p.ordered_turns(spark.createDataFrame(rows, SCHEMA)))
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows)


def test_conversations_without_turns(spark):
    turnless = spark.createDataFrame([(3, []), (10, [])], "conv_id long, turns array<struct<role: string, text: string>>")
    assert [tuple(r) for r in p.prefix_digests(turnless).collect()] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,10").hexdigest())]
    assert p.prefix_digests(turnless.filter("false")).isEmpty()


def test_double_array_tells_paths_apart():
    rng = np.random.default_rng(1)
    lengths = rng.integers(0, 6, 400)
    starts, turns = np.cumsum(lengths) - lengths, rng.integers(0, 90, lengths.sum())
    trie = p.DoubleArray(turns, starts, lengths)
    nodes, seen = trie.walk(turns, starts, lengths), {}
    for row, (start, length) in enumerate(zip(starts, lengths)):
        for depth in range(length + 1):
            path = tuple(turns[start:start + depth])
            assert seen.setdefault(path, nodes[start + row + depth]) == nodes[start + row + depth] >= 0
    assert len(set(seen.values())) == len(seen)
    assert trie.walk(np.array([1000]), np.array([0]), np.array([1])).tolist() == [0, p.FREE]
