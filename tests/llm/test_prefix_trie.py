"""The distributed prefix trie against a plain one, on made-up chat turns."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def plain_trie(rows, others):
    turns = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text, _ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {conv: tuple(t[2:] for t in sorted(found)) for conv, found in turns.items()}
    order = lambda conv: (conv is None, conv or 0)
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(whole, key=order):
        for depth in range(len(whole[conv]) + 1):
            members[whole[conv][:depth]].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(node) and (len(members[node]) - 1) * len(node[-1][1]))
        children[node[:-1]] += [node] if node else []
    nodes = [(m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), leaves[n], saved[n])
             for n, m in members.items()]
    return sorted(nodes, key=str), sorted(((c, members[w][0], len(w)) for c, w in whole.items()), key=str)


def random_turns(seed: int, longest: int):
    rng, rows = random.Random(seed), []
    for conv in range(-3, 60):
        beginning = rng.choice([0, 1, 2]) if conv else 0
        for turn in range(rng.randint(1, longest)):
            text = f"{beginning if turn < 2 * longest // 3 else rng.randint(0, 1)} {'é' * (turn % 4)}"
            rows.append((conv, turn if turn % 5 else None if turn else 0, rng.choice(["user", "user", None]) if turn > 3 else "user",
                         rng.choice([text, text, None]) if turn > 5 else text, "clash"))
    return rows


@pytest.mark.parametrize("part, held, longest", [(512, 1_000_000, 9), (4, 1_000_000, 23), (3, 10, 40)])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, part, held, longest):
    """Also where conversations are longer than a part; null ids, turns, roles and texts; equal and turnless conversations."""
    monkeypatch.setattr(prefix_trie, "PART", part)
    monkeypatch.setattr(prefix_trie, "HELD", held)
    rows = random_turns(longest, longest) + [(100, 0, "user", "0 ", None)] * 3 + [(None, 0, "user", "0 ", ""), (None, None, None, None, None)]
    others = [200, 201, -3]
    turns = spark.createDataFrame(rows, SCHEMA)
    convs = turns.select("conv_id").union(spark.createDataFrame([(c,) for c in others], "conv_id long"))
    nodes, ends = prefix_trie.prefix_trie(prefix_trie.numbered_turns(turns), convs)
    want_nodes, want_ends = plain_trie(rows, others)
    assert sorted(map(tuple, nodes.collect()), key=str) == want_nodes
    assert sorted(map(tuple, ends.collect()), key=str) == want_ends


def test_no_conversations_give_no_nodes(spark):
    none = spark.createDataFrame([], SCHEMA)
    nodes, ends = prefix_trie.prefix_trie(prefix_trie.numbered_turns(none), none.select("conv_id"))
    assert nodes.where(F.col("n_convs") > 0).count() == 0 and ends.count() == 0


def test_fattest_depth():
    for low in range(40):
        for high in range(low + 1, 60):
            assert prefix_trie.fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)
