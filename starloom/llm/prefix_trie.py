"""Prefix trie of conversations: which beginnings conversations share, and what that saves.

A node is a distinct sequence of first turns. Tasks put their conversations into
z-fast tries and send the nodes, added up, to be merged by the hash of their
sequence; a beginning that a third of all conversations share costs one row a task.

A z-fast trie keeps an edge of many turns as one node and finds it by hash: of the
depths on its edge, the one divisible by the largest power of two is its handle. A
conversation's exit node, where it leaves the trie, takes a binary search over
those fattest depths instead of a walk turn by turn. A sequence's hash is the
exclusive or of the hashes of its turns with their places, 128 bits wide, so long
conversations are cut into parts of ``PART`` turns that tasks handle apart.

The smallest conversation below a node owns it. A conversation owns the end of its
path; the beginning, owned by others, is what it shares. These two facts per
conversation make every sum over a subtree a sum over the conversations below it,
so the tries are grown twice: to find the owners, and to add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.ordering import rank_within
from starloom.session import materialize

#: Turns of a conversation that a task handles at once.
PART = 512
#: Turns on the edges of a task's trie, after which it is sent off and a new one begun.
HELD = 1_000_000
#: Stands for a missing conv_id, so such turns form one conversation after all others.
NO_ID = (1 << 63) - 1
#: Nodes of a task's trie, expanded.
NODES = ("high long, low long, parent_high long, parent_low long, depth long, before long, "
         "conv_id long, shared long, n_convs long, n_ends long, shared_below long, n_leaves long")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, place from 1, role and text, in the order of turn (null first), then role, then text.

    Null role or text becomes empty; turns without conv_id form one conversation.
    """
    rows = turns.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv_id"), F.col("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ranked = rank_within(rows, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "place")
    return ranked.select(F.nullif("conv_id", F.lit(NO_ID)).alias("conv_id"), "place", "role", "text")


def parts(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation in parts of ``PART`` turns, with the hash and characters of all turns before each part."""
    hashed = turns.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv_id"), "place",
                          F.xxhash64("place", "role", "text").alias("high"),
                          F.xxhash64(F.lit("low"), "place", "text", "role").alias("low"), F.length("text").cast("long").alias("chars"))
    found = hashed.groupBy("conv_id", F.expr(f"(place - 1) div {PART}").alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("place", "high", "low", "chars"))).alias("turns"),
        F.bit_xor("high").alias("high"), F.bit_xor("low").alias("low"), F.sum("chars").alias("chars"))
    ids = conversations.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv_id")).distinct()
    every = ids.join(found, "conv_id", "left")
    order = Window.partitionBy("conv_id").orderBy("part")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    return every.select("conv_id", (F.coalesce("part", zero) * PART).alias("start"),
                        *[F.coalesce(how(c).over(earlier), zero).alias(f"{c}_before")
                          for how, c in ((F.bit_xor, "high"), (F.bit_xor, "low"), (F.sum, "chars"))],
                        F.lead("part").over(order).isNull().alias("is_last"),
                        *[F.coalesce(F.col(f"turns.{c}"), F.array().cast("array<bigint>")).alias(c) for c in ("high", "low", "chars")])


class Path:
    """The hashes of a conversation's beginnings of ``start`` to ``end`` turns, and the characters up to each."""

    __slots__ = ("start", "end", "keys", "upto")

    def __init__(self, start: int, high: np.ndarray, low: np.ndarray, chars: np.ndarray):
        self.start, self.end = start, start + len(high) - 1
        pairs = np.bitwise_xor.accumulate(np.stack([high, low], axis=1))
        self.keys, self.upto = pairs.tobytes(), np.cumsum(chars)

    def key(self, depth: int) -> bytes:
        return self.keys[16 * (depth - self.start):16 * (depth - self.start + 1)]


class Node:
    """An edge: the beginnings of more than ``low`` and up to ``high`` turns on ``path``. ``own`` is what ends at it."""

    __slots__ = ("path", "low", "high", "parent", "own")

    def __init__(self, path: Path, low: int, high: int, parent: Node | None):
        self.path, self.low, self.high, self.parent, self.own = path, low, high, parent, None


def fattest(low: int, high: int) -> int:
    """Of the numbers above ``low`` up to ``high``, the one divisible by the largest power of two."""
    return high & -1 << ((low ^ high).bit_length() - 1)


def added(a: tuple | None, b: tuple) -> tuple:
    """Two groups of conversations as one: the smallest (conv_id, shared), then n_convs, n_ends, shared_below, n_leaves."""
    if a is None:
        return b
    return (min(a[0], b[0]), *[x + y for x, y in zip(a[1:], b[1:])])


class ZFastTrie:
    def __init__(self) -> None:
        self.roots: dict[bytes, Node] = {}
        self.handles: dict[bytes, Node] = {}
        self.edges: dict[bytes, Node] = {}
        self.nodes: list[Node] = []
        self.held = 0

    def _enter(self, node: Node) -> None:
        self.handles[node.path.key(fattest(node.low, node.high))] = node
        self.edges[node.path.key(node.low + 1)] = node

    def _add(self, path: Path, low: int, high: int, parent: Node | None) -> Node:
        node = Node(path, low, high, parent)
        self.nodes.append(node)
        return node

    def deepest(self, path: Path) -> Node:
        """The last node whose whole edge ``path`` follows."""
        node = self.roots.get(path.key(path.start))
        if node is None:
            node = self.roots[path.key(path.start)] = self._add(path, path.start, path.start, None)
        low, high = path.start, path.end
        while low < high:
            at = fattest(low, high)
            found = self.handles.get(path.key(at))
            if found is None:
                high = at - 1
            elif found.high <= path.end and found.path.key(found.high) == path.key(found.high):
                node, low = found, found.high
            else:
                return found.parent
        return node

    def insert(self, path: Path, own: tuple) -> None:
        node = self.deepest(path)
        if node.high < path.end:
            edge = self.edges.get(path.key(node.high + 1))
            if edge is not None:  # the path leaves this edge before its end: split it there
                same, other = edge.low + 1, min(edge.high, path.end) + 1
                while other - same > 1:
                    at = (same + other) // 2
                    same, other = (at, other) if edge.path.key(at) == path.key(at) else (same, at)
                del self.handles[edge.path.key(fattest(edge.low, edge.high))]
                node = self._add(edge.path, edge.low, same, edge.parent)
                edge.low, edge.parent = same, node
                self._enter(node)
                self._enter(edge)
            if node.high < path.end:
                node = self._add(path, node.high, path.end, node)
                self._enter(node)
                self.held += path.end - node.low
        node.own = added(node.own, own)

    def expand(self) -> Iterator[pa.RecordBatch]:
        """A row for every beginning on every edge, and for the beginning without turns."""
        self.nodes.sort(key=lambda n: (-n.high, -n.low))
        for node in self.nodes:  # lower ones first
            if node.parent is not None:
                first, n, _, *sums = node.own
                node.parent.own = added(node.parent.own, (first, n, 0, *sums))
        rows = [n for n in self.nodes if n.high > n.low or n.high == 0]
        for first in range(0, len(rows), 10_000):
            some = rows[first:first + 10_000]
            keys, parents, depths, before = [], [], [], []
            for n in some:
                path, low = n.path, n.low - n.path.start
                high = n.high - n.path.start
                if n.high:
                    keys.append(path.keys[16 * (low + 1):16 * (high + 1)])
                    parents.append(path.keys[16 * low:16 * high])
                    before.append(path.upto[low:high])
                    depths.append(np.arange(n.low + 1, n.high + 1))
                else:
                    keys.append(bytes(16)), parents.append(bytes(16)), before.append([0]), depths.append([0])
            key, parent = (np.frombuffer(b"".join(x), np.int64).reshape(-1, 2) for x in (keys, parents))
            depth, sizes = np.concatenate(depths), [max(1, n.high - n.low) for n in some]
            sums = np.array([(*n.own[0], *n.own[1:]) for n in some], np.int64)
            last = np.cumsum(sizes) - 1
            sums = np.repeat(sums, sizes, axis=0)
            ends = np.zeros(len(depth), np.int64)
            ends[last] = sums[last, 3]  # conversations end at the last beginning of an edge
            yield pa.record_batch([pa.array(np.ascontiguousarray(x)) for x in (
                key[:, 0], key[:, 1], parent[:, 0], parent[:, 1], depth, np.concatenate(before),
                sums[:, 0], sums[:, 1], sums[:, 2], ends, sums[:, 4], sums[:, 5])], [f.split()[0] for f in NODES.split(", ")])


def grow(parts: DataFrame) -> DataFrame:
    """Nodes of all conversations with their sums, from one trie per task and the merge of their nodes.

    ``parts`` may say what a conversation shares (``shared``) and whether its end is a leaf (``leaf``).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ZFastTrie()
        for batch in batches:
            ends: dict[bytes, tuple[Path, tuple]] = {}  # equal conversations are inserted once a batch
            column = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names if n not in ("high", "low", "chars")}
            lists = [(batch.column(n).offsets.to_numpy(), batch.column(n).values.to_numpy()) for n in ("high", "low", "chars")]
            for i, conv in enumerate(column["conv_id"].tolist()):
                state = [np.append(column[f"{n}_before"][i], values[at[i]:at[i + 1]])
                         for n, (at, values) in zip(("high", "low", "chars"), lists)]
                path = Path(int(column["start"][i]), *state)
                shared = int(column["shared"][i])
                own = ((conv, shared), 1, int(column["is_last"][i]), shared, int(column["leaf"][i]))
                key = path.key(path.start) + path.key(path.end)
                ends[key] = (path, added(ends[key][1] if key in ends else None, own))
            for path, own in ends.values():
                trie.insert(path, own)
            if trie.held > HELD:
                yield from trie.expand()
                trie = ZFastTrie()
        yield from trie.expand()

    same = ("parent_high", "parent_low", "depth", "before")
    return parts.mapInArrow(run, NODES).groupBy("high", "low").agg(
        *[F.min(c).alias(c) for c in same], F.min(F.struct("conv_id", "shared")).alias("owner"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_ends", "shared_below", "n_leaves")])


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` has conv_id, place, role and text, as from :func:`numbered_turns`;
    ``conversations`` every conv_id, also those without turns. A node is named by
    ``conv_id``, its smallest conversation, and ``depth``, its number of turns.
    It has the ``parent_conv_id`` of the node one turn shorter (null for the root),
    ``n_convs`` that begin with it, ``n_children``, and for its subtree ``n_leaves``,
    the nodes without children, and ``saved_chars``, the characters that need not be
    stored again when shared beginnings are stored once. Ends have ``member``, the
    conversation, with conv_id and depth. Without conversations both are empty.
    """
    zero = F.lit(0).cast("long")
    cut = materialize(parts(turns, conversations), "conversation_parts")
    first = materialize(grow(cut.withColumns({"shared": zero, "leaf": zero})), "owned_nodes")
    owners = first.groupBy("owner.conv_id").agg(
        F.min("before").alias("shared"), F.max(F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"))
    whole = cut.groupBy("conv_id").agg(F.max(F.col("chars_before") + F.aggregate("chars", zero, lambda a, b: a + b)).alias("whole"))
    known = whole.join(owners, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "whole").alias("shared"), F.coalesce("leaf", zero).alias("leaf"))
    nodes = materialize(grow(cut.join(known, "conv_id")), "trie_nodes")

    hashes = ("high", "low")
    children = nodes.where("depth > 0").groupBy(*[F.col(f"parent_{c}").alias(c) for c in hashes]).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(*[F.col(c).alias(f"parent_{c}") for c in hashes], F.col("owner.conv_id").alias("parent_conv_id"))
    own_id = lambda c: F.nullif(c, F.lit(NO_ID))
    saved = F.col("shared_below") - F.col("owner.shared") - (F.col("n_convs") - 1) * F.col("before")
    found = nodes.join(children, list(hashes), "left").join(parents, [f"parent_{c}" for c in hashes], "left").select(
        own_id(F.col("owner.conv_id")).alias("conv_id"), "depth", F.when(F.col("depth") > 0, own_id(F.col("parent_conv_id"))).alias("parent_conv_id"),
        "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves", saved.alias("saved_chars"))
    end = [F.aggregate(c, F.col(f"{c}_before"), lambda a, b: a.bitwiseXOR(b)).alias(c) for c in hashes]
    ends = cut.where("is_last").select(F.col("conv_id").alias("member"), *end).join(nodes, list(hashes)).select(
        own_id(F.col("member")).alias("member"), own_id(F.col("owner.conv_id")).alias("conv_id"), "depth")
    return found, ends
