"""Near-duplicate groups by SimHash, linked by a binary trie self-join.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles. Documents link when their fingerprints differ in
at most ``max_bits`` bits.

The join treats the sorted fingerprints as a binary trie. It descends node
pairs together, adds up the bits in which the two paths differ, and drops a
pair as soon as the budget is spent. Two fingerprints within ``max_bits`` differ
in at most ``max_bits // 2`` bits of one of their halves, so the trie is
descended twice, once with each half on top and that smaller budget for it;
this loses no pair and prunes early. Spark deals the subtrees below the first
``depth`` bits to tasks; each task gets its subtree and the ones close to it.

Only distinct fingerprints take part, so copies cost nothing, and a task
reports a spanning star of each group it finds instead of all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text_batches import text_slices
from starloom.operators.graph import star_labels
from starloom.session import materialize

#: Stands for a missing doc_id while groups are formed.
NO_ID = -(1 << 63)
#: Fingerprints a task's own subtree should hold on average.
PER_SUBTREE = 20_000
#: Node pairs with at most so many leaf pairs are compared directly.
LEAF_PAIRS = 64
#: Leaf pairs compared at once.
AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the ``shingle``-word runs of a text, A-Z lower-cased; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    digest, votes, n = xxhash.xxh64_intdigest, np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    ends = starts[min(shingle, len(words)):]
    for at in range(0, n, 1 << 16):
        part = [digest(joined[a:b - 1], seed) for a, b in zip(starts[at:min(n, at + (1 << 16))], ends[at:])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """doc_id and ``code``, the fingerprint as a signed long, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches, 1):
            codes = np.array([fingerprint(t.as_py(), shingle, seed) for t in b.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, code long")


def local_roots(n: int, a: np.ndarray, b: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Adds links (a, b) to the labels ``root`` of n items; equal labels mean connected."""
    while len(a):
        x, y = root[a], root[b]
        low = np.minimum(x, y)
        if (x == y).all():
            break
        np.minimum.at(root, x, low)
        np.minimum.at(root, y, low)
        while (root != (up := root[root])).any():
            root = up
    return root


def subtree_links(codes: np.ndarray, own: int, depth: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among sorted distinct ``codes`` of which at least one lies under the node ``own``.

    Links form stars: each linked code and the root of its group. ``codes`` are
    unsigned with the half that has the smaller budget on top.
    """
    n, top_budget = len(codes), max_bits // 2
    nodes, first = np.unique(codes >> np.uint64(64 - depth) if depth else np.zeros(n, np.uint64), return_index=True)
    last = np.append(first[1:], n)
    at = int(np.searchsorted(nodes, own))
    root = np.arange(n)
    # A node pair: two ranges of leaves and the bits in which their paths differ.
    pairs = np.array([[first[at]] * len(nodes), [last[at]] * len(nodes), first, last,
                      np.bitwise_count(nodes ^ np.uint64(own))]).astype(np.int64)
    pairs = pairs[:, pairs[4] <= top_budget]
    for bit in range(63 - depth, -1, -1):
        leaves = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2])
        small = leaves <= LEAF_PAIRS
        root = _compare(codes, pairs[:, small], leaves[small], max_bits, root)
        a0, a1, b0, b1, spent = pairs[:, ~small]
        if not len(a0):
            return _stars(codes, root)
        ones = np.concatenate([[0], np.cumsum((codes >> np.uint64(bit)) & np.uint64(1))]).astype(np.int64)
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = (a0 == b0) & (a1 == b1)
        children = [np.array([a0, am, b0, bm, spent]), np.array([am, a1, bm, b1, spent]),
                    np.array([a0, am, bm, b1, spent + 1]), np.array([am, a1, b0, bm, spent + 1])[:, ~same]]
        pairs = np.concatenate(children, axis=1)
        budget = top_budget if bit >= 32 else max_bits
        pairs = pairs[:, (pairs[4] <= budget) & (pairs[1] > pairs[0]) & (pairs[3] > pairs[2])]
    # Below the last bit a node is one code, so what is left are links.
    return _stars(codes, local_roots(n, pairs[0], pairs[2], root))


def _compare(codes: np.ndarray, pairs: np.ndarray, leaves: np.ndarray, max_bits: int, root: np.ndarray) -> np.ndarray:
    ends = np.cumsum(leaves)
    for at in range(0, int(ends[-1]) if len(ends) else 0, AT_ONCE):
        lo, hi = np.searchsorted(ends, [at, at + AT_ONCE], "right")
        part, many = pairs[:, lo:hi], leaves[lo:hi]
        if not len(many):
            continue
        which = np.repeat(np.arange(len(many)), many)
        k = np.arange(len(which)) - np.repeat(np.cumsum(many) - many, many)
        wide = (part[3] - part[2])[which]
        a, b = part[0][which] + k // wide, part[2][which] + k % wide
        near = (np.bitwise_count(codes[a] ^ codes[b]) <= max_bits) & (a != b)
        root = local_roots(len(codes), a[near], b[near], root)
    return root


def _stars(codes: np.ndarray, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    linked = root != np.arange(len(root))
    return codes[linked], codes[root[linked]]


def near_codes(codes: DataFrame, count: int, max_bits: int = 3) -> DataFrame:
    """Links (u, v) that connect all ``count`` distinct ``code`` values within ``max_bits``."""
    depth = min(24, max(0, math.ceil(math.log2(max(1, count) / PER_SUBTREE))))
    flips = [sum(1 << b for b in c) for k in range(max_bits // 2 + 1) for c in combinations(range(depth), k)]
    schema = "u long, v long"

    def run(key: tuple, table: pa.Table) -> pa.Table:
        turned = np.sort(table["turned"].to_numpy().view(np.uint64))
        u, v = subtree_links(turned, key[1].as_py(), depth, max_bits)
        if key[0].as_py():
            u, v = (x << np.uint64(32) | x >> np.uint64(32) for x in (u, v))
        return pa.table({"u": u.view(np.int64), "v": v.view(np.int64)})

    half = F.explode(F.array(F.lit(0), F.lit(1)))
    swap = F.shiftleft("code", 32).bitwiseOR(F.shiftrightunsigned("code", 32))
    turned = codes.select("code", half.alias("half")).select(
        "half", F.when(F.col("half") == 0, F.col("code")).otherwise(swap).alias("turned"))
    node = F.shiftrightunsigned("turned", 64 - depth) if depth else F.lit(0).cast("long")
    # A subtree meets each close one at the smaller of the two nodes.
    dealt = (turned.withColumn("own", node)
             .withColumn("node", F.explode(F.transform(F.array(*[F.lit(f).cast("long") for f in flips]),
                                                       lambda f: F.col("own").bitwiseXOR(f))))
             .where(F.col("node") <= F.col("own")).select("half", "node", "turned"))
    return dealt.groupBy("half", "node").applyInArrow(run, schema)


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id reachable over links. Null and empty
    texts have fingerprint zero and link like any other; rows without a doc_id
    belong to groups but never name one, unless no member has a doc_id
    (component_id is null then). An empty table gives no rows.
    """
    coded = materialize(fingerprints(docs, shingle), "simhash_codes")
    heads = materialize(coded.groupBy("code").agg(F.min("doc_id").alias("head")), "simhash_heads")
    labels = star_labels(near_codes(heads.select("code"), heads.count(), max_bits))
    grouped = (heads.join(labels.withColumnRenamed("u", "code"), "code", "left")
               .select("code", "head", F.coalesce("v", "code").alias("group")))
    named = grouped.groupBy("group").agg(F.min("head").alias("component_id"))
    found = grouped.join(named, "group").select("code", "component_id")
    return coded.join(found, "code").select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
