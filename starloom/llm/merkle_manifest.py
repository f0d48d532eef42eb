"""Merkle manifest of a dataset: one root digest per source and one over all.

Every row is a leaf. Within a source, leaves stand in the order of their ids, and
every ``FANOUT`` consecutive nodes are hashed into one, level by level, until one
is left: the source's subroot. The subroots, in the order of their sources, give
the root in the same way. With the nodes beside its path, a row can be checked
against the root without any other row.

A leaf's place is the number of leaves before it. Rows are not sorted for that:
the ids of a source form a bitmap, stored as its words that are not zero, with a
directory of the rows before each word. A leaf's place is its word's count plus
the bits below its own. Each level is then one grouping of nodes by the place of
their parent, at most ``FANOUT`` to a group, so a source of any size is spread
over all tasks.

Rows without a source form a source of their own, before the others, and rows
without an id come first in their source. Rows that share source and id stand in
the order of their leaves; each has its own place and proof. An empty table gives
an empty manifest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.ordering import rank_within
from starloom.session import materialize

FANOUT = 16
#: Word of the rows without an id, before all others.
NO_ID_WORD = -(1 << 58)
#: Two to this power is how many entries of the directory one window adds up.
BLOCK_BITS = 16


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields' texts, each with its length in bytes before it; ``-`` stands for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def rows_before(words: DataFrame, low: int, high: int) -> DataFrame:
    """``words`` (tree, word, n) with ``before``: the rows of the tree in smaller words.

    Blocks of words are added up first, and blocks of blocks, so that no window
    holds more than 2 ** ``BLOCK_BITS`` rows however far the ids spread.
    """
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    count = lambda *keys: F.coalesce(F.sum("n").over(earlier(*keys)), F.lit(0))
    if high - low < 1 << BLOCK_BITS:
        return words.withColumn("before", count("tree"))
    blocked = words.withColumn("block", F.shiftright("word", BLOCK_BITS))
    blocks = blocked.groupBy("tree", F.col("block").alias("word")).agg(F.sum("n").alias("n"))
    above = rows_before(blocks, low >> BLOCK_BITS, high >> BLOCK_BITS).select("tree", F.col("word").alias("block"), F.col("before").alias("above"))
    return (blocked.withColumn("before", count("tree", "block")).join(above, ["tree", "block"])
            .withColumn("before", F.col("before") + F.col("above")).drop("block", "above"))


def placed(leaves: DataFrame) -> tuple[DataFrame, int]:
    """``leaves`` (tree, id, leaf, item) with ``place`` from 0 and ``n``, the leaves of the tree; and the largest ``n``."""
    key = ["tree", "word", "bit"]
    leaves = leaves.select("*", F.coalesce(F.shiftright("id", 6), F.lit(NO_ID_WORD)).alias("word"),
                           F.coalesce(F.col("id").bitwiseAND(63), F.lit(0)).cast("int").alias("bit"))
    ids = materialize(leaves.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")), "manifest_ids")
    repeat = F.when(F.col("rows") > 1, F.struct("bit", (F.col("rows") - 1).alias("more")))
    words = materialize(ids.groupBy("tree", "word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.sum("rows").alias("n"),
        F.collect_list(repeat).alias("repeats")), "manifest_words")
    low, high, repeated = words.agg(F.min("word"), F.max("word"), F.sum(F.size("repeats"))).first()
    sizes = words.groupBy("tree").agg(F.sum("n").alias("n"))
    largest = sizes.agg(F.max("n")).first()[0] or 0
    directory = rows_before(words.select("tree", "word", "n"), low or 0, high or 0).drop("n")
    index = words.drop("n").join(directory, ["tree", "word"]).join(sizes, "tree")

    leaves = leaves.withColumn("copy", F.lit(1).cast("long"))
    if repeated:
        again = ids.where("rows > 1").select(*key, F.lit(True).alias("again"))
        found = materialize(leaves.drop("copy").join(again, key, "left"), "manifest_leaves")
        copies = rank_within(found.where("again").drop("again"), key, [F.col("leaf")], "copy")
        leaves = found.where("again is null").drop("again").withColumn("copy", F.lit(1).cast("long")).unionByName(copies)
    below = F.bit_count(F.expr("shiftleft(shiftleft(bits, 63 - bit), 1)"))
    repeats = F.expr("aggregate(filter(repeats, r -> r.bit < bit), 0L, (n, r) -> n + r.more)")
    place = F.col("before") + below + repeats + F.col("copy") - 1
    return leaves.join(index, ["tree", "word"]).select("tree", place.alias("place"), "n", F.col("leaf").alias("digest"), "item"), largest


def levels(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """Every level's runs, the lowest first, and each tree's last node (tree, digest).

    A run has tree, place, n (nodes of its level) and its slots in order: digest
    and item, the latter on the lowest level only.
    """
    runs = []
    while True:
        slot = F.struct("place", "digest", *(["item"] if not runs else []))
        run = (nodes.groupBy("tree", F.expr(f"place div {FANOUT}").alias("run"))
               .agg(F.max("n").alias("n"), F.sort_array(F.collect_list(slot)).alias("slots")))
        runs.append(materialize(run.withColumnRenamed("run", "place"), "manifest_level"))
        digests = F.array_join("slots.digest", "")
        nodes = runs[-1].select("tree", "place", F.ceil(F.col("n") / FANOUT).alias("n"),
                                F.when(F.col("n") > 1, F.sha2(digests, 256)).otherwise(digests).alias("digest"))
        largest = -(-largest // FANOUT)
        if largest <= 1:
            return runs, nodes.select("tree", "digest")


def opened(runs: list[DataFrame], tops: DataFrame, carried: list[str]) -> DataFrame:
    """Every lowest node's digest and item with the ``path`` from it to the top.

    ``tops`` has tree, the path above the tree, and the ``carried`` columns. A path
    has, per level, the digests left and right of the node that the level hashes.
    """
    at = tops.withColumn("place", F.lit(0).cast("long"))
    side = lambda first, n: F.array_join(F.slice("digests", first, n), "")
    for i, level in enumerate(reversed(runs)):
        item = ["slot.item"] if i == len(runs) - 1 else []
        slots = level.join(at, ["tree", "place"]).select(
            "tree", "n", "path", *carried, F.col("slots.digest").alias("digests"), F.posexplode("slots").alias("i", "slot"))
        beside = F.struct(side(F.lit(1), F.col("i")).alias("left"), side(F.col("i") + 2, F.size("digests")).alias("right"))
        path = F.when(F.col("n") > 1, F.concat(F.array(beside), F.col("path"))).otherwise(F.col("path"))
        at = slots.select("tree", "slot.place", "slot.digest", path.alias("path"), *carried, *item)
    return at


@dataclass
class Manifest:
    """The stored levels of all sources (``runs``), of the tree over them, and its ``root`` (one row)."""

    runs: list[DataFrame]
    source_runs: list[DataFrame]
    root: DataFrame

    def proofs(self) -> DataFrame:
        """Per row: its item's columns, leaf, subroot, root and the ``path`` that :func:`fold` follows."""
        start = F.array().cast("array<struct<left:string,right:string>>")
        tops = self.root.select("tree", F.col("digest").alias("root"), start.alias("path"))
        sources = opened(self.source_runs, tops, ["root"]).select(
            F.col("item.source_tree").alias("tree"), "path", "root", F.col("digest").alias("subroot"))
        rows = opened(self.runs, sources, ["subroot", "root"])
        return rows.select("item.*", F.col("digest").alias("leaf"), "subroot", "root", "path")


def build(docs: DataFrame, leaf: Column, source: str = "source", key: str = "doc_id", keep: list[str] | None = None) -> Manifest:
    """The manifest of ``docs`` with ``leaf`` as each row's digest. Proofs will have ``key`` and the columns ``keep``.

    Only digests and these columns are shuffled, never the texts behind them.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in (key, *(keep or []))])
    leaves = materialize(docs.select(F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`")), F.lit("")).alias("tree"),
                                     F.col(f"`{key}`").cast("long").alias("id"), leaf.alias("leaf"), kept.alias("item")), "leaves")
    runs, subroots = levels(*placed(leaves))
    ranked = rank_within(subroots.withColumn("all", F.lit("")), ["all"], [F.col("tree")], "place")
    count = ranked.count()
    nodes = ranked.select(F.col("all").alias("tree"), (F.col("place") - 1).alias("place"), F.lit(count).cast("long").alias("n"),
                          "digest", F.struct(F.col("tree").alias("source_tree")).alias("item"))
    return Manifest(runs, *levels(nodes, count))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside its path."""
    return F.aggregate(path, leaf, lambda d, p: F.sha2(F.concat(p["left"], d, p["right"]), 256))
