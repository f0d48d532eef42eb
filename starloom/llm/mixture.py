"""Mixing overlapping sources to target weights as a minimum-cost flow.

Documents are first summed by membership pattern (the set of sources they
belong to). Words flow from patterns to the quotas of their sources; every
further repetition of a pattern costs more than the one before, so the solver
repeats text only where a quota cannot be met otherwise. The flow fixes how
often each pattern is used in full and what fraction comes once more. Seeded
orders pick the documents of that fraction: each is cut where the next documents
would exceed what is missing, and what is still missing then comes from a new
order of the documents that are small enough, until none is.

Only sums leave the executors: a row per pattern and cut. Patterns are expected
to number in the thousands at most, whatever the number of documents.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import materialize

#: Places where a seeded order can be cut, for every doubling of the documents before the cut.
STEPS = 256

CUTS = "array<struct<number: int, largest: long, below: long>>"

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float],
                   total: float, cap: float) -> dict[str | None, float]:
    """Shares of ``total`` by weight, none above ``cap`` times its source's size.

    What a capped source cannot take is shared again among the others by weight.
    """
    left, open_, out = float(total), {s for s in sizes if weights[s] > 0}, dict.fromkeys(sizes, 0.0)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] >= cap * sizes[s]}
        for s in full or open_:
            out[s] = cap * sizes[s] if full else unit * weights[s]
        left -= sum(out[s] for s in full)
        open_ = open_ - full if full else set()
    return out


def route(supply: Mapping[tuple, int], quotas: Mapping[str | None, float], max_copies: int) -> dict[tuple, int]:
    """Words each pattern gives so that quotas are met with the least repetition.

    Successive shortest paths over source -> pattern -> quota -> sink. The arc
    into a pattern exists once per copy, with the copy's number as its cost.
    """
    patterns, sources = list(supply), list(quotas)
    node = {("p", p): i + 2 for i, p in enumerate(patterns)}
    node |= {("s", s): i + 2 + len(patterns) for i, s in enumerate(sources)}
    to, room, cost, out = [], [], [], [[] for _ in range(len(node) + 2)]

    def arc(a: int, b: int, capacity: int, price: int) -> None:
        for x, y, c, w in ((a, b, capacity, price), (b, a, 0, -price)):
            out[x].append(len(to))
            to.append(y)
            room.append(c)
            cost.append(w)

    for p in patterns:
        for copy in range(max_copies):
            arc(0, node["p", p], supply[p], copy * copy)
        for s in set(p) & set(sources):
            arc(node["p", p], node["s", s], supply[p] * max_copies, 0)
    for s in sources:
        arc(node["s", s], 1, round(quotas[s]), 0)

    while True:
        price, via, queue = {0: 0}, {}, deque([0])
        while queue:
            at = queue.popleft()
            for e in out[at]:
                if room[e] > 0 and price[at] + cost[e] < price.get(to[e], float("inf")):
                    price[to[e]], via[to[e]] = price[at] + cost[e], e
                    queue.append(to[e])
        if 1 not in price:
            break
        path, at = [], 1
        while at:
            path.append(via[at])
            at = to[via[at] ^ 1]
        amount = min(room[e] for e in path)
        for e in path:
            room[e] -= amount
            room[e ^ 1] += amount
    return {p: sum(room[e ^ 1] for e in out[0] if to[e] == node["p", p]) for p in patterns}


def plan_mixture(sized: DataFrame, quotas: Mapping[str | None, float], max_copies: int) -> DataFrame:
    """Decides how often documents are taken.

    ``sized`` has ``pattern`` (array of sources), ``pick`` (from ``seeded``) and
    ``size``. Returns a row per pattern: full copies, and the cuts that take
    documents once more.
    """
    spark = sized.sparkSession
    supply = {tuple(r["pattern"]): r["size"]
              for r in sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    flow = route(supply, quotas, max_copies)
    copies = {p: min(max_copies, flow[p] // n) if n else 0 for p, n in supply.items()}
    gap = {p: flow[p] - copies[p] * n for p, n in supply.items()}
    cuts, largest, number = {p: [] for p in supply}, dict(gap), 0
    upto, fits = Window.partitionBy("pattern").orderBy("step"), F.col("upto") <= F.col("gap")
    while largest := {p: n for p, n in largest.items() if n > 0}:
        needs = spark.createDataFrame([(list(p), gap[p], n, cuts[p]) for p, n in largest.items()],
                                      f"pattern array<string>, gap long, largest long, cuts {CUTS}")
        left = (sized.where("size > 0").join(F.broadcast(needs), "pattern")
                .where((F.col("size") <= F.col("largest")) & ~_taken(F.col("cuts"), F.col("pick"), F.col("size"))))
        found = (left.groupBy("pattern", "gap", _step(F.col("pick"), F.lit(number)).alias("step"))
                 .agg(F.sum("size").alias("size")).withColumn("upto", F.sum("size").over(upto))
                 .groupBy("pattern").agg(F.max(F.when(fits, F.col("step"))).alias("step"), F.max(F.when(fits, F.col("upto"))).alias("got")))
        tried, largest = largest, {}
        for r in found.collect():  # patterns without documents small enough are done
            p = tuple(r["pattern"])
            if r["got"] is None:  # the first step alone is too much
                largest[p] = tried[p] // 2
            else:
                cuts[p].append((number, tried[p], r["step"] + 1))
                gap[p] -= r["got"]
                largest[p] = gap[p]
        number += 1
    return spark.createDataFrame([(list(p), copies[p], cuts[p]) for p in supply], f"pattern array<string>, copies long, cuts {CUTS}")


def _step(pick: Column, number: Column) -> Column:
    """A document's step in the order of a cut. Steps grow with the order, so early and late cuts are equally fine."""
    return F.floor(STEPS * F.log2(F.shiftrightunsigned(F.xxhash64(pick, number), 11) + 1))


def _taken(cuts: Column, pick: Column, size: Column) -> Column:
    return F.exists(cuts, lambda c: (size <= c["largest"]) & (_step(pick, c["number"]) < c["below"]))


def seeded(doc_id: Column, seed: int) -> Column:
    """What a document's places in the seeded orders are made from."""
    return F.xxhash64(doc_id, F.lit(seed))


def mix(docs: DataFrame, pattern: Column, pick: Column, size: Column, plan: DataFrame) -> DataFrame:
    """``docs`` with ``copies``: how often the mixture uses each document."""
    once_more = _taken(F.col("_cuts"), F.col("_pick"), F.col("_size"))
    return (docs.withColumns({"pattern": pattern, "_pick": pick, "_size": size})
            .join(F.broadcast(plan.withColumnsRenamed({"copies": "_full", "cuts": "_cuts"})), "pattern", "left")
            .withColumn("copies", F.coalesce("_full", F.lit(0)) + F.coalesce(once_more, F.lit(False)).cast("long"))
            .drop("pattern", "_pick", "_size", "_full", "_cuts"))


def source_quotas(sized: DataFrame, share: float, cap: float, weights: tuple[int, ...]) -> tuple[dict, dict]:
    """Size and target of every source. Weights repeat over the sources in code-point order, null last."""
    sizes = {r["source"]: r["size"] for r in sized.select(F.explode("pattern").alias("source"), "size")
             .groupBy("source").agg(F.sum("size").alias("size")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weigh = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    return sizes, capped_targets(sizes, weigh, share * sum(sizes.values()), cap)


def sized_documents(docs: DataFrame, seed: int) -> DataFrame:
    """The narrow table the plan is made from: pattern, seed of its places in the orders, and size."""
    return materialize(docs.select("doc_id", F.array("source").alias("pattern"),
                                   seeded(F.col("doc_id"), seed).alias("pick"), word_count(F.col("text")).alias("size")),
                       "mixture_sizes")


def mix_documents(docs: DataFrame, share: float = 1.5, cap: float = 2.0, weights: tuple[int, ...] = (5, 2, 1),
                  seed: int = 17) -> DataFrame:
    """``docs`` with ``copies`` for a mixture of ``share`` times all words.

    Null and empty texts have no words and are taken as often as their pattern
    is; a null source is a source of its own. Rows with one doc_id and source
    are taken together. An empty table gives an empty mixture.
    """
    sized = sized_documents(docs, seed)
    _, targets = source_quotas(sized, share, cap, weights)
    plan = plan_mixture(sized, targets, int(cap))
    return mix(docs, F.array("source"), seeded(F.col("doc_id"), seed), word_count(F.col("text")), plan)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words every document gives to a mixture of 150% of the corpus, sources weighing 5, 2, 1 in turn."""
    seed, cap = 17, 2.0
    sized = sized_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), seed)
    sizes, targets = source_quotas(sized, 1.5, cap, (5, 2, 1))
    plan = plan_mixture(sized, targets, int(cap))
    quotas = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes],
                                   "source string, source_size long, target double")
    mixed = mix(sized.withColumn("source", F.element_at("pattern", 1)), F.col("pattern"), F.col("pick"), F.col("size"), plan)
    return (mixed.join(F.broadcast(quotas), mixed["source"].eqNullSafe(quotas["source"]))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
