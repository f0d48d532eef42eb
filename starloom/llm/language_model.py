"""Quality filter: perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney model of character ``ORDER``-grams.
One pass over the corpus counts the grams of trusted documents and notes all
others that occur. The counts are joined, sharded by gram and by context, order
by order, which gives every gram of the corpus its probability. A second pass
adds these up per document. A document is rejected when its perplexity exceeds
a quantile of what trusted documents of its language have.

Tasks add up their grams before they send them. The finished probabilities go to
the executors in shards of at most ``SHARD`` grams, each scored in its own step,
so none outgrows a worker however many grams there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text_batches import text_slices
from starloom.session import materialize

ORDER = 4
#: Bits of a character in a packed gram. Characters beyond them share codes.
BITS = 16
#: Grams whose probabilities a worker holds at once.
SHARD = 4_000_000
#: Quantile of the trusted documents' perplexity, by language, up to which documents are kept.
QUANTILE = 0.995
#: Bits of the bitmap of trusted ids. Its 64-bit words, at most a 64th as many rows, are broadcast.
FILTER_BITS = 1 << 25
#: Characters worked on at once.
AT_ONCE = 1_000_000


class GramTable:
    """Places of packed grams in a list: an open-addressing hash table searched for whole arrays."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(len(keys) * 3).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.place = np.full(1 << self.bits, -1, np.int32)
        todo, slot = np.arange(len(keys)), self._slot(keys)
        while len(todo):
            free = self.place[slot] < 0
            self.place[slot[free]] = todo[free]  # of several for one slot, the last stays
            placed = self.place[slot] == todo
            self.keys[slot[placed]] = keys[todo[placed]]
            todo, slot = todo[~placed], (slot[~placed] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key, or -1."""
        slot = self._slot(keys)
        out = self.place[slot]
        todo = np.flatnonzero((self.keys[slot] != keys) & (out >= 0))
        while len(todo):
            slot = (self._slot(keys[todo]) + 1 if slot is None else slot[todo] + 1) & ((1 << self.bits) - 1)
            found = self.place[slot]
            out[todo] = found
            more = (self.keys[slot] != keys[todo]) & (found >= 0)
            todo, slot = todo[more], np.bincount(todo[more], slot[more], len(keys)).astype(np.int64) if more.any() else slot
        return out


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed grams that end at each character of the texts, and where each text's begin. Texts start with zeros."""
    lengths = np.array([len(t) for t in texts])
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    codes = np.where(codes < 1 << BITS, codes, codes % (1 << 11) + 0xD800)
    begins = np.cumsum(lengths) - lengths
    out, shifted = codes.copy(), codes
    for k in range(1, ORDER):
        shifted = np.concatenate([[np.uint64(0)], shifted[:-1]])
        shifted[begins[lengths > 0]] = 0
        out |= shifted << np.uint64(BITS * k)
    return out, begins


def batches_of_texts(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about AT_ONCE characters."""
    at, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= AT_ONCE:
            yield texts[at:i + 1]
            at, size = i + 1, 0
    if at < len(texts):
        yield texts[at:]


def count_grams(docs: DataFrame) -> DataFrame:
    """gram and n for all text of ``docs`` (text, trusted); n counts trusted text only and may be 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, table, n = np.zeros(0, np.uint64), GramTable(np.zeros(0, np.uint64)), np.zeros(0, np.int64)
        for batch in text_slices(batches):
            trusted = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            texts = np.array([t or "" for t in batch.column(0).to_pylist()], object)
            for good in (True, False):
                for part in batches_of_texts(texts[trusted == good].tolist()):
                    found, _ = grams(part)
                    at = table.find(found)
                    if (new := np.unique(found[at < 0])).size:
                        keys, n = np.concatenate([keys, new]), np.concatenate([n, np.zeros(len(new), np.int64)])
                        table = GramTable(keys)
                        at = table.find(found) if good else at
                    if good:
                        n += np.bincount(at, minlength=len(keys))
        yield pa.record_batch({"gram": keys.view(np.int64), "n": n})

    return docs.select("text", "trusted").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _last(gram: Column, k: int) -> Column:
    return gram.bitwiseAND(F.lit((1 << BITS * k) - 1)) if k < 64 // BITS else gram


def gram_probabilities(counts: DataFrame) -> DataFrame:
    """gram and logp, the natural logarithm of its last character's probability after the others.

    Every order has counts c and three discounts by c = 1, 2 and more; below the
    top order, c is the number of different characters seen before the gram.
    What a context's discounts free goes to the next lower order.
    """
    seen = counts.where("n > 0").select(F.col("gram").alias("g"), F.col("n").alias("c"))
    out = counts.select("gram").crossJoin(F.broadcast(seen.agg(  # one row: characters known, and one unknown
        (F.count_distinct(_last(F.col("g"), 1)) + 1).alias("v")))).select("gram", (1 / F.col("v")).alias("p"))
    orders = [seen]
    for k in range(ORDER - 1, 0, -1):
        orders.append(orders[-1].groupBy(_last(F.col("g"), k).alias("g")).agg(F.count(F.lit(1)).alias("c")))
    for k, table in zip(range(1, ORDER + 1), reversed(orders)):
        table = materialize(table, "gram_counts")
        n = {r["c"]: r["n"] for r in table.where("c <= 4").groupBy("c").agg(F.count(F.lit(1)).alias("n")).collect()}
        n1, n2, n3, n4 = (n.get(i, 0) for i in range(1, 5))
        y = n1 / (n1 + 2 * n2) if n1 else 0.5
        free = [min(i, max(0.1, i - (i + 1) * y * b / a)) if a else 0.5 * i for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        discount = F.when(F.col("c") == 1, free[0]).when(F.col("c") == 2, free[1]).otherwise(free[2])
        context = lambda g: F.shiftrightunsigned(g, BITS) if k > 1 else F.lit(0).cast("long")
        contexts = (table.groupBy(context(F.col("g")).alias("h"))
                    .agg(F.sum("c").alias("total"), F.sum(discount).alias("freed")))
        kept = table.select("g", (F.col("c") - discount).alias("kept"))
        out = (out.withColumn("g", _last(F.col("gram"), k)).join(kept, "g", "left")
               .withColumn("h", context(F.col("g"))).join(contexts, "h", "left")
               .select("gram", F.when(F.col("total").isNull(), F.col("p"))
                       .otherwise((F.coalesce("kept", F.lit(0.0)) + F.col("freed") * F.col("p")) / F.col("total")).alias("p")))
    return out.select("gram", F.log("p").alias("logp"))


def add_perplexity(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``docs`` with ``perplexity`` per character; null for null and empty texts."""
    model = materialize(model, "gram_probabilities")
    shards = max(1, -(-model.count() // SHARD))
    context = docs.sparkSession.sparkContext
    schema = docs.drop("perplexity").withColumn("perplexity", F.lit(0.0)).schema
    scored = docs.drop("perplexity").withColumn("perplexity", F.lit(0.0))
    for shard in range(shards):
        part = model.where(F.pmod(F.xxhash64("gram"), F.lit(shards)) == shard).toArrow()
        held = context.broadcast((part["gram"].to_numpy().view(np.uint64), part["logp"].to_numpy().astype(np.float32)))

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            keys, logp = held.value
            table, logp = GramTable(keys), np.append(logp, np.float32(0))  # place -1: in another shard
            for batch in text_slices(batches, "text"):
                texts, sums = [t or "" for t in batch.column("text").to_pylist()], []
                for part in batches_of_texts(texts):
                    found, begins = grams(part)
                    upto = np.concatenate([[0], np.cumsum(logp[table.find(found)], dtype=np.float64)])
                    sums.append(np.diff(upto[np.append(begins, len(found))]))
                total = batch.column("perplexity").to_numpy() + np.concatenate(sums or [np.zeros(0)])
                yield batch.set_column(batch.schema.get_field_index("perplexity"), "perplexity", pa.array(total))

        scored = scored.mapInArrow(run, schema)
    size = F.length("text")
    return scored.withColumn("perplexity", F.when(size > 0, F.exp(-F.col("perplexity") / size)))


def train(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The model of the documents that ``labels`` call good.

    A bitmap of their hashed ids, of fixed size, tells most other documents apart
    where they are read. Only the texts left are shuffled, to meet their labels.
    """
    trusted, place = trusted_ids(labels), F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words = trusted.groupBy((F.shiftright(place, 6)).alias("word")).agg(F.bit_or(F.expr(
        f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {FILTER_BITS}) & 63 as int))")).alias("bits"))
    bit = F.expr("shiftright(bits, cast(place & 63 as int)) & 1 = 1")
    hashed = docs.select("doc_id", "text", place.alias("place")).withColumn("word", F.shiftright("place", 6))
    hashed = hashed.join(F.broadcast(words), "word", "left").select("doc_id", "text", F.coalesce(bit, F.lit(False)).alias("maybe"))
    # Labels grow with the documents, so they are never broadcast.
    met = hashed.where("maybe").join(trusted.hint("merge"), "doc_id", "left").select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    others = hashed.where("not maybe").select("text", F.lit(False).alias("trusted"))
    return gram_probabilities(materialize(count_grams(met.unionByName(others)), "gram_counts"))


def trusted_ids(labels: DataFrame) -> DataFrame:
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1 and doc_id is not null")
    return good.select("doc_id", F.lit(True).alias("trusted"))


def limits(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Highest perplexity to keep: per language, and for the null language that of all."""
    trusted = scored.join(trusted_ids(labels), "doc_id")
    quantile = F.percentile_approx("perplexity", QUANTILE, 10_000).alias("limit")
    return trusted.where("lang is not null").groupBy("lang").agg(quantile).unionByName(
        trusted.agg(quantile).select(F.lit(None).cast("string").alias("lang"), "limit"))


def judge(scored: DataFrame, limits: DataFrame) -> DataFrame:
    """``scored`` with ``limit`` and ``kept``. Languages without trusted text use the limit of all;
    texts without characters, and all texts if nothing is trusted, are kept."""
    found = {r["lang"]: r["limit"] for r in limits.collect()}  # a row per language
    table = F.create_map(*[F.lit(x) for lang, v in found.items() if lang is not None and v is not None for x in (lang, v)]) \
        if any(k is not None and v is not None for k, v in found.items()) else F.lit(None).cast("map<string,double>")
    limit = F.coalesce(F.try_element_at(table, F.col("lang")), F.lit(found.get(None)).cast("double"))
    return scored.withColumn("limit", limit).withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document, its language's limit, and whether it is kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = materialize(add_perplexity(docs, train(docs, labels)).select("doc_id", "lang", "perplexity"), "perplexity")
    return judge(scored, limits(scored, labels))
