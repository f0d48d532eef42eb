"""Document fingerprints that follow edit distance (Order MinHash).

Every run of ``KMER`` words is numbered by its occurrence in the text, hashed,
and the ``SKETCH`` smallest hashes are selected. The selected k-mers go back to
text order, and each is hashed together with the one after it. Two texts share
such a tuple only if they hold the same k-mers in the same order, so moving text
lowers the likeness as deleting it does.

All steps are column expressions over one row; only the neighbour lookup moves
texts, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words in a k-mer; the last ones of a text are shorter.
KMER = 3
#: Selected k-mers of a text.
SKETCH = 64
#: Low bits of a packed long that hold a k-mer's position; the hash has the rest.
PLACE = 24

_SPACE = r"[\x20\x09-\x0D]+"


def _runs_back(sorted_: Column, x: Column, j: Column) -> Column:
    """How many entries before ``j`` have the same k-mer as ``x``, by binary search in the sorted array."""
    steps = F.array(*[F.lit(1 << b) for b in range(PLACE - 1, -1, -1)])
    same = lambda at: F.when(at >= 0, F.shiftright(F.get(sorted_, at), PLACE) == F.shiftright(x, PLACE)).otherwise(False)
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(same(j - n - step), n + step).otherwise(n))


def with_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Adds ``out``, the array of tuple hashes of the column ``text`` (null counts as empty)."""
    place = F.lit((1 << PLACE) - 1)
    words, packed, numbered, chosen = (f"_{out}_{c}" for c in ("words", "packed", "numbered", "chosen"))
    w, p, c = F.col(words), F.col(packed), F.col(chosen)

    def pack(code: Column, at: Column) -> Column:
        return F.shiftleft(F.shiftright(code, PLACE), PLACE).bitwiseOR(at.cast("long").bitwiseAND(place))

    df = df.withColumn(words, F.split(F.coalesce(text, F.lit("")), _SPACE))
    df = df.withColumn(packed, F.sort_array(F.transform(
        w, lambda x, i: pack(F.xxhash64(x, *[F.get(w, i + k) for k in range(1, KMER)]), i))))
    # A first occurrence keeps its hash; later ones get a new one from their number.
    again = lambda x, j: (j > 0) & (F.shiftright(F.get(p, j - 1), PLACE) == F.shiftright(x, PLACE))
    df = df.withColumn(numbered, F.transform(p, lambda x, j: F.when(
        again(x, j), pack(F.xxhash64(F.shiftright(x, PLACE), _runs_back(p, x, j)), x)).otherwise(x)))
    df = df.withColumn(chosen, F.sort_array(F.transform(
        F.slice(F.sort_array(numbered), 1, SKETCH),
        lambda x: F.shiftleft(x, 64 - PLACE).bitwiseOR(F.shiftrightunsigned(x, PLACE)))))
    code = lambda x: F.shiftleft(x, PLACE)
    tuples = F.transform(c, lambda x, i: F.xxhash64(code(x), code(F.get(c, i + 1))).bitwiseAND(F.lit(0xFFFFFFFF)))
    return df.withColumn(out, tuples).drop(words, packed, numbered, chosen)


def likeness(a: Column, b: Column) -> Column:
    """Share of tuples that two fingerprints have in common, 0 to 1."""
    size = lambda x: F.size(F.array_distinct(x))
    return F.size(F.array_intersect(a, b)) / F.greatest(size(a), size(b))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a string of eight hex digits for each tuple."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def _bucket(key: Column, bounds: list[int]) -> Column:
    """Number of ``bounds`` (ascending) up to ``key``, by binary search."""
    steps = F.array(*[F.lit(1 << b) for b in range(len(bounds).bit_length() - 1, -1, -1)])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(F.lit(bounds), at + step - 1) <= key, at + step).otherwise(at)) if bounds else F.lit(0)


def with_next(docs: DataFrame) -> tuple[DataFrame, Window]:
    """doc_id, text and ``next_text``, the text of the next document by doc_id; the first follows the last.

    Texts are dealt to ranges of doc_id; each range also gets the document that
    begins the following one, marked ``guest``. Returns the rows, guests
    included, and the window over a range in document order. Rows without a
    doc_id come first; rows with one doc_id are ordered by text.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)], 20 * parts)).first()[0]
    bucket = _bucket(key, sorted(set(cuts or [])))
    heads = {r["b"]: r["k"] for r in docs.groupBy(bucket.alias("b")).agg(F.min(key).alias("k")).collect()}
    used = sorted(heads) or [0]
    before = dict(zip(used, [used[-1], *used]))
    all_ = range(used[-1] + 1)
    head = F.get(F.lit([heads.get(b, 0) for b in all_]), F.col("part"))
    previous = F.get(F.lit([before.get(b, 0) for b in all_]), F.col("part"))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"), bucket.alias("part"))
            .withColumn("at", F.explode(F.when(F.col("key") == head, F.array(F.col("part"), -1 - previous))
                                        .otherwise(F.array("part"))))
            .select("doc_id", "text", "key", (F.col("at") < 0).alias("guest"),
                    F.when(F.col("at") < 0, -1 - F.col("at")).otherwise(F.col("at")).alias("part")))
    order = Window.partitionBy("part").orderBy("guest", "key", "text")
    return rows.withColumn("next_text", F.lead("text").over(order)), order


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited copy, and how alike they are.

    The edited copy ends with the beginning of the next document instead of its
    own last half. ``near_edited`` compares a text with that copy, ``near_next``
    with the next document. Null texts count as empty, an only document is its
    own next one, and an empty table gives no rows.
    """
    rows, order = with_next(docs)
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - half),
                                              F.substring("next_text", F.lit(1), half)))
    rows = with_fingerprint(with_fingerprint(rows, "text", "own"), "edited", "other")
    rows = rows.select("doc_id", "guest", "key", "text", "part", n.cast("long").alias("n_chars"), "own", "other",
                       F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    return (rows.withColumn("next", F.lead("own").over(order)).where(~F.col("guest"))
            .select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                    as_text(F.col("other")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("other")).alias("near_edited"),
                    likeness(F.col("own"), F.col("next")).alias("near_next")))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order MinHash fingerprints of all documents and of their edited copies."""
    return edit_likeness(spark.read.parquet(f"{tables_dir}/documents.parquet"))
