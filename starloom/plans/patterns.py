"""Combinations of transaction attributes that go with unusually much fraud."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.ordering import lookup
from starloom.plans.feed import EVENT_TIME, KEPT_SQL, kept_rows, load_feed
from starloom.session import materialize

#: Attributes that a pattern may fix.
ATTRIBUTES = ("merchant", "category", "gender", "city", "state", "hour", "amt_digits")
#: A pattern matches at least one row in so many, and has at least so many times the fraud rate of all rows.
ONE_IN, LIFT = 1000, 2


def whole_digits(amount: Column) -> Column:
    """Digits before the decimal point; null if the amount is negative, NaN or infinite."""
    text = amount.cast("string")
    digits = F.when(amount < 1, 1).when(F.contains(text, F.lit("E")), F.substring_index(text, "E", -1).try_cast("int") + 1)
    return F.when((amount >= 0) & (amount < float("inf")), digits.otherwise(F.length(F.substring_index(text, ".", 1))))


def described(kept: DataFrame) -> DataFrame:
    """The attributes and ``fraud`` (0 or 1) of rows with a valid label."""
    return kept.where("is_fraud in (0, 1)").select(
        "merchant", "category", "gender", "city", "state", F.hour(EVENT_TIME).alias("hour"),
        whole_digits(F.col("amt")).cast("int").alias("amt_digits"), F.col("is_fraud").alias("fraud"))


def _fixed(values: set[int] | tuple[int, ...]) -> Column:
    return F.xxhash64(F.lit(sum(1 << i for i in values)), *[F.col(ATTRIBUTES[i]) for i in sorted(values)])


def frequent_patterns(rows: DataFrame, least: int) -> DataFrame:
    """All patterns that at least ``least`` rows match: ``fixed`` attributes as bits, their values, n and frauds.

    Patterns grow by one attribute a pass. A row counts for a longer pattern only if
    the shorter one was frequent, so few rows are shuffled. At most ``ONE_IN``
    patterns of each set of attributes can be frequent, which bounds what is broadcast.
    """
    found, before = [], None
    for size in range(1, len(ATTRIBUTES) + 1):
        sets = [F.struct(F.lit(sum(1 << i for i in s)).alias("fixed"), _fixed(s[:-1]).alias("shorter")) for s in combinations(range(len(ATTRIBUTES)), size)]
        tried = rows.select("*", F.explode(F.array(*sets)).alias("s")).select(*rows.columns, "s.*")
        if before is not None:
            tried = tried.join(F.broadcast(before), "shorter", "left_semi")
        has = lambda i: F.col("fixed").bitwiseAND(1 << i) > 0
        complete = reduce(lambda a, b: a & b, [~has(i) | F.col(a).isNotNull() for i, a in enumerate(ATTRIBUTES)])
        values = [F.when(has(i), F.col(a)).alias(a) for i, a in enumerate(ATTRIBUTES)]
        counted = tried.where(complete).groupBy("fixed", *values).agg(F.count(F.lit(1)).alias("n"), F.sum("fraud").alias("frauds"))
        found.append(materialize(counted.where(F.col("n") >= least), "patterns"))
        if found[-1].isEmpty():
            break
        own = reduce(lambda e, s: e.when(F.col("fixed") == sum(1 << i for i in s), _fixed(s)), combinations(range(len(ATTRIBUTES)), size), F)
        before = found[-1].select(own.alias("shorter"))
    return reduce(DataFrame.unionByName, found)


def telling_patterns(rows: DataFrame) -> DataFrame:
    """Frequent patterns with much more fraud than all rows, and more than with any of their conditions left out."""
    rows = materialize(rows, "described_rows")
    total, frauds = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("fraud"), F.lit(0))).first()
    patterns = materialize(frequent_patterns(rows, max(1, -(-total // ONE_IN))), "frequent_patterns")
    exact = lambda a, b: a.cast("decimal(19,0)") * b.cast("decimal(19,0)")  # fractions compare by their cross products
    strong = patterns.where((F.col("frauds") > 0) & (exact(F.col("frauds"), F.lit(total)) >= exact(F.col("n"), F.lit(LIFT * frauds))))
    masks = F.array(*[F.lit(m) for m in range(1, 1 << len(ATTRIBUTES))])
    part = F.explode(F.filter(masks, lambda m: (m.bitwiseAND(F.col("fixed")) == m) & (m != F.col("fixed")))).alias("part")
    parts = strong.select("*", part).select(
        *strong.columns, "part", *[F.when(F.col("part").bitwiseAND(1 << i) > 0, F.col(a)).alias(f"part_{a}") for i, a in enumerate(ATTRIBUTES)])
    wider = patterns.select("fixed", *ATTRIBUTES, F.col("n").alias("part_n"), F.col("frauds").alias("part_frauds"))
    compared = lookup(parts, wider, {"part": "fixed"} | {f"part_{a}": a for a in ATTRIBUTES}, ["part_n", "part_frauds"])
    weak = compared.where(exact(F.col("frauds"), F.col("part_n")) <= exact(F.col("part_frauds"), F.col("n")))
    weak = weak.select("fixed", *ATTRIBUTES).distinct().withColumn("weak", F.lit(True))
    rate = F.col("frauds") / F.col("n")
    return lookup(strong, weak, {c: c for c in ("fixed", *ATTRIBUTES)}, ["weak"]).where("weak is null").select(
        *ATTRIBUTES, F.col("n").alias("txn_count"), F.col("frauds").alias("fraud_count"), rate.alias("fraud_rate"),
        (rate / F.lit(frauds / total if frauds else None)).alias("lift"))


def fraud_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable rules for investigators: attribute values that go with unusually much fraud."""
    return telling_patterns(described(kept_rows(load_feed(spark, tables_dir))))


_LIST = ", ".join(ATTRIBUTES)
FRAUD_PATTERNS_SQL = f"""
WITH {KEPT_SQL},
d AS (SELECT merchant, category, gender, city, state, CAST(hour(trans_date_trans_time) AS INTEGER) AS hour,
             CAST(CASE WHEN amt >= 0 AND amt < 'Infinity'::DOUBLE THEN length(CAST(TRY_CAST(floor(amt) AS HUGEINT) AS VARCHAR)) END AS INTEGER)
               AS amt_digits, is_fraud
      FROM kept WHERE is_fraud IN (0, 1)),
a AS (SELECT count(*) AS total, sum(is_fraud) AS frauds FROM d),
p AS (SELECT * FROM (SELECT {_LIST}, grouping_id({_LIST}) AS open, count(*) AS n, CAST(sum(is_fraud) AS BIGINT) AS f FROM d GROUP BY CUBE ({_LIST})), a
      WHERE open < 127 AND n * {ONE_IN} >= total AND {" AND ".join(f"({a} IS NOT NULL OR open & {64 >> i} > 0)" for i, a in enumerate(ATTRIBUTES))})
SELECT {_LIST}, n AS txn_count, f AS fraud_count, f / n AS fraud_rate, (f / n) / (frauds / total) AS lift
FROM p WHERE f > 0 AND f * total >= {LIFT} * n * frauds AND NOT EXISTS (
  SELECT 1 FROM p s WHERE s.open & p.open = p.open AND s.open <> p.open AND p.f * s.n <= s.f * p.n
    AND {" AND ".join(f"(s.{a} IS NULL OR s.{a} = p.{a})" for a in ATTRIBUTES)})"""
