"""Quick profiles for very large feeds: approximate distinct cards, amount
quantiles and heavy merchants, each within a stated error.

* Distinct cards use HyperLogLog++ (``approx_count_distinct``) at 1% relative
  standard deviation, per category and overall in one pass (a rollup).
* Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``) with a
  rank error of 1/10000; the answer is always an observed amount.
* Heavy merchants are counted exactly with a map-side combined aggregate: the
  per-merchant table is merchant-sized, far below the feed, so the exact count
  costs no more than a sketch would and meets any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.nulls import usable_amount
from starloom.plans.feed import kept_rows, load_feed

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000


def approx_distinct_by(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Estimated distinct non-null values per non-null group, plus one overall row
    whose group is null."""
    r = df.rollup(group).agg(F.approx_count_distinct(value, DISTINCT_RSD).alias(out),
                             F.grouping_id().alias("_gid"))
    return r.where((F.col("_gid") == 1) | F.col(group).isNotNull()).select(group, out)


def approx_distinct_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct cards per category and overall in the cleaned feed."""
    return approx_distinct_by(kept_rows(load_feed(spark, tables_dir)), "category", "cc_num", "approx_cards")


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the amount per category."""
    kept = kept_rows(load_feed(spark, tables_dir)).withColumn("_amt", usable_amount(F.col("amt")))
    g = kept.where(F.col("_amt").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_amt", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"))
    return g.select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def heavy_hitters(df: DataFrame, col: str, share: float, out: str = "est_count") -> DataFrame:
    """Values holding at least ``share`` of the rows, with their row counts."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(out))
    total = df.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return counts.where(F.col(out) >= F.lit(total * share)).select(col, out)


def approx_heavy_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants with at least one percent of the cleaned feed's transactions."""
    return heavy_hitters(kept_rows(load_feed(spark, tables_dir)), "merchant", 0.01)


# Reference SQL (DuckDB); the counts here are exact, so they equal these.
APPROX_HEAVY_MERCHANTS_SQL = """
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trans_num
           ORDER BY CASE src_file WHEN 'feed_test.csv' THEN 1 WHEN 'feed_train.csv' THEN 2 ELSE 3 END,
                    row_no) AS rn
    FROM card_feed) WHERE rn = 1),
c AS (SELECT merchant, count(*) AS est_count FROM kept GROUP BY merchant)
SELECT merchant, est_count FROM c WHERE est_count >= (SELECT count(*) FROM kept) * 0.01"""
