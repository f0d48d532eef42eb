"""Profiles of feed loads, stored once and combined without reading old loads again.

A load is all rows of one feed file. Its profile has exact counts and two mergeable
sketches per column: one for distinct values, one for the order of numbers.
Profiles of any number of loads are merged from what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.nulls import is_missing
from starloom.plans.feed import load_feed
from starloom.session import new_folder, run_id

#: Sizes of the sketches: errors of about 0.8% of the distinct values and 0.3% of the rank.
DISTINCT_BITS, RANK_SIZE = 14, 1000
STORED = ("src_file string, column_name string, is_double boolean, row_count bigint, missing bigint, "
          "distinct_sketch binary, rank_sketch binary")


def load_profiles(feed: DataFrame) -> DataFrame:
    """One row per load (``src_file``) and column with its counts and sketches, in one pass over the rows."""
    fields = [f for f in feed.schema if f.name not in ("src_file", "row_no")]
    aggregates = []
    for i, f in enumerate(fields):
        column, double = F.col(f"`{f.name}`"), f.dataType.simpleString() == "double"
        value = F.when(~is_missing(column, f.dataType), column)
        # Adding zero makes the two floating zeros one value.
        text = (value + 0.0 if double else value).cast("string")
        aggregates.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(double).alias("is_double"), F.count(F.lit(1)).alias("row_count"),
            (F.count(F.lit(1)) - F.count(value)).alias("missing"), F.hll_sketch_agg(text, F.lit(DISTINCT_BITS)).alias("distinct_sketch"),
            (F.kll_sketch_agg_double(value, F.lit(RANK_SIZE)) if double else F.lit(None).cast("binary")).alias("rank_sketch")).alias(f"p{i}"))
    found = feed.groupBy("src_file").agg(*aggregates)
    return found.select("src_file", F.explode(F.array(*[f"p{i}" for i in range(len(fields))])).alias("p")).select("src_file", "p.*")


def stored_profiles(spark: SparkSession, root: str) -> DataFrame | None:
    """All profiles stored under ``root``, or none yet."""
    try:
        return spark.read.schema(STORED).parquet(f"{root}/profiles/*")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def add_loads(feed: DataFrame, root: str) -> DataFrame:
    """Stores the profiles of loads that have none under ``root`` and returns all. Only new loads are read."""
    spark, known = feed.sparkSession, stored_profiles(feed.sparkSession, root)
    if known is not None:
        names = [r[0] for r in known.select("src_file").distinct().collect()]  # a name a load
        feed = feed.where(~F.col("src_file").isin(names))
    load_profiles(feed).write.mode("errorifexists").parquet(f"{root}/profiles/{run_id()}")
    return stored_profiles(spark, root)


def report(profiles: DataFrame) -> DataFrame:
    """Counts, distinct values and median per load and column, and per column for all loads (``src_file`` null)."""
    whole = profiles.groupBy("column_name", "is_double").agg(
        F.sum("row_count").alias("row_count"), F.sum("missing").alias("missing"), F.hll_union_agg("distinct_sketch").alias("distinct_sketch"),
        F.kll_merge_agg_double("rank_sketch", F.lit(RANK_SIZE)).alias("rank_sketch")).withColumn("src_file", F.lit(None).cast("string"))
    has_median = F.col("is_double") & (F.col("row_count") > F.col("missing"))
    return profiles.unionByName(whole).select(
        "src_file", "column_name", "row_count", "missing", F.hll_sketch_estimate("distinct_sketch").alias("approx_distinct"),
        F.when(has_median, F.kll_sketch_get_quantile_double("rank_sketch", F.lit(0.5))).alias("approx_median"))


def load_profile_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores a profile of every load of the feed, and reports them with that of the whole feed."""
    return report(add_loads(load_feed(spark, tables_dir), out_dir or new_folder(spark, "load_profile_store")))
