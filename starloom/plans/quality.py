"""Feed quality audits: what cleaning and keep-first rules hide, and whether a
built star reconciles with its feed.

All of them are grouped aggregates over the whole feed (combined map-side
before the shuffle) or chunked running totals, never a whole group in a task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.nulls import usable_amount
from starloom.operators.ordering import dense_rank_by, lookup
from starloom.operators.profile import as_text_pairs
from starloom.operators.ranges import count_within
from starloom.operators.running import running_total
from starloom.plans.feed import (EVENT_TIME, FEED_COLUMNS, HOLDER_ATTRIBUTES, ORD, kept_rows,
                                 load_feed, stored_kept_rows, with_source_order)
from starloom.plans.star import build_star
from starloom.session import materialize

CONTENT = tuple(c for c in FEED_COLUMNS if c not in ("src_file", "row_no"))
TYPO_COLUMNS = ("merchant", "category", "gender", "city", "state")


def trans_num_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids that occur with differing content, and the row cleaning keeps."""
    feed = with_source_order(load_feed(spark, tables_dir)).where(F.col("trans_num").isNotNull())
    first = F.min(F.struct(ORD, "src_file", "row_no")).alias("_first")
    versions = feed.groupBy(*CONTENT).agg(F.count(F.lit(1)).alias("_n"), first)
    per_id = versions.groupBy("trans_num").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"), F.min("_first").alias("_kept"),
        F.min(EVENT_TIME).alias("_t0"), F.max(EVENT_TIME).alias("_t1"),
        F.sum(F.when(F.col(EVENT_TIME).isNotNull(), F.col("_n")).otherwise(0)).alias("_timed"))
    return per_id.where(F.col("versions") > 1).select(
        "trans_num", F.col("rows").cast("long"), "versions", F.col("_kept.src_file").alias("kept_src_file"),
        F.col("_kept.row_no").alias("kept_row_no"),
        F.when(F.col("_timed") >= 2, F.timestamp_diff("SECOND", F.col("_t0"), F.col("_t1"))).cast("long")
        .alias("time_shift_seconds"))


def card_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards whose holder attributes take several values among kept rows."""
    kept = kept_rows(load_feed(spark, tables_dir))
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
                      for a in HOLDER_ATTRIBUTES])
    long = kept.select("cc_num", ORD, F.explode(pairs).alias("p")).select("cc_num", ORD, "p.*")
    per_value = long.groupBy("cc_num", "attribute", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.min(ORD).alias("_first"))
    per_attr = per_value.groupBy("cc_num", "attribute").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.sum("_n").cast("long").alias("rows"),
        F.min_by("value", "_first").alias("first_value"))
    return per_attr.where(F.col("distinct_values") > 1).select(
        "cc_num", "attribute", "distinct_values", "first_value", "rows")


def without_outer_space(c):
    """Text without leading and trailing white space (any Unicode space)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normal_form(c):
    """Text without outer white space, lower-cased."""
    return F.lower(without_outer_space(c))


def categorical_typo_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored values that differ from another only in case or outer white space."""
    vals = as_text_pairs(load_feed(spark, tables_dir), TYPO_COLUMNS).where(F.col("value").isNotNull())
    counts = vals.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("normal_form", normal_form(F.col("value")))
    variants = counts.groupBy("column_name", "normal_form").agg(F.count(F.lit(1)).cast("int").alias("variants"))
    shared = variants.where(F.col("variants") > 1)
    return counts.join(shared, ["column_name", "normal_form"]).select(
        "column_name", "normal_form", "value", "rows", "variants")


def feed_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file: rows, distinct row numbers and ids, row-number range, time range."""
    feed = load_feed(spark, tables_dir)
    g = feed.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("row_no").alias("distinct_row_no"),
        F.min("row_no").alias("first_row_no"), F.max("row_no").alias("last_row_no"),
        F.count_distinct("trans_num").alias("distinct_trans_num"), F.min(EVENT_TIME).alias("min_time"),
        F.max(EVENT_TIME).alias("max_time"), F.count_if(F.col(EVENT_TIME).isNull()).alias("missing_time"))
    return g.select("src_file", "rows", "distinct_row_no", "first_row_no", "last_row_no",
                    (F.col("rows") - F.col("distinct_row_no")).alias("repeated_lines"),
                    "distinct_trans_num", "min_time", "max_time", "missing_time")


def exact_amount_sum(rows: DataFrame, column: str) -> DataFrame:
    """One row: the sum of usable amounts as ``value``, the same for any order of the rows.

    Amounts of one power of two are whole multiples of the same unit, so their
    sum is exact however large they are. These sums, one for each power that a
    double can have and one for either infinity, are added smallest first.
    """
    x, top = F.col("x"), float("inf")
    power = (F.when(x == top, 2000).when(x == -top, 2001)
             .otherwise(F.greatest(F.coalesce(F.floor(F.log2(F.abs(x))), F.lit(0)), F.lit(-960))))
    units = F.when(F.col("power") >= 2000, F.signum(x)).otherwise(x * F.pow(F.lit(2.0), 54 - F.col("power"))).cast("long")
    sums = (rows.select(usable_amount(F.col(column)).alias("x")).where("x is not null").withColumn("power", power)
            .groupBy("power").agg(F.sum(units.cast("decimal(20,0)")).cast("double").alias("n")))
    parts = F.sort_array(F.collect_list(F.struct("power", (F.col("n") * F.pow(F.lit(2.0), F.col("power") - 54)).alias("part"))))
    total = F.aggregate(F.col("parts"), F.lit(0.0), lambda s, p: s + p["part"])
    return sums.agg(parts.alias("parts")).select(F.when(F.size("parts") > 0, total).alias("value"))


def star_reconciliation(kept: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Measures that must agree between the kept feed rows and the star tables.

    Each side yields one-row aggregates unpivoted to (measure, side, value);
    the union is regrouped by measure, so no two tables are joined.
    """
    def side(name: str, df: DataFrame, **measures) -> DataFrame:
        one = df.agg(*[expr.cast("double").alias(m) for m, expr in measures.items()])
        arr = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(name).alias("side"), F.col(m).alias("value"))
                        for m in measures])
        return one.select(F.explode(arr).alias("r")).select("r.*")

    def amount(name: str, df: DataFrame) -> DataFrame:
        return exact_amount_sum(df, "amt").select(F.lit("amount").alias("measure"), F.lit(name).alias("side"), "value")

    one = F.count(F.lit(1))
    fact = star["transactions"]
    days = star["date"].select(F.col("date_id").alias("_d"))
    parts = [
        side("feed", kept, rows=one, cards=F.count_distinct("cc_num"),
             fraud=F.count_if(F.col("is_fraud") == 1), dated_rows=F.count_if(F.col(EVENT_TIME).isNotNull())),
        side("feed", kept.select("merchant", "category").distinct(), merchant_pairs=one),
        side("star", fact, rows=one, fraud=F.count_if(F.col("is_fraud") == 1)),
        amount("feed", kept),
        amount("star", fact),
        side("star", star["customer"], cards=one),
        side("star", star["merchant"], merchant_pairs=one),
        side("star", fact.join(days, fact["date_id"] == days["_d"], "left_semi"), dated_rows=one),
    ]
    both = reduce(DataFrame.unionByName, parts).groupBy("measure").agg(
        F.max(F.when(F.col("side") == "feed", F.col("value"))).alias("feed_value"),
        F.max(F.when(F.col("side") == "star", F.col("value"))).alias("star_value"))
    return both.withColumn("matches", F.coalesce(F.col("feed_value") == F.col("star_value"),
                                                 F.col("feed_value").isNull() & F.col("star_value").isNull()))


def star_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts, members and totals of the built star against its feed."""
    kept = stored_kept_rows(spark, tables_dir)
    return star_reconciliation(kept, build_star(kept))


def merchant_multi_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant names seen with more than one category (and so several ids)."""
    kept = kept_rows(load_feed(spark, tables_dir))
    per_pair = kept.groupBy("merchant", "category").agg(F.count(F.lit(1)).alias("_n"))
    g = per_pair.groupBy("merchant").agg(
        F.count(F.lit(1)).cast("int").alias("category_count"),
        F.sort_array(F.collect_list("category")).alias("categories"), F.sum("_n").cast("long").alias("rows"))
    return g.where(F.col("category_count") > 1).select("merchant", "category_count", "categories", "rows")


def card_amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions more than three standard deviations above their card's mean."""
    kept = stored_kept_rows(spark, tables_dir).withColumn("_amt", usable_amount(F.col("amt")))
    valid = kept.where(F.col("_amt").isNotNull())
    stats = valid.groupBy("cc_num").agg(F.avg("_amt").alias("card_mean"), F.stddev_pop("_amt").alias("card_stddev"))
    j = lookup(valid, stats.where(F.col("card_stddev") > 0), {"cc_num": "cc_num"}, ["card_mean", "card_stddev"])
    z = (F.col("amt") - F.col("card_mean")) / F.col("card_stddev")
    return j.where(F.col("card_stddev").isNotNull()).select(
        "trans_num", "cc_num", "amt", "card_mean", "card_stddev", z.alias("z_score")).where(F.col("z_score") > 3)


def late_rows_report(spark: SparkSession, tables_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Kept rows more than an hour earlier than the latest time seen before them in their file."""
    kept = materialize(number_kept_with_row(kept_rows(load_feed(spark, tables_dir))), "numbered_rows")
    prior = running_total(kept, ["src_file"], "row_no", EVENT_TIME, "prior_max", how="max", include_current=False)
    late = prior.where(F.col(EVENT_TIME).isNotNull()).withColumn(
        "lateness_seconds", F.timestamp_diff("SECOND", F.col(EVENT_TIME), F.col("prior_max")).cast("long"))
    return late.where(F.col("lateness_seconds") > threshold_seconds).select(
        "trans_num", "src_file", "source_seq", EVENT_TIME, "prior_max", "lateness_seconds")


def number_kept_with_row(kept: DataFrame) -> DataFrame:
    """Kept rows with ``source_seq`` and their row number still attached."""
    return dense_rank_by(kept, ORD, "source_seq", store_input=False)


def card_velocity_bursts(spark: SparkSession, tables_dir: str, window_seconds: int = 3600,
                         min_count: int = 5) -> DataFrame:
    """Kept transactions preceded, within an hour on the same card, by enough
    others that the card makes ``min_count`` or more transactions in that hour."""
    kept = kept_rows(load_feed(spark, tables_dir)).select("trans_num", "cc_num", EVENT_TIME, ORD)
    kept = materialize(kept, "card_times")  # read for every kind of point and for the result
    counted = count_within(kept, ["cc_num"], EVENT_TIME, ORD, window_seconds, "txn_in_window")
    return counted.where(F.col("txn_in_window") >= min_count).select(
        "trans_num", "cc_num", EVENT_TIME, "txn_in_window")
