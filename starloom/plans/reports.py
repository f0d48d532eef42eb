"""Fraud and spend reports over the star schema.

Each report aggregates the kept feed rows on the natural key first (map-side
combined, so a hot card or merchant costs one row per input partition) and
only then attaches surrogate ids and dimension attributes to the small
aggregate. The numbers equal those of joining the full fact table first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import dates as D
from starloom.functions.geo import haversine_km
from starloom.functions.nulls import usable_amount
from starloom.operators.ordering import lookup
from starloom.plans.feed import EVENT_TIME, kept_rows, load_feed, stored_kept_rows
from starloom.plans.star import customer_dimension, date_dimension, merchant_dimension
from starloom.session import new_folder
from starloom.sources.publish import publish, read_version


def fraud_measures(prefix: str = "") -> list[Column]:
    """Aggregates shared by the reports: rows, fraud, labelled rows, amounts."""
    amt = usable_amount(F.col("amt"))
    return [
        F.count(F.lit(1)).alias(f"{prefix}txn_count"),
        F.count_if(F.col("is_fraud") == 1).alias(f"{prefix}fraud_count"),
        F.count_if(F.col("is_fraud").isin(0, 1)).alias(f"{prefix}labelled_count"),
        F.sum(amt).alias(f"{prefix}amt_sum"),
        F.count(amt).alias(f"{prefix}amt_rows"),
    ]


def rollup(df: DataFrame, keys: list[str]) -> DataFrame:
    """Re-aggregates partial measures to coarser keys."""
    return df.groupBy(*keys).agg(
        F.sum("txn_count").alias("txn_count"), F.sum("fraud_count").alias("fraud_count"),
        F.sum("labelled_count").alias("labelled_count"), F.sum("amt_sum").alias("amt_sum"),
        F.sum("amt_rows").alias("amt_rows"))


def fraud_rate() -> Column:
    return F.when(F.col("labelled_count") > 0, F.col("fraud_count") / F.col("labelled_count"))


def total_amt() -> Column:
    return F.coalesce(F.col("amt_sum"), F.lit(0.0)).alias("total_amt")


def _kept(spark: SparkSession, tables_dir: str, reused: bool = False) -> DataFrame:
    return stored_kept_rows(spark, tables_dir) if reused else kept_rows(load_feed(spark, tables_dir))


def fraud_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, fraud cases, fraud rate and amount per merchant category."""
    g = _kept(spark, tables_dir).groupBy("category").agg(*fraud_measures())
    return g.select("category", "txn_count", "fraud_count", "labelled_count",
                    fraud_rate().alias("fraud_rate"), total_amt())


def fraud_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and fraud rate per wall-clock hour of the event time."""
    k = _kept(spark, tables_dir).where(F.col(EVENT_TIME).isNotNull())
    g = k.groupBy(F.hour(EVENT_TIME).cast("int").alias("hour")).agg(*fraud_measures())
    return g.select("hour", "txn_count", "fraud_count", "labelled_count", fraud_rate().alias("fraud_rate"))


def per_day(kept: DataFrame) -> DataFrame:
    """Measures per date key of the kept rows with a time."""
    return (kept.where(F.col(EVENT_TIME).isNotNull())
            .groupBy(D.date_key(F.col(EVENT_TIME)).alias("date_id")).agg(*fraud_measures()))


def daily_transaction_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day: transactions, amount and fraud cases, empty days included."""
    kept = _kept(spark, tables_dir, reused=True)
    days = date_dimension(kept)
    j = days.join(per_day(kept), "date_id", "left")
    return j.select("date_id", "full_date", "day_name",
                    F.coalesce("txn_count", F.lit(0)).alias("txn_count"), total_amt(),
                    F.coalesce("fraud_count", F.lit(0)).alias("fraud_count"))


def monthly_fraud_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month: transactions, fraud cases and fraud rate."""
    kept = _kept(spark, tables_dir, reused=True)
    months = date_dimension(kept).select("year", "month", "quarter", "month_name").distinct()
    m = rollup(per_day(kept).withColumn("year", F.floor(F.col("date_id") / 10000).cast("int"))
               .withColumn("month", (F.floor(F.col("date_id") / 100) % 100).cast("int")), ["year", "month"])
    j = months.join(m, ["year", "month"], "left")
    return j.select("year", "month", "quarter", "month_name",
                    F.coalesce("txn_count", F.lit(0)).alias("txn_count"),
                    F.coalesce("fraud_count", F.lit(0)).alias("fraud_count"),
                    F.coalesce("labelled_count", F.lit(0)).alias("labelled_count"),
                    fraud_rate().alias("fraud_rate"), total_amt())


def weekday_spend_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, mean amount and fraud cases per weekday with facts."""
    kept = _kept(spark, tables_dir, reused=True)
    days = date_dimension(kept).select("date_id", "full_date", "day_name")
    j = per_day(kept).join(days, "date_id").withColumn("iso_day", D.iso_day(F.col("full_date")))
    g = rollup(j, ["iso_day", "day_name"])
    return g.select("iso_day", "day_name", "txn_count",
                    F.when(F.col("amt_rows") > 0, F.col("amt_sum") / F.col("amt_rows")).alias("avg_amt"),
                    "fraud_count")


def per_merchant(kept: DataFrame) -> DataFrame:
    """Measures per merchant id, aggregated on the natural key first."""
    g = kept.groupBy("merchant", "category").agg(*fraud_measures())
    dims = merchant_dimension(kept)
    return lookup(g, dims, {"merchant": "merchant_name", "category": "category"}, ["merchant_id"]).select(
        "merchant_id", F.col("merchant").alias("merchant_name"), "category", "txn_count", "fraud_count",
        "labelled_count", "amt_sum", "amt_rows")


def top_ranked(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first n rows by the order, with rank 1..n (a top-k, not a global sort)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_merchants_by_amount(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The merchants with the largest total amount."""
    m = per_merchant(_kept(spark, tables_dir, reused=True)).withColumn("total_amt", total_amt())
    t = top_ranked(m, n, F.desc("total_amt"), F.asc("merchant_id"))
    return t.select("rank", "merchant_id", "merchant_name", "category", "total_amt", "txn_count")


def top_fraud_merchants(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The merchants with the most fraud cases, with their fraud rate."""
    m = per_merchant(_kept(spark, tables_dir, reused=True)).withColumn("fraud_rate", fraud_rate())
    t = top_ranked(m, n, F.desc("fraud_count"), F.asc("merchant_id"))
    return t.select("rank", "merchant_id", "merchant_name", "category", "fraud_count", "labelled_count",
                    "fraud_rate")


def per_card(kept: DataFrame) -> DataFrame:
    """Measures and time span per card."""
    return kept.groupBy("cc_num").agg(*fraud_measures(), F.min(EVENT_TIME).alias("first_time"),
                                      F.max(EVENT_TIME).alias("last_time"))


def customer_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: transactions, spend, fraud cases, first and last time."""
    kept = _kept(spark, tables_dir, reused=True)
    j = lookup(per_card(kept), customer_dimension(kept), {"cc_num": "cc_num"}, ["customer_id"])
    return j.select("customer_id", "cc_num", "txn_count", total_amt(),
                    F.when(F.col("amt_rows") > 0, F.col("amt_sum") / F.col("amt_rows")).alias("avg_amt"),
                    "fraud_count", "first_time", "last_time")


def fraud_rate_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, transactions and fraud rate per holder state of the customer dimension."""
    kept = _kept(spark, tables_dir, reused=True)
    j = lookup(per_card(kept), customer_dimension(kept), {"cc_num": "cc_num"}, ["state"])
    g = j.groupBy("state").agg(F.count(F.lit(1)).alias("customers"), F.sum("txn_count").alias("txn_count"),
                               F.sum("fraud_count").alias("fraud_count"),
                               F.sum("labelled_count").alias("labelled_count"))
    return g.select("state", "customers", "txn_count", "fraud_count", "labelled_count",
                    fraud_rate().alias("fraud_rate"))


# Upper bounds of the amount bands (the last band is open above).
AMOUNT_BANDS = (10.0, 50.0, 100.0, 250.0, 500.0, 1000.0)
# Upper bounds of the holder-to-merchant distance bands in kilometres.
DISTANCE_BANDS_KM = (25.0, 50.0, 100.0, 250.0, 500.0)


def band_of(value, bounds) -> Column:
    """1-based band of a value: the first bound it stays below; len+1 above all."""
    expr = F.lit(len(bounds) + 1)
    for i in range(len(bounds), 0, -1):
        expr = F.when(value < bounds[i - 1], F.lit(i)).otherwise(expr)
    return F.when(value.isNotNull(), expr).cast("int")


def band_report(kept: DataFrame, value: Column, bounds: tuple[float, ...], lower: str, upper: str) -> DataFrame:
    """Rows, fraud and fraud rate per band of a value; rows without a value are left out."""
    lows = F.array(F.lit(None).cast("double"), *[F.lit(b) for b in bounds])
    highs = F.array(*[F.lit(b) for b in bounds], F.lit(None).cast("double"))
    g = kept.withColumn("band", band_of(value, bounds)).where(F.col("band").isNotNull()).groupBy("band").agg(
        *fraud_measures())
    return g.select("band", F.element_at(lows, F.col("band")).alias(lower), F.element_at(highs, F.col("band")).alias(upper),
                    "txn_count", "fraud_count", "labelled_count", fraud_rate().alias("fraud_rate"))


def amount_band_fraud_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate per amount band of the cleaned feed (amounts neither null nor NaN)."""
    return band_report(_kept(spark, tables_dir), usable_amount(F.col("amt")), AMOUNT_BANDS, "amount_from", "amount_below")


def valid_distance_km() -> Column:
    """Distance between holder home and merchant, null unless both lie on the globe."""
    d = haversine_km(F.col("lat"), F.col("long"), F.col("merch_lat"), F.col("merch_long"))
    on_globe = [F.abs(c) <= most for c, most in (("lat", 90), ("merch_lat", 90), ("long", 180), ("merch_long", 180))]
    return F.when(on_globe[0] & on_globe[1] & on_globe[2] & on_globe[3] & ~F.isnan(d), d)


def distance_band_fraud_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate per band of the distance between holder home and merchant; rows
    with a latitude beyond 90 or a longitude beyond 180 degrees are left out."""
    return band_report(_kept(spark, tables_dir), valid_distance_km(), DISTANCE_BANDS_KM, "km_from", "km_below")


def spend_cube(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes transactions, customers, fraud and amount by year, merchant category
    and holder state, with every subtotal.

    The state is that of the customer dimension. Facts are first summed per
    customer, so the eight groupings are made from that much smaller table.
    """
    kept = _kept(spark, tables_dir, reused=True)
    homes = customer_dimension(kept).withColumnRenamed("state", "_home")
    facts = lookup(kept, homes, {"cc_num": "cc_num"}, ["customer_id", "_home"])
    by = ["year", "category", "state"]
    part = facts.groupBy(F.year(EVENT_TIME).alias("year"), "category", F.col("_home").alias("state"),
                         "customer_id").agg(*fraud_measures())
    cube = part.cube(*by).agg(
        *[(F.grouping(c) == 1).alias(a) for c, a in zip(by, ("all_years", "all_categories", "all_states"))],
        F.sum("txn_count").alias("txn_count"), F.count_distinct("customer_id").alias("customers"),
        F.sum("fraud_count").alias("fraud_count"), F.sum("amt_sum").alias("amt_sum"))
    table = cube.select("all_years", "all_categories", "all_states", *by, "txn_count", "customers", "fraud_count",
                        total_amt())
    written = publish(spark, out_dir or new_folder(spark, "spend_cube"), {"spend_cube": table})
    return read_version(spark, written["spend_cube"])
