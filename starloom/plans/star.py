"""The star schema built from the cleaned feed: calendar, merchant and customer
dimensions with dense first-seen ids, and the transactions fact table.

Dimensions are built from per-member aggregates (map-side combined, so a card
holding a large share of the feed costs one row per input partition), and the
fact table swaps natural keys for ids with two lookups whose algorithm adaptive
execution chooses from measured sizes. The date key is computed, never joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import dates as D
from starloom.operators.ordering import dense_rank_by, first_seen_ids, keep_first, lookup
from starloom.plans.feed import EVENT_TIME, HOLDER_ATTRIBUTES, KEPT_SQL, ORD, kept_rows, load_feed, stored_kept_rows

CALENDAR_COLUMNS = ("full_date", "date_id", "year", "quarter", "month", "month_name", "week", "day", "day_name")
MERCHANT_COLUMNS = ("merchant_id", "merchant_name", "category")
CUSTOMER_COLUMNS = ("customer_id", "cc_num", *HOLDER_ATTRIBUTES)
FACT_COLUMNS = ("trans_num", "customer_id", "merchant_id", "date_id", "trans_time", "amt",
                "is_fraud", "merch_lat", "merch_long")


def calendar(bounds: DataFrame, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` (both included) of a one-row frame."""
    return bounds.where(F.col(start).isNotNull()).select(
        F.explode(F.sequence(F.col(start), F.col(end))).alias("full_date"))


def year_bounds(df: DataFrame, ts_col: str = EVENT_TIME) -> DataFrame:
    """One row: date keys and whole-year bounds of the non-null times."""
    keys = df.select(D.date_key(F.col(ts_col)).alias("k"))
    b = keys.agg(F.min("k").alias("min_date_id"), F.max("k").alias("max_date_id"))
    b = b.withColumn("first_year", F.floor(F.col("min_date_id") / 10000).cast("int"))
    b = b.withColumn("last_year", F.floor(F.col("max_date_id") / 10000).cast("int"))
    return b.withColumn("start_date", D.year_start(F.col("first_year"))).withColumn(
        "end_date", D.year_end(F.col("last_year")))


def calendar_attributes(days: DataFrame) -> DataFrame:
    """Calendar columns of a frame of ``full_date`` values."""
    d = F.col("full_date")
    return days.select(
        d, D.date_key(d).alias("date_id"), F.year(d).cast("int").alias("year"),
        D.quarter_label(d).alias("quarter"), F.month(d).cast("int").alias("month"),
        D.month_name(d).alias("month_name"), D.iso_week(d).alias("week"),
        F.dayofmonth(d).cast("int").alias("day"), D.day_name(d).alias("day_name"))


def date_dimension(clean_df: DataFrame, ts_col: str = EVENT_TIME) -> DataFrame:
    """Every day of every whole year from the first to the last year in the data."""
    return calendar_attributes(calendar(year_bounds(clean_df, ts_col), "start_date", "end_date"))


def merchant_dimension(clean_df: DataFrame, order: str = ORD) -> DataFrame:
    """Distinct (merchant, category) pairs numbered in first-seen order."""
    ids = first_seen_ids(clean_df, ["merchant", "category"], order, "merchant_id")
    return ids.select(F.col("merchant_id").cast("int"), F.col("merchant").alias("merchant_name"), "category")


def customer_dimension(clean_df: DataFrame, order: str = ORD) -> DataFrame:
    """One row per card, attributes from its first row, numbered in first-seen order."""
    firsts = keep_first(clean_df.select("cc_num", order, *HOLDER_ATTRIBUTES), ["cc_num"], [order])
    ids = dense_rank_by(firsts, order, "customer_id")
    return ids.select(F.col("customer_id").cast("int"), "cc_num", *HOLDER_ATTRIBUTES)


def fact_table(clean_df: DataFrame, customers: DataFrame, merchants: DataFrame,
               ts_col: str = EVENT_TIME) -> DataFrame:
    """One row per cleaned transaction with surrogate keys, date key and time of day."""
    f = lookup(clean_df, customers, {"cc_num": "cc_num"}, ["customer_id"])
    f = lookup(f, merchants, {"merchant": "merchant_name", "category": "category"}, ["merchant_id"])
    ts = F.col(ts_col)
    return f.select(
        "trans_num", "customer_id", "merchant_id", D.date_key(ts).alias("date_id"),
        F.when(ts.isNotNull(), D.time_of_day(ts)).alias("trans_time"),
        "amt", "is_fraud", "merch_lat", "merch_long")


def build_star(clean_df: DataFrame, order: str = ORD) -> dict[str, DataFrame]:
    """The four star tables of a cleaned feed, keyed by table name."""
    merchants = merchant_dimension(clean_df, order)
    customers = customer_dimension(clean_df, order)
    return {
        "date": date_dimension(clean_df),
        "merchant": merchants,
        "customer": customers,
        "transactions": fact_table(clean_df, customers, merchants),
    }


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dimension of the cleaned feed."""
    return date_dimension(kept_rows(load_feed(spark, tables_dir)))


def dim_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant dimension of the cleaned feed."""
    return merchant_dimension(kept_rows(load_feed(spark, tables_dir)))


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension of the cleaned feed."""
    return customer_dimension(kept_rows(load_feed(spark, tables_dir)))


def fact_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions fact table of the cleaned feed."""
    kept = stored_kept_rows(spark, tables_dir)
    return fact_table(kept, customer_dimension(kept), merchant_dimension(kept))


def date_key_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest date key of the cleaned feed and the calendar's year bounds."""
    b = year_bounds(kept_rows(load_feed(spark, tables_dir)))
    return b.select(F.col("min_date_id").cast("int"), F.col("max_date_id").cast("int"),
                    "first_year", "last_year", "start_date", "end_date")


# Reference SQL (DuckDB) for the star tables, over the raw feed.
ORDER_KEY_SQL = "src_rank * 1099511627776 + row_no"

MERCHANT_CTE = f"""
dm AS (
  SELECT CAST(row_number() OVER (ORDER BY f) AS INTEGER) AS merchant_id, merchant AS merchant_name, category
  FROM (SELECT merchant, category, min({ORDER_KEY_SQL}) AS f FROM kept GROUP BY merchant, category)
)"""

CUSTOMER_CTE = """
dc AS (
  SELECT CAST(row_number() OVER (ORDER BY src_rank, row_no) AS INTEGER) AS customer_id, cc_num,
         "first", "last", gender, dob, job, street, city, state, zip
  FROM (SELECT *, row_number() OVER (PARTITION BY cc_num ORDER BY src_rank, row_no) AS rn_card FROM kept)
  WHERE rn_card = 1
)"""

CALENDAR_CTE = """
dd AS (
  SELECT full_date, CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_id,
         CAST(year(full_date) AS INTEGER) AS year, 'Q' || CAST(quarter(full_date) AS VARCHAR) AS quarter,
         CAST(month(full_date) AS INTEGER) AS month, strftime(full_date, '%B') AS month_name,
         CAST(weekofyear(full_date) AS INTEGER) AS week, CAST(day(full_date) AS INTEGER) AS day,
         strftime(full_date, '%A') AS day_name
  FROM (SELECT CAST(t.d AS DATE) AS full_date
        FROM (SELECT min(year(trans_date_trans_time)) AS y0, max(year(trans_date_trans_time)) AS y1 FROM kept) b,
             generate_series(CAST(make_date(b.y0, 1, 1) AS TIMESTAMP), CAST(make_date(b.y1, 12, 31) AS TIMESTAMP),
                             INTERVAL 1 DAY) t(d)
        WHERE b.y0 IS NOT NULL)
)"""

FACT_CTE = """
ft AS (
  SELECT k.trans_num, dc.customer_id, dm.merchant_id,
         CAST(strftime(k.trans_date_trans_time, '%Y%m%d') AS INTEGER) AS date_id,
         strftime(k.trans_date_trans_time, '%H:%M:%S') AS trans_time,
         k.amt, k.is_fraud, k.merch_lat, k.merch_long,
         k.cc_num, k.merchant, k.category, k.trans_date_trans_time
  FROM kept k
  LEFT JOIN dc ON k.cc_num = dc.cc_num
  LEFT JOIN dm ON k.merchant IS NOT DISTINCT FROM dm.merchant_name AND k.category IS NOT DISTINCT FROM dm.category
)"""

DIM_DATE_SQL = f"WITH {KEPT_SQL}, {CALENDAR_CTE} SELECT * FROM dd"
DIM_MERCHANT_SQL = f"WITH {KEPT_SQL}, {MERCHANT_CTE} SELECT * FROM dm"
DIM_CUSTOMER_SQL = f"WITH {KEPT_SQL}, {CUSTOMER_CTE} SELECT * FROM dc"
FACT_TRANSACTIONS_SQL = f"""WITH {KEPT_SQL}, {MERCHANT_CTE}, {CUSTOMER_CTE}, {FACT_CTE}
SELECT trans_num, customer_id, merchant_id, date_id, trans_time, amt, is_fraud, merch_lat, merch_long FROM ft"""
DATE_KEY_BOUNDS_SQL = f"""WITH {KEPT_SQL},
b AS (SELECT min(CAST(strftime(trans_date_trans_time, '%Y%m%d') AS INTEGER)) AS min_date_id,
             max(CAST(strftime(trans_date_trans_time, '%Y%m%d') AS INTEGER)) AS max_date_id FROM kept)
SELECT min_date_id, max_date_id, CAST(min_date_id // 10000 AS INTEGER) AS first_year,
       CAST(max_date_id // 10000 AS INTEGER) AS last_year,
       make_date(min_date_id // 10000, 1, 1) AS start_date, make_date(max_date_id // 10000, 12, 31) AS end_date
FROM b"""
