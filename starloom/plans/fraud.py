"""Fraud analysis on the cleaned feed: features of a transaction's past, and the
merchants where defrauded cards shopped before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import time_of_day_micros
from starloom.functions.nulls import usable_amount
from starloom.operators.ordering import lookup
from starloom.plans.feed import EVENT_TIME, KEPT_SQL, kept_rows, load_feed
from starloom.session import materialize, new_folder
from starloom.sources.publish import publish, read_version

DAY_MICROS = 86_400_000_000


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def card_history(rows: DataFrame) -> DataFrame:
    """Adds what the same card did in the last day and 30 days, and the seconds since its last use.

    A window that reaches back 30 days is the end of its first day, 29 whole days
    and the start of the row's own day. Rows meet in groups of one card and day,
    to which the rows of one and of 30 days before are dealt too; whole days come
    from a table with a row per card and day. So no task holds a card's whole
    history, and sums are only ever added up, never taken from each other.
    """
    whole = rows.groupBy("cc_num", "_day").agg(F.sum("_amt").alias("_s"), F.count("_amt").alias("_n"),
                                               F.max("_micros").alias("_last"))
    by_day = Window.partitionBy("cc_num").orderBy("_day")
    month, earlier = by_day.rangeBetween(-29, -1), by_day.rowsBetween(Window.unboundedPreceding, -1)
    whole = whole.select("cc_num", "_day", F.sum("_s").over(month).alias("_month_sum"),
                         F.sum("_n").over(month).alias("_month_n"), F.max("_last").over(earlier).alias("_earlier"))

    own = F.col("_back") == 0
    dealt = rows.withColumn("_back", F.explode(F.array(F.lit(0), F.lit(1), F.lit(30)))).select(
        "cc_num", (F.col("_day") + F.col("_back")).alias("_day"), "_back", "_clock", "_amt",
        *[F.when(own, F.col(c)).alias(c) for c in rows.columns if c not in ("cc_num", "_day", "_clock", "_amt")])
    group = Window.partitionBy("cc_num", "_day")
    before = group.orderBy("_clock").rangeBetween(Window.unboundedPreceding, -1)
    since = group.orderBy(F.desc("_clock")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def of(back: int, value: str | int, how, window) -> Column:
        value = F.col(value) if isinstance(value, str) else F.lit(value)
        return how(F.when(F.col("_back") == back, value)).over(window)

    seen = dealt.select(
        "*", of(0, 1, F.count, before).alias("_today"), of(0, "_amt", F.sum, before).alias("_today_sum"),
        of(0, "_amt", F.count, before).alias("_today_n"), of(0, "_micros", F.max, before).alias("_today_last"),
        of(1, 1, F.count, since).alias("_day_ago"), of(1, "_amt", F.sum, since).alias("_day_ago_sum"),
        of(30, "_amt", F.sum, since).alias("_first_sum"), of(30, "_amt", F.count, since).alias("_first_n"))
    total = _zero(F.col("_first_sum")) + _zero(F.col("_month_sum")) + _zero(F.col("_today_sum"))
    n = F.col("_first_n") + _zero(F.col("_month_n")) + F.col("_today_n")
    return lookup(seen.where(own), whole, {"cc_num": "cc_num", "_day": "_day"}, ["_month_sum", "_month_n", "_earlier"]).select(
        *rows.columns, (F.col("_today") + F.col("_day_ago")).alias("card_txn_1d"),
        (_zero(F.col("_day_ago_sum")) + _zero(F.col("_today_sum"))).cast("double").alias("card_amt_1d"),
        F.when(n > 0, total / n).alias("card_mean_30d"),
        ((F.col("_micros") - F.coalesce("_today_last", "_earlier")) / 1e6).alias("seconds_since_previous"))


def merchant_fraud_history(rows: DataFrame) -> DataFrame:
    """Adds the share of fraud among the merchant's earlier labelled rows, counted by day, then within the day."""
    fraud, labelled = F.count_if(F.col("is_fraud") == 1), F.count_if(F.col("is_fraud").isin(0, 1))
    earlier = Window.partitionBy("merchant").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("merchant", "_day").agg(fraud.alias("_f"), labelled.alias("_l"))
    days = days.select("merchant", "_day", _zero(F.sum("_f").over(earlier)).alias("_f"),
                       _zero(F.sum("_l").over(earlier)).alias("_l"))
    before = Window.partitionBy("merchant", "_day").orderBy("_clock").rangeBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumns({"_today_f": fraud.over(before), "_today_l": labelled.over(before)})
    all_f, all_l = F.col("_f") + F.col("_today_f"), F.col("_l") + F.col("_today_l")
    return lookup(seen, days, {"merchant": "merchant", "_day": "_day"}, ["_f", "_l"]).select(
        *rows.columns, F.when(all_l > 0, all_f / all_l).alias("merchant_fraud_rate"))


def fraud_features(kept: DataFrame) -> DataFrame:
    """One row per dated transaction, described only by what lies strictly before it.

    Rows without a card count as one card, and rows without a merchant as one merchant.
    """
    t = F.col(EVENT_TIME)
    day, clock = F.unix_date(t.cast("date")), time_of_day_micros(t)
    rows = materialize(kept.where(t.isNotNull()).select(
        "trans_num", "cc_num", "merchant", "amt", "is_fraud", usable_amount(F.col("amt")).alias("_amt"),
        day.alias("_day"), clock.alias("_clock"), (day.cast("long") * DAY_MICROS + clock).alias("_micros")), "dated_rows")
    first = rows.groupBy("cc_num", "merchant").agg(F.min("_micros").alias("_first"))
    described = lookup(merchant_fraud_history(card_history(rows)), first, {"cc_num": "cc_num", "merchant": "merchant"}, ["_first"])
    return described.select(
        "trans_num", "amt", "card_txn_1d", "card_amt_1d", "card_mean_30d", "seconds_since_previous",
        (F.col("_micros") == F.col("_first")).alias("new_merchant"), "merchant_fraud_rate", "is_fraud")


def fraud_feature_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the training table for fraud models: every transaction with its card's and merchant's past."""
    features = fraud_features(kept_rows(load_feed(spark, tables_dir)))
    written = publish(spark, out_dir or new_folder(spark, "fraud_feature_table"), {"fraud_features": features})
    return read_version(spark, written["fraud_features"])


def purchase_points(kept: DataFrame, days: int = 30) -> DataFrame:
    """Merchants where cards shopped in the ``days`` before their first fraud, with how many did.

    Rows are reduced to one per merchant and card before merchants are counted,
    so a busy card costs one row a merchant.
    """
    t = F.col(EVENT_TIME)
    rows = materialize(kept.where(t.isNotNull()).select("cc_num", "merchant", EVENT_TIME, "is_fraud"), "dated_rows")
    victims = materialize(rows.where("is_fraud = 1").groupBy("cc_num").agg(F.min(t).alias("_fraud")), "victims")
    exposed = F.coalesce((t >= F.col("_fraud") - F.expr(f"INTERVAL {int(days)} DAYS")) & (t < F.col("_fraud")), F.lit(False))
    pairs = rows.join(victims, "cc_num", "left").groupBy("merchant", "cc_num").agg(F.max(exposed).alias("_exposed"))
    points = pairs.groupBy("merchant").agg(F.count_if("_exposed").alias("exposed_victims"),
                                           F.count(F.lit(1)).alias("cards")).where("exposed_victims > 0")
    return points.select("merchant", "exposed_victims", "cards",
                         (F.col("exposed_victims") / F.col("cards")).alias("exposed_share"),
                         (F.col("exposed_victims") / F.lit(victims.count())).alias("victim_share"))


def common_purchase_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants where card data was likely stolen: many later victims shopped there shortly before."""
    return purchase_points(kept_rows(load_feed(spark, tables_dir)))


FRAUD_FEATURE_TABLE_SQL = f"""
WITH {KEPT_SQL},
k AS (SELECT *, trans_date_trans_time AS t, CASE WHEN NOT isnan(amt) THEN amt END AS a
      FROM kept WHERE trans_date_trans_time IS NOT NULL)
SELECT trans_num, amt, count(*) OVER day AS card_txn_1d, coalesce(sum(a) OVER day, 0.0) AS card_amt_1d,
       avg(a) OVER month AS card_mean_30d,
       date_diff('microsecond', max(t) OVER earlier, t) / 1e6 AS seconds_since_previous,
       t = min(t) OVER (PARTITION BY cc_num, merchant) AS new_merchant,
       count(*) FILTER (WHERE is_fraud = 1) OVER shop / nullif(count(*) FILTER (WHERE is_fraud IN (0, 1)) OVER shop, 0)
         AS merchant_fraud_rate, is_fraud
FROM k
WINDOW day AS (PARTITION BY cc_num ORDER BY t
               RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       month AS (PARTITION BY cc_num ORDER BY t
                 RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       earlier AS (PARTITION BY cc_num ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       shop AS (PARTITION BY merchant ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""

COMMON_PURCHASE_POINTS_SQL = f"""
WITH {KEPT_SQL},
k AS (SELECT cc_num, merchant, trans_date_trans_time AS t, is_fraud FROM kept WHERE trans_date_trans_time IS NOT NULL),
v AS (SELECT cc_num, min(t) AS fraud FROM k WHERE is_fraud = 1 GROUP BY cc_num),
e AS (SELECT merchant, count(DISTINCT cc_num) AS exposed_victims FROM k JOIN v USING (cc_num)
      WHERE t >= fraud - INTERVAL 30 DAYS AND t < fraud GROUP BY merchant),
c AS (SELECT merchant, count(DISTINCT cc_num) AS cards FROM k GROUP BY merchant)
SELECT merchant, exposed_victims, cards, exposed_victims / cards AS exposed_share,
       exposed_victims / (SELECT count(*) FROM v) AS victim_share
FROM e JOIN c USING (merchant)"""
