"""Areas where fraud concentrates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.nulls import usable_amount
from starloom.operators.density import dense_areas
from starloom.plans.feed import KEPT_SQL, kept_rows, load_feed
from starloom.session import materialize

REACH_KM = 50
#: Frauds within reach, its own included, that make a fraud's place part of a hotspot.
LEAST_FRAUDS = 5


def hotspots(kept: DataFrame) -> DataFrame:
    """One row per area of frauds that lie close together, by the merchants' places.

    Frauds without an id or a valid place take no part, and lone ones are in no hotspot.
    """
    frauds = materialize(kept.where(
        (F.col("is_fraud") == 1) & F.col("trans_num").isNotNull() & F.col("merch_lat").between(-90, 90)
        & F.col("merch_long").between(-180, 180)).select("trans_num", "cc_num", "merchant", "amt", "merch_lat", "merch_long"), "frauds")
    return dense_areas(frauds, "merch_lat", "merch_long", REACH_KM, LEAST_FRAUDS).groupBy("area").agg(
        F.min("trans_num").alias("hotspot_id"), F.count(F.lit(1)).alias("fraud_count"),
        F.count_distinct("cc_num").alias("cards"), F.count_distinct("merchant").alias("merchants"),
        F.coalesce(F.sum(usable_amount(F.col("amt"))), F.lit(0.0)).alias("total_amt"),
        F.avg("merch_lat").alias("mean_lat"), F.avg("merch_long").alias("mean_long")).drop("area")


def fraud_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotspots of fraud in the cleaned feed."""
    return hotspots(kept_rows(load_feed(spark, tables_dir)))


FRAUD_HOTSPOTS_SQL = f"""WITH RECURSIVE {KEPT_SQL},
frauds AS (SELECT * FROM kept WHERE is_fraud = 1 AND trans_num IS NOT NULL
           AND merch_lat BETWEEN -90 AND 90 AND merch_long BETWEEN -180 AND 180),
near AS (SELECT a.trans_num AS x, b.trans_num AS y FROM frauds a JOIN frauds b
         ON 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.merch_lat - a.merch_lat) / 2), 2)
            + cos(radians(a.merch_lat)) * cos(radians(b.merch_lat))
              * pow(sin(radians(b.merch_long - a.merch_long) / 2), 2)))) <= {REACH_KM}),
dense AS (SELECT x FROM near GROUP BY x HAVING count(*) >= {LEAST_FRAUDS}),
links AS (SELECT x, y FROM near WHERE x IN (FROM dense) AND y IN (FROM dense)),
reach(x, y) AS (SELECT x, y FROM links UNION SELECT r.x, l.y FROM reach r JOIN links l ON r.y = l.x),
spots AS (SELECT x, min(y) AS hotspot_id FROM reach GROUP BY x)
SELECT hotspot_id, count(*) AS fraud_count, count(DISTINCT cc_num) AS cards, count(DISTINCT merchant) AS merchants,
       coalesce(sum(amt) FILTER (NOT isnan(amt)), 0) AS total_amt, avg(merch_lat) AS mean_lat, avg(merch_long) AS mean_long
FROM frauds JOIN spots ON trans_num = x GROUP BY hotspot_id"""
