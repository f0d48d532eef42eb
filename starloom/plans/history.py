"""Versioned dimensions: what the keep-first dimensions forget.

Addresses of card holders and spellings of merchant categories change while a
feed runs. These tables keep every version with where or when it held.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.as_of import latest_version
from starloom.operators.contract import TIME_PATTERN
from starloom.operators.ordering import ROW_BITS, lookup
from starloom.plans.feed import EVENT_TIME, KEPT_SQL, ORD, kept_rows, load_feed, stored_kept_rows
from starloom.plans.quality import normal_form, without_outer_space
from starloom.plans.star import CUSTOMER_CTE, customer_dimension
from starloom.session import materialize, new_folder
from starloom.sources.publish import publish, read_version
from starloom.sources.tables import read_tables

ADDRESS = ("street", "city", "state", "zip")


def merchant_category_versions(kept: DataFrame) -> DataFrame:
    """Spellings of merchant pairs whose set of category spellings differs between feed files.

    Rows are first counted per spelling and file, so only that small table is
    compared: a pair is reported when one of its spellings is missing in a file
    that holds the pair.
    """
    pair = ["merchant", "category_key"]
    used = kept.where(F.col("category").isNotNull()).withColumn("category_key", normal_form(F.col("category")))
    file = F.struct(F.shiftright(ORD, ROW_BITS).alias("rank"), "src_file")
    per_file = used.groupBy(*pair, "category", "src_file").agg(
        F.count(F.lit(1)).alias("_n"), F.min(ORD).alias("_first"), F.min(file).alias("_file"))
    files = per_file.groupBy(*pair).agg(F.count_distinct("src_file").alias("_pair_files"))
    spellings = per_file.groupBy(*pair, "category").agg(
        F.count(F.lit(1)).alias("_files"), F.min("_first").alias("_first"),
        F.min("_file").alias("_from"), F.max("_file").alias("_to"), F.sum("_n").alias("txn_count"))
    changed = (spellings.groupBy(*pair).agg(F.min("_files").alias("_least")).join(files, pair)
               .where((F.col("_pair_files") > 1) & (F.col("_least") < F.col("_pair_files"))).select(*pair))
    version = F.row_number().over(Window.partitionBy(*pair).orderBy("_first"))  # a few spellings a pair
    return spellings.join(changed, pair).select(
        *pair, "category", version.alias("version"), F.col("_from.src_file").alias("first_file"),
        F.col("_to.src_file").alias("last_file"), "txn_count")


def merchant_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of merchant pairs whose category spelling changes between feed files."""
    return merchant_category_versions(kept_rows(load_feed(spark, tables_dir)))


def _runs(rows: DataFrame, group: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Adds ``_run``: 1, 2, ... for every run of neighbours of a group with an equal ``value``."""
    w = Window.partitionBy(*group).orderBy(*order)
    changed = rows.withColumn("_new", (~F.lag(value).over(w).eqNullSafe(F.col(value))).cast("int"))
    return changed.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")


def address_versions(kept: DataFrame) -> DataFrame:
    """Where each card holder lived and from when to when (cc_num, version, address, validity, txn_count).

    Runs of equal addresses are found within each day of a card, then joined
    across days. A card with a third of the feed is so spread over its days, and
    only its runs, a few a day, come together.
    """
    address = F.struct(*[without_outer_space(F.col(c)).alias(c) if c != "zip" else F.col(c) for c in ADDRESS])
    rows = kept.dropna(subset=[EVENT_TIME, *ADDRESS]).select("cc_num", F.col(EVENT_TIME).cast("date").alias("_day"), address.alias("_address"),
                       F.struct(EVENT_TIME, ORD).alias("_start"))

    def spans(df: DataFrame, group: Sequence[str], count) -> DataFrame:
        return _runs(df, group, ["_start"], "_address").groupBy(*group, "_run").agg(
            F.min("_start").alias("_start"), F.min("_address").alias("_address"), count.alias("txn_count"))

    days = spans(rows, ["cc_num", "_day"], F.count(F.lit(1))).drop("_run")
    versions = spans(days, ["cc_num"], F.sum("txn_count"))
    start = F.col(f"_start.{EVENT_TIME}")
    return versions.select(
        "cc_num", F.col("_run").cast("int").alias("version"), "_address.*", start.alias("valid_from"),
        F.lead(start).over(Window.partitionBy("cc_num").orderBy("_run")).alias("valid_to"), "txn_count")


def customer_address_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the versioned addresses of the customer dimension's members."""
    kept = stored_kept_rows(spark, tables_dir)
    history = lookup(address_versions(kept), customer_dimension(kept), {"cc_num": "cc_num"}, ["customer_id"])
    table = history.select("customer_id", "version", *ADDRESS, "valid_from", "valid_to", "txn_count")
    written = publish(spark, out_dir or new_folder(spark, "customer_address_history"), {"customer_address": table})
    return read_version(spark, written["customer_address"])


def fact_time(date_id: Column, clock: Column) -> Column:
    """A yyyymmdd number and an HH:MM:SS text as one time; null if either is invalid."""
    day = F.when(date_id.cast("string").rlike("^[0-9]{8}$"), F.try_to_date(date_id.cast("string"), "yyyyMMdd"))
    return F.when(clock.rlike(TIME_PATTERN), F.concat_ws(" ", day.cast("string"), clock).try_cast("timestamp_ntz"))


def facts_with_address(facts: DataFrame, customers: DataFrame, versions: DataFrame) -> DataFrame:
    """Stored facts with the address version of their card holder at the time of the transaction.

    A customer id that is null, unknown or held by several cards gives no card. A
    transaction before the first version gets the first.
    """
    cards = customers.where("customer_id is not null").groupBy("customer_id").agg(F.min("cc_num").alias("cc_num"), F.max("cc_num").alias("_most"))
    timed = lookup(facts.select("trans_num", "customer_id", "amt", fact_time(F.col("date_id"), F.col("trans_time")).alias("event_time")),
                   cards.where("cc_num = _most"), {"customer_id": "customer_id"}, ["cc_num"])
    dated = latest_version(timed, versions, "cc_num", "event_time", "valid_from", "version", "_latest")
    dated = dated.withColumn("_latest", F.when(F.col("event_time").isNotNull(), F.coalesce("_latest", F.lit(1))))
    known = versions.select("cc_num", "version", F.col("version").alias("_latest"), "city", "state", "zip")
    return lookup(dated, known, {"cc_num": "cc_num", "_latest": "_latest"}, ["version", "city", "state", "zip"]).select(
        "trans_num", "customer_id", "cc_num", "event_time", "version", "city", "state", "zip", "amt")


def star_history_upgrade(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the versioned addresses of all cards, and the stored facts with the version that held at their time."""
    versions = materialize(address_versions(kept_rows(load_feed(spark, tables_dir))), "address_versions")
    facts = facts_with_address(*read_tables(spark, tables_dir, "wh_transactions", "wh_customer"), versions)
    written = publish(spark, out_dir or new_folder(spark, "star_history_upgrade"), {"customer_address": versions, "transactions": facts})
    return read_version(spark, written["transactions"])


MERCHANT_DIMENSION_HISTORY_SQL = f"""
WITH {KEPT_SQL},
k AS (SELECT *, lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category_key,
             {{'r': src_rank, 'f': src_file}} AS file FROM kept WHERE category IS NOT NULL),
sets AS (SELECT merchant, category_key, src_file, list_sort(list(DISTINCT category)) AS spellings
         FROM k GROUP BY ALL),
changed AS (SELECT merchant, category_key FROM sets GROUP BY ALL HAVING count(*) > 1 AND count(DISTINCT spellings) > 1)
SELECT merchant, category_key, category,
       CAST(row_number() OVER (PARTITION BY merchant, category_key ORDER BY min(src_rank * 1099511627776 + row_no))
            AS INTEGER) AS version,
       min(file).f AS first_file, max(file).f AS last_file, count(*) AS txn_count
FROM k SEMI JOIN changed USING (merchant, category_key) GROUP BY merchant, category_key, category"""

# Address versions of every card; needs KEPT_SQL.
ADDRESS_VERSIONS_CTE = f"""
a AS (SELECT cc_num, trans_date_trans_time AS t, src_rank, row_no, zip,
             {", ".join(f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS {c}" for c in ADDRESS[:3])}
      FROM kept WHERE trans_date_trans_time IS NOT NULL AND street IS NOT NULL AND city IS NOT NULL
                      AND state IS NOT NULL AND zip IS NOT NULL),
c AS (SELECT *, row(street, city, state, zip) IS DISTINCT FROM
                lag(row(street, city, state, zip)) OVER (PARTITION BY cc_num ORDER BY t, src_rank, row_no) AS new
      FROM a),
r AS (SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY cc_num ORDER BY t, src_rank, row_no
                                                ROWS UNBOUNDED PRECEDING) AS run FROM c),
v AS (SELECT cc_num, run, street, city, state, zip, min(t) AS valid_from, count(*) AS txn_count FROM r GROUP BY ALL)"""

CUSTOMER_ADDRESS_HISTORY_SQL = f"""
WITH {KEPT_SQL}, {CUSTOMER_CTE}, {ADDRESS_VERSIONS_CTE}
SELECT dc.customer_id, CAST(run AS INTEGER) AS version, v.street, v.city, v.state, v.zip, valid_from,
       lead(valid_from) OVER (PARTITION BY v.cc_num ORDER BY run) AS valid_to, txn_count
FROM v JOIN dc ON v.cc_num = dc.cc_num"""

STAR_HISTORY_UPGRADE_SQL = f"""
WITH {KEPT_SQL}, {ADDRESS_VERSIONS_CTE},
cards AS (SELECT customer_id, min(cc_num) AS cc_num FROM wh_customer GROUP BY customer_id HAVING min(cc_num) = max(cc_num)),
f AS (SELECT row_number() OVER () AS id, t.*, cc_num,
             CASE WHEN regexp_matches(trans_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
                  THEN try_strptime(CAST(date_id AS VARCHAR) || ' ' || trans_time, '%Y%m%d %H:%M:%S') END AS event_time
      FROM wh_transactions t LEFT JOIN cards USING (customer_id)),
m AS (SELECT id, coalesce(max(run) FILTER (valid_from <= event_time), 1) AS run
      FROM f JOIN v USING (cc_num) WHERE event_time IS NOT NULL GROUP BY id)
SELECT trans_num, customer_id, f.cc_num, event_time, CAST(v.run AS INTEGER) AS version, city, state, zip, amt
FROM f LEFT JOIN m USING (id) LEFT JOIN v ON v.cc_num = f.cc_num AND v.run = m.run"""
