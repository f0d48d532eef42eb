"""Incremental loads into a stored star: new cards, new merchant pairs, new
days and not-yet-loaded transactions, without touching stored rows or ids.

New members are found with anti joins against the stored dimension and
numbered after its largest id in first-seen order. Rerunning with the output
as the stored state adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import dates as D
from starloom.operators.ordering import dense_rank_by, keep_first, lookup
from starloom.plans.feed import EVENT_TIME, HOLDER_ATTRIBUTES, ORD, kept_rows, load_feed, stored_kept_rows
from starloom.plans.star import calendar, calendar_attributes
from starloom.session import new_folder
from starloom.sources.publish import publish, read_version
from starloom.sources.tables import read_table

CUSTOMER_COLUMNS = ("customer_id", "cc_num", *HOLDER_ATTRIBUTES)


def after_largest(new: DataFrame, stored: DataFrame, id_col: str, order: str, store_input: bool = True) -> DataFrame:
    """Numbers new members largest-stored-id + 1, 2, ... in ``order``."""
    top = stored.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("_top")).first()["_top"]
    ranked = dense_rank_by(new, order, "_rank", store_input=store_input)
    return ranked.withColumn(id_col, F.lit(top) + F.col("_rank")).drop("_rank")


def new_customers(kept: DataFrame, stored: DataFrame, store_input: bool = True) -> DataFrame:
    """Cards of the kept rows missing from the stored dimension, numbered after it."""
    firsts = keep_first(kept.select("cc_num", ORD, *HOLDER_ATTRIBUTES), ["cc_num"], [ORD])
    new = firsts.join(stored.select("cc_num"), "cc_num", "left_anti")
    return after_largest(new, stored, "customer_id", ORD, store_input).select(*CUSTOMER_COLUMNS)


def upsert_customers(kept: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored customer rows unchanged plus one row per new card."""
    added = new_customers(kept, stored)
    return stored.select(*CUSTOMER_COLUMNS).unionByName(added.select(*[F.col(c).cast(stored.schema[c].dataType)
                                                                       for c in CUSTOMER_COLUMNS]))


def incremental_customer_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Adds the feed's new cards to the stored customer dimension.

    Only the new rows are written (and committed); the result is the stored
    dimension followed by that addition, so the stored rows are never rewritten.
    """
    kept = kept_rows(load_feed(spark, tables_dir))
    stored = read_table(spark, tables_dir, "wh_customer")
    added = new_customers(kept, stored).select(*[F.col(c).cast(stored.schema[c].dataType) for c in CUSTOMER_COLUMNS])
    root = out_dir or new_folder(spark, "incremental_customer_upsert")
    written = publish(spark, root, {"customer": added})
    return stored.select(*CUSTOMER_COLUMNS).unionByName(read_version(spark, written["customer"]))


def new_merchants(kept: DataFrame, rows: DataFrame, stored: DataFrame, store_input: bool = True) -> DataFrame:
    """Merchant pairs of ``rows`` missing from the stored dimension, numbered after
    its largest id in the order of their first kept row."""
    s = stored.select(F.col("merchant_name").alias("_n"), F.col("category").alias("_c"))
    needed = rows.select("merchant", "category").distinct()
    cond = F.col("merchant").eqNullSafe(F.col("_n")) & F.col("category").eqNullSafe(F.col("_c"))
    missing = needed.join(s, cond, "left_anti")
    firsts = kept.groupBy("merchant", "category").agg(F.min(ORD).alias("_first"))
    fcond = missing["merchant"].eqNullSafe(firsts["merchant"]) & missing["category"].eqNullSafe(firsts["category"])
    ordered = missing.join(firsts, fcond).select(missing["merchant"].alias("merchant_name"),
                                                 missing["category"], firsts["_first"])
    return after_largest(ordered, stored, "merchant_id", "_first", store_input).select(
        "merchant_id", "merchant_name", "category")


def append_plan(kept: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """What an incremental load adds to a stored star: new facts, new customers,
    new merchant pairs, the days the new facts need, and quarantined rows.

    Only these additions are written; the stored tables stay as they are and
    grow by the committed parts, so an append never rewrites the stored facts.
    """
    loaded = tables["transactions"].select(F.col("trans_num").alias("_t")).where("_t IS NOT NULL").distinct()
    fresh = kept.where(F.col("trans_num").isNotNull()).join(loaded, F.col("trans_num") == F.col("_t"), "left_anti")
    stored_c = tables["customer"]
    added_customers = new_customers(kept, stored_c).select(
        *[F.col(c).cast(stored_c.schema[c].dataType) for c in CUSTOMER_COLUMNS])
    customers = stored_c.select(*CUSTOMER_COLUMNS).unionByName(added_customers)
    card_ids = customers.groupBy("cc_num").agg(F.min("customer_id").alias("customer_id"))
    added_merchants = new_merchants(kept, fresh, tables["merchant"])
    merchants = tables["merchant"].unionByName(added_merchants)
    pair_ids = merchants.groupBy("merchant_name", "category").agg(F.min("merchant_id").alias("merchant_id"))
    f = lookup(fresh, card_ids, {"cc_num": "cc_num"}, ["customer_id"])
    f = lookup(f, pair_ids, {"merchant": "merchant_name", "category": "category"}, ["merchant_id"])
    ts = F.col(EVENT_TIME)
    facts = f.select("trans_num", F.col("customer_id").cast("long"), F.col("merchant_id").cast("long"),
                     D.date_key(ts).alias("date_id"), F.when(ts.isNotNull(), D.time_of_day(ts)).alias("trans_time"),
                     "amt", "is_fraud", "merch_lat", "merch_long")
    years = facts.where(F.col("date_id").isNotNull()).agg(
        F.min(F.floor(F.col("date_id") / 10000)).alias("y0"), F.max(F.floor(F.col("date_id") / 10000)).alias("y1"))
    span = years.select(D.year_start(F.col("y0")).alias("s"), D.year_end(F.col("y1")).alias("e"))
    have = tables["date"].select(F.col("full_date").alias("_d")).distinct()
    new_days = calendar(span, "s", "e").join(have, F.col("full_date") == F.col("_d"), "left_anti")
    stored_date = tables["date"]
    new_days = calendar_attributes(new_days).select(*[F.col(c).cast(stored_date.schema[c].dataType)
                                                      for c in stored_date.columns])
    return {
        "transactions": facts,
        "customer": added_customers,
        "merchant": added_merchants,
        "date": new_days,
        "quarantine": kept.where(F.col("trans_num").isNull()).drop(ORD),
    }


def incremental_fact_append(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Appends the feed's not-yet-loaded transactions (and the members and days
    they need) to the stored star; returns the appended fact rows."""
    kept = stored_kept_rows(spark, tables_dir)
    tables = {n: read_table(spark, tables_dir, f"wh_{n}") for n in ("transactions", "customer", "merchant", "date")}
    root = out_dir or new_folder(spark, "incremental_fact_append")
    written = publish(spark, root, append_plan(kept, tables))
    return read_version(spark, written["transactions"])
