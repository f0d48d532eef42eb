"""Laws of the star build on the odd-row tables, and plan checks."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F
from starloom.plans.feed import clean, kept_rows, load_feed
from starloom.plans.star import customer_dimension, date_dimension, fact_table, merchant_dimension


def test_fact_rows_equal_kept_rows_and_keys_resolve(spark, odd):
    kept = kept_rows(load_feed(spark, odd))
    facts = fact_table(kept, customer_dimension(kept), merchant_dimension(kept))
    assert facts.count() == kept.count()
    assert facts.where(F.col("customer_id").isNull() | F.col("merchant_id").isNull()).count() == 0


def test_calendar_has_no_gaps_and_whole_years(spark, odd):
    days = date_dimension(kept_rows(load_feed(spark, odd))).select("full_date").collect()
    ds = sorted(r["full_date"] for r in days)
    assert all((b - a).days == 1 for a, b in zip(ds, ds[1:]))
    assert (ds[0].month, ds[0].day, ds[-1].month, ds[-1].day) == (1, 1, 12, 31)


def test_cleaning_twice_changes_nothing(spark, odd):
    once = clean(load_feed(spark, odd))
    again = once.withColumn("row_no", F.col("source_seq")).transform(
        lambda df: clean(df.select(*load_feed(spark, odd).columns)))
    cols = [c for c in once.columns if c != "source_seq"]
    assert once.select(cols).exceptAll(again.select(cols)).count() == 0
    assert again.count() == once.count()


def test_ids_do_not_depend_on_partition_counts(spark, odd):
    def ids(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        kept = kept_rows(load_feed(spark, odd).repartition(parts))
        c = {(r["cc_num"], r["customer_id"]) for r in customer_dimension(kept).collect()}
        m = {(r["merchant_name"], r["category"], r["merchant_id"]) for r in merchant_dimension(kept).collect()}
        return c, m
    try:
        assert ids(3) == ids(17)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_keep_first_limits_each_key_before_the_shuffle(spark, sf001):
    from starloom.operators.ordering import keep_first
    from starloom.plans.feed import ORD
    kept = kept_rows(load_feed(spark, sf001))
    for df in (kept, keep_first(kept.select("cc_num", ORD, "street"), ["cc_num"], [ORD])):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain("formatted")
        plan = out.getvalue()
        assert plan.count("WindowGroupLimit") >= 2 and "Partial" in plan
