"""Incremental loads: new ids follow the largest stored id, and a rerun on the
output adds nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.plans.feed import kept_rows, load_feed
from starloom.plans.incremental import append_plan, upsert_customers
from starloom.sources.tables import read_table


def test_upsert_numbers_after_the_largest_id_and_is_stable(spark, odd):
    kept = kept_rows(load_feed(spark, odd))
    stored = read_table(spark, odd, "wh_customer")
    merged = upsert_customers(kept, stored)
    top = stored.agg(F.max("customer_id")).first()[0]
    added = merged.join(stored.select("cc_num"), "cc_num", "left_anti").select("customer_id").collect()
    assert sorted(r[0] for r in added) == list(range(top + 1, top + 1 + len(added)))
    assert merged.count() == stored.count() + len(added)
    assert upsert_customers(kept, merged).count() == merged.count()


def test_fact_append_rerun_appends_nothing(spark, odd):
    kept = kept_rows(load_feed(spark, odd))
    tables = {n: read_table(spark, odd, f"wh_{n}") for n in ("transactions", "customer", "merchant", "date")}
    first = append_plan(kept, tables)
    grown = {n: tables[n].unionByName(first[n]) for n in ("transactions", "customer", "merchant", "date")}
    assert first["transactions"].count() > 0
    second = append_plan(kept, grown)
    assert second["transactions"].count() == 0
    assert second["customer"].count() == 0 and second["merchant"].count() == 0 and second["date"].count() == 0
    facts = first["transactions"]
    assert facts.where(F.col("customer_id").isNull() | F.col("merchant_id").isNull()).count() == 0
