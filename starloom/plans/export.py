"""Building, exporting and loading the star schema in one run.

The feed is cleaned once and stored; every star table is built from that
stored copy, dimensions are written before the fact table looks ids up in
them, and the four tables become visible together through one commit record.
A stopped run leaves only uncommitted folders, which readers never see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import contract as K
from starloom.plans.feed import clean, load_feed, write_clean
from starloom.plans.star import date_dimension, fact_table, customer_dimension, merchant_dimension
from starloom.plans.warehouse import SPECS, validation_report
from starloom.session import materialize, new_folder
from starloom.sources import publish
from starloom.sources.csv import write_csv_version

STAR_TABLES = ("date", "merchant", "customer", "transactions")


def export_star(clean_df: DataFrame, root: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Writes the four star tables of a cleaned feed as headed CSV and commits them.

    Returns the tables as written, and as built. CSV cannot tell empty text from
    missing text, so ids are looked up in the stored tables, never in the CSV.
    """
    spark = clean_df.sparkSession
    built = {"date": date_dimension(clean_df), "merchant": merchant_dimension(clean_df, "source_seq"),
             "customer": customer_dimension(clean_df, "source_seq")}
    built = {n: materialize(df, f"star_{n}") for n, df in built.items()}
    built["transactions"] = materialize(fact_table(clean_df, built["customer"], built["merchant"]), "star_transactions")
    records = {n: write_csv_version(built[n], root, n) for n in STAR_TABLES}
    publish.commit(spark, root, [records[n] for n in STAR_TABLES])
    return {n: publish.read_version(spark, records[n]) for n in STAR_TABLES}, built


def build_and_export(spark: SparkSession, tables_dir: str, root: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Cleans ``card_feed`` once, stores it, and exports the star built from it."""
    stored_clean = write_clean(clean(load_feed(spark, tables_dir)), f"{root}/work")
    return export_star(stored_clean, f"{root}/star")


def star_schema_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Builds and writes date, merchant, customer and transactions; returns the
    written transactions table."""
    root = out_dir or new_folder(spark, "star_schema_export")
    written, _ = build_and_export(spark, tables_dir, root)
    return written["transactions"]


def load_if_valid(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Validates the star; writes the conformed tables only when every count is 0."""
    spark = next(iter(tables.values())).sparkSession
    report = validation_report(tables)
    # The report has one row per check (53): small, fixed-size metadata.
    rows = report.collect()
    if all(r["violations"] == 0 for r in rows):
        conformed = {n: K.conform(tables[n], SPECS[n]) for n in STAR_TABLES}
        publish.publish(spark, root, conformed)
    return spark.createDataFrame(rows, report.schema)


def warehouse_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, build, validate, and write conformed tables only if nothing fails."""
    root = out_dir or new_folder(spark, "warehouse_load")
    _, built = build_and_export(spark, tables_dir, f"{root}/export")
    return load_if_valid(built, f"{root}/conformed")
