"""Cleaning and exporting feeds that differ from the usual two files."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.operators.graph import star_labels
from starloom.plans.export import export_star, load_if_valid
from starloom.plans.feed import FEED_TYPES, clean, read_feed_csv
from starloom.plans.matching import cluster_names
from starloom.plans.reports import valid_distance_km


def feed(spark, rows):
    """Made-up feed rows: given columns, all others null."""
    names = list(rows[0])
    df = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], names)
    return df.select(*[(F.col(c).cast(t) if c in names else F.lit(None).cast(t)).alias(c) for c, t in FEED_TYPES.items()],
                     *[c for c in names if c not in FEED_TYPES])


def test_empty_text_is_not_missing_in_an_export(spark, tmp_path):
    rows = [{"src_file": "feed_test.csv", "row_no": i, "trans_date_trans_time": "2020-01-01 00:00:00", "cc_num": 1,
             "merchant": "Shop", "category": c, "trans_num": str(i)} for i, c in enumerate(["", None, "", "toys", None])]
    written, built = export_star(clean(feed(spark, rows)), str(tmp_path))
    for facts in (written["transactions"], built["transactions"]):
        assert facts.count() == 5 and facts.where("merchant_id IS NULL").count() == 0
    report = load_if_valid(built, str(tmp_path / "load"))
    assert report.where("violations > 0").count() > 0  # null names are missing, and so are two categories


def test_files_keep_list_order_and_unknown_columns(spark, tmp_path):
    paths = []
    for name, amount in (("zeta", 1.0), ("alpha", 2.0), ("mid", 3.0)):
        path = str(tmp_path / name)
        spark.createDataFrame([(0, "same", amount, name), (1, name, amount, name)], "row_no long, trans_num string, amt double, shop_code string"
                              ).coalesce(1).write.option("header", True).csv(path)
        paths.append(path)
    got = clean(read_feed_csv(spark, paths)).orderBy("source_seq").collect()
    assert [(r["trans_num"], r["amt"], r["shop_code"]) for r in got] == [
        ("same", 1.0, "zeta"), ("zeta", 1.0, "zeta"), ("alpha", 2.0, "alpha"), ("mid", 3.0, "mid")]


def test_a_long_chain_is_one_component(spark):
    links = spark.range(499).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    labels = star_labels(links)
    assert labels.count() == 499 and labels.where("v != 0").count() == 0


def test_numbered_names_stay_apart_and_typos_join(spark):
    names = ["Bolin", "Bollin", *[f"Store {n}" for n in range(10000, 10005)]]
    got = cluster_names(spark.createDataFrame([(n, 1) for n in names], "merchant string, rows long")).collect()
    cluster = {r["merchant"]: r["cluster_id"] for r in got}
    assert cluster["Bolin"] == cluster["Bollin"] and len(set(cluster.values())) == 6


def test_places_off_the_globe_have_no_distance(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 1000.0, 0.0), (0.0, 0.0, 0.0, 181.0)],
                               "lat double, long double, merch_lat double, merch_long double")
    near, *off = [r[0] for r in df.select(valid_distance_km()).collect()]
    assert 111 < near < 112 and off == [None, None]
