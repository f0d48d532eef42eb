"""Merchant names that denote one business end up in one cluster."""

from __future__ import annotations

from starloom.plans.matching import cluster_names, match_key


def test_variants_cluster_and_strangers_do_not(spark):
    # Made-up merchant names: spelling variants of two businesses and one other.
    names = [("Café Rouge LLC", 10), ("Cafe Rouge", 3), ("CAFE ROUGE, Inc.", 1),
             ("Northwind Traders & Sons", 7), ("Northwind Tradres and Sons", 2), ("Northwind Traders Co", 1),
             ("Zed Inc", 4)]
    df = spark.createDataFrame(names, "merchant string, rows long")
    got = {r["merchant"]: r for r in cluster_names(df).collect()}
    cafe = {got[n]["cluster_id"] for n in ("Café Rouge LLC", "Cafe Rouge", "CAFE ROUGE, Inc.")}
    north = {got[n]["cluster_id"] for n in ("Northwind Traders & Sons", "Northwind Tradres and Sons",
                                            "Northwind Traders Co")}
    assert len(cafe) == 1 and len(north) == 1 and cafe != north
    assert got["Zed Inc"]["cluster_size"] == 1
    assert got["Cafe Rouge"]["canonical_name"] == "Café Rouge LLC"
    assert got["Cafe Rouge"]["cluster_size"] == 3


def test_one_letter_words_tell_branches_apart(spark):
    names = spark.createDataFrame([(f"Terminal {c}", 1) for c in "ABCD"] + [("Terminl A", 1)], "merchant string, rows long")
    got = {r["merchant"]: r["cluster_size"] for r in cluster_names(names).collect()}
    assert got == {"Terminal A": 2, "Terminl A": 2, "Terminal B": 1, "Terminal C": 1, "Terminal D": 1}


def test_match_key_drops_accents_case_punctuation_and_legal_forms(spark):
    df = spark.createDataFrame([("Émile & Søn, GmbH",)], "n string")
    assert df.select(match_key(df["n"]).alias("k")).first()["k"] == "emile søn"
