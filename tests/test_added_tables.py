"""Small worked cases of the history, merge, feature and any-column CSV jobs."""

from __future__ import annotations

import csv
import io
from collections import defaultdict
from datetime import datetime

import pytest
from starloom.plans import fraud, history
from starloom.plans.merge import merge_star
from starloom.sources.tables import read_tables


def test_merging_a_merged_star_changes_nothing(spark, sf001):
    customers, merchants, facts = read_tables(spark, sf001, "wh_customer", "wh_merchant", "wh_transactions")
    once = merge_star(customers, merchants, facts)
    assert once["transactions"].count() + once["transactions_quarantine"].count() == facts.count()
    again = merge_star(once["customer"], once["merchant"], once["transactions"])
    for name in ("customer", "merchant", "transactions"):
        assert once[name].exceptAll(again[name]).isEmpty() and again[name].exceptAll(once[name]).isEmpty()
        assert name == "transactions" or again[f"{name}_quarantine"].isEmpty()


def test_ambiguous_ids_are_set_aside(spark):
    customers = spark.createDataFrame([(1, 10), (2, 10), (3, 20), (3, 10), (4, 20), (5, 30), (5, 30)],
                                      "customer_id long, cc_num long")
    merchants = spark.createDataFrame([(7, "a", None), (6, "a", None), (8, "a", "x")],
                                      "merchant_id long, merchant_name string, category string")
    facts = spark.createDataFrame([("t1", 2, 7), ("t2", 3, 7), ("t3", 4, 8), ("t4", None, 99), ("t5", 5, 6)],
                                  "trans_num string, customer_id long, merchant_id long")
    out = merge_star(customers, merchants, facts)
    assert sorted(map(tuple, out["transactions"].collect())) == [
        ("t1", 1, 6), ("t3", 4, 8), ("t4", None, 99), ("t5", 5, 6)]
    assert [tuple(r) for r in out["transactions_quarantine"].collect()] == [("t2", 3, 7)]
    assert sorted(map(tuple, out["customer"].collect())) == [(1, 10), (4, 20), (5, 30)]


def test_moving_back_starts_a_new_address_version(spark):
    day = lambda d, h=0: datetime(2020, 1, d, h)
    rows = [(1, day(1), 1, " Elm 1"), (1, day(1, 5), 2, "Elm 1 "), (1, day(3), 3, "Oak 2"), (1, day(3), 4, "Elm 1"),
            (1, day(9), 5, "Elm 1"), (1, None, 6, "Ash 3"), (1, day(4), 7, None)]
    kept = spark.createDataFrame([(*r, "X", "NY", 1) for r in rows],
                                 "cc_num long, trans_date_trans_time timestamp_ntz, _ord long, street string, "
                                 "city string, state string, zip long")
    got = history.address_versions(kept).orderBy("version").select("version", "street", "valid_from", "valid_to", "txn_count")
    assert [tuple(r) for r in got.collect()] == [
        (1, "Elm 1", day(1), day(3), 2), (2, "Oak 2", day(3), day(3), 1), (3, "Elm 1", day(3), None, 2)]


def test_features_use_only_earlier_rows_and_windows_include_their_start(spark):
    t = lambda d, h=0, us=0: datetime(2020, 3, d, h, 0, 0, us)
    # 8 March 2020 has 23 hours in New York; wall-clock windows must not notice.
    rows = [("a", t(1, 2), 10.0, 1), ("b", t(7, 5), 5.0, 0), ("c", t(8, 5), 7.0, 0), ("d", t(8, 5), float("nan"), 2),
            ("e", t(8, 5, 1), None, 0), ("f", t(31, 2), 1.0, 0), ("g", t(31, 2, 1), 1.0, None)]
    kept = spark.createDataFrame([(n, 1, "m", at, amt, f) for n, at, amt, f in rows],
                                 "trans_num string, cc_num long, merchant string, trans_date_trans_time timestamp_ntz, "
                                 "amt double, is_fraud long")
    got = {r.trans_num: r for r in fraud.fraud_features(kept).collect()}
    assert got["a"][2:8] == (0, 0.0, None, None, True, None)
    assert got["c"][2:8] == (1, 5.0, 7.5, 86400.0, False, 0.5)
    assert got["d"][2:8] == got["c"][2:8]
    assert got["e"][2:8] == (2, 7.0, 22 / 3, 1e-6, False, 1 / 3)
    assert got["f"].card_mean_30d == pytest.approx(22 / 3) and got["g"].card_mean_30d == pytest.approx(13 / 3)


def test_features_keep_rows_without_card_or_merchant(spark):
    at = lambda d: datetime(2020, 3, d)
    rows = [("a", None, "m", at(1), 1.0, 1), ("b", None, None, at(2), 2.0, 0), ("c", 1, None, at(3), 3.0, 0)]
    kept = spark.createDataFrame(rows, "trans_num string, cc_num long, merchant string, trans_date_trans_time timestamp_ntz, amt double, is_fraud long")
    got = {r.trans_num: (r.seconds_since_previous, r.merchant_fraud_rate) for r in fraud.fraud_features(kept).collect()}
    assert got == {"a": (None, None), "b": (86400.0, None), "c": (None, 0.0)}


def parsed_files(lines) -> list[dict]:
    """Records of CSV files held as lines, parsed one by one, test files first."""
    files = defaultdict(list)
    for r in sorted(lines.collect(), key=lambda r: (not r.file_name.startswith("test/"), r.file_name, r.line_no)):
        files[r.file_name].append(r.line)
    return [row for text in files.values() for row in csv.DictReader(io.StringIO("\n".join(text), newline=""))]
