"""A six-row feed in two CSV files, with every star value worked out by hand.

The second file repeats t2 with an earlier time: keep-first goes by file
position, so the Ghost merchant, card 999 and the year 2018 appear nowhere.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starloom.plans.feed import clean, read_feed_csv
from starloom.plans.star import build_star
from starloom.operators.profile import value_counts

# Made-up feed rows for the test.
FIRST = """,trans_date_trans_time,cc_num,merchant,category,amt,street,trans_num,is_fraud
0,2020-12-31 23:59:59,4000000000000000002,"Zed, Inc",travel,10.00,1 Old St,t1,0
1,2021-01-01 00:00:00,4000000000000000001,Acme,grocery,1.25,2 Elm St,t2,1
2,2020-02-29 08:05:09,4000000000000000002,Acme,travel,0.10,9 New St,t3,0
"""
SECOND = """,trans_date_trans_time,cc_num,merchant,category,amt,street,trans_num,is_fraud
0,2018-06-01 10:00:00,999,Ghost,misc,7.00,4 Ash St,t2,0
1,2019-12-30 12:00:00,300,"Zed, Inc",travel,5.25,3 Oak St,t4,0
2,2020-03-08 02:30:00,4000000000000000001,Acme,grocery,2.50,2 Elm St,t5,0
"""


@pytest.fixture(scope="module")
def star(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    paths = []
    for name, text in (("feed_test.csv", FIRST), ("feed_train.csv", SECOND)):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        paths.append(path)
    cleaned = clean(read_feed_csv(spark, paths))
    return cleaned, build_star(cleaned, "source_seq")


def test_cleaning_keeps_first_by_file_position(star):
    cleaned, _ = star
    rows = cleaned.orderBy("source_seq").collect()
    assert [r["trans_num"] for r in rows] == ["t1", "t2", "t3", "t4", "t5"]
    assert [r["source_seq"] for r in rows] == [1, 2, 3, 4, 5]
    assert rows[1]["merchant"] == "Acme" and rows[1]["cc_num"] == 4000000000000000001


def test_category_counts(star):
    cleaned, _ = star
    got = {r["value"]: (r["count"], r["rank"]) for r in value_counts(cleaned, ["category"]).collect()}
    assert got == {"travel": (3, 1), "grocery": (2, 2)}


def test_dimensions(star):
    _, t = star
    merchants = {r["merchant_id"]: (r["merchant_name"], r["category"]) for r in t["merchant"].collect()}
    assert merchants == {1: ("Zed, Inc", "travel"), 2: ("Acme", "grocery"), 3: ("Acme", "travel")}
    customers = {r["customer_id"]: (r["cc_num"], r["street"]) for r in t["customer"].collect()}
    assert customers == {1: (4000000000000000002, "1 Old St"), 2: (4000000000000000001, "2 Elm St"),
                         3: (300, "3 Oak St")}
    days = t["date"].agg(F.count(F.lit(1)).alias("n"), F.min("full_date").alias("lo"),
                         F.max("full_date").alias("hi")).first()
    assert (days["n"], str(days["lo"]), str(days["hi"])) == (1096, "2019-01-01", "2021-12-31")


def test_facts_and_calendar_rows(star):
    _, t = star
    facts = t["transactions"].join(t["date"], "date_id").select(
        "trans_num", "customer_id", "merchant_id", "date_id", "trans_time", "year", "quarter", "month_name",
        "week", "day_name").collect()
    got = {r["trans_num"]: tuple(r)[1:] for r in facts}
    assert got == {
        "t1": (1, 1, 20201231, "23:59:59", 2020, "Q4", "December", 53, "Thursday"),
        "t2": (2, 2, 20210101, "00:00:00", 2021, "Q1", "January", 53, "Friday"),
        "t3": (1, 3, 20200229, "08:05:09", 2020, "Q1", "February", 9, "Saturday"),
        "t4": (3, 1, 20191230, "12:00:00", 2019, "Q4", "December", 1, "Monday"),
        "t5": (2, 2, 20200308, "02:30:00", 2020, "Q1", "March", 10, "Sunday"),
    }
