"""Order-aware operators: dense ids, keep-first, running totals, head."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.operators.ordering import dense_rank_by, first_seen_ids, head, keep_first


def test_dense_ids_do_not_depend_on_partitioning(spark):
    orders = random.Random(3).sample(range(10_000_000), 3000)
    df = spark.createDataFrame([(o,) for o in orders], "o long")
    expected = {o: i + 1 for i, o in enumerate(sorted(orders))}
    for parts in (1, 7, 31):
        got = dense_rank_by(df.repartition(parts), "o", "id", width=4096).collect()
        assert {r["o"]: r["id"] for r in got} == expected


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=5000), min_size=0, max_size=60, unique=True),
       st.integers(min_value=1, max_value=64))
def test_dense_ids_are_one_to_n(spark, orders, width):
    df = spark.createDataFrame([(o,) for o in orders], "o long")
    got = sorted(r["id"] for r in dense_rank_by(df, "o", "id", width=width).collect())
    assert got == list(range(1, len(orders) + 1))


def test_keep_first_takes_the_whole_first_row_and_is_idempotent(spark):
    rows = [("a", 3, "late"), ("a", 1, None), ("b", 2, "x"), (None, 5, "n1"), (None, 4, "n0"), ("b", 9, "y")]
    df = spark.createDataFrame(rows, "k string, o long, v string")
    once = keep_first(df, ["k"], ["o"])
    assert {tuple(r) for r in once.collect()} == {("a", 1, None), ("b", 2, "x"), (None, 4, "n0")}
    assert {tuple(r) for r in keep_first(once, ["k"], ["o"]).collect()} == {tuple(r) for r in once.collect()}


def test_first_seen_ids_number_members_by_first_row(spark):
    rows = [("m2", None, 10), ("m1", "c", 11), ("m2", None, 12), ("m1", "d", 13), ("m1", "c", 1)]
    df = spark.createDataFrame(rows, "m string, c string, o long")
    got = {(r["m"], r["c"]): r["id"] for r in first_seen_ids(df, ["m", "c"], "o", "id").collect()}
    assert got == {("m1", "c"): 1, ("m2", None): 2, ("m1", "d"): 3}


def test_head_keeps_order_and_positions(spark):
    df = spark.createDataFrame([(i, f"r{i}") for i in (5, 3, 9, 1, 7, 2)], "o long, v string")
    got = head(df, 3, ["o"]).orderBy("position").collect()
    assert [(r["position"], r["o"]) for r in got] == [(1, 1), (2, 2), (3, 3)]
    assert head(df.where(F.col("o") > 8), 5, ["o"]).count() == 1


def test_rank_within_groups_by_a_global_sort(spark):
    from starloom.operators.ordering import rank_within
    rng = random.Random(11)
    rows = [(g, f"v{i:04d}", rng.randint(1, 5)) for g in ("a", "b", "c") for i in range(rng.randint(1, 400))]
    df = spark.createDataFrame(rows, "g string, v string, n long").repartition(5)
    got = {(r["g"], r["v"]): r["r"] for r in rank_within(df, ["g"], [F.desc("n"), F.col("v")], "r").collect()}
    for g in ("a", "b", "c"):
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        assert [got[(g, r[1])] for r in mine] == list(range(1, len(mine) + 1))
