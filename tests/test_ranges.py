"""Trailing-range counts against a brute-force count."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from starloom.operators.ranges import count_within


def test_count_within_matches_brute_force(spark):
    rng = random.Random(2)
    base = datetime(2020, 1, 1)
    rows = []
    for g in range(4):
        for i in range(rng.randint(1, 300 if g == 0 else 40)):
            t = base + timedelta(seconds=rng.randint(0, 20000) // 7 * 7)
            rows.append((g, g * 10_000 + i, t if rng.random() > 0.05 else None))
    df = spark.createDataFrame(rows, "g long, id long, t timestamp_ntz").repartition(3)
    got = {r["id"]: r["n"] for r in count_within(df, ["g"], "t", "id", 600, "n").collect()}
    timed = [r for r in rows if r[2] is not None]
    assert set(got) == {r[1] for r in timed}
    for g, i, t in timed:
        want = sum(1 for h, _, u in timed if h == g and t - timedelta(seconds=600) <= u <= t)
        assert got[i] == want, (g, i)
