"""Approximate profiles stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from oracle import duck_rows
from starloom.plans.feed import KEPT_SQL
from starloom.plans.sketches import approx_amount_quantiles, approx_distinct_cards, approx_heavy_merchants

FOLDERS = ["sf001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_cards_within_five_percent(spark, folder, request):
    d = request.getfixturevalue(folder)
    _, exact = duck_rows(f"""WITH {KEPT_SQL}
        SELECT category, count(DISTINCT cc_num) FROM kept WHERE category IS NOT NULL GROUP BY 1
        UNION ALL SELECT NULL, count(DISTINCT cc_num) FROM kept""", d)
    got = {r["category"]: r["approx_cards"] for r in approx_distinct_cards(spark, d).collect()}
    assert set(got) == {c for c, _ in exact}
    for c, n in exact:
        assert abs(got[c] - n) <= 0.05 * n, (c, got[c], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_bracket_the_rank(spark, folder, request):
    d = request.getfixturevalue(folder)
    _, rows = duck_rows(f"""WITH {KEPT_SQL}
        SELECT category, amt FROM kept WHERE amt IS NOT NULL AND NOT isnan(amt)""", d)
    by_cat = {}
    for c, a in rows:
        by_cat.setdefault(c, []).append(a)
    got = {r["category"]: r for r in approx_amount_quantiles(spark, d).collect()}
    assert set(got) == set(by_cat)
    for c, vals in by_cat.items():
        n = len(vals)
        assert got[c]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = got[c][col]
            below = sum(v < x for v in vals) / n
            at_most = sum(v <= x for v in vals) / n
            assert below - 0.01 <= q <= at_most + 0.01, (c, q, x)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_merchants(spark, folder, request):
    d = request.getfixturevalue(folder)
    _, rows = duck_rows(f"WITH {KEPT_SQL} SELECT merchant, count(*) FROM kept GROUP BY 1", d)
    total = sum(n for _, n in rows)
    exact = {m: n for m, n in rows}
    got = {r["merchant"]: r["est_count"] for r in approx_heavy_merchants(spark, d).collect()}
    for m, n in exact.items():
        if n >= 0.01 * total:
            assert m in got
        if n < 0.009 * total:
            assert m not in got
    for m, est in got.items():
        assert math.isclose(est, exact[m], abs_tol=0.001 * total)
