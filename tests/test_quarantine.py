"""Quarantined rows agree with the validation report, rule by rule."""

from __future__ import annotations


def test_built_star_reconciles_with_its_feed(spark, odd):
    from starloom.plans.quality import star_load_reconciliation
    rows = {r["measure"]: r for r in star_load_reconciliation(spark, odd).collect()}
    assert set(rows) == {"rows", "cards", "merchant_pairs", "amount", "fraud", "dated_rows"}
    assert all(r["matches"] for r in rows.values()), rows


def test_amounts_of_any_size_add_up(spark):
    from math import fsum, inf, isnan
    from starloom.plans.quality import exact_amount_sum
    total = lambda amounts: exact_amount_sum(spark.createDataFrame([(a,) for a in amounts], "amt double").repartition(3), "amt").first()[0]
    large = [1e30] * 200 + [0.1, 0.2, -7.25, None, float("nan"), 0.0, 5e-324]
    assert total(large) == total(large[::-1]) == fsum(a for a in large if a is not None and not isnan(a))
    assert total([0.1] * 10) == 1.0 and total([1e300, -1e300, 3.5]) == 3.5 and total([-2.0 ** 60, 2.0 ** 60 - 256]) == -256
    assert total([inf, inf, 1.0]) == inf and isnan(total([inf, inf, -inf])) and total([None]) is None
