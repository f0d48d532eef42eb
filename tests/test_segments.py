"""Segments are right: every customer is nearest to the mean of its own."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starloom.plans import segments


def check(rows, expected: int):
    label = np.array([r.segment for r in rows])
    points = np.array([r.profile for r in rows])
    assert set(label) == set(range(1, expected + 1))
    centres = np.array([points[label == i].mean(0) for i in range(1, expected + 1)])
    d = np.linalg.norm(points[:, None] - centres[None], axis=2)
    own = d[np.arange(len(rows)), label - 1]
    assert (own <= d.min(1) * (1 + 1e-6) + 1e-12).all()
    assert np.allclose(own, [r.distance for r in rows], atol=1e-9)


@pytest.mark.parametrize("distinct, expected", [(200, 6), (4, 4), (1, 1)])
def test_no_point_is_nearer_to_another_centre(spark, distinct, expected):
    rng = random.Random(distinct)
    some = [[rng.random() for _ in range(3)] for _ in range(distinct)]
    made = spark.createDataFrame([(i, some[i % distinct]) for i in range(300)], "id long, profile array<double>")
    check(segments.segmented(made)[0].collect(), expected)


def test_customers_of_the_feed(spark, sf001):
    from starloom.plans.feed import kept_rows, load_feed
    shares, names = segments.profiles(kept_rows(load_feed(spark, sf001)))
    rows = segments.segmented(shares)[0].collect()
    check(rows, min(6, len({tuple(r.profile) for r in rows})))
    assert None in names and all(abs(sum(r.profile) - 1) < 1e-9 for r in rows)
    assert segments.segmented(shares.where("false"))[0].count() == 0
