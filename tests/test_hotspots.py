"""Dense areas equal those found by comparing every point with every other."""

from __future__ import annotations

import math
import random

import pytest

from starloom.operators.density import dense_areas


def km(p, q):
    a, b, c, d = map(math.radians, (*p, *q))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def plain_areas(points, reach, least):
    near = {i: [j for j, q in enumerate(points) if km(p, q) <= reach] for i, p in enumerate(points)}
    dense = {i for i, others in near.items() if len(others) >= least}
    areas, left = set(), set(dense)
    while left:
        area, todo = set(), [left.pop()]
        while todo:
            i = todo.pop()
            area.add(i)
            found = left.intersection(near[i])
            left -= found
            todo += found
        areas.add(frozenset(area))
    return areas


def made_points():
    rng = random.Random(5)
    points = [(rng.uniform(30, 40), rng.uniform(-90, -80)) for _ in range(250)]  # sparse country
    points += [(rng.uniform(35, 35.2), rng.uniform(-85, -84.8)) for _ in range(150)]  # a town
    points += [(rng.uniform(35, 35.2), rng.uniform(-84.26, -84.1)) for _ in range(150)]  # another, about 49 km off
    points += [(10.0, 180.0)] * 3 + [(10.0, -180.0)] * 3 + [(10.0, -0.0), (10.0, 0.0)]  # date line, signed zeros
    points += [(90.0, rng.uniform(-180, 180)) for _ in range(6)] + [(-89.9, 60.0 * i) for i in range(5)]  # poles
    return points


@pytest.mark.parametrize("pairs_at_once", [1000, 4])
def test_equals_comparing_all_points(spark, pairs_at_once):
    points = made_points()
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id long, lat double, long double")
    got = {}
    for r in dense_areas(frame, "lat", "long", 50, 5, pairs_at_once).collect():
        got.setdefault(tuple(r.area), set()).add(r.id)
    want = plain_areas(points, 50, 5)
    assert len(want) > 3
    assert {frozenset(a) for a in got.values()} == want


def test_no_points(spark):
    assert dense_areas(spark.createDataFrame([], "lat double, long double"), "lat", "long", 50, 5).count() == 0
