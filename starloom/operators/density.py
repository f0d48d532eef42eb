"""Areas on the globe where points lie densely, whatever their shape.

Places are unit vectors, so neither poles nor the date line need care: two lie
within a distance exactly if the straight line between them is short enough.
Space is cut into cubes in which any two places are within that distance. A cube
with enough points is dense as a whole and belongs to one area, so crowded cubes
are never compared point by point. Their number is bounded by the globe's
surface, not by the data.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.geo import EARTH_RADIUS_KM
from starloom.operators.graph import star_labels
from starloom.session import materialize

AXES = ("x", "y", "z")
#: Cubes at most two apart can hold places within reach of each other.
STEPS = [s for s in itertools.product(range(-2, 3), repeat=3) if any(s)]
#: Two parts of cubes with at most this many pairs of places are compared place by place.
PAIRS = 1000


def _chord(km: float) -> float:
    return 2 * math.sin(km / (2 * EARTH_RADIUS_KM))


def _cube(km: float, level: int = 0) -> Column:
    """The cube of ``place``; each level halves the edges."""
    scale = 2 ** level * math.sqrt(3) / _chord(km)
    return F.struct(*[F.floor(F.col(f"place.{a}") * scale).alias(a) for a in AXES])


def _moved(cube: str, steps: list[tuple[int, ...]]) -> Column:
    return F.explode(F.array(*[F.struct(*[(F.col(f"{cube}.{a}") + d).alias(a) for a, d in zip(AXES, s)]) for s in steps]))


def _square(parts: list[Column]) -> Column:
    return sum((p * p for p in parts[1:]), parts[0] * parts[0])


def _within(km: float) -> Column:
    """Whether places ``p`` and ``q`` are within reach."""
    return _square([F.col(f"p.{a}") - F.col(f"q.{a}") for a in AXES]) <= _chord(km) ** 2


def with_cube(points: DataFrame, lat: str, long: str, km: float) -> DataFrame:
    """Adds ``place``, the unit vector of the coordinates, and ``cube``."""
    a, b = F.radians(lat), F.radians(long)
    # Adding 0.0 turns -0.0 into 0.0, so equal places are equal in every comparison.
    place = F.struct(*[(v + 0.0).alias(n) for n, v in zip(AXES, (F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a)))])
    return points.withColumn("place", place).withColumn("cube", _cube(km))


def dense_places(placed: DataFrame, km: float, least: int) -> DataFrame:
    """cube, place and ``full`` of all places with at least ``least`` points within ``km``, their own included.

    Only places in cubes with fewer points are compared with others: fewer than
    ``least`` for each cube, however crowded the cubes around them are.
    """
    places = materialize(placed.groupBy("cube", "place").agg(F.count(F.lit(1)).alias("n")), "places")
    cubes = places.groupBy("cube").agg(F.sum("n").alias("inside"))
    known = places.join(cubes, "cube")
    thin = known.where(F.col("inside") < least)
    around = (thin.select(F.col("cube").alias("own"), F.col("place").alias("p"), "inside", _moved("cube", STEPS).alias("cube"))
              .join(places.withColumnRenamed("place", "q"), "cube").where(_within(km))
              .groupBy("own", "p", "inside").agg(F.sum("n").alias("near")).where(F.col("near") + F.col("inside") >= least))
    return known.where(F.col("inside") >= least).select("cube", "place", F.lit(True).alias("full")).unionByName(
        around.select(F.col("own").alias("cube"), F.col("p").alias("place"), F.lit(False).alias("full")))


def _boxes(dense: DataFrame, km: float, level: int) -> DataFrame:
    """The parts of cubes at a level: the part they were cut from, number of places, and bounds."""
    bounds = [f(f"place.{a}").alias(a + end) for a in AXES for f, end in ((F.min, "0"), (F.max, "1"))]
    return (dense.groupBy(_cube(km, level).alias("part"), _cube(km, max(level - 1, 0)).alias("whole"))
            .agg(F.struct(F.count(F.lit(1)).alias("n"), *bounds).alias("box")))


def linked_cubes(dense: DataFrame, km: float, pairs_at_once: int = PAIRS) -> DataFrame:
    """(u, v) cubes of which two dense places are within ``km``.

    Bounds of the places decide most pairs of cubes. Pairs left open are compared
    place by place if small. Others are cut into parts, and those compared in turn,
    until one pair of parts is surely within reach or none can be.
    """
    level, links = 0, None
    boxes = materialize(_boxes(dense, km, level), "dense_boxes")
    half = [s for s in STEPS if s > (0, 0, 0)]
    pairs = (boxes.select(F.col("part").alias("a"), _moved("part", half).alias("b"))
             .join(boxes.select(F.col("part").alias("b")), "b").select(F.col("a").alias("u"), F.col("b").alias("v"), "a", "b"))
    while True:
        met = (pairs.join(boxes.select(F.col("part").alias("a"), F.col("box").alias("p")), "a")
               .join(boxes.select(F.col("part").alias("b"), F.col("box").alias("q")), "b"))
        ahead = [(F.col(f"p.{a}0") - F.col(f"q.{a}1"), F.col(f"q.{a}0") - F.col(f"p.{a}1")) for a in AXES]
        least = _square([F.greatest(i, j, F.lit(0.0)) for i, j in ahead])
        most = _square([F.greatest(-i, -j) for i, j in ahead])
        reach = _chord(km) ** 2
        met = materialize(met.where(least <= reach).select(
            "u", "v", "a", "b", (most <= reach).alias("sure"), (F.col("p.n") * F.col("q.n") <= pairs_at_once).alias("small")),
            "cube_pairs")
        sure = met.where("sure").select("u", "v").distinct()
        still = met.join(sure, ["u", "v"], "left_anti")
        place = dense.select("place", _cube(km, level).alias("part"))
        compared = (still.where("small").join(place.select(F.col("part").alias("a"), F.col("place").alias("p")), "a")
                    .join(place.select(F.col("part").alias("b"), F.col("place").alias("q")), "b")
                    .where(_within(km)).select("u", "v").distinct())
        found = materialize(sure.unionByName(compared), "cube_links")
        links = found if links is None else links.unionByName(found)
        large = still.where("not small").join(found, ["u", "v"], "left_anti")
        if large.isEmpty():
            return links
        level += 1
        boxes = materialize(_boxes(dense, km, level), "dense_boxes")
        parts = boxes.select("whole", "part")
        pairs = (large.select("u", "v", "a", "b").join(parts.toDF("a", "_a"), "a").join(parts.toDF("b", "_b"), "b")
                 .select("u", "v", F.col("_a").alias("a"), F.col("_b").alias("b")))


def dense_areas(points: DataFrame, lat: str, long: str, km: float, least: int, pairs_at_once: int = PAIRS) -> DataFrame:
    """The dense points with ``area``, equal for points of one area.

    A point is dense if at least ``least`` points, itself included, lie within
    ``km``. Dense points within ``km`` of each other share an area, transitively.
    Coordinates must be valid degrees. ``points`` is read twice.
    """
    placed = with_cube(points, lat, long, km)
    dense = materialize(dense_places(placed, km, least), "dense_places")
    labels = star_labels(linked_cubes(dense, km, pairs_at_once)).select(F.col("u").alias("cube"), F.col("v").alias("_first"))
    # A row per cube; only cubes that are not full list places, fewer than ``least``.
    cubes = dense.groupBy("cube").agg(F.first("full").alias("_full"), F.collect_list(F.when(~F.col("full"), F.col("place"))).alias("_places"))
    cubes = cubes.join(labels, "cube", "left").withColumn("area", F.coalesce("_first", "cube")).drop("_first")
    return (placed.join(cubes, "cube").where(F.col("_full") | F.array_contains("_places", F.col("place")))
            .drop("cube", "place", "_full", "_places"))
