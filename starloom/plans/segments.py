"""Customer segments by what customers buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.ordering import lookup
from starloom.plans.feed import stored_kept_rows
from starloom.plans.quality import normal_form
from starloom.plans.star import customer_dimension
from starloom.session import materialize, new_folder
from starloom.sources.publish import publish, read_version

SEGMENTS = 6
#: A customer moves only to a centre that is nearer by this share, so rounding never keeps it moving.
NEARER = 1e-9


def profiles(kept: DataFrame) -> tuple[DataFrame, list[str]]:
    """cc_num and ``profile``, the share of its rows in each category; and the categories.

    Categories that differ in case or outer space are one; missing ones are one of their own.
    """
    rows = kept.select("cc_num", F.coalesce(F.concat(F.lit("="), normal_form(F.col("category"))), F.lit("")).alias("category"))
    names = sorted(r[0] for r in rows.select("category").distinct().collect())  # one name per category
    shares = [F.count_if(F.col("category") == c) / F.count(F.lit(1)) for c in names]
    return rows.groupBy("cc_num").agg(F.array(*shares).alias("profile")), [c[1:] if c else None for c in names]


def _distance(centre: list[float]) -> Column:
    gaps = F.zip_with("profile", F.array(*map(F.lit, centre)), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x))


def segmented(points: DataFrame, count: int = SEGMENTS) -> tuple[DataFrame, list[list[float]]]:
    """``points`` (with ``profile``) in ``segment`` 1, 2, ..., each with its ``distance`` to the segment's centre.

    Segments begin at profiles far from each other. Then every point moves to the
    nearest centre and centres to the mean of their points, until no point is nearer
    to another centre. A segment that loses all points begins anew at the point
    farthest from its centre. With fewer distinct profiles there are fewer segments.
    """
    points = materialize(points, "profiles")
    first = points.agg(F.min("profile")).first()[0]
    centres = [first] if first is not None else []
    while 0 < len(centres) < count:
        nearest = F.least(*[_distance(c) for c in centres], F.lit(float("inf")))
        far = points.agg(F.max(F.struct(nearest.alias("d"), "profile"))).first()[0]
        if far.d == 0:
            break
        centres.append(far.profile)
    if not centres:
        return points.withColumns({"segment": F.lit(1), "distance": F.lit(0.0)}), []
    now = points.withColumn("segment", F.lit(0))
    while True:
        own = F.get("d", F.col("segment") - 1)
        measured = now.withColumn("d", F.array(*[_distance(c) for c in centres]))
        moves = own.isNull() | (F.array_min("d") < own * (1 - NEARER))
        segment = F.when(moves, F.array_position("d", F.array_min("d"))).otherwise(F.col("segment")).cast("int")
        moved = materialize(measured.select(*points.columns, segment.alias("segment"), moves.alias("moved"), F.array_min("d").alias("away")), "segments")
        means = [F.avg(F.col("profile")[i]) for i in range(len(centres[0]))]
        found = {r.segment: r for r in moved.groupBy("segment").agg(
            F.array(*means).alias("mean"), F.max("moved").alias("moved"), F.max(F.struct("away", "profile")).alias("far")).collect()}
        now = moved.drop("moved", "away")
        if len(found) == len(centres) and not any(r.moved for r in found.values()):
            break
        farthest = max((r.far for r in found.values()), key=lambda f: f.away).profile
        lost = next((i for i in range(1, len(centres) + 1) if i not in found), None)
        centres = [farthest if i == lost else found[i].mean if i in found else centres[i - 1] for i in range(1, len(centres) + 1)]
    return measured.select(*points.columns, "segment", F.get("d", F.col("segment") - 1).alias("distance")), centres


def customer_segments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Divides the customers by the categories they buy in, and writes the segments and their centres."""
    kept = stored_kept_rows(spark, tables_dir)
    shares, names = profiles(kept)
    found, centres = segmented(lookup(shares, customer_dimension(kept), {"cc_num": "cc_num"}, ["customer_id"]))
    rows = [(i, name, share) for i, centre in enumerate(centres, 1) for name, share in zip(names, centre)]
    written = publish(spark, out_dir or new_folder(spark, "customer_segments"), {
        "segments": found.select("customer_id", "segment", "distance"),
        "centres": spark.createDataFrame(rows, "segment int, category string, share double")})
    return read_version(spark, written["segments"])
