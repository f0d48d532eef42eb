"""Counting rows of the same group inside a trailing time range, for groups of
any size and without emitting pairs of rows.

For a row at time t, the rows of its group with time in [t - width, t] number
``#(time <= t) - #(time < t - width)``. Both counts are as-of positions: the
query points (t, after equal times) and (t - width, before equal times) are
sorted into the group's rows with a distributed sort; the rows before a query
point, minus the query points before it, are the data rows before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ordering import rank_within

DATA, BEFORE_EQUAL, AFTER_EQUAL = 1, 0, 2


def count_within(df: DataFrame, group: Sequence[str], time_col: str, id_col: str, seconds: int,
                 out: str) -> DataFrame:
    """Adds ``out``: rows of the same group whose time lies in [t - seconds, t].

    ``id_col`` must be unique per row; rows with a null time are left out.
    """
    g = list(group)
    rows = df.where(F.col(time_col).isNotNull())
    keys = rows.select(*g, F.col(id_col).alias("_id"), F.col(time_col).alias("_t"))
    points = keys.select(*g, "_id", "_t", F.lit(DATA).alias("_kind")).unionByName(
        keys.select(*g, "_id", "_t", F.lit(AFTER_EQUAL).alias("_kind"))).unionByName(
        keys.select(*g, "_id", (F.col("_t") - F.expr(f"INTERVAL {int(seconds)} SECONDS")).alias("_t"),
                    F.lit(BEFORE_EQUAL).alias("_kind")))
    order = [F.col("_t"), F.col("_kind"), F.col("_id")]
    all_pos = rank_within(points, g, order, "_all")
    queries = all_pos.where(F.col("_kind") != DATA)
    ranked = rank_within(queries, g, order, "_q")
    before = ranked.select(*g, "_id", "_kind", (F.col("_all") - F.col("_q")).alias("_before"))
    hi = before.where(F.col("_kind") == AFTER_EQUAL).select(*g, "_id", F.col("_before").alias("_hi"))
    lo = before.where(F.col("_kind") == BEFORE_EQUAL).select(*g, "_id", F.col("_before").alias("_lo"))
    counts = hi.join(lo, [*g, "_id"]).select(*g, "_id", (F.col("_hi") - F.col("_lo")).cast("long").alias(out))
    keyed = counts.withColumnRenamed("_id", id_col)
    return rows.join(keyed, [*g, id_col])
