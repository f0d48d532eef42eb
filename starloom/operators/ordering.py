"""Order-aware operators.

Spark keeps no row order, but which duplicate survives and which id a
dimension member gets both depend on it. These operators take the order as
explicit columns and never move a whole table, key or group into one task:

* ``keep_first`` ranks within each key with ``row_number() == 1``; Spark plans a
  partial group limit before the shuffle, so a key holding a third of all rows
  sends at most one row per input partition across the network.
* ``dense_rank_by`` numbers rows 1..N in a global order without a global
  window: rows are bucketed by order value, ranked inside each bucket, and
  shifted by the row counts of all earlier buckets.
* ``rank_within`` ranks rows inside groups of any size by any order: a
  distributed sort is written once and positions come from file offsets.

The only windows without a partition run over tables with one row per bucket,
per written file or per metadata item, whose size the configuration bounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import materialize, new_folder

# Bits reserved for the row number inside one source in a packed order key.
ROW_BITS = 40

# Order values per ranking bucket: the most rows one ranking task holds.
BUCKET_ROWS = 1 << 20


def source_rank(c: Column, sources: Sequence[str]) -> Column:
    """1-based position of a source name in the given list; unknown names last."""
    pos = F.array_position(F.array(*[F.lit(s) for s in sources]), c)
    return F.when(pos > 0, pos).otherwise(F.lit(len(sources) + 1)).cast("long")


def packed_order(rank: Column, row_no: Column) -> Column:
    """One sortable bigint from a source rank and a row number below 2**40."""
    return F.shiftleft(rank.cast("long"), ROW_BITS) + row_no.cast("long")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The whole first row per key in the given order; null keys form one key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first_rn", F.row_number().over(w)).where("_first_rn = 1").drop("_first_rn")


def dense_rank_by(df: DataFrame, order: str, out: str, width: int = BUCKET_ROWS,
                  store_input: bool = True) -> DataFrame:
    """Adds ``out`` = 1..N following the integer column ``order`` (unique per row).

    Rows are grouped into buckets of ``width`` consecutive order values, so a
    bucket never holds more than ``width`` rows. Each bucket is ranked on its
    own; the running count of all earlier buckets (one row per bucket) is added.
    The result does not depend on how ``df`` is partitioned. The input is read
    twice (ranks and bucket counts), so by default it is written once and read
    back; with ``store_input=False`` the count branch recomputes it, which is
    cheaper when that branch needs only a few narrow columns of a wide input.
    """
    source = materialize(df, "ranked_input") if store_input else df
    bucketed = source.withColumn("_bucket", F.floor(F.col(order) / width))
    offsets = (
        bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
        .select("_bucket", "_offset")
    )
    ranked = bucketed.withColumn("_pos", F.row_number().over(Window.partitionBy("_bucket").orderBy(order)))
    return (
        ranked.join(offsets, "_bucket")
        .withColumn(out, (F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_bucket", "_pos", "_offset")
    )


def number_metadata(df: DataFrame, order: Sequence[str], out: str) -> DataFrame:
    """Numbers 1..N a small metadata table (one row per file or layout) in order."""
    return df.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("long"))


def first_seen_ids(df: DataFrame, members: Sequence[str], order: str, id_col: str) -> DataFrame:
    """Distinct member tuples numbered 1..N by the order of their first row.

    The per-member minimum is a hash aggregate with map-side combining, so a
    member holding most rows costs one row per input partition.
    """
    firsts = df.groupBy(*members).agg(F.min(order).alias("_first"))
    return dense_rank_by(firsts, "_first", id_col).drop("_first")


def distinct_rows(df: DataFrame, cols: Sequence[str], order: str, first_col: str = "first_seen") -> DataFrame:
    """Distinct rows of a projection with the order value of their first row."""
    return df.groupBy(*cols).agg(F.min(order).alias(first_col))


def head(df: DataFrame, n: int, order: Sequence[str], position: str = "position") -> DataFrame:
    """The first n rows in the given order, with their 1-based position."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def ordered_union(frames: Sequence[DataFrame], rank_col: str = "source_rank") -> DataFrame:
    """UNION ALL aligned by column name, tagging each input with its list position."""
    tagged = [f.withColumn(rank_col, F.lit(i + 1).cast("long")) for i, f in enumerate(frames)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def lookup(fact: DataFrame, dim: DataFrame, on: dict[str, str], take: Sequence[str]) -> DataFrame:
    """Left join attaching ``take`` columns of ``dim``; keys compare null-safe.

    ``on`` maps fact columns to dimension columns. The dimension side is
    re-projected under fresh names so self-joins of a table with a dimension
    derived from it stay unambiguous. Spark picks the algorithm: adaptive
    execution broadcasts the dimension when its measured size is small and
    otherwise sort-merge joins, splitting skewed keys of the fact side.
    """
    keys = [f"_lk{i}" for i in range(len(on))]
    d = dim.select(*[F.col(c).alias(k) for k, c in zip(keys, on.values())], *take)
    cond = reduce(lambda a, b: a & b, [F.col(f).eqNullSafe(F.col(k)) for f, k in zip(on.keys(), keys)])
    return fact.join(d, cond, "left").drop(*keys)


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """Adds ``out`` = 1-based rank of each row within its ``group`` by ``order``
    (unique within a group), for groups of any size.

    The rows are sorted globally (range-partitioned, so balanced) and written
    once; a row's global position is the row count of the files before its own
    plus its index in the file. Only one row per file and one per group are
    ever gathered, so no task holds a whole group.
    """
    spark = df.sparkSession
    path = new_folder(spark, "work/sorted")
    df.orderBy(*[F.col(g) for g in group], *order).write.mode("errorifexists").parquet(path)
    back = spark.read.schema(df.schema).parquet(path).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = (back.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_offset", F.coalesce(F.sum("_n").over(
                 Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .select("_file", "_offset"))
    # One row per written file: bounded by the number of sort partitions.
    pos = back.join(F.broadcast(files), "_file").withColumn("_pos", F.col("_offset") + F.col("_row"))
    starts = pos.groupBy(*group).agg(F.min("_pos").alias("_start"))
    return (pos.join(starts, list(group)).withColumn(out, (F.col("_pos") - F.col("_start") + 1).cast("long"))
            .drop("_file", "_row", "_offset", "_pos", "_start"))
