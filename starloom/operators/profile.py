"""Table profiles: shape, per-column types and missing values, distinct counts,
value frequencies and key uniqueness.

Every profile is one aggregate pass (or one grouped pass per key) whose result
is unpivoted with ``explode`` over an array of structs, so adding columns adds
work to one scan instead of one job per column.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.nulls import is_missing
from starloom.operators.ordering import rank_within


def type_name(dtype) -> str:
    """Lower-case SQL name of a Spark type ('bigint', 'timestamp_ntz', ...)."""
    return dtype.simpleString().lower()


def profiled_fields(df: DataFrame, exclude: Sequence[str] = ()):
    return [f for f in df.schema.fields if f.name not in exclude]


def table_shape(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """One row: ``row_count`` and ``column_count`` (columns not excluded)."""
    n = len(profiled_fields(df, exclude))
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(n).cast("int").alias("column_count"))


def missing_counts(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """One row per column: position, name, type, total rows and missing rows.

    Missing means null or, for a double, NaN.
    """
    fields = profiled_fields(df, exclude)
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count_if(is_missing(F.col(f"`{f.name}`"), f.dataType)).alias(f"_m{i}") for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i + 1).cast("int").alias("position"), F.lit(f.name).alias("column_name"),
                              F.lit(type_name(f.dataType)).alias("type_name"),
                              F.col("_total").alias("total_rows"), F.col(f"_m{i}").alias("missing"))
                     for i, f in enumerate(fields)])
    return one.select(F.explode(rows).alias("r")).select("r.*")


def schema_profile(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Per column: position, name, type, non-missing count and columns sharing the type."""
    fields = profiled_fields(df, exclude)
    tally = Counter(type_name(f.dataType) for f in fields)
    per_type = F.create_map(*[x for t, n in tally.items() for x in (F.lit(t), F.lit(n))])
    m = missing_counts(df, exclude)
    return m.select("position", "column_name", "type_name",
                    (F.col("total_rows") - F.col("missing")).alias("non_missing"),
                    per_type[F.col("type_name")].cast("int").alias("type_columns"))


def null_profile(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Per column: total rows, missing, non-missing and the missing share."""
    m = missing_counts(df, exclude)
    return m.select("column_name", "total_rows", "missing",
                    (F.col("total_rows") - F.col("missing")).alias("non_missing"),
                    F.when(F.col("total_rows") > 0, F.col("missing") / F.col("total_rows")).alias("missing_share"))


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: exact distinct non-null values and rows holding a value."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count_distinct(F.col(c)).alias(f"_d{i}"), F.count(F.col(c)).alias(f"_r{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").alias("distinct_values"),
                              F.col(f"_r{i}").alias("rows_with_value")) for i, c in enumerate(cols)])
    return one.select(F.explode(rows).alias("r")).select("r.*")


def as_text_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Unpivots columns into (column_name, value) with the value as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    return df.select(F.explode(pairs).alias("p")).select("p.*")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column and non-null value: its row count and its rank by count.

    Counts are combined map-side before the shuffle. Ranks order by count
    descending, ties by value in code-point order; a column with millions of
    distinct values is ranked by a distributed sort, not in one task.
    """
    counts = as_text_pairs(df, cols).where(F.col("value").isNotNull()).groupBy("column_name", "value").count()
    return rank_within(counts, ["column_name"], [F.desc("count"), F.col("value")], "rank").select(
        "column_name", "value", "count", F.col("rank").cast("int"))


def key_uniqueness(df: DataFrame, keys: dict[str, Sequence[str]]) -> DataFrame:
    """Per named key: total rows, distinct key values (null equals null),
    surplus rows, values held by several rows, and whether the key is unique."""
    frames = []
    for name, cols in keys.items():
        g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(g.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(F.col("_n") > 1).alias("repeated_keys")).select(F.lit(name).alias("key_name"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("key_name", "total_rows", "distinct_keys",
                      (F.col("total_rows") - F.col("distinct_keys")).alias("surplus_rows"),
                      "repeated_keys", (F.col("total_rows") == F.col("distinct_keys")).alias("is_unique"))
