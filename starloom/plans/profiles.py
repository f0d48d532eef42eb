"""Profiles of the raw and cleaned feed: the questions one asks of a new feed
before modelling it (shape, types, missing values, duplicates, key
cardinality, categorical frequencies)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.nulls import is_missing
from starloom.operators import profile as P
from starloom.operators.ordering import head
from starloom.plans.feed import FEED_COLUMNS, FEED_TYPES, KEPT_SQL, ORD, kept_rows, load_feed, with_source_order

# The file name is where a row came from, not a feed column.
NOT_PROFILED = ("src_file",)
CATEGORICAL = ("merchant", "category", "gender", "city", "state", "is_fraud")
PROFILED = tuple(c for c in FEED_COLUMNS if c not in NOT_PROFILED)
CONTENT = tuple(c for c in PROFILED if c != "row_no")


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column count of the raw feed."""
    return P.table_shape(load_feed(spark, tables_dir), NOT_PROFILED)


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type and non-missing count of each feed column."""
    return P.schema_profile(load_feed(spark, tables_dir), NOT_PROFILED)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per feed column, NaN counted as missing."""
    return P.null_profile(load_feed(spark, tables_dir), NOT_PROFILED)


def head_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first rows of the combined raw feed in source order."""
    top = head(with_source_order(load_feed(spark, tables_dir)), n, [ORD])
    return top.select("position", *FEED_COLUMNS)


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness of trans_num, cc_num and the whole row in the raw feed."""
    feed = load_feed(spark, tables_dir)
    return P.key_uniqueness(feed, {"trans_num": ["trans_num"], "cc_num": ["cc_num"],
                                   "all_columns": list(CONTENT)})


def profile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary: rows, columns, missing cells, duplicate ids and rows,
    all from one aggregate pass over the feed."""
    feed = load_feed(spark, tables_dir)
    types = {f.name: f.dataType for f in feed.schema.fields}
    missing = [F.count_if(is_missing(F.col(c), types[c])) for c in PROFILED]
    one = feed.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[m.alias(f"_m{i}") for i, m in enumerate(missing)],
        (F.count_distinct("trans_num") + F.max(F.col("trans_num").isNull().cast("int"))).alias("_ids"),
        F.count_distinct(F.struct(*PROFILED)).alias("_rows"))
    cells = [F.col(f"_m{i}") for i in range(len(PROFILED))]
    dt = sum(1 for c in PROFILED if types[c].simpleString() in ("timestamp", "timestamp_ntz", "date"))
    return one.select(
        "total_rows", F.lit(len(PROFILED)).cast("int").alias("total_columns"),
        sum(cells[1:], cells[0]).cast("long").alias("missing_values"),
        sum([F.when(c > 0, 1).otherwise(0) for c in cells[1:]], F.when(cells[0] > 0, 1).otherwise(0))
        .cast("int").alias("null_columns"),
        (F.col("total_rows") - F.coalesce(F.col("_ids"), F.lit(0))).cast("long").alias("duplicate_keys"),
        (F.col("total_rows") - F.col("_rows")).cast("long").alias("duplicate_rows"),
        F.lit(dt).cast("int").alias("datetime_columns"))


def distinct_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct card numbers and transaction ids of the cleaned feed."""
    return P.distinct_counts(kept_rows(load_feed(spark, tables_dir)), ["cc_num", "trans_num"])


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of the categorical columns of the cleaned feed."""
    return P.value_counts(kept_rows(load_feed(spark, tables_dir)), CATEGORICAL)


# Reference SQL (DuckDB).
def _missing_sql(c: str) -> str:
    if FEED_TYPES[c] == "double":
        return f'count(*) FILTER (WHERE "{c}" IS NULL OR isnan("{c}"))'
    return f'count(*) FILTER (WHERE "{c}" IS NULL)'


TABLE_SHAPE_SQL = f"SELECT count(*) AS row_count, CAST({len(PROFILED)} AS INTEGER) AS column_count FROM card_feed"

_TYPE_COUNTS = {t: sum(1 for c in PROFILED if FEED_TYPES[c] == t) for t in set(FEED_TYPES[c] for c in PROFILED)}

SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{FEED_TYPES[c]}' AS type_name, "
    f"count(*) - {_missing_sql(c)} AS non_missing, CAST({_TYPE_COUNTS[FEED_TYPES[c]]} AS INTEGER) AS type_columns "
    f"FROM card_feed" for i, c in enumerate(PROFILED))

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS total_rows, {_missing_sql(c)} AS missing, "
    f"count(*) - {_missing_sql(c)} AS non_missing, "
    f"CASE WHEN count(*) > 0 THEN {_missing_sql(c)} / count(*) END AS missing_share FROM card_feed"
    for c in PROFILED)

HEAD_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY src_rank, row_no) AS INTEGER) AS position, {", ".join(f'"{c}"' for c in FEED_COLUMNS)}
FROM (SELECT *, CASE src_file WHEN 'feed_test.csv' THEN 1 WHEN 'feed_train.csv' THEN 2 ELSE 3 END AS src_rank
      FROM card_feed ORDER BY src_rank, row_no LIMIT 5)"""

_CONTENT_LIST = ", ".join(f'"{c}"' for c in CONTENT)
_PROFILED_LIST = ", ".join(f'"{c}"' for c in PROFILED)


def _uniqueness_sql(name: str, cols: str) -> str:
    return (f"SELECT '{name}' AS key_name, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_keys, "
            f"CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows, count(*) FILTER (WHERE n > 1) AS repeated_keys, "
            f"sum(n) = count(*) AS is_unique FROM (SELECT count(*) AS n FROM card_feed GROUP BY {cols})")


DUPLICATE_REPORT_SQL = " UNION ALL ".join([
    _uniqueness_sql("trans_num", "trans_num"), _uniqueness_sql("cc_num", "cc_num"),
    _uniqueness_sql("all_columns", _CONTENT_LIST)])

PROFILE_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM card_feed) AS total_rows, CAST({len(PROFILED)} AS INTEGER) AS total_columns,
       CAST(({" + ".join(_missing_sql(c) for c in PROFILED)}) AS BIGINT) AS missing_values,
       CAST(({" + ".join(f"CASE WHEN {_missing_sql(c)} > 0 THEN 1 ELSE 0 END" for c in PROFILED)}) AS INTEGER) AS null_columns,
       (SELECT count(*) FROM card_feed) - (SELECT count(*) FROM (SELECT DISTINCT trans_num FROM card_feed)) AS duplicate_keys,
       (SELECT count(*) FROM card_feed) - (SELECT count(*) FROM (SELECT DISTINCT {_PROFILED_LIST} FROM card_feed)) AS duplicate_rows,
       CAST(2 AS INTEGER) AS datetime_columns
FROM card_feed"""

DISTINCT_COUNT_SQL = f"""WITH {KEPT_SQL}
SELECT 'cc_num' AS column_name, count(DISTINCT cc_num) AS distinct_values, count(cc_num) AS rows_with_value FROM kept
UNION ALL
SELECT 'trans_num', count(DISTINCT trans_num), count(trans_num) FROM kept"""

VALUE_COUNTS_SQL = f"""WITH {KEPT_SQL},
pairs AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM kept" for c in CATEGORICAL)}),
counts AS (SELECT column_name, value, count(*) AS count FROM pairs WHERE value IS NOT NULL GROUP BY column_name, value)
SELECT column_name, value, count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER) AS rank
FROM counts"""
