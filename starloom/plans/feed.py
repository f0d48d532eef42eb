"""The flat card-transaction feed: its layout, source order and cleaning.

The feed arrives as two logical CSV files, ``feed_test.csv`` first, then
``feed_train.csv``; within a file the blank-header row number rises. That
order decides which duplicate survives cleaning and which id a dimension
member gets, so it is carried as one packed bigint ``_ord``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.ordering import dense_rank_by, keep_first, packed_order, source_rank
from starloom.sources.csv import read_csv
from starloom.sources.publish import publish, read_version
from starloom.sources.tables import read_table
from starloom.session import materialize, new_folder

# The feed files in the order they are read.
FEED_FILES = ("feed_test.csv", "feed_train.csv")

# Feed columns in stored order with their types (src_file names the file a row came from).
FEED_TYPES = {
    "src_file": "string", "row_no": "bigint", "trans_date_trans_time": "timestamp_ntz",
    "cc_num": "bigint", "merchant": "string", "category": "string", "amt": "double",
    "first": "string", "last": "string", "gender": "string", "street": "string", "city": "string",
    "state": "string", "zip": "bigint", "lat": "double", "long": "double", "city_pop": "bigint",
    "job": "string", "dob": "date", "trans_num": "string", "unix_time": "bigint",
    "merch_lat": "double", "merch_long": "double", "is_fraud": "bigint",
}
FEED_COLUMNS = tuple(FEED_TYPES)

# Customer attributes copied into the customer dimension.
HOLDER_ATTRIBUTES = ("first", "last", "gender", "dob", "job", "street", "city", "state", "zip")

ORD = "_ord"
SOURCE_RANK = "source_rank"
EVENT_TIME = "trans_date_trans_time"


def with_source_order(feed: DataFrame, files: tuple[str, ...] = FEED_FILES) -> DataFrame:
    """Adds ``_ord``: file position in the read order, then row number.

    Feeds from ``read_feed_csv`` carry the position of their file; for others it
    follows from ``files``.
    """
    rank = F.col(SOURCE_RANK) if SOURCE_RANK in feed.columns else source_rank(F.col("src_file"), files)
    return feed.withColumn(ORD, packed_order(rank, F.col("row_no")))


def kept_rows(feed: DataFrame) -> DataFrame:
    """The first row per trans_num in source order, whole; keeps ``_ord``.

    Null trans_num values form one key, so only the first of them stays.
    """
    return keep_first(with_source_order(feed), ["trans_num"], [ORD])


def stored_kept_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows computed once and stored, for jobs that read them more than
    once (dimensions and facts of the same run)."""
    return materialize(kept_rows(load_feed(spark, tables_dir)), "kept_rows")


def number_kept(kept: DataFrame) -> DataFrame:
    """Cleaned layout: ``source_seq`` (1-based rank in source order) and every
    column but the row number; columns the feed layout does not know come last."""
    # The bucket counts need only the key and order columns of the kept rows.
    numbered = dense_rank_by(kept, ORD, "source_seq", store_input=False)
    more = [c for c in kept.columns if c not in (*FEED_COLUMNS, ORD, SOURCE_RANK)]
    cols = [*(c for c in FEED_COLUMNS if c != "row_no"), *more]
    return numbered.select(F.col("source_seq").cast("long"), *cols)


def clean(feed: DataFrame) -> DataFrame:
    """Keeps the first row per trans_num and drops the row number."""
    return number_kept(kept_rows(feed))


def write_clean(clean_df: DataFrame, root: str) -> DataFrame:
    """Writes the cleaned feed as Parquet in source order and reads it back."""
    spark = clean_df.sparkSession
    written = publish(spark, root, {"clean_feed": clean_df.sortWithinPartitions("source_seq")})
    return read_version(spark, written["clean_feed"])


def read_feed_csv(spark: SparkSession, paths: list[str], names: list[str] | None = None) -> DataFrame:
    """The feed from headed CSV files (or folders of parts), read in list order
    and bound by header name.

    ``src_file`` is ``names[i]`` for the i-th path, or the file's base name;
    columns a file lacks are null, and further columns stay as text.
    ``source_rank`` keeps the list position for cleaning. Text is cast by name to the feed types, so
    event times keep their wall clock whatever the session time zone.
    """
    raw = read_csv(spark, paths)
    if names:
        src = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("source_rank").cast("int"))
    else:
        src = F.element_at(F.split(F.col("source_file"), "/"), -1)
    cols = [src.alias("src_file")]
    for c, t in FEED_TYPES.items():
        if c != "src_file":
            src = F.col(f"`{c}`") if c in raw.columns else F.lit(None).cast("string")
            cols.append(src.try_cast(t).alias(c))
    more = [c for c in raw.columns if c not in (*FEED_TYPES, SOURCE_RANK, "source_file")]
    return raw.select(*cols, SOURCE_RANK, *more)


def load_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed table ``card_feed`` of a folder."""
    return read_table(spark, tables_dir, "card_feed")


def clean_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleans ``card_feed`` and publishes it as the ``clean_feed`` Parquet table."""
    root = out_dir or new_folder(spark, "clean_feed")
    return write_clean(clean(load_feed(spark, tables_dir)), root)


CLEAN_FEED_SQL = """
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY trans_num
           ORDER BY CASE src_file WHEN 'feed_test.csv' THEN 1 WHEN 'feed_train.csv' THEN 2 ELSE 3 END,
                    row_no) AS rn
  FROM card_feed
), kept AS (SELECT * FROM ordered WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY CASE src_file WHEN 'feed_test.csv' THEN 1
              WHEN 'feed_train.csv' THEN 2 ELSE 3 END, row_no) AS BIGINT) AS source_seq,
       src_file, trans_date_trans_time, cc_num, merchant, category, amt, "first", "last", gender,
       street, city, state, zip, lat, long, city_pop, job, dob, trans_num, unix_time, merch_lat,
       merch_long, is_fraud
FROM kept
"""

# Kept rows with their source order, the base of most queries below.
KEPT_SQL = """
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CASE src_file WHEN 'feed_test.csv' THEN 1 WHEN 'feed_train.csv' THEN 2 ELSE 3 END AS src_rank,
           row_number() OVER (PARTITION BY trans_num
             ORDER BY CASE src_file WHEN 'feed_test.csv' THEN 1 WHEN 'feed_train.csv' THEN 2 ELSE 3 END,
                      row_no) AS rn
    FROM card_feed) WHERE rn = 1
)"""
