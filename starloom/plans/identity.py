"""Cards that likely belong to one person: linked by a shared (last name,
birth date) or a shared (street, zip), compared after trimming outer white
space and lower-casing, and grouped transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.graph import component_sizes, connected_components
from starloom.plans.feed import KEPT_SQL, stored_kept_rows
from starloom.plans.quality import normal_form


def identity_keys(kept: DataFrame) -> DataFrame:
    """(cc_num, key) pairs: one key per non-null name-and-birth-date and street-and-zip."""
    name = F.when(F.col("last").isNotNull() & F.col("dob").isNotNull(),
                  F.concat_ws("\u0001", F.lit("name"), normal_form(F.col("last")), F.col("dob").cast("string")))
    place = F.when(F.col("street").isNotNull() & F.col("zip").isNotNull(),
                   F.concat_ws("\u0001", F.lit("place"), normal_form(F.col("street")), F.col("zip").cast("string")))
    keys = kept.select("cc_num", F.explode(F.array(name, place)).alias("key"))
    return keys.where(F.col("key").isNotNull()).distinct()


def identity_groups(kept: DataFrame) -> DataFrame:
    """One row per card with the smallest card of its group and the group size."""
    cards = kept.select("cc_num").where(F.col("cc_num").isNotNull())
    labels = connected_components(cards, identity_keys(kept), "cc_num", "key", "group_id")
    return component_sizes(labels, "group_id", "group_size").select("cc_num", "group_id", "group_size")


def customer_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of cards of the cleaned feed that likely belong to one person."""
    return identity_groups(stored_kept_rows(spark, tables_dir))


_NORM = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

CUSTOMER_IDENTITY_GROUPS_SQL = f"""WITH RECURSIVE {KEPT_SQL},
keys AS (
  SELECT DISTINCT cc_num, 'name|' || {_NORM.format(c='"last"')} || '|' || CAST(dob AS VARCHAR) AS k
  FROM kept WHERE "last" IS NOT NULL AND dob IS NOT NULL
  UNION
  SELECT DISTINCT cc_num, 'place|' || {_NORM.format(c='street')} || '|' || CAST(zip AS VARCHAR)
  FROM kept WHERE street IS NOT NULL AND zip IS NOT NULL),
links AS (SELECT DISTINCT a.cc_num AS x, b.cc_num AS y FROM keys a JOIN keys b ON a.k = b.k
          UNION SELECT DISTINCT cc_num, cc_num FROM kept WHERE cc_num IS NOT NULL),
reach(x, y) AS (SELECT x, y FROM links UNION SELECT r.x, l.y FROM reach r JOIN links l ON r.y = l.x)
SELECT x AS cc_num, min(y) AS group_id, count(DISTINCT y) AS group_size FROM reach GROUP BY x"""
