"""Transactions released to outsiders, with holders hidden in groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.operators.ordering import lookup
from starloom.plans.feed import EVENT_TIME, KEPT_SQL, stored_kept_rows
from starloom.plans.star import CUSTOMER_CTE, customer_dimension
from starloom.session import materialize, new_folder
from starloom.sources.publish import publish, read_version

#: Fewest customers that may share what is released about them.
GROUP_SIZE = 5
#: What each level tells of a customer, from most to least: state, gender, and years per step of the birth year.
LEVELS = ((True, True, 1), (True, True, 10), (True, True, None), (False, True, 10), (False, False, None))


def released_customers(customers: DataFrame) -> DataFrame:
    """cc_num, level, and the attributes that at least ``GROUP_SIZE`` customers share, with their number.

    Each customer is released at the first level that hides it among others;
    whoever is left after the last level is missing.
    """
    keys, found = ["state", "gender", "birth_year"], []
    left = materialize(customers.select("cc_num", "state", "gender", F.year("dob").alias("year")), "customers")
    for level, (state, gender, years) in enumerate(LEVELS, 1):
        told = left.select("cc_num", F.lit(level).alias("level"), (F.col("state") if state else F.lit(None).cast("string")).alias("state"),
                           (F.col("gender") if gender else F.lit(None).cast("string")).alias("gender"),
                           (F.floor(F.col("year") / years) * years if years else F.lit(None)).cast("int").alias("birth_year"))
        groups = told.groupBy(*keys).agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= GROUP_SIZE)
        found.append(materialize(lookup(told, groups, {k: k for k in keys}, ["customers"]).where("customers is not null"), "released"))
        left = left.join(found[-1], "cc_num", "left_anti")
    return reduce(DataFrame.unionByName, found)


def anonymous_release(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the transactions with holder attributes so coarse that several customers share them, and no identifiers."""
    kept = stored_kept_rows(spark, tables_dir)
    holders = released_customers(customer_dimension(kept))
    table = lookup(kept.select("cc_num", date_key(F.col(EVENT_TIME)).alias("date_id"), "category", "amt", "is_fraud"), holders,
                   {"cc_num": "cc_num"}, ["level", "state", "gender", "birth_year", "customers"]).where("level is not null")
    columns = ("level", "state", "gender", "birth_year", "customers", "date_id", "category", "amt", "is_fraud")
    written = publish(spark, out_dir or new_folder(spark, "anonymous_release"), {"release": table.select(*columns)})
    return read_version(spark, written["release"])


def _levels_sql() -> str:
    steps, left = [], "holders"
    for i, (state, gender, years) in enumerate(LEVELS, 1):
        told = (f"{'state' if state else 'NULL'} AS state, {'gender' if gender else 'NULL'} AS gender, "
                f"{f'CAST(born // {years} * {years} AS INTEGER)' if years else 'CAST(NULL AS INTEGER)'} AS birth_year")
        steps.append(f"t{i} AS (SELECT cc_num, {told} FROM {left}),\n"
                     f"r{i} AS (SELECT * FROM (SELECT {i} AS level, *, count(*) OVER (PARTITION BY state, gender, birth_year) AS customers FROM t{i})\n"
                     f"       WHERE customers >= {GROUP_SIZE}),\n"
                     f"l{i} AS (SELECT * FROM {left} ANTI JOIN r{i} USING (cc_num))")
        left = f"l{i}"
    return ",\n".join(steps)


ANONYMOUS_RELEASE_SQL = f"""
WITH {KEPT_SQL}, {CUSTOMER_CTE},
holders AS (SELECT cc_num, state, gender, year(dob) AS born FROM dc),
{_levels_sql()},
r AS ({" UNION ALL ".join(f"SELECT * FROM r{i}" for i in range(1, len(LEVELS) + 1))})
SELECT level, r.state, r.gender, birth_year, customers,
       CAST(strftime(trans_date_trans_time, '%Y%m%d') AS INTEGER) AS date_id, category, amt, is_fraud
FROM kept JOIN r USING (cc_num)"""
