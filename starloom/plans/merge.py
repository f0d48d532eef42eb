"""Merging members that a stored star holds under several ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.ordering import lookup
from starloom.session import materialize, new_folder
from starloom.sources.publish import publish, read_version
from starloom.sources.tables import read_tables


def surviving_ids(dim: DataFrame, id_col: str, natural: Sequence[str]) -> DataFrame:
    """Per stored id: ``survivor``, the smallest clear id of the same member, null
    where the id is ambiguous (it stands for more than one member)."""
    pairs = dim.where(F.col(id_col).isNotNull()).select(id_col, *natural).distinct()
    members = pairs.groupBy(id_col).agg(F.count(F.lit(1)).alias("_members"), F.first(F.struct(*natural)).alias("_m"))
    clear = members.where("_members = 1").select(id_col, "_m.*")
    smallest = clear.groupBy(*natural).agg(F.min(id_col).alias("survivor"))
    kept = lookup(clear, smallest, {c: c for c in natural}, ["survivor"]).select(id_col, "survivor")
    return kept.unionByName(members.where("_members > 1").select(id_col, F.lit(None).cast("long").alias("survivor")))


def split_dimension(dim: DataFrame, ids: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """The merged dimension, one row per surviving id, and the rows with ambiguous ids.

    Of several rows under a surviving id, the smallest by its columns stays.
    """
    known = dim.join(ids, id_col, "left")
    whole = F.struct(*dim.columns)
    merged = (known.where(F.col("survivor") == F.col(id_col)).groupBy("survivor").agg(F.min(whole).alias("_row"))
              .select("_row.*"))
    return merged, known.where(F.col("survivor").isNull()).select(*dim.columns)


def merge_star(customers: DataFrame, merchants: DataFrame, facts: DataFrame) -> dict[str, DataFrame]:
    """Merged dimensions, facts that point to surviving ids, and what is set aside as ambiguous.

    Ids that are null or have no dimension row stay. Merging the result again
    changes nothing.
    """
    dims = {"customer": (customers, "customer_id", ["cc_num"]),
            "merchant": (merchants, "merchant_id", ["merchant_name", "category"])}
    out, flagged = {}, facts
    for name, (dim, id_col, natural) in dims.items():
        ids = materialize(surviving_ids(dim, id_col, natural), f"{name}_ids")
        out[name], out[f"{name}_quarantine"] = split_dimension(dim, ids, id_col)
        new = ids.select(id_col, F.struct("survivor").alias(f"_{name}"))  # null: no dimension row
        flagged = lookup(flagged, new, {id_col: id_col}, [f"_{name}"])
    # Both outputs need the joined facts, so they are joined once.
    flagged = materialize(flagged, "facts_with_survivors")
    lost = [F.col(f"_{name}").isNotNull() & F.col(f"_{name}.survivor").isNull() for name in dims]
    survivors = {id_col: F.coalesce(F.col(f"_{name}.survivor"), F.col(id_col)) for name, (_, id_col, _) in dims.items()}
    out["transactions"] = flagged.where(~(lost[0] | lost[1])).withColumns(survivors).select(*facts.columns)
    out["transactions_quarantine"] = flagged.where(lost[0] | lost[1]).select(*facts.columns)
    return out


def warehouse_dimension_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merges the stored star's repeated customers and merchants; returns the facts with surviving ids."""
    star = merge_star(*read_tables(spark, tables_dir, "wh_customer", "wh_merchant", "wh_transactions"))
    written = publish(spark, out_dir or new_folder(spark, "warehouse_dimension_merge"), star)
    return read_version(spark, written["transactions"])


WAREHOUSE_DIMENSION_MERGE_SQL = """
WITH c AS (SELECT DISTINCT customer_id AS id, cc_num AS member FROM wh_customer),
m AS (SELECT DISTINCT merchant_id AS id, row(merchant_name, category) AS member FROM wh_merchant),
cb AS (SELECT id FROM c GROUP BY id HAVING count(*) > 1), mb AS (SELECT id FROM m GROUP BY id HAVING count(*) > 1),
cs AS (SELECT id, min(id) OVER (PARTITION BY member) AS survivor FROM c WHERE id NOT IN (SELECT id FROM cb)),
ms AS (SELECT id, min(id) OVER (PARTITION BY member) AS survivor FROM m WHERE id NOT IN (SELECT id FROM mb))
SELECT trans_num, coalesce(cs.survivor, customer_id) AS customer_id, coalesce(ms.survivor, merchant_id) AS merchant_id,
       date_id, trans_time, amt, is_fraud, merch_lat, merch_long
FROM wh_transactions LEFT JOIN cs ON customer_id = cs.id LEFT JOIN ms ON merchant_id = ms.id
WHERE NOT EXISTS (SELECT 1 FROM cb WHERE cb.id = customer_id) AND NOT EXISTS (SELECT 1 FROM mb WHERE mb.id = merchant_id)"""
