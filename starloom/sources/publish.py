"""Publishing tables so readers never see a half-written or mixed set.

Every run writes each table into a folder of its own that did not exist
before, and only when all tables of the set are written does it write a
commit record naming them. Readers resolve the newest commit. A run stopped
midway leaves folders no commit names, which readers never see; earlier
versions stay untouched. Nothing here deletes or overwrites a path.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import run_id

COMMITS = "_commits"


def write_version(df: DataFrame, root: str, name: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> dict[str, str]:
    """Writes ``df`` into a new version folder of table ``name``; returns its record."""
    path = f"{root.rstrip('/')}/{name}/v-{run_id()}"
    df.write.format(fmt).options(**(options or {})).mode("errorifexists").save(path)
    return {"table": name, "path": path, "format": fmt,
            "options": json.dumps(options or {}), "schema": df.schema.json()}


def commit(spark: SparkSession, root: str, records: list[dict[str, str]]) -> str:
    """Makes the written versions current, all at once."""
    cid = run_id()
    fields = ("table", "path", "format", "options", "schema")
    rows = [F.struct(F.lit(cid).alias("commit_id"), *[F.lit(r[f]).alias(f) for f in fields]) for r in records]
    (spark.range(1).select(F.explode(F.array(*rows)).alias("r")).select("r.*")
     .write.mode("errorifexists").json(f"{root.rstrip('/')}/{COMMITS}/{cid}"))
    return cid


def current_record(spark: SparkSession, root: str, name: str) -> dict[str, str] | None:
    """The record of table ``name`` in the newest commit that names it."""
    schema = "commit_id string, table string, path string, format string, options string, schema string"
    try:
        log = spark.read.schema(schema).json(f"{root.rstrip('/')}/{COMMITS}/*")
    except Exception as exc:  # no commit yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    row = log.where(F.col("table") == name).orderBy(F.desc("commit_id")).first()
    return row.asDict() if row else None


def read_version(spark: SparkSession, rec: dict[str, str]) -> DataFrame:
    """Reads the version a record names, with its recorded schema."""
    schema = T.StructType.fromJson(json.loads(rec["schema"]))
    return (spark.read.format(rec["format"]).options(**json.loads(rec["options"]))
            .schema(schema).load(rec["path"]))


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a published table."""
    rec = current_record(spark, root, name)
    if rec is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return read_version(spark, rec)


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], fmt: str = "parquet",
            options: dict[str, str] | None = None) -> dict[str, dict[str, str]]:
    """Writes every table as a new version, then commits them together; returns
    the records, which read the committed versions without resolving the log."""
    records = {name: write_version(df, root, name, fmt, options) for name, df in tables.items()}
    commit(spark, root, list(records.values()))
    return records
