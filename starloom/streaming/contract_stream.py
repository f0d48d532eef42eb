"""The contract report of a fact table, kept up to date while facts stream in.

Each row is checked once, when it arrives. The state store remembers how often each
primary key came, so a key that comes again, however much later, also makes a
violation of its first row. A batch adds what it changed to the report before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.contract import TableSpec, flagged_rows
from starloom.session import state_stores
from starloom.streaming.ledger import BatchLedger

# Counts so far. Position 0 counts the keys that came once, 1 and on the violations of the other rules, and the last all rows.
COUNTS_SCHEMA = "position int, counted long"


def running_counts(rows: DataFrame, rules: int) -> DataFrame:
    """Streaming aggregate: how many rows came so far of each key (position 0), of each of
    ``rules`` broken rules (from 1), and in all (last).

    ``single`` is by how much the batch changes the number of keys that came once.
    A key of earlier batches had come once if all its rows but the first are of
    this batch: then their times add up to the most that they can.
    """
    group = lambda position, key=None: F.struct(F.lit(position).alias("position"), F.lit(None).cast(rows.schema["key"].dataType).alias("key")
                                                if key is None else F.col(key).alias("key"))
    broken = [F.when(F.col(f"r{i}") == 1, group(i + 1)) for i in range(rules)]
    groups = F.explode(F.array_compact(F.array(group(0, "key"), group(rules + 1), *broken))).alias("g")
    time = F.col("time")
    counts = (rows.select(groups, F.unix_millis(F.current_timestamp()).alias("time")).groupBy("g.position", "g.key")
              .agg(F.count(F.lit(1)).alias("n"), F.min(time).alias("first"), F.max(time).alias("last"),
                   F.sum(time.cast("decimal(20,0)")).alias("times")))
    n, first, last = F.col("n"), F.col("first"), F.col("last")
    single = (F.when(F.col("key").isNull(), 0).when(first == last, (n == 1).cast("int"))
              .when(F.col("times") == first + (n - 1).cast("decimal(20,0)") * last, -1).otherwise(0))
    return counts.select("position", "n", single.alias("single"))


def contract_report(spark: SparkSession, landing: str, schema: T.StructType, out_dir: str, spec: TableSpec, tables: dict[str, DataFrame],
                    specs: dict[str, TableSpec], max_files_per_trigger: int = 1) -> DataFrame:
    """Checks all facts landed so far and returns check_name, column_name and violations, zeros kept.

    Calling it again with the same ``out_dir`` goes on where it stopped; a batch that
    runs again is not counted twice.
    """
    facts = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    rows, rules = flagged_rows(facts, spec, tables, specs)
    rules = [("primary_key", spec.primary_key.name), *rules]
    ledger = BatchLedger(spark, f"{out_dir}/ledger")

    every = len(rules)

    def run(batch: DataFrame, batch_id: int) -> None:
        if ledger.committed(batch_id):
            return
        added = batch.groupBy("position").agg(F.sum("single").alias("single"), F.max("n").alias("n")).select(
            "position", F.when(F.col("position") == 0, F.col("single")).otherwise(F.col("n")).alias("counted"))
        both = ledger.read("counts", COUNTS_SCHEMA, latest_only=True).unionByName(added).groupBy("position")
        counts = both.agg(F.sum("counted").alias("sum"), F.max("counted").alias("max")).select(
            "position", F.when(F.col("position") == 0, F.col("sum")).otherwise(F.col("max")).alias("counted"))
        ledger.append(batch_id, {"counts": counts}, ("counts",))

    with state_stores(spark):
        query = (running_counts(rows, every - 1).writeStream.outputMode("update")
                 .option("checkpointLocation", f"{out_dir}/_checkpoints/contract").foreachBatch(run).trigger(availableNow=True).start())
    query.awaitTermination()
    names = reduce(DataFrame.unionByName, [spark.range(1).select(
        F.lit(i).alias("position"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"))
        for i, (check, column) in enumerate(rules)])
    # All rows but those whose key came once break the key.
    position, counted = F.col("position"), F.col("counted")
    found = ledger.read("counts", COUNTS_SCHEMA, latest_only=True).groupBy(F.when(position == every, 0).otherwise(position).alias("position")).agg(
        F.sum(F.when(position == 0, -counted).otherwise(counted)).alias("violations"))
    return names.join(found, "position", "left").select(
        "check_name", "column_name", F.coalesce("violations", F.lit(0)).alias("violations"))
