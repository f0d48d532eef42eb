"""Session helpers: where jobs put intermediate and output tables.

Jobs never pick a machine-local folder on a cluster. Intermediate tables and
default outputs live under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting (as in
tests and notebooks) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="starloom-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_id() -> str:
    """A sortable id that is new for every call: UTC time plus a random suffix."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/starloom/{name}/{run_id()}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as Parquet under the shared root and reads it back.

    Used where a result is read more than once: it is computed a single time,
    the lineage is cut (a lost executor re-reads files instead of recomputing
    the whole plan), and later joins see its real size.
    """
    spark = df.sparkSession
    path = new_folder(spark, f"work/{name}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within it, the shuffle files of a query are deleted when it ends, not when the
    driver next collects garbage. For jobs that shuffle all rows many times over."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def state_stores(spark: SparkSession) -> Iterator[None]:
    """Within it, streams start with their state in RocksDB, on local disk and not in executor memory.

    Every batch commits the state of every partition, which takes a while however few
    rows it has. So there are no more partitions than keep all cores busy.
    """
    # A cluster whose executors are still to come reports few cores, and a stream keeps its partitions.
    name, most = "spark.sql.shuffle.partitions", max(24, 2 * spark.sparkContext.defaultParallelism)
    before = spark.conf.get(name)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set(name, str(min(int(before), most)))
    try:
        yield
    finally:
        spark.conf.set(name, before)
