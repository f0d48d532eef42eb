"""As-of lookup: the state that held at the time of each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import time_of_day_micros
from starloom.operators.running import running_total

DAY_MICROS = 86_400_000_000


def wall_clock_micros(t: Column) -> Column:
    """Microseconds since 1970 by the wall clock, whatever the session time zone."""
    return F.unix_date(t.cast("date")).cast("long") * DAY_MICROS + time_of_day_micros(t)


def latest_version(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, version: str, out: str) -> DataFrame:
    """``rows`` with ``out``: the highest ``version`` of their ``key`` that began (``since``) at or before ``at``.

    Null where none had begun, or key or time is null. Both tables are sorted
    together by key and time, and the version is carried along, day by day: a key
    with a tenth of all rows is spread over its days, and only one value a day
    passes between them.
    """
    timed = F.col(key).isNotNull() & F.col(at).isNotNull()
    # A version that begins at the time of a row comes before it.
    events = rows.where(timed).withColumn("_time", wall_clock_micros(F.col(at)) * 2 + 1).withColumn("_row", F.lit(True))
    begins = versions.select(key, (wall_clock_micros(F.col(since)) * 2).alias("_time"), F.col(version).alias("_version"))
    found = running_total(events.unionByName(begins, allowMissingColumns=True), [key], "_time", "_version", out, "max", chunk=2 * DAY_MICROS)
    return found.where("_row").drop("_time", "_row", "_version").unionByName(
        rows.where(~timed).withColumn(out, F.lit(None).cast(versions.schema[version].dataType)))
