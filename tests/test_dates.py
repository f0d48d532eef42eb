"""Date keys and times of day read the wall clock whatever the session zone."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starloom.functions import dates as D


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_wall_clock_parts(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [(datetime(2021, 12, 31, 23, 59, 59, 999999),), (datetime(2020, 3, 8, 2, 30),),
                (datetime(2019, 12, 30, 0, 0),), (None,)]
        df = spark.createDataFrame(rows, "t timestamp_ntz")
        got = df.select(D.date_key(F.col("t")).alias("k"),
                        F.when(F.col("t").isNotNull(), D.time_of_day(F.col("t"))).alias("h"),
                        D.iso_week(F.col("t").cast("date")).alias("w"),
                        D.day_name(F.col("t").cast("date")).alias("d")).collect()
        assert [tuple(r) for r in got] == [(20211231, "23:59:59", 52, "Friday"), (20200308, "02:30:00", 10, "Sunday"),
                                           (20191230, "00:00:00", 1, "Monday"), (None, None, None, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
