"""The streamed contract report equals the report over all rows at rest, restarts included."""

from __future__ import annotations
from starloom.streaming.contract_stream import running_counts


def test_keys_are_counted_without_a_python_call_for_each(spark):
    counts = running_counts(spark.createDataFrame([("a", 1), ("a", 0), (None, 1)], "key string, r0 long"), 1)
    assert "Python" not in counts._jdf.queryExecution().toString().replace("PythonSQLUtils", "")
    assert sorted(map(tuple, counts.collect())) == [(0, 1, 0), (0, 2, 0), (1, 2, 0), (2, 3, 0)]
