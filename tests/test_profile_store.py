"""Stored load profiles, format rules and the as-of address of stored facts."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from starloom.functions.nulls import MISSING_TOKENS
from starloom.operators.as_of import latest_version
from starloom.plans import formats, profile_store
from starloom.plans.feed import load_feed
from starloom.sources.tables import read_table
from test_added_tables import parsed_files


def test_merged_profiles_describe_all_loads(spark, sf001, tmp_path):
    feed = load_feed(spark, sf001)
    first = profile_store.report(profile_store.add_loads(feed.where("src_file = 'feed_test.csv'"), str(tmp_path)))
    before = {r for r in map(tuple, first.where("src_file is not null").collect())}
    rows = profile_store.report(profile_store.add_loads(feed, str(tmp_path))).collect()
    assert before < set(map(tuple, rows)) and len(rows) == 3 * 22
    table = feed.toPandas()
    for r in rows:
        column = (table if r.src_file is None else table[table.src_file == r.src_file])[r.column_name]
        values = column.dropna()
        assert (r.row_count, r.missing) == (len(column), len(column) - len(values))
        assert abs(r.approx_distinct - values.nunique()) <= 0.05 * values.nunique()
        if column.dtype == float and feed.schema[r.column_name].dataType.simpleString() == "double" and len(values):
            assert (values == r.approx_median).any()
            assert np.mean(values < r.approx_median) - 0.01 <= 0.5 <= np.mean(values <= r.approx_median) + 0.01
        else:
            assert r.approx_median is None


def test_format_rules_equal_a_plain_count(spark, sf001):
    lines = read_table(spark, sf001, "feed_csv_lines")
    letters = lambda v, digit, letter: "".join(digit if c in "0123456789" else letter if re.match(r"[^\W\d_]", c) else c for c in v)
    want = []
    rows = parsed_files(lines)
    for name in dict.fromkeys(n for r in rows for n in r if n):
        values = [r[name] for r in rows if r.get(name) not in (None, *MISSING_TOKENS)]
        kinds = {"exact": lambda v: letters(v, "9", "a"), "mixed": lambda v: letters(v, "x", "x"),
                 "short": lambda v: re.sub("a+", "a", re.sub("9+", "9", letters(v, "9", "a")))}
        rule = next(((k, f, len(values), len(values) - n) for k, of in kinds.items()
                     for f, n in Counter(map(of, values)).most_common(1) if n >= 0.9 * len(values)), (None, None, len(values), 0))
        want.append((name, *rule))
    assert sorted(map(tuple, formats.column_format_rules(spark, sf001).collect())) == sorted(want)
    assert {w[1] for w in want} >= {"exact", "short"}


def test_values_that_break_their_rule_are_set_aside(spark):
    values = spark.createDataFrame([("f", "day", "2019-01-31")] * 9 + [("g", "day", "31.1.19"), ("g", "day", None), ("g", "x", "a"), ("g", "x", "1-")],
                                   "file_name string, column_name string, value string")
    rules = formats.format_rules(values)
    assert sorted(map(tuple, rules.collect())) == [("day", "exact", "9999-99-99", 10, 1), ("x", None, None, 2, 0)]
    assert [tuple(r) for r in formats.outliers(values, rules).collect()] == [("g", "day", "31.1.19")]


def test_latest_version_at_its_very_start(spark):
    day = lambda d, us=0: datetime(2020, 3, d, 2, 30, 0, us)  # New York skips this hour on the 8th
    versions = spark.createDataFrame([(1, day(2), 1), (1, day(8), 2), (1, day(20), 3)], "card long, since timestamp_ntz, version int")
    rows = spark.createDataFrame([(1, day(1)), (1, day(2)), (1, day(7)), (1, day(8)), (1, day(8, 1)), (1, day(30)), (2, day(9)), (1, None), (None, day(9))],
                                 "card long, at timestamp_ntz")
    got = latest_version(rows, versions, "card", "at", "since", "version", "v").orderBy(F.col("card").asc_nulls_last(), F.col("at").asc_nulls_last())
    assert [r.v for r in got.collect()] == [None, 1, 1, 2, 2, 3, None, None, None]
