"""The fraud model ranks held-out test-file transactions well."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starloom.plans.classifier import fraud_classifier


def auc(pairs):
    pos = sorted(s for s, y in pairs if y == 1)
    neg = sorted(s for s, y in pairs if y == 0)
    wins = 0.0
    j = k = 0
    for p in pos:
        while j < len(neg) and neg[j] < p:
            j += 1
        k = j
        while k < len(neg) and neg[k] == p:
            k += 1
        wins += j + (k - j) / 2
    return wins / (len(pos) * len(neg))


def test_auc_on_test_file(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    if not os.path.isdir(d):
        pytest.skip("needs the sf0.1 tables")
    scores = fraud_classifier(spark, d)
    labels = spark.read.parquet(f"{d}/card_feed.parquet").where(F.col("src_file") == "feed_test.csv") \
        .where(F.col("trans_num").isNotNull()).select("trans_num", "is_fraud", "row_no")
    first = labels.groupBy("trans_num").agg(F.min_by("is_fraud", "row_no").alias("is_fraud"))
    rows = scores.join(first, "trans_num").where(F.col("is_fraud").isin(0, 1)).collect()
    pairs = [(r["fraud_score"], r["is_fraud"]) for r in rows]
    assert sum(y for _, y in pairs) >= 100
    assert all(0.0 <= s <= 1.0 for s, _ in pairs)
    assert auc(pairs) >= 0.80
