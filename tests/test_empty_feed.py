"""An empty feed gives empty tables (and zero counts), never an error."""

from __future__ import annotations

import os
import tempfile

import pytest

from starloom.catalog import JOBS

FEED_JOBS = ["clean_feed", "dim_date", "dim_merchant", "dim_customer", "fact_transactions", "date_key_bounds",
             "table_shape", "null_profile", "profile_summary", "duplicate_report", "head_rows", "value_counts",
             "distinct_count", "fraud_rate_by_category", "daily_transaction_totals", "monthly_fraud_trend",
             "top_merchants_by_amount", "customer_spend_summary", "late_rows_report", "card_amount_outliers",
             "trans_num_conflicts", "star_load_reconciliation", "star_schema_export", "approx_heavy_merchants",
             "card_velocity_bursts", "customer_identity_groups"]


@pytest.fixture(scope="module")
def empty_dir(spark, sf001):
    folder = tempfile.mkdtemp(prefix="empty-")
    spark.read.parquet(os.path.join(sf001, "card_feed.parquet")).limit(0).write.parquet(
        os.path.join(folder, "card_feed.parquet"))
    return folder


@pytest.mark.parametrize("name", FEED_JOBS)
def test_empty_feed(spark, empty_dir, name):
    rows = JOBS[name](spark, empty_dir).collect()
    if name in ("table_shape", "profile_summary", "date_key_bounds"):
        assert len(rows) == 1
    elif name in ("null_profile", "distinct_count", "duplicate_report", "star_load_reconciliation"):
        assert all(v in (0, None, True, False) or v != v for r in rows for v in list(r)[1:] if not isinstance(v, str))
    else:
        assert rows == []
