"""Every job of the library by name, with reference SQL where SQL can state the
result. Used by the command-line runner and the test suite."""

from __future__ import annotations

from starloom.plans import (classifier, csv_feed, discovery, export, feed, formats, fraud, history, hotspots, identity,
                            incremental, matching, merge, patterns, profile_store, profiles, quality, quality_sql, release, reports,
                            reports_sql, segments, sketches, star, warehouse, warehouse_sql)

JOBS = {
    "clean_feed": feed.clean_feed,
    "dim_date": star.dim_date,
    "dim_merchant": star.dim_merchant,
    "dim_customer": star.dim_customer,
    "fact_transactions": star.fact_transactions,
    "date_key_bounds": star.date_key_bounds,
    "table_shape": profiles.table_shape,
    "schema_profile": profiles.schema_profile,
    "null_profile": profiles.null_profile,
    "head_rows": profiles.head_rows,
    "duplicate_report": profiles.duplicate_report,
    "profile_summary": profiles.profile_summary,
    "distinct_count": profiles.distinct_count,
    "value_counts": profiles.value_counts,
    "star_schema_validate": warehouse.star_schema_validate,
    "check_primary_key": warehouse.check_primary_key,
    "check_foreign_key": warehouse.check_foreign_key,
    "check_not_null": warehouse.check_not_null,
    "check_type_domain": warehouse.check_type_domain,
    "contract_violation_rows": warehouse.contract_violation_rows,
    "conform_transactions": warehouse.conform_transactions,
    "conform_customer": warehouse.conform_customer,
    "conform_merchant": warehouse.conform_merchant,
    "conform_date": warehouse.conform_date,
    "calendar_gap_check": warehouse.calendar_gap_check,
    "dimension_orphans": warehouse.dimension_orphans,
    "customer_dimension_drift": warehouse.customer_dimension_drift,
    "fraud_rate_by_category": reports.fraud_rate_by_category,
    "fraud_rate_by_hour": reports.fraud_rate_by_hour,
    "daily_transaction_totals": reports.daily_transaction_totals,
    "monthly_fraud_trend": reports.monthly_fraud_trend,
    "weekday_spend_profile": reports.weekday_spend_profile,
    "top_merchants_by_amount": reports.top_merchants_by_amount,
    "top_fraud_merchants": reports.top_fraud_merchants,
    "customer_spend_summary": reports.customer_spend_summary,
    "fraud_rate_by_state": reports.fraud_rate_by_state,
    "amount_band_fraud_profile": reports.amount_band_fraud_profile,
    "distance_band_fraud_profile": reports.distance_band_fraud_profile,
    "trans_num_conflicts": quality.trans_num_conflicts,
    "card_attribute_conflicts": quality.card_attribute_conflicts,
    "categorical_typo_candidates": quality.categorical_typo_candidates,
    "feed_file_reconciliation": quality.feed_file_reconciliation,
    "star_load_reconciliation": quality.star_load_reconciliation,
    "merchant_multi_category": quality.merchant_multi_category,
    "card_amount_outliers": quality.card_amount_outliers,
    "late_rows_report": quality.late_rows_report,
    "card_velocity_bursts": quality.card_velocity_bursts,
    "ingest_csv_feed": csv_feed.ingest_csv_feed,
    "csv_feed_fact_build": csv_feed.csv_feed_fact_build,
    "csv_schema_inference": csv_feed.csv_schema_inference,
    "star_schema_export": export.star_schema_export,
    "warehouse_load": export.warehouse_load,
    "incremental_customer_upsert": incremental.incremental_customer_upsert,
    "incremental_fact_append": incremental.incremental_fact_append,
    "approx_distinct_cards": sketches.approx_distinct_cards,
    "approx_amount_quantiles": sketches.approx_amount_quantiles,
    "approx_heavy_merchants": sketches.approx_heavy_merchants,
    "customer_identity_groups": identity.customer_identity_groups,
    "merchant_name_matching": matching.merchant_name_matching,
    "fraud_classifier": classifier.fraud_classifier,
    "merchant_dimension_history": history.merchant_dimension_history,
    "customer_address_history": history.customer_address_history,
    "fraud_feature_table": fraud.fraud_feature_table,
    "common_purchase_points": fraud.common_purchase_points,
    "warehouse_dimension_merge": merge.warehouse_dimension_merge,
    "spend_cube": reports.spend_cube,
    "csv_files_clean_store": csv_feed.csv_files_clean_store,
    "key_discovery": discovery.key_discovery,
    "functional_dependencies": discovery.functional_dependencies,
    "foreign_key_discovery": discovery.foreign_key_discovery,
    "column_format_rules": formats.column_format_rules,
    "load_profile_store": profile_store.load_profile_store,
    "star_history_upgrade": history.star_history_upgrade,
    "anonymous_release": release.anonymous_release,
    "fraud_patterns": patterns.fraud_patterns,
    "customer_segments": segments.customer_segments,
    "fraud_hotspots": hotspots.fraud_hotspots,
}

REFERENCE_SQL = {
    "clean_feed": feed.CLEAN_FEED_SQL,
    "dim_date": star.DIM_DATE_SQL,
    "dim_merchant": star.DIM_MERCHANT_SQL,
    "dim_customer": star.DIM_CUSTOMER_SQL,
    "fact_transactions": star.FACT_TRANSACTIONS_SQL,
    "date_key_bounds": star.DATE_KEY_BOUNDS_SQL,
    "table_shape": profiles.TABLE_SHAPE_SQL,
    "schema_profile": profiles.SCHEMA_PROFILE_SQL,
    "null_profile": profiles.NULL_PROFILE_SQL,
    "head_rows": profiles.HEAD_ROWS_SQL,
    "duplicate_report": profiles.DUPLICATE_REPORT_SQL,
    "profile_summary": profiles.PROFILE_SUMMARY_SQL,
    "distinct_count": profiles.DISTINCT_COUNT_SQL,
    "value_counts": profiles.VALUE_COUNTS_SQL,
    "star_schema_validate": warehouse_sql.STAR_SCHEMA_VALIDATE_SQL,
    "check_primary_key": warehouse_sql.CHECK_PRIMARY_KEY_SQL,
    "check_foreign_key": warehouse_sql.CHECK_FOREIGN_KEY_SQL,
    "check_not_null": warehouse_sql.CHECK_NOT_NULL_SQL,
    "check_type_domain": warehouse_sql.CHECK_TYPE_DOMAIN_SQL,
    "contract_violation_rows": warehouse_sql.CONTRACT_VIOLATION_ROWS_SQL,
    "conform_transactions": warehouse_sql.CONFORM_TRANSACTIONS_SQL,
    "conform_customer": warehouse_sql.CONFORM_CUSTOMER_SQL,
    "conform_merchant": warehouse_sql.CONFORM_MERCHANT_SQL,
    "conform_date": warehouse_sql.CONFORM_DATE_SQL,
    "calendar_gap_check": warehouse_sql.CALENDAR_GAP_CHECK_SQL,
    "dimension_orphans": warehouse_sql.DIMENSION_ORPHANS_SQL,
    "customer_dimension_drift": warehouse_sql.CUSTOMER_DIMENSION_DRIFT_SQL,
    "fraud_rate_by_category": reports_sql.FRAUD_RATE_BY_CATEGORY_SQL,
    "fraud_rate_by_hour": reports_sql.FRAUD_RATE_BY_HOUR_SQL,
    "daily_transaction_totals": reports_sql.DAILY_TRANSACTION_TOTALS_SQL,
    "monthly_fraud_trend": reports_sql.MONTHLY_FRAUD_TREND_SQL,
    "weekday_spend_profile": reports_sql.WEEKDAY_SPEND_PROFILE_SQL,
    "top_merchants_by_amount": reports_sql.TOP_MERCHANTS_BY_AMOUNT_SQL,
    "top_fraud_merchants": reports_sql.TOP_FRAUD_MERCHANTS_SQL,
    "customer_spend_summary": reports_sql.CUSTOMER_SPEND_SUMMARY_SQL,
    "fraud_rate_by_state": reports_sql.FRAUD_RATE_BY_STATE_SQL,
    "amount_band_fraud_profile": reports_sql.AMOUNT_BAND_FRAUD_PROFILE_SQL,
    "distance_band_fraud_profile": reports_sql.DISTANCE_BAND_FRAUD_PROFILE_SQL,
    "trans_num_conflicts": quality_sql.TRANS_NUM_CONFLICTS_SQL,
    "card_attribute_conflicts": quality_sql.CARD_ATTRIBUTE_CONFLICTS_SQL,
    "categorical_typo_candidates": quality_sql.CATEGORICAL_TYPO_CANDIDATES_SQL,
    "feed_file_reconciliation": quality_sql.FEED_FILE_RECONCILIATION_SQL,
    "star_load_reconciliation": quality_sql.STAR_LOAD_RECONCILIATION_SQL,
    "merchant_multi_category": quality_sql.MERCHANT_MULTI_CATEGORY_SQL,
    "card_amount_outliers": quality_sql.CARD_AMOUNT_OUTLIERS_SQL,
    "late_rows_report": quality_sql.LATE_ROWS_REPORT_SQL,
    "card_velocity_bursts": quality_sql.CARD_VELOCITY_BURSTS_SQL,
    "star_schema_export": star.FACT_TRANSACTIONS_SQL,
    "warehouse_load": warehouse_sql.WAREHOUSE_LOAD_SQL,
    "incremental_customer_upsert": warehouse_sql.INCREMENTAL_CUSTOMER_UPSERT_SQL,
    "incremental_fact_append": warehouse_sql.INCREMENTAL_FACT_APPEND_SQL,
    "customer_identity_groups": identity.CUSTOMER_IDENTITY_GROUPS_SQL,
    "approx_heavy_merchants": sketches.APPROX_HEAVY_MERCHANTS_SQL,
    "merchant_dimension_history": history.MERCHANT_DIMENSION_HISTORY_SQL,
    "customer_address_history": history.CUSTOMER_ADDRESS_HISTORY_SQL,
    "star_history_upgrade": history.STAR_HISTORY_UPGRADE_SQL,
    "anonymous_release": release.ANONYMOUS_RELEASE_SQL,
    "fraud_patterns": patterns.FRAUD_PATTERNS_SQL,
    "fraud_hotspots": hotspots.FRAUD_HOTSPOTS_SQL,
    "fraud_feature_table": fraud.FRAUD_FEATURE_TABLE_SQL,
    "common_purchase_points": fraud.COMMON_PURCHASE_POINTS_SQL,
    "warehouse_dimension_merge": merge.WAREHOUSE_DIMENSION_MERGE_SQL,
    "spend_cube": reports_sql.SPEND_CUBE_SQL,
}
