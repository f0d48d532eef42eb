"""Reference SQL (DuckDB) for the fraud and spend reports, over the raw feed."""

from starloom.plans.feed import KEPT_SQL
from starloom.plans.star import CALENDAR_CTE, CUSTOMER_CTE, FACT_CTE, MERCHANT_CTE

_STAR = f"WITH {KEPT_SQL}, {MERCHANT_CTE}, {CUSTOMER_CTE}, {CALENDAR_CTE}, {FACT_CTE}"
_AMT = "CASE WHEN amt IS NOT NULL AND NOT isnan(amt) THEN amt END"
_MEASURES = f"""count(*) AS txn_count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
  count(*) FILTER (WHERE is_fraud IN (0, 1)) AS labelled_count, sum({_AMT}) AS amt_sum, count({_AMT}) AS amt_rows"""
_RATE = "CASE WHEN labelled_count > 0 THEN fraud_count / labelled_count END AS fraud_rate"

FRAUD_RATE_BY_CATEGORY_SQL = f"""WITH {KEPT_SQL}
SELECT category, txn_count, fraud_count, labelled_count, {_RATE}, coalesce(amt_sum, 0.0) AS total_amt
FROM (SELECT category, {_MEASURES} FROM kept GROUP BY category)"""

FRAUD_RATE_BY_HOUR_SQL = f"""WITH {KEPT_SQL}
SELECT hour, txn_count, fraud_count, labelled_count, {_RATE}
FROM (SELECT CAST(hour(trans_date_trans_time) AS INTEGER) AS hour, {_MEASURES}
      FROM kept WHERE trans_date_trans_time IS NOT NULL GROUP BY 1)"""

DAILY_TRANSACTION_TOTALS_SQL = f"""{_STAR},
agg AS (SELECT date_id, {_MEASURES} FROM ft WHERE date_id IS NOT NULL GROUP BY date_id)
SELECT dd.date_id, dd.full_date, dd.day_name, coalesce(agg.txn_count, 0) AS txn_count,
       coalesce(agg.amt_sum, 0.0) AS total_amt, coalesce(agg.fraud_count, 0) AS fraud_count
FROM dd LEFT JOIN agg ON agg.date_id = dd.date_id"""

MONTHLY_FRAUD_TREND_SQL = f"""{_STAR},
agg AS (SELECT CAST(date_id // 10000 AS INTEGER) AS year, CAST(date_id // 100 % 100 AS INTEGER) AS month, {_MEASURES}
        FROM ft WHERE date_id IS NOT NULL GROUP BY 1, 2),
months AS (SELECT DISTINCT year, month, quarter, month_name FROM dd)
SELECT m.year, m.month, m.quarter, m.month_name, coalesce(a.txn_count, 0) AS txn_count,
       coalesce(a.fraud_count, 0) AS fraud_count, coalesce(a.labelled_count, 0) AS labelled_count,
       CASE WHEN a.labelled_count > 0 THEN a.fraud_count / a.labelled_count END AS fraud_rate,
       coalesce(a.amt_sum, 0.0) AS total_amt
FROM months m LEFT JOIN agg a ON a.year = m.year AND a.month = m.month"""

WEEKDAY_SPEND_PROFILE_SQL = f"""{_STAR}
SELECT CAST(isodow(dd.full_date) AS INTEGER) AS iso_day, dd.day_name, count(*) AS txn_count,
       avg({_AMT}) AS avg_amt, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count
FROM ft JOIN dd ON ft.date_id = dd.date_id GROUP BY 1, 2"""

_PER_MERCHANT = f"""{_STAR},
pm AS (SELECT dm.merchant_id, dm.merchant_name, dm.category, count(*) AS txn_count,
              count(*) FILTER (WHERE ft.is_fraud = 1) AS fraud_count, count(*) FILTER (WHERE ft.is_fraud IN (0, 1)) AS labelled_count,
              coalesce(sum(CASE WHEN ft.amt IS NOT NULL AND NOT isnan(ft.amt) THEN ft.amt END), 0.0) AS total_amt
       FROM ft JOIN dm ON ft.merchant_id = dm.merchant_id GROUP BY 1, 2, 3)"""

TOP_MERCHANTS_BY_AMOUNT_SQL = f"""{_PER_MERCHANT}
SELECT CAST(row_number() OVER (ORDER BY total_amt DESC, merchant_id) AS INTEGER) AS rank, merchant_id,
       merchant_name, category, total_amt, txn_count
FROM pm ORDER BY total_amt DESC, merchant_id LIMIT 10"""

TOP_FRAUD_MERCHANTS_SQL = f"""{_PER_MERCHANT}
SELECT CAST(row_number() OVER (ORDER BY fraud_count DESC, merchant_id) AS INTEGER) AS rank, merchant_id,
       merchant_name, category, fraud_count, labelled_count,
       CASE WHEN labelled_count > 0 THEN fraud_count / labelled_count END AS fraud_rate
FROM pm ORDER BY fraud_count DESC, merchant_id LIMIT 10"""

CUSTOMER_SPEND_SUMMARY_SQL = f"""{_STAR}
SELECT dc.customer_id, dc.cc_num, count(*) AS txn_count,
       coalesce(sum(CASE WHEN ft.amt IS NOT NULL AND NOT isnan(ft.amt) THEN ft.amt END), 0.0) AS total_amt,
       avg(CASE WHEN ft.amt IS NOT NULL AND NOT isnan(ft.amt) THEN ft.amt END) AS avg_amt,
       count(*) FILTER (WHERE ft.is_fraud = 1) AS fraud_count, min(ft.trans_date_trans_time) AS first_time,
       max(ft.trans_date_trans_time) AS last_time
FROM ft JOIN dc ON ft.customer_id = dc.customer_id GROUP BY 1, 2"""

FRAUD_RATE_BY_STATE_SQL = f"""{_STAR}
SELECT dc.state, count(DISTINCT dc.customer_id) AS customers, count(*) AS txn_count,
       count(*) FILTER (WHERE ft.is_fraud = 1) AS fraud_count, count(*) FILTER (WHERE ft.is_fraud IN (0, 1)) AS labelled_count,
       CASE WHEN count(*) FILTER (WHERE ft.is_fraud IN (0, 1)) > 0
            THEN count(*) FILTER (WHERE ft.is_fraud = 1) / count(*) FILTER (WHERE ft.is_fraud IN (0, 1)) END AS fraud_rate
FROM ft JOIN dc ON ft.customer_id = dc.customer_id GROUP BY 1"""

_BAND_RATE = "CASE WHEN count(*) FILTER (WHERE is_fraud IN (0, 1)) > 0 THEN count(*) FILTER (WHERE is_fraud = 1) / count(*) FILTER (WHERE is_fraud IN (0, 1)) END"


def _band_sql(value: str, bounds: tuple[float, ...], lower: str, upper: str) -> str:
    cases = " ".join(f"WHEN v < {b} THEN {i + 1}" for i, b in enumerate(bounds))
    lows = "[NULL, " + ", ".join(f"{b}" for b in bounds) + "]"
    highs = "[" + ", ".join(f"{b}" for b in bounds) + ", NULL]"
    return f"""WITH {KEPT_SQL},
v AS (SELECT *, {value} AS v FROM kept),
b AS (SELECT *, CAST(CASE {cases} ELSE {len(bounds) + 1} END AS INTEGER) AS band FROM v WHERE v IS NOT NULL)
SELECT band, CAST(({lows}::DOUBLE[])[band] AS DOUBLE) AS {lower}, CAST(({highs}::DOUBLE[])[band] AS DOUBLE) AS {upper},
       count(*) AS txn_count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       count(*) FILTER (WHERE is_fraud IN (0, 1)) AS labelled_count, {_BAND_RATE} AS fraud_rate
FROM b GROUP BY band"""


AMOUNT_BAND_FRAUD_PROFILE_SQL = _band_sql(
    "CASE WHEN amt IS NOT NULL AND NOT isnan(amt) THEN amt END", (10.0, 50.0, 100.0, 250.0, 500.0, 1000.0),
    "amount_from", "amount_below")

_HAVERSINE = """2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(merch_lat - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - long) / 2), 2))))"""

DISTANCE_BAND_FRAUD_PROFILE_SQL = _band_sql(
    f"CASE WHEN abs(lat) <= 90 AND abs(merch_lat) <= 90 AND abs(long) <= 180 AND abs(merch_long) <= 180 "
    f"AND NOT isnan({_HAVERSINE}) THEN {_HAVERSINE} END", (25.0, 50.0, 100.0, 250.0, 500.0),
    "km_from", "km_below")

SPEND_CUBE_SQL = f"""{_STAR},
f AS (SELECT dd.year, dm.category, dc.state, ft.customer_id, ft.is_fraud, {_AMT} AS a
      FROM ft LEFT JOIN (SELECT DISTINCT date_id, year FROM dd) dd USING (date_id)
      JOIN dm USING (merchant_id) JOIN dc USING (customer_id))
SELECT grouping(year) = 1 AS all_years, grouping(category) = 1 AS all_categories, grouping(state) = 1 AS all_states,
       year, category, state, count(*) AS txn_count, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count, coalesce(sum(a), 0.0) AS total_amt
FROM f GROUP BY CUBE (year, category, state)"""
