"""Reference SQL (DuckDB) for the feed quality audits."""

from starloom.plans.feed import FEED_COLUMNS, KEPT_SQL
from starloom.plans.star import CALENDAR_CTE, CUSTOMER_CTE, FACT_CTE, MERCHANT_CTE

_CONTENT = ", ".join(f'"{c}"' for c in FEED_COLUMNS if c not in ("src_file", "row_no"))
_RANK = "CASE src_file WHEN 'feed_test.csv' THEN 1 WHEN 'feed_train.csv' THEN 2 ELSE 3 END"
_ORD = "src_rank * 1099511627776 + row_no"
_ATTRS = ["first", "last", "gender", "dob", "job", "street", "city", "state", "zip"]

TRANS_NUM_CONFLICTS_SQL = f"""
WITH f AS (SELECT *, {_RANK} AS src_rank FROM card_feed WHERE trans_num IS NOT NULL),
v AS (SELECT trans_num, count(*) AS n, min({_ORD}) AS first, min(trans_date_trans_time) AS t0,
             max(trans_date_trans_time) AS t1, count(trans_date_trans_time) AS timed
      FROM f GROUP BY {_CONTENT}),
p AS (SELECT trans_num, sum(n) AS rows, count(*) AS versions, min(first) AS kept, min(t0) AS t0, max(t1) AS t1,
             sum(timed) AS timed FROM v GROUP BY trans_num)
SELECT trans_num, CAST(rows AS BIGINT) AS rows, versions,
       CASE kept // 1099511627776 WHEN 1 THEN 'feed_test.csv' WHEN 2 THEN 'feed_train.csv' END AS kept_src_file,
       CAST(kept % 1099511627776 AS BIGINT) AS kept_row_no,
       CASE WHEN timed >= 2 THEN CAST((epoch_us(t1) - epoch_us(t0)) // 1000000 AS BIGINT) END AS time_shift_seconds
FROM p WHERE versions > 1"""

CARD_ATTRIBUTE_CONFLICTS_SQL = f"""WITH {KEPT_SQL},
long AS ({" UNION ALL ".join(f"SELECT cc_num, {_ORD} AS o, '{a}' AS attribute, CAST(\"{a}\" AS VARCHAR) AS value FROM kept" for a in _ATTRS)}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cc_num, attribute ORDER BY o) AS r FROM long),
pa AS (SELECT cc_num, attribute, count(DISTINCT coalesce(value, chr(0) || 'null')) AS distinct_values,
              count(*) AS rows, max(CASE WHEN r = 1 THEN value END) AS first_value
       FROM ranked GROUP BY cc_num, attribute)
SELECT cc_num, attribute, distinct_values, first_value, rows FROM pa WHERE distinct_values > 1"""

_TYPO = ["merchant", "category", "gender", "city", "state"]

CATEGORICAL_TYPO_CANDIDATES_SQL = f"""
WITH vals AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM card_feed" for c in _TYPO)}),
c AS (SELECT column_name, value, count(*) AS rows,
             lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS normal_form
      FROM vals WHERE value IS NOT NULL GROUP BY column_name, value),
v AS (SELECT column_name, normal_form, count(*) AS variants FROM c GROUP BY 1, 2 HAVING count(*) > 1)
SELECT c.column_name, c.normal_form, c.value, c.rows, CAST(v.variants AS INTEGER) AS variants
FROM c JOIN v ON c.column_name = v.column_name AND c.normal_form = v.normal_form"""

FEED_FILE_RECONCILIATION_SQL = """
SELECT src_file, count(*) AS rows, count(DISTINCT row_no) AS distinct_row_no, min(row_no) AS first_row_no,
       max(row_no) AS last_row_no, count(*) - count(DISTINCT row_no) AS repeated_lines,
       count(DISTINCT trans_num) AS distinct_trans_num, min(trans_date_trans_time) AS min_time,
       max(trans_date_trans_time) AS max_time, count(*) FILTER (WHERE trans_date_trans_time IS NULL) AS missing_time
FROM card_feed GROUP BY src_file"""

_AMT = "CASE WHEN amt IS NOT NULL AND NOT isnan(amt) THEN amt END"
STAR_LOAD_RECONCILIATION_SQL = f"""WITH {KEPT_SQL}, {MERCHANT_CTE}, {CUSTOMER_CTE}, {CALENDAR_CTE}, {FACT_CTE},
m AS (
  SELECT 'rows' AS measure, CAST((SELECT count(*) FROM kept) AS DOUBLE) AS feed_value,
         CAST((SELECT count(*) FROM ft) AS DOUBLE) AS star_value
  UNION ALL SELECT 'cards', (SELECT count(DISTINCT cc_num) FROM kept), (SELECT count(*) FROM dc)
  UNION ALL SELECT 'merchant_pairs', (SELECT count(*) FROM (SELECT DISTINCT merchant, category FROM kept)),
                   (SELECT count(*) FROM dm)
  UNION ALL SELECT 'amount', (SELECT sum({_AMT}) FROM kept), (SELECT sum({_AMT}) FROM ft)
  UNION ALL SELECT 'fraud', (SELECT count(*) FILTER (WHERE is_fraud = 1) FROM kept), (SELECT count(*) FILTER (WHERE is_fraud = 1) FROM ft)
  UNION ALL SELECT 'dated_rows', (SELECT count(trans_date_trans_time) FROM kept),
                   (SELECT count(*) FROM ft WHERE date_id IN (SELECT date_id FROM dd))
)
SELECT measure, feed_value, star_value, coalesce(feed_value = star_value, feed_value IS NULL AND star_value IS NULL) AS matches
FROM m"""

MERCHANT_MULTI_CATEGORY_SQL = f"""WITH {KEPT_SQL},
pp AS (SELECT merchant, category, count(*) AS n FROM kept GROUP BY merchant, category)
SELECT merchant, CAST(count(*) AS INTEGER) AS category_count,
       list_sort(coalesce(list(category) FILTER (WHERE category IS NOT NULL), [])) AS categories,
       CAST(sum(n) AS BIGINT) AS rows
FROM pp GROUP BY merchant HAVING count(*) > 1"""

CARD_AMOUNT_OUTLIERS_SQL = f"""WITH {KEPT_SQL},
v AS (SELECT * FROM kept WHERE amt IS NOT NULL AND NOT isnan(amt)),
s AS (SELECT cc_num, avg(amt) AS m, stddev_pop(amt) AS sd FROM v GROUP BY cc_num)
SELECT v.trans_num, v.cc_num, v.amt, s.m AS card_mean, s.sd AS card_stddev, (v.amt - s.m) / s.sd AS z_score
FROM v JOIN s ON v.cc_num = s.cc_num WHERE s.sd > 0 AND (v.amt - s.m) / s.sd > 3"""

LATE_ROWS_REPORT_SQL = f"""WITH {KEPT_SQL},
n AS (SELECT *, row_number() OVER (ORDER BY src_rank, row_no) AS source_seq FROM kept),
p AS (SELECT *, max(trans_date_trans_time) OVER (PARTITION BY src_file ORDER BY row_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM n)
SELECT trans_num, src_file, CAST(source_seq AS BIGINT) AS source_seq, trans_date_trans_time, prior_max,
       CAST((epoch_us(prior_max) - epoch_us(trans_date_trans_time)) // 1000000 AS BIGINT) AS lateness_seconds
FROM p WHERE trans_date_trans_time IS NOT NULL
  AND (epoch_us(prior_max) - epoch_us(trans_date_trans_time)) // 1000000 > 3600"""

CARD_VELOCITY_BURSTS_SQL = f"""WITH {KEPT_SQL},
c AS (SELECT trans_num, cc_num, trans_date_trans_time,
             count(*) OVER (PARTITION BY cc_num ORDER BY trans_date_trans_time
                            RANGE BETWEEN INTERVAL 3600 SECONDS PRECEDING AND CURRENT ROW) AS txn_in_window
      FROM kept WHERE trans_date_trans_time IS NOT NULL)
SELECT * FROM c WHERE txn_in_window >= 5"""
