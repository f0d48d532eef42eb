"""Reference SQL (DuckDB) for the warehouse checks, conforming casts and audits,
over the exported tables wh_date, wh_customer, wh_merchant and wh_transactions.
Written out rule by rule, independently of the specs it tests."""

from starloom.plans.feed import KEPT_SQL
from starloom.plans.star import CALENDAR_CTE, CUSTOMER_CTE, FACT_CTE, MERCHANT_CTE

TIME_RE = "^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

_PK = [("date", "date_id", "date_id", "wh_date"), ("customer", "customer_id", "customer_id", "wh_customer"),
       ("merchant", "merchant_id", "merchant_id", "wh_merchant"),
       ("transactions", "transaction_id", "trans_num", "wh_transactions")]

CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(coalesce(sum(CASE WHEN k IS NULL OR n > 1 THEN n END), 0) AS BIGINT) AS violations "
    f"FROM (SELECT {s} AS k, count(*) AS n FROM {w} GROUP BY {s})" for t, c, s, w in _PK)

_FK = [("customer_id", "customer", "wh_customer", "customer_id"),
       ("merchant_id", "merchant", "wh_merchant", "merchant_id"),
       ("date_id", "date", "wh_date", "date_id")]

CHECK_FOREIGN_KEY_SQL = " UNION ALL ".join(
    f"SELECT 'transactions' AS table_name, '{c}' AS column_name, '{r}' AS ref_table, count(*) AS violations "
    f"FROM wh_transactions t WHERE t.{c} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {w} d WHERE d.{k} = t.{c})" for c, r, w, k in _FK)

# (table, declared column, stored column, stored table, is a double)
_NOT_NULL = [
    ("date", "full_date", "full_date", "wh_date", False), ("date", "year", "year", "wh_date", False),
    ("date", "quarter", "quarter", "wh_date", False), ("date", "month", "month", "wh_date", False),
    ("date", "month_name", "month_name", "wh_date", False), ("date", "week", "week", "wh_date", False),
    ("date", "day", "day", "wh_date", False), ("date", "day_name", "day_name", "wh_date", False),
    ("customer", "cc_num", "cc_num", "wh_customer", False),
    ("customer", "first_name", '"first"', "wh_customer", False),
    ("customer", "last_name", '"last"', "wh_customer", False), ("customer", "dob", "dob", "wh_customer", False),
    ("merchant", "merchant_name", "merchant_name", "wh_merchant", False),
    ("merchant", "category", "category", "wh_merchant", False),
    ("transactions", "transaction_time", "trans_time", "wh_transactions", False),
    ("transactions", "amt", "amt", "wh_transactions", True),
    ("transactions", "is_fraud", "is_fraud", "wh_transactions", False),
]

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {s} IS NULL{f' OR isnan({s})' if dbl else ''}) AS violations FROM {w}"
    for t, c, s, w, dbl in _NOT_NULL)


def _len(s, n):
    return f"coalesce(length({s}) > {n}, false)"


def _range(s, lo, hi):
    return f"coalesce({s} < {lo} OR {s} > {hi}, false)"


def _numeric(s, p, sc):
    return f"coalesce(NOT isnan({s}) AND (isinf({s}) OR abs(round({s}, {sc})) >= 1e{p - sc}), false)"


_I = (-2147483648, 2147483647)
_S = (-32768, 32767)

# (table, declared column, stored table, violation expression)
_DOMAIN = [
    ("date", "date_id", "wh_date", _range("date_id", *_I)),
    ("date", "year", "wh_date", _range("year", *_S)),
    ("date", "quarter", "wh_date", _len("quarter", 2)),
    ("date", "month", "wh_date", _range("month", *_S)),
    ("date", "month_name", "wh_date", _len("month_name", 12)),
    ("date", "week", "wh_date", _range("week", *_S)),
    ("date", "day", "wh_date", _range("day", *_S)),
    ("date", "day_name", "wh_date", _len("day_name", 9)),
    ("customer", "customer_id", "wh_customer", _range("customer_id", *_I)),
    ("customer", "first_name", "wh_customer", _len('"first"', 50)),
    ("customer", "last_name", "wh_customer", _len('"last"', 50)),
    ("customer", "gender", "wh_customer", _len("gender", 1)),
    ("customer", "job", "wh_customer", _len("job", 100)),
    ("customer", "street", "wh_customer", _len("street", 100)),
    ("customer", "city", "wh_customer", _len("city", 100)),
    ("customer", "state", "wh_customer", _len("state", 2)),
    ("customer", "zip", "wh_customer", _range("zip", *_I)),
    ("merchant", "merchant_id", "wh_merchant", _range("merchant_id", *_I)),
    ("merchant", "merchant_name", "wh_merchant", _len("merchant_name", 100)),
    ("merchant", "category", "wh_merchant", _len("category", 50)),
    ("transactions", "transaction_id", "wh_transactions", _len("trans_num", 32)),
    ("transactions", "customer_id", "wh_transactions", _range("customer_id", *_I)),
    ("transactions", "merchant_id", "wh_transactions", _range("merchant_id", *_I)),
    ("transactions", "date_id", "wh_transactions", _range("date_id", *_I)),
    ("transactions", "transaction_time", "wh_transactions",
     f"coalesce(NOT regexp_full_match(trans_time, '{TIME_RE}'), false)"),
    ("transactions", "amt", "wh_transactions", _numeric("amt", 20, 2)),
    ("transactions", "is_fraud", "wh_transactions", "coalesce(is_fraud NOT IN (0, 1), false)"),
    ("transactions", "merch_lat", "wh_transactions", _numeric("merch_lat", 9, 6)),
    ("transactions", "merch_long", "wh_transactions", _numeric("merch_long", 9, 6)),
]

CHECK_TYPE_DOMAIN_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {e}) AS violations FROM {w}"
    for t, c, w, e in _DOMAIN)

STAR_SCHEMA_VALIDATE_SQL = " UNION ALL ".join([
    f"SELECT table_name, 'primary_key' AS check_name, column_name, violations FROM ({CHECK_PRIMARY_KEY_SQL})",
    f"SELECT table_name, 'foreign_key' AS check_name, column_name, violations FROM ({CHECK_FOREIGN_KEY_SQL})",
    f"SELECT table_name, 'not_null' AS check_name, column_name, violations FROM ({CHECK_NOT_NULL_SQL})",
    f"SELECT table_name, 'type_domain' AS check_name, column_name, violations FROM ({CHECK_TYPE_DOMAIN_SQL})",
])

_TX = "t.trans_num, t.customer_id, t.merchant_id, t.date_id, t.trans_time, t.amt, t.is_fraud, t.merch_lat, t.merch_long"
_TX_RULES = [
    ("primary_key", "transaction_id",
     "t.trans_num IS NULL OR t.trans_num IN (SELECT trans_num FROM wh_transactions "
     "WHERE trans_num IS NOT NULL GROUP BY trans_num HAVING count(*) > 1)"),
] + [("foreign_key", c, f"t.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {w} d WHERE d.{k} = t.{c})")
     for c, _, w, k in _FK] + [
    ("not_null", c, f"{s} IS NULL{f' OR isnan({s})' if dbl else ''}")
    for tb, c, s, _, dbl in _NOT_NULL if tb == "transactions"
] + [("type_domain", c, e) for tb, c, _, e in _DOMAIN if tb == "transactions"]

CONTRACT_VIOLATION_ROWS_SQL = " UNION ALL ".join(
    f"SELECT {_TX}, '{chk}' AS check_name, '{c}' AS column_name FROM wh_transactions t WHERE {cond}"
    for chk, c, cond in _TX_RULES)


def _keep(cond, expr):
    return f"CASE WHEN NOT ({cond}) THEN {expr} END"


def _dec(s, p, sc):
    return f"TRY_CAST({_keep(_numeric(s, p, sc) + f' OR isnan({s})', f'CAST({s} AS VARCHAR)')} AS DECIMAL({p},{sc}))"


CONFORM_TRANSACTIONS_SQL = f"""
SELECT {_keep(_len('trans_num', 32), 'trans_num')} AS transaction_id,
       CAST({_keep(_range('customer_id', *_I), 'customer_id')} AS INTEGER) AS customer_id,
       CAST({_keep(_range('merchant_id', *_I), 'merchant_id')} AS INTEGER) AS merchant_id,
       CAST({_keep(_range('date_id', *_I), 'date_id')} AS INTEGER) AS date_id,
       CASE WHEN regexp_full_match(trans_time, '{TIME_RE}') THEN trans_time END AS transaction_time,
       {_dec('amt', 20, 2)} AS amt,
       CASE is_fraud WHEN 1 THEN true WHEN 0 THEN false END AS is_fraud,
       {_dec('merch_lat', 9, 6)} AS merch_lat,
       {_dec('merch_long', 9, 6)} AS merch_long
FROM wh_transactions"""

CONFORM_CUSTOMER_SQL = f"""
SELECT CAST({_keep(_range('customer_id', *_I), 'customer_id')} AS INTEGER) AS customer_id, cc_num,
       {_keep(_len('"first"', 50), '"first"')} AS first_name, {_keep(_len('"last"', 50), '"last"')} AS last_name,
       {_keep(_len('gender', 1), 'gender')} AS gender, {_keep(_len('job', 100), 'job')} AS job, dob,
       {_keep(_len('street', 100), 'street')} AS street, {_keep(_len('city', 100), 'city')} AS city,
       {_keep(_len('state', 2), 'state')} AS state, CAST({_keep(_range('zip', *_I), 'zip')} AS INTEGER) AS zip
FROM wh_customer"""

CONFORM_MERCHANT_SQL = f"""
SELECT CAST({_keep(_range('merchant_id', *_I), 'merchant_id')} AS INTEGER) AS merchant_id,
       {_keep(_len('merchant_name', 100), 'merchant_name')} AS merchant_name,
       {_keep(_len('category', 50), 'category')} AS category
FROM wh_merchant"""

CONFORM_DATE_SQL = f"""
SELECT CAST({_keep(_range('date_id', *_I), 'date_id')} AS INTEGER) AS date_id, full_date,
       CAST({_keep(_range('year', *_S), 'year')} AS SMALLINT) AS year,
       {_keep(_len('quarter', 2), 'quarter')} AS quarter,
       CAST({_keep(_range('month', *_S), 'month')} AS SMALLINT) AS month,
       {_keep(_len('month_name', 12), 'month_name')} AS month_name,
       CAST({_keep(_range('week', *_S), 'week')} AS SMALLINT) AS week,
       CAST({_keep(_range('day', *_S), 'day')} AS SMALLINT) AS day,
       {_keep(_len('day_name', 9), 'day_name')} AS day_name
FROM wh_date"""

CALENDAR_GAP_CHECK_SQL = """
WITH span AS (SELECT min(full_date) AS lo, max(full_date) AS hi FROM wh_date),
days AS (SELECT CAST(d AS DATE) AS missing_date FROM span, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
         WHERE lo IS NOT NULL),
gaps AS (SELECT missing_date FROM days WHERE missing_date NOT IN (SELECT full_date FROM wh_date WHERE full_date IS NOT NULL))
SELECT missing_date, CAST(strftime(missing_date, '%Y%m%d') AS INTEGER) AS date_id,
       (SELECT count(*) FROM wh_transactions t WHERE t.date_id = CAST(strftime(missing_date, '%Y%m%d') AS INTEGER)) AS fact_rows
FROM gaps"""

DIMENSION_ORPHANS_SQL = """
SELECT 'customer' AS table_name, customer_id AS member_id, CAST(cc_num AS VARCHAR) AS natural_key FROM wh_customer c
WHERE NOT EXISTS (SELECT 1 FROM wh_transactions t WHERE t.customer_id = c.customer_id)
UNION ALL
SELECT 'merchant', merchant_id, merchant_name FROM wh_merchant m
WHERE NOT EXISTS (SELECT 1 FROM wh_transactions t WHERE t.merchant_id = m.merchant_id)"""

_ATTRS = ["first", "last", "gender", "dob", "job", "street", "city", "state", "zip"]

CUSTOMER_DIMENSION_DRIFT_SQL = f"""WITH {KEPT_SQL},
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cc_num ORDER BY src_rank, row_no) AS rc FROM kept) WHERE rc = 1)
""" + " UNION ALL ".join(
    f"""SELECT w.customer_id, w.cc_num, '{a}' AS attribute, CAST(w."{a}" AS VARCHAR) AS stored_value,
        CAST(f."{a}" AS VARCHAR) AS feed_value FROM wh_customer w JOIN firsts f ON w.cc_num = f.cc_num
        WHERE w."{a}" IS DISTINCT FROM f."{a}" """ for a in _ATTRS)

# The same checks over the star tables built from the feed.
WAREHOUSE_LOAD_SQL = f"WITH {KEPT_SQL}, {MERCHANT_CTE}, {CUSTOMER_CTE}, {CALENDAR_CTE}, {FACT_CTE} " + (
    STAR_SCHEMA_VALIDATE_SQL.replace("wh_transactions", "ft").replace("wh_customer", "dc")
    .replace("wh_merchant", "dm").replace("wh_date", "dd"))

_FIRSTS = """firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cc_num ORDER BY src_rank, row_no) AS rc
                          FROM kept) WHERE rc = 1)"""
_NEW_CARDS = f"""{_FIRSTS},
new_cards AS (
  SELECT (SELECT coalesce(max(customer_id), 0) FROM wh_customer)
           + row_number() OVER (ORDER BY src_rank, row_no) AS customer_id,
         cc_num, "first", "last", gender, dob, job, street, city, state, zip
  FROM firsts WHERE cc_num NOT IN (SELECT cc_num FROM wh_customer))"""

INCREMENTAL_CUSTOMER_UPSERT_SQL = f"""WITH {KEPT_SQL}, {_NEW_CARDS}
SELECT customer_id, cc_num, "first", "last", gender, dob, job, street, city, state, zip FROM wh_customer
UNION ALL SELECT * FROM new_cards"""

INCREMENTAL_FACT_APPEND_SQL = f"""WITH {KEPT_SQL}, {_NEW_CARDS},
dim AS (SELECT customer_id, cc_num FROM wh_customer UNION ALL SELECT customer_id, cc_num FROM new_cards),
card_ids AS (SELECT cc_num, min(customer_id) AS customer_id FROM dim GROUP BY cc_num),
fresh AS (SELECT * FROM kept WHERE trans_num IS NOT NULL
          AND trans_num NOT IN (SELECT trans_num FROM wh_transactions WHERE trans_num IS NOT NULL)),
pair_first AS (SELECT merchant, category, min(src_rank * 1099511627776 + row_no) AS f FROM kept GROUP BY 1, 2),
missing AS (SELECT DISTINCT merchant, category FROM fresh r
            WHERE NOT EXISTS (SELECT 1 FROM wh_merchant m WHERE m.merchant_name IS NOT DISTINCT FROM r.merchant
                              AND m.category IS NOT DISTINCT FROM r.category)),
new_pairs AS (SELECT (SELECT coalesce(max(merchant_id), 0) FROM wh_merchant)
                       + row_number() OVER (ORDER BY p.f) AS merchant_id, m.merchant AS merchant_name, m.category
              FROM missing m JOIN pair_first p ON m.merchant IS NOT DISTINCT FROM p.merchant
                                               AND m.category IS NOT DISTINCT FROM p.category),
pairs AS (SELECT merchant_name, category, min(merchant_id) AS merchant_id
          FROM (SELECT merchant_id, merchant_name, category FROM wh_merchant UNION ALL SELECT * FROM new_pairs)
          GROUP BY 1, 2)
SELECT r.trans_num, c.customer_id, p.merchant_id,
       CAST(strftime(r.trans_date_trans_time, '%Y%m%d') AS INTEGER) AS date_id,
       strftime(r.trans_date_trans_time, '%H:%M:%S') AS trans_time, r.amt, r.is_fraud, r.merch_lat, r.merch_long
FROM fresh r LEFT JOIN card_ids c ON r.cc_num = c.cc_num
LEFT JOIN pairs p ON r.merchant IS NOT DISTINCT FROM p.merchant_name AND r.category IS NOT DISTINCT FROM p.category"""
