"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant is an independent, brute-force formulation of one query over the
raw ledgers registered as views ``store_sales``, ``customer_dim``,
``item_dim`` and ``date_dim``.  They use ``row_number``/``lag`` windows and
explicit NULL-safe comparisons instead of the struct tricks of the Spark
code, so agreement between the two is meaningful.  Tests compare each query
with its constant; nothing in the library executes them.
"""

from __future__ import annotations

STAMP = "bronze_ingestion_ts"

# Source columns of each ledger in table order (the stamp last).
SALES_COLS = [
    "ss_sold_date_sk", "ss_sold_time_sk", "ss_item_sk", "ss_customer_sk", "ss_store_sk", "ss_promo_sk",
    "ss_ticket_number", "ss_quantity", "ss_wholesale_cost", "ss_list_price", "ss_sales_price",
    "ss_ext_discount_amt", "ss_ext_sales_price", "ss_ext_tax", "ss_coupon_amt", "ss_net_paid",
    "ss_net_paid_inc_tax", "ss_net_profit",
]
CUSTOMER_COLS = [
    "c_customer_sk", "c_customer_id", "c_current_addr_sk", "c_first_name", "c_last_name",
    "c_preferred_cust_flag", "c_birth_year", "c_birth_country", "c_email_address",
]
ITEM_COLS = [
    "i_item_sk", "i_item_id", "i_rec_start_date", "i_item_desc", "i_current_price", "i_wholesale_cost",
    "i_brand_id", "i_brand", "i_class", "i_category_id", "i_category", "i_manufact_id", "i_size", "i_color",
    "i_units", "i_product_name",
]
DATE_COLS = [
    "d_date_sk", "d_date_id", "d_date", "d_year", "d_moy", "d_dom", "d_qoy", "d_week_seq", "d_day_name",
    "d_quarter_name", "d_holiday", "d_weekend",
]
SALES_INT = ["ss_sold_date_sk", "ss_item_sk", "ss_customer_sk", "ss_ticket_number", "ss_quantity"]


def _desc(cols):
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def _typed_sales_select():
    return ", ".join(f"CAST({c} AS INTEGER) AS {c}" if c in SALES_INT else c for c in SALES_COLS + [STAMP])


VALID_PRED = ("ss_sold_date_sk IS NOT NULL AND ss_customer_sk IS NOT NULL AND ss_item_sk IS NOT NULL "
              "AND ss_ticket_number IS NOT NULL AND ss_quantity > 0 AND ss_sales_price IS NOT NULL")

TYPED_CTE = f"typed AS (SELECT {_typed_sales_select()} FROM store_sales)"
VALID_CTE = f"valid AS (SELECT * FROM typed WHERE {VALID_PRED})"


def _fact_cte(name: str, where: str = "TRUE") -> str:
    """CTE: latest valid row per (item, ticket) among valid rows matching ``where``."""
    return (f"{name} AS (SELECT * FROM valid WHERE {where} QUALIFY row_number() OVER ("
            f"PARTITION BY ss_item_sk, ss_ticket_number ORDER BY {STAMP} DESC, {_desc(SALES_COLS)}) = 1)")


FACT_CTES = f"{TYPED_CTE}, {VALID_CTE}, {_fact_cte('fact')}"


def _history_cte(name: str, table: str, cols: list[str]) -> str:
    """CTE: change-tracked type-2 history of a dimension ledger."""
    key, content = cols[0], cols[1:]
    lags = ", ".join(f"lag({c}) OVER w AS _p_{c}" for c in content)
    diff = " OR ".join(f"_p_{c} IS DISTINCT FROM {c}" for c in content)
    sel = ", ".join(cols + [STAMP])
    return f"""{name} AS (
  WITH d AS (SELECT * REPLACE (CAST({key} AS INTEGER) AS {key}) FROM {table} WHERE {key} IS NOT NULL),
  r AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY {key}, {STAMP} ORDER BY {_desc(content)}) = 1),
  s AS (SELECT *, row_number() OVER w AS _seq, {lags} FROM r WINDOW w AS (PARTITION BY {key} ORDER BY {STAMP})),
  k AS (SELECT * FROM s WHERE _seq = 1 OR {diff})
  SELECT {sel}, lead({STAMP}) OVER (PARTITION BY {key} ORDER BY {STAMP}) IS NULL AS is_active,
         {STAMP} AS valid_from, lead({STAMP}) OVER (PARTITION BY {key} ORDER BY {STAMP}) AS valid_to
  FROM k)"""


CUSTOMER_HISTORY_CTE = _history_cte("ch", "customer_dim", CUSTOMER_COLS)
ITEM_HISTORY_CTE = _history_cte("ih", "item_dim", ITEM_COLS)
DATE_HISTORY_CTE = _history_cte("dh", "date_dim", DATE_COLS)

# --- sales ledger --------------------------------------------------------------

SALES_HIGH_WATERMARK_SQL = (
    f"SELECT coalesce(max({STAMP}), TIMESTAMP '1900-01-01 00:00:00') AS high_watermark FROM store_sales")

LEDGER_HIGH_WATERMARKS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"coalesce(max({STAMP}), TIMESTAMP '1900-01-01 00:00:00') AS high_watermark, "
    f"count(DISTINCT {STAMP}) AS deliveries FROM {t}"
    for t in ("store_sales", "customer_dim", "item_dim", "date_dim"))

SALES_INCREMENT_AFTER_SQL = f"SELECT * FROM store_sales WHERE {STAMP} > TIMESTAMP '2024-06-30 00:00:00'"

TYPED_SALES_SQL = (f"WITH {TYPED_CTE} SELECT ss_sold_date_sk, ss_item_sk, ss_customer_sk, ss_ticket_number, "
                   f"ss_quantity, ss_sales_price, ss_net_paid, {STAMP} FROM typed")

VALID_SALES_SQL = (f"WITH {TYPED_CTE}, {VALID_CTE} SELECT ss_sold_date_sk, ss_item_sk, ss_customer_sk, "
                   f"ss_ticket_number, ss_quantity, ss_sales_price, ss_net_paid, {STAMP} FROM valid")

REJECTED_SALES_QUARANTINE_SQL = f"""
SELECT ss_sold_date_sk, ss_item_sk, ss_customer_sk, ss_ticket_number, ss_quantity, ss_sales_price, ss_net_paid,
       {STAMP},
       CASE WHEN ss_sold_date_sk IS NULL THEN 'null_date' WHEN ss_customer_sk IS NULL THEN 'null_customer'
            WHEN ss_item_sk IS NULL THEN 'null_item' WHEN ss_ticket_number IS NULL THEN 'null_ticket'
            WHEN ss_quantity IS NULL OR ss_quantity <= 0 THEN 'bad_quantity'
            WHEN ss_sales_price IS NULL THEN 'null_price' END AS reject_reason
FROM store_sales WHERE NOT coalesce({VALID_PRED}, FALSE)"""

NEWEST_SALE_PER_KEY_SQL = f"""
SELECT ss_item_sk, ss_ticket_number, ss_sold_date_sk, ss_customer_sk, ss_quantity, ss_sales_price, ss_net_paid,
       {STAMP}
FROM store_sales QUALIFY row_number() OVER (PARTITION BY ss_item_sk, ss_ticket_number
                                            ORDER BY {STAMP} DESC, {_desc(SALES_COLS)}) = 1"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH l AS (SELECT CAST({STAMP} AS DATE) AS arrival_date,
                  (CAST({STAMP} AS DATE) - DATE '1970-01-01') + 2440588 - ss_sold_date_sk AS lag_days
           FROM store_sales WHERE ss_sold_date_sk IS NOT NULL)
SELECT arrival_date,
       CASE WHEN lag_days < 0 THEN 'early' WHEN lag_days <= 1 THEN '0-1' WHEN lag_days <= 7 THEN '2-7'
            WHEN lag_days <= 30 THEN '8-30' WHEN lag_days <= 120 THEN '31-120' ELSE 'over 120' END AS lateness,
       count(*) AS rows, CAST(max(lag_days) AS BIGINT) AS max_lag_days
FROM l GROUP BY ALL"""

FACT_OUT = ("ss_item_sk, ss_ticket_number, ss_sold_date_sk, ss_customer_sk, ss_quantity, ss_sales_price, "
            "ss_net_paid")

SALES_FACT_AS_OF_SQL = (f"WITH {TYPED_CTE}, {VALID_CTE}, "
                        f"{_fact_cte('fact', STAMP + chr(32) + '<= TIMESTAMP ' + chr(39) + '2024-01-01 00:00:00' + chr(39))} "
                        f"SELECT {FACT_OUT} FROM fact")

_CONTENT_DIFF = " OR ".join(f"t.{c} IS DISTINCT FROM b.{c}" for c in SALES_COLS)

SALES_UPSERT_CHANGES_SQL = f"""
WITH {TYPED_CTE}, {VALID_CTE},
{_fact_cte('t0', STAMP + " <= TIMESTAMP '2024-06-30 00:00:00'")},
{_fact_cte('b', STAMP + " > TIMESTAMP '2024-06-30 00:00:00'")}
SELECT b.ss_item_sk, b.ss_ticket_number,
       CASE WHEN t.ss_item_sk IS NULL THEN 'insert' WHEN {_CONTENT_DIFF} THEN 'update' ELSE 'unchanged' END AS change
FROM b LEFT JOIN t0 AS t ON t.ss_item_sk = b.ss_item_sk AND t.ss_ticket_number = b.ss_ticket_number"""

_KEY_DELIVERY = (f"kd AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY ss_item_sk, "
                 f"ss_ticket_number, {STAMP} ORDER BY {_desc(SALES_COLS)}) = 1)")
_LAGGED = ("seq AS (SELECT *, row_number() OVER w AS _seq, "
           + ", ".join(f"lag({c}) OVER w AS _p_{c}" for c in SALES_COLS)
           + f" FROM kd WINDOW w AS (PARTITION BY ss_item_sk, ss_ticket_number ORDER BY {STAMP}))")
_SEQ_DIFF = " OR ".join(f"_p_{c} IS DISTINCT FROM {c}" for c in SALES_COLS)

DELIVERY_AUDIT_SQL = f"""
WITH {TYPED_CTE}, {VALID_CTE}, {_KEY_DELIVERY}, {_LAGGED},
counts AS (SELECT {STAMP}, count(*) AS rows, count(DISTINCT ({", ".join(SALES_COLS)})) AS distinct_rows,
                  count(*) FILTER (WHERE coalesce({VALID_PRED}, FALSE)) AS valid_rows
           FROM typed GROUP BY {STAMP}),
cls AS (SELECT {STAMP},
               count(*) FILTER (WHERE _seq = 1) AS new_keys,
               count(*) FILTER (WHERE _seq > 1 AND ({_SEQ_DIFF})) AS changed_keys,
               count(*) FILTER (WHERE _seq > 1 AND NOT ({_SEQ_DIFF})) AS unchanged_keys
        FROM seq GROUP BY {STAMP})
SELECT c.{STAMP}, c.rows, c.distinct_rows, c.valid_rows, coalesce(new_keys, 0) AS new_keys,
       coalesce(changed_keys, 0) AS changed_keys, coalesce(unchanged_keys, 0) AS unchanged_keys
FROM counts c LEFT JOIN cls USING ({STAMP})"""

SALES_CORRECTIONS_LOG_SQL = f"""
WITH {TYPED_CTE}, {VALID_CTE}, {_KEY_DELIVERY}, {_LAGGED},
m AS (SELECT *, _seq > 1 AND ({_SEQ_DIFF}) AS chg,
             first_value(ss_quantity) OVER all_rows AS fq, last_value(ss_quantity) OVER all_rows AS lq,
             first_value(ss_net_paid) OVER all_rows AS fn, last_value(ss_net_paid) OVER all_rows AS ln
      FROM seq WINDOW all_rows AS (PARTITION BY ss_item_sk, ss_ticket_number ORDER BY {STAMP}
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT ss_item_sk, ss_ticket_number, count(*) FILTER (WHERE chg) AS changes, min({STAMP}) AS first_loaded,
       max({STAMP}) FILTER (WHERE chg) AS last_changed,
       any_value(fq) AS first_quantity, any_value(lq) AS final_quantity,
       any_value(fn) AS first_net_paid, any_value(ln) AS final_net_paid
FROM m GROUP BY ss_item_sk, ss_ticket_number HAVING count(*) FILTER (WHERE chg) > 0"""

SAME_DELIVERY_KEY_CONFLICTS_SQL = f"""
WITH {TYPED_CTE}, {VALID_CTE},
dv AS (SELECT DISTINCT * FROM valid),
ranked AS (SELECT *, count(*) OVER (PARTITION BY {STAMP}, ss_item_sk, ss_ticket_number) AS distinct_rows,
                  row_number() OVER (PARTITION BY {STAMP}, ss_item_sk, ss_ticket_number
                                     ORDER BY {_desc(SALES_COLS)}) AS rn FROM dv)
SELECT {STAMP}, ss_item_sk, ss_ticket_number, distinct_rows, ss_quantity AS kept_quantity,
       ss_net_paid AS kept_net_paid FROM ranked WHERE rn = 1 AND distinct_rows >= 2"""

DUPLICATE_DELIVERY_REPORT_SQL = f"""
WITH per AS (SELECT {", ".join(SALES_COLS)}, {STAMP}, count(*) AS n FROM store_sales GROUP BY ALL),
f AS (SELECT *, min({STAMP}) OVER (PARTITION BY {", ".join(SALES_COLS)}) AS first_ts FROM per)
SELECT {STAMP}, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS repeats_within,
       CAST(sum(CASE WHEN {STAMP} > first_ts THEN n ELSE 0 END) AS BIGINT) AS resent_rows,
       CAST(sum(n) - sum(CASE WHEN {STAMP} > first_ts THEN n ELSE 0 END) AS BIGINT) AS fresh_rows
FROM f GROUP BY {STAMP}"""

# --- dimension histories --------------------------------------------------------

CURRENT_CUSTOMERS_SQL = f"""WITH {CUSTOMER_HISTORY_CTE}
SELECT c_customer_sk, c_customer_id, c_first_name, c_last_name, c_preferred_cust_flag, c_birth_year,
       c_birth_country, c_email_address, valid_from FROM ch WHERE is_active"""

CURRENT_ITEMS_SQL = f"""WITH {ITEM_HISTORY_CTE}
SELECT i_item_sk, i_item_id, i_current_price, i_brand, i_class, i_category, valid_from FROM ih WHERE is_active"""

CURRENT_DATES_SQL = f"""WITH {DATE_HISTORY_CTE}
SELECT d_date_sk, d_date, d_year, d_moy, d_dom, d_holiday, d_weekend FROM dh WHERE is_active"""

CUSTOMER_HISTORY_EVERY_ARRIVAL_SQL = f"""
WITH d AS (SELECT * REPLACE (CAST(c_customer_sk AS INTEGER) AS c_customer_sk) FROM customer_dim
           WHERE c_customer_sk IS NOT NULL),
r AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY c_customer_sk, {STAMP}
                                                 ORDER BY {_desc(CUSTOMER_COLS[1:])}) = 1)
SELECT c_customer_sk, c_first_name, c_last_name, c_email_address,
       lead({STAMP}) OVER w IS NULL AS is_active, {STAMP} AS valid_from, lead({STAMP}) OVER w AS valid_to
FROM r WINDOW w AS (PARTITION BY c_customer_sk ORDER BY {STAMP})"""

ITEM_CATEGORY_AS_OF_SQL = f"""WITH {ITEM_HISTORY_CTE}
SELECT i_item_sk, i_category, i_current_price, valid_from FROM ih
WHERE valid_from <= TIMESTAMP '2023-01-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2023-01-01 00:00:00' < valid_to)"""

CUSTOMER_PROFILE_AS_OF_SQL = f"""WITH {CUSTOMER_HISTORY_CTE}
SELECT c_customer_sk, c_first_name, c_last_name, c_email_address, c_preferred_cust_flag, valid_from FROM ch
WHERE valid_from <= TIMESTAMP '2024-01-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2024-01-01 00:00:00' < valid_to)"""

ITEM_CATEGORY_CHANGES_SQL = f"""WITH {ITEM_HISTORY_CTE},
p AS (SELECT i_item_sk, valid_from, i_category,
             lag(i_category) OVER w AS old_category, row_number() OVER w AS rn
      FROM ih WINDOW w AS (PARTITION BY i_item_sk ORDER BY valid_from))
SELECT i_item_sk, valid_from AS changed_at, old_category, i_category AS new_category FROM p
WHERE rn > 1 AND old_category IS DISTINCT FROM i_category"""

CUSTOMER_ATTRIBUTE_CHANGES_SQL = f"""WITH {CUSTOMER_HISTORY_CTE},
p AS (SELECT *, row_number() OVER w AS rn, {", ".join(f"lag({c}) OVER w AS _p_{c}" for c in CUSTOMER_COLS[1:])}
      FROM ch WINDOW w AS (PARTITION BY c_customer_sk ORDER BY valid_from))
""" + " UNION ALL ".join(
    f"SELECT c_customer_sk, valid_from AS changed_at, '{c}' AS attribute, CAST(_p_{c} AS VARCHAR) AS old_value, "
    f"CAST({c} AS VARCHAR) AS new_value FROM p WHERE rn > 1 AND _p_{c} IS DISTINCT FROM {c}"
    for c in CUSTOMER_COLS[1:])

DIMENSION_VERSION_SUMMARY_SQL = (
    f"WITH {CUSTOMER_HISTORY_CTE}, {ITEM_HISTORY_CTE}, {DATE_HISTORY_CTE} "
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS versions, min(valid_from) AS first_valid_from, "
        f"max(valid_from) FILTER (WHERE is_active) AS current_valid_from FROM {h} GROUP BY {k}"
        for t, h, k in (("customer_dim", "ch", "c_customer_sk"), ("item_dim", "ih", "i_item_sk"),
                        ("date_dim", "dh", "d_date_sk"))))

# --- marts ------------------------------------------------------------------------

_MART_SELECT = ("SELECT d.d_year AS sales_year, d.d_moy AS sales_month, i.i_category AS product_category, "
                "CAST(sum(f.ss_quantity) AS BIGINT) AS total_quantity_sold, "
                "CAST(sum(f.ss_net_paid) AS DECIMAL(17,2)) AS total_revenue")

MONTHLY_CATEGORY_SALES_SQL = f"""WITH {FACT_CTES}, {DATE_HISTORY_CTE}, {ITEM_HISTORY_CTE}
{_MART_SELECT}
FROM fact f JOIN dh d ON f.ss_sold_date_sk = d.d_date_sk AND d.is_active
JOIN ih i ON f.ss_item_sk = i.i_item_sk AND i.is_active
GROUP BY 1, 2, 3"""

_T_2024 = "TIMESTAMP '2024-01-01 00:00:00'"

MONTHLY_CATEGORY_SALES_AS_OF_SQL = (
    "WITH "
    + f"{TYPED_CTE}, {VALID_CTE}, {_fact_cte('fact', STAMP + ' <= ' + _T_2024)}, "
    + _history_cte("dh", f"(SELECT * FROM date_dim WHERE {STAMP} <= {_T_2024})", DATE_COLS) + ", "
    + _history_cte("ih", f"(SELECT * FROM item_dim WHERE {STAMP} <= {_T_2024})", ITEM_COLS)
    + f"""
{_MART_SELECT}
FROM fact f JOIN dh d ON f.ss_sold_date_sk = d.d_date_sk AND d.is_active
JOIN ih i ON f.ss_item_sk = i.i_item_sk AND i.is_active
GROUP BY 1, 2, 3""")

MONTHLY_SALES_CATEGORY_AT_SALE_TIME_SQL = f"""WITH {FACT_CTES}, {DATE_HISTORY_CTE}, {ITEM_HISTORY_CTE}
{_MART_SELECT}
FROM fact f JOIN dh d ON f.ss_sold_date_sk = d.d_date_sk AND d.is_active
JOIN ih i ON f.ss_item_sk = i.i_item_sk AND i.valid_from <= CAST(d.d_date AS TIMESTAMP)
          AND (i.valid_to IS NULL OR i.valid_to > CAST(d.d_date AS TIMESTAMP))
GROUP BY 1, 2, 3"""

CUSTOMER_LAST_PURCHASE_SQL = f"""WITH {FACT_CTES}, {DATE_HISTORY_CTE}
SELECT f.ss_customer_sk, max(d.d_date) AS last_order_date, count(*) AS order_lines
FROM fact f JOIN dh d ON f.ss_sold_date_sk = d.d_date_sk AND d.is_active GROUP BY 1"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""WITH {FACT_CTES}, {DATE_HISTORY_CTE}
SELECT f.ss_customer_sk, count(DISTINCT f.ss_ticket_number) AS tickets, CAST(sum(f.ss_quantity) AS BIGINT) AS units,
       CAST(sum(f.ss_net_paid) AS DECIMAL(17,2)) AS revenue, min(d.d_date) AS first_order_date,
       max(d.d_date) AS last_order_date
FROM fact f LEFT JOIN dh d ON f.ss_sold_date_sk = d.d_date_sk AND d.is_active GROUP BY 1"""

_RECENCY_CTE = f"""{FACT_CTES}, {DATE_HISTORY_CTE}, {CUSTOMER_HISTORY_CTE},
lp AS (SELECT f.ss_customer_sk, max(d.d_date) AS last_order_date
       FROM fact f JOIN dh d ON f.ss_sold_date_sk = d.d_date_sk AND d.is_active GROUP BY 1),
rec AS (SELECT c.c_customer_sk AS customer_id, c.c_first_name, c.c_last_name, c.c_email_address,
               lp.last_order_date, CAST(DATE '2025-01-01' - lp.last_order_date AS INTEGER) AS days_since
        FROM ch c LEFT JOIN lp ON c.c_customer_sk = lp.ss_customer_sk WHERE c.is_active)"""

CUSTOMER_RECENCY_SQL = f"""WITH {_RECENCY_CTE}
SELECT customer_id, last_order_date, days_since,
       CASE WHEN last_order_date IS NULL THEN 'Never Ordered' WHEN days_since >= 120 THEN 'Churned (>120 Days)'
            ELSE 'Recent' END AS status FROM rec"""

CUSTOMER_CHURN_120_SQL = f"""WITH {_RECENCY_CTE}
SELECT customer_id, c_first_name AS first_name, c_last_name AS last_name, c_email_address AS email,
       last_order_date,
       CASE WHEN last_order_date IS NULL THEN 'Never Ordered' ELSE 'Churned (>120 Days)' END AS churn_status
FROM rec WHERE last_order_date IS NULL OR days_since >= 120"""

LAPSED_CUSTOMER_REVENUE_SQL = f"""WITH {_RECENCY_CTE},
tot AS (SELECT ss_customer_sk, CAST(sum(ss_net_paid) AS DECIMAL(17,2)) AS lifetime_revenue,
               CAST(sum(ss_quantity) AS BIGINT) AS lifetime_units FROM fact GROUP BY 1)
SELECT customer_id, last_order_date, lifetime_revenue, lifetime_units
FROM rec LEFT JOIN tot ON rec.customer_id = tot.ss_customer_sk WHERE days_since >= 120"""

ORPHAN_SALES_REPORT_SQL = f"""WITH {FACT_CTES}
SELECT ss_item_sk, ss_ticket_number, ss_sold_date_sk, ss_customer_sk,
       ss_sold_date_sk NOT IN (SELECT d_date_sk FROM date_dim WHERE d_date_sk IS NOT NULL) AS missing_date,
       ss_item_sk NOT IN (SELECT i_item_sk FROM item_dim WHERE i_item_sk IS NOT NULL) AS missing_item,
       ss_customer_sk NOT IN (SELECT c_customer_sk FROM customer_dim WHERE c_customer_sk IS NOT NULL)
           AS missing_customer
FROM fact WHERE missing_date OR missing_item OR missing_customer"""

LATE_DIMENSION_REPORT_SQL = f"""WITH {FACT_CTES},
fs AS (SELECT ss_item_sk, ss_ticket_number, min({STAMP}) AS first_sale_arrival FROM valid GROUP BY 1, 2),
ia AS (SELECT CAST(i_item_sk AS INTEGER) AS k, min({STAMP}) AS a FROM item_dim WHERE i_item_sk IS NOT NULL GROUP BY 1),
ca AS (SELECT CAST(c_customer_sk AS INTEGER) AS k, min({STAMP}) AS a FROM customer_dim
       WHERE c_customer_sk IS NOT NULL GROUP BY 1)
SELECT f.ss_item_sk, f.ss_ticket_number, f.ss_customer_sk, fs.first_sale_arrival,
       ia.a AS item_first_arrival, ca.a AS customer_first_arrival
FROM fact f JOIN fs USING (ss_item_sk, ss_ticket_number)
LEFT JOIN ia ON ia.k = f.ss_item_sk LEFT JOIN ca ON ca.k = f.ss_customer_sk
WHERE ia.a IS NULL OR ia.a > fs.first_sale_arrival OR ca.a IS NULL OR ca.a > fs.first_sale_arrival"""

CHURN_BY_MONTH_START_SQL = f"""
WITH {TYPED_CTE}, {VALID_CTE},
months AS (SELECT CAST(m AS DATE) AS as_of FROM generate_series(DATE '2022-02-01', DATE '2025-01-01',
                                                                 INTERVAL 1 MONTH) t(m)),
kd AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY ss_item_sk, ss_ticket_number, {STAMP}
                                                     ORDER BY {_desc(SALES_COLS)}) = 1),
fv AS (SELECT m.as_of, kd.* FROM months m JOIN kd ON kd.{STAMP} < m.as_of
       QUALIFY row_number() OVER (PARTITION BY m.as_of, ss_item_sk, ss_ticket_number
                                  ORDER BY {STAMP} DESC) = 1),
dd AS (SELECT CAST(d_date_sk AS INTEGER) AS d_date_sk, * EXCLUDE (d_date_sk) FROM date_dim
       WHERE d_date_sk IS NOT NULL),
dr AS (SELECT * FROM dd QUALIFY row_number() OVER (PARTITION BY d_date_sk, {STAMP}
                                                  ORDER BY {_desc(DATE_COLS[1:])}) = 1),
dv AS (SELECT m.as_of, dr.d_date_sk, dr.d_date FROM months m JOIN dr ON dr.{STAMP} < m.as_of
       QUALIFY row_number() OVER (PARTITION BY m.as_of, dr.d_date_sk ORDER BY dr.{STAMP} DESC) = 1),
lo AS (SELECT fv.as_of, fv.ss_customer_sk, max(dv.d_date) AS last_order_date
       FROM fv JOIN dv ON fv.as_of = dv.as_of AND fv.ss_sold_date_sk = dv.d_date_sk GROUP BY 1, 2),
cu AS (SELECT CAST(c_customer_sk AS INTEGER) AS k, min({STAMP}) AS first_ts FROM customer_dim
       WHERE c_customer_sk IS NOT NULL GROUP BY 1),
st AS (SELECT m.as_of, TRUE AS present, lo.last_order_date FROM months m JOIN cu ON cu.first_ts < m.as_of
       LEFT JOIN lo ON lo.as_of = m.as_of AND lo.ss_customer_sk = cu.k)
SELECT as_of, count(*) FILTER (WHERE present AND last_order_date IS NULL) AS never_ordered,
       count(*) FILTER (WHERE as_of - last_order_date >= 120) AS churned,
       count(*) FILTER (WHERE as_of - last_order_date < 120) AS recent
FROM months LEFT JOIN st USING (as_of) GROUP BY as_of"""

# --- jobs ----------------------------------------------------------------------------

LOAD_CUSTOMER_HISTORY_SQL = f"WITH {CUSTOMER_HISTORY_CTE} SELECT * FROM ch"
LOAD_ITEM_HISTORY_SQL = f"WITH {ITEM_HISTORY_CTE} SELECT * FROM ih"
LOAD_DATE_HISTORY_SQL = f"WITH {DATE_HISTORY_CTE} SELECT * FROM dh"

# The incrementally maintained mart equals the full recompute.
MONTHLY_SALES_INCREMENTAL_SQL = MONTHLY_CATEGORY_SALES_SQL

_LAST_LANDING_DAY = ("(SELECT CAST(max(t) AS DATE) FROM (SELECT max(bronze_ingestion_ts) AS t FROM store_sales "
                     "UNION ALL SELECT max(bronze_ingestion_ts) FROM customer_dim UNION ALL "
                     "SELECT max(bronze_ingestion_ts) FROM item_dim UNION ALL SELECT max(bronze_ingestion_ts) "
                     "FROM date_dim))")

DAILY_REFRESH_SQL = CUSTOMER_CHURN_120_SQL.replace("DATE '2025-01-01'", _LAST_LANDING_DAY)

INGEST_RAW_LEDGERS_SQL = " UNION ALL ".join(
    f"SELECT * REPLACE (TIMESTAMP '{t}' AS {STAMP}) FROM store_sales"
    for t in ("2027-01-01 00:00:00", "2027-01-02 00:00:00"))

REATTACH_LOST_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("store_sales", "customer_dim", "item_dim", "date_dim"))

PARTITION_FACT_BY_SALE_DATE_SQL = (f"WITH {FACT_CTES} SELECT ss_sold_date_sk, count(*) AS row_count "
                                   f"FROM fact GROUP BY ss_sold_date_sk")

_FACT_LAYOUT_OUT = ("ss_sold_date_sk, ss_item_sk, ss_customer_sk, ss_ticket_number, ss_quantity, "
                    "ss_sales_price, ss_net_paid")

# The Z-order rewrite returns the fact unchanged.
WEEKLY_ZORDER_MAINTENANCE_SQL = f"WITH {FACT_CTES} SELECT {_FACT_LAYOUT_OUT} FROM fact"

# --- streams: their final state equals the batch results -----------------------------------

STREAM_REJECTED_SALES_SQL = f"""
SELECT ss_sold_date_sk, ss_item_sk, ss_customer_sk, ss_ticket_number, ss_quantity, ss_sales_price, {STAMP},
       reject_reason FROM ({REJECTED_SALES_QUARANTINE_SQL})"""

STREAM_SALES_TO_FACT_SQL = (f"WITH {FACT_CTES} SELECT ss_item_sk, ss_ticket_number, ss_sold_date_sk, "
                            f"ss_customer_sk, ss_quantity, ss_sales_price, ss_net_paid, {STAMP} FROM fact")

STREAM_MONTHLY_CATEGORY_SALES_SQL = MONTHLY_CATEGORY_SALES_SQL

STREAM_CUSTOMER_HISTORY_SQL = (f"WITH {CUSTOMER_HISTORY_CTE} SELECT c_customer_sk, c_first_name, c_last_name, "
                               f"c_email_address, is_active, valid_from, valid_to FROM ch")

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {FACT_CTES}, {DATE_HISTORY_CTE},
p AS (SELECT f.ss_customer_sk, f.ss_net_paid, date_trunc('month', d.d_date) AS m
      FROM fact f JOIN dh d ON f.ss_sold_date_sk = d.d_date_sk AND d.is_active),
c AS (SELECT ss_customer_sk, min(m) AS cohort FROM p GROUP BY 1),
n AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, m) AS INTEGER) AS months_since,
       any_value(cohort_size) AS cohort_size, count(DISTINCT ss_customer_sk) AS customers,
       CAST(sum(ss_net_paid) AS DECIMAL(17,2)) AS revenue
FROM p JOIN c USING (ss_customer_sk) JOIN n USING (cohort) GROUP BY cohort, m"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""WITH {FACT_CTES},
n AS (SELECT ss_item_sk, count(DISTINCT ss_ticket_number) AS n FROM fact GROUP BY 1),
t AS (SELECT a.ss_item_sk AS item_sk, b.ss_item_sk AS companion_sk, count(DISTINCT a.ss_ticket_number) AS baskets_together
      FROM fact a JOIN fact b ON a.ss_ticket_number = b.ss_ticket_number AND a.ss_item_sk != b.ss_item_sk GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY item_sk ORDER BY baskets_together DESC, companion_sk) AS INTEGER)
             AS companion_rank FROM t)
SELECT item_sk, companion_sk, companion_rank, baskets_together, baskets_together / i.n AS share,
       baskets_together / i.n / (c.n / (SELECT count(DISTINCT ss_ticket_number) FROM fact)) AS lift
FROM k JOIN n i ON i.ss_item_sk = item_sk JOIN n c ON c.ss_item_sk = companion_sk WHERE companion_rank <= 10"""

SALES_LEDGER_RECONCILIATION_SQL = f"""WITH r AS (
  SELECT *, coalesce({VALID_PRED}, FALSE) AS valid, row_number() OVER (
    PARTITION BY coalesce({VALID_PRED}, FALSE), ss_item_sk, ss_ticket_number ORDER BY {STAMP} DESC, {_desc(SALES_COLS)}) AS place
  FROM store_sales)
SELECT CAST(date_trunc('month', {STAMP}) AS DATE) AS landed_month,
       CASE WHEN NOT valid THEN 'rejected' WHEN place > 1 THEN 'superseded'
            WHEN ss_sold_date_sk IN (SELECT d_date_sk FROM date_dim WHERE d_date_sk IS NOT NULL)
             AND ss_item_sk IN (SELECT i_item_sk FROM item_dim WHERE i_item_sk IS NOT NULL) THEN 'published'
            ELSE 'unmatched' END AS fate,
       count(*) AS row_count, CAST(sum(ss_quantity) AS BIGINT) AS units, CAST(sum(ss_net_paid) AS DECIMAL(17,2)) AS revenue
FROM r GROUP BY 1, 2"""

MART_FRESHNESS_REPORT_SQL = """WITH s AS (
  SELECT 'store_sales' AS ledger, bronze_ingestion_ts AS landed FROM store_sales
  UNION SELECT 'customer_dim', bronze_ingestion_ts FROM customer_dim
  UNION SELECT 'item_dim', bronze_ingestion_ts FROM item_dim
  UNION SELECT 'date_dim', bronze_ingestion_ts FROM date_dim),
t(table_name, ledger) AS (VALUES
  ('sales_fact', 'store_sales'), ('customer_history', 'customer_dim'), ('item_history', 'item_dim'),
  ('date_history', 'date_dim'), ('monthly_category_sales', 'store_sales'), ('monthly_category_sales', 'item_dim'),
  ('monthly_category_sales', 'date_dim'), ('customer_churn_120', 'store_sales'),
  ('customer_churn_120', 'customer_dim'), ('customer_churn_120', 'date_dim'))
SELECT table_name, ledger,
       coalesce(max(landed) FILTER (landed < TIMESTAMP '2025-01-01'), TIMESTAMP '1900-01-01') AS committed_watermark,
       coalesce(max(landed), TIMESTAMP '1900-01-01') AS newest_arrival,
       count(landed) FILTER (landed >= TIMESTAMP '2025-01-01') AS pending_deliveries
FROM t LEFT JOIN s USING (ledger) GROUP BY 1, 2"""


def _without_june(sql: str) -> str:
    """``sql`` over ledgers that never held what landed in June 2024."""
    kept = f"{STAMP} < TIMESTAMP '2024-06-01' OR {STAMP} >= TIMESTAMP '2024-07-01'"
    ledgers = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE {kept})" for t in ("store_sales", "item_dim", "date_dim"))
    return f"WITH {ledgers}, {sql.removeprefix('WITH ')}"


WITHDRAW_FAULTY_LANDINGS_SQL = _without_june(MONTHLY_CATEGORY_SALES_SQL)

ERASE_CUSTOMERS_SQL = f"""WITH {CUSTOMER_HISTORY_CTE}
SELECT * EXCLUDE ({STAMP}) FROM ch
WHERE c_customer_sk NOT IN (SELECT c_customer_sk FROM ch WHERE is_active AND c_email_address IS NULL)"""

COMPACT_RAW_LEDGERS_SQL = "SELECT * FROM store_sales"
