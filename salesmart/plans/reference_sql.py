"""Reference SQL for the jobs, written for DuckDB over the raw tables.

Each constant states what one job returns, computed independently of Spark:
the raw tables are registered as views under their own names and the SQL
rebuilds silver and gold from them. Money is handled in integer cents and
every half-away-from-zero rounding of a ratio ``a / b`` (``a >= 0``,
``b > 0``) is the integer expression ``(2a + b) // (2b)``, so the results do
not depend on either engine's floating point or decimal division.

The tests run the jobs and these statements on the same tables and compare
the results.
"""

from __future__ import annotations


def _half_up(a: str, b: str) -> str:
    """Integer half-up of a / b for a >= 0, b > 0."""
    return f"((2 * ({a}) + ({b})) // (2 * ({b})))"


def _signed_half_up(a: str, b: str) -> str:
    """Integer half-away-from-zero of a / b for any sign of a, b > 0."""
    return f"(sign({a}) * {_half_up(f'abs({a})', b)})"


def _cents(x: str) -> str:
    return f"CAST(round(({x}) * 100) AS BIGINT)"


def _dedup_keyed(name: str, key: str, cols: str, source: str, where: str, extra: str = "") -> str:
    """Valid rows, identical rows once, keys with differing rows dropped."""
    return f"""{name} AS (
  SELECT * {extra} FROM (
    SELECT *, count(*) OVER (PARTITION BY {key}) AS _n FROM (
      SELECT DISTINCT {cols} FROM {source} WHERE {key} IS NOT NULL AND {where}))
  WHERE _n = 1)"""


CUSTOMER_COLS = "customer_id, full_name, email, city, state, signup_date, segment, age"
PRODUCT_COLS = "product_id, name, category, brand, cost, price"
STORE_COLS = "store_id, name, city, state, region, opened_date"
ORDER_COLS = "order_id, customer_id, store_id, order_date, status, channel"
ITEM_COLS = "order_item_id, order_id, product_id, quantity, unit_price, discount"

CUSTOMER_VALID = "coalesce(contains(email, '@'), false) AND coalesce(age BETWEEN 18 AND 100, false)"
PRODUCT_VALID = ("coalesce(cost > 0 AND NOT isnan(cost), false) "
                 "AND coalesce(price > cost AND NOT isnan(price), false)")
ORDER_VALID = "order_date IS NOT NULL AND coalesce(status IN ('completed', 'returned', 'cancelled'), false)"
ITEM_VALID = ("coalesce(quantity > 0, false) AND coalesce(unit_price > 0 AND NOT isnan(unit_price), false) "
              "AND coalesce(discount BETWEEN 0 AND 1 AND NOT isnan(discount), false)")

_MARGIN = _half_up(f"({_cents('price')} - {_cents('cost')}) * 10000", _cents("price"))
_LINE_CENTS = _half_up(f"{_cents('unit_price')} * quantity * (100 - {_cents('discount')})", "100")

SILVER = ",\n".join([
    _dedup_keyed("s_customers", "customer_id", CUSTOMER_COLS, "bronze_customers", CUSTOMER_VALID,
                 "EXCLUDE (_n)"),
    _dedup_keyed("s_products_raw", "product_id", PRODUCT_COLS, "bronze_products", PRODUCT_VALID,
                 "EXCLUDE (_n)"),
    f"s_products AS (SELECT *, CAST({_MARGIN} AS DOUBLE) / 100 AS margin_pct FROM s_products_raw)",
    _dedup_keyed("s_stores", "store_id", STORE_COLS, "bronze_stores", "true", "EXCLUDE (_n)"),
    _dedup_keyed("s_orders", "order_id", ORDER_COLS, "bronze_orders", ORDER_VALID, "EXCLUDE (_n)"),
    _dedup_keyed("s_items_raw", "order_item_id", ITEM_COLS, "bronze_order_items", ITEM_VALID, "EXCLUDE (_n)"),
    f"s_items AS (SELECT *, {_LINE_CENTS} AS lt_c, CAST({_LINE_CENTS} AS DOUBLE) / 100 AS line_total "
    "FROM s_items_raw)",
])



def gold_ctes(p: str = "", orders: str = "s_orders", customers: str = "s_customers", as_of: str | None = None,
              items: str = "s_items") -> str:
    """CTEs enriched{p}, m1{p} .. m5{p} over the given silver order and customer CTEs.

    Integer helper columns: rev_c (revenue cents), aov_c, basket_c, profit_c,
    disc_t (mean discount in tenths of a percent), mon_c (spend cents).
    """
    cut = f"WHERE order_date <= DATE '{as_of}'" if as_of else ""
    return f"""orders{p} AS (SELECT * FROM {orders} {cut}),
enriched{p} AS (
  SELECT i.order_item_id, i.order_id, o.customer_id, o.store_id, o.order_date, i.product_id, i.quantity,
         i.unit_price, i.discount, i.line_total, i.lt_c
  FROM {items} i JOIN orders{p} o ON i.order_id = o.order_id WHERE o.status = 'completed'),
m1{p} AS (
  SELECT CAST(year(e.order_date) AS BIGINT) AS year, CAST(month(e.order_date) AS BIGINT) AS month,
         strftime(min(e.order_date), '%B') AS month_name, p.category,
         CAST(count(DISTINCT e.order_id) AS BIGINT) AS num_orders, CAST(sum(e.quantity) AS BIGINT) AS units_sold,
         CAST(sum(e.lt_c) AS DOUBLE) / 100 AS gross_revenue,
         CAST({_half_up('sum(e.lt_c)', 'count(DISTINCT e.order_id)')} AS DOUBLE) / 100 AS avg_order_value,
         sum(e.lt_c) AS rev_c, {_half_up('sum(e.lt_c)', 'count(DISTINCT e.order_id)')} AS aov_c
  FROM enriched{p} e JOIN s_products p ON e.product_id = p.product_id
  GROUP BY 1, 2, p.category),
m2{p} AS (
  SELECT e.store_id, s.name AS store_name, s.city, s.state, s.region,
         CAST(count(DISTINCT e.order_id) AS BIGINT) AS total_orders,
         CAST(count(DISTINCT e.customer_id) AS BIGINT) AS unique_customers,
         CAST(sum(e.lt_c) AS DOUBLE) / 100 AS total_revenue,
         CAST({_half_up('sum(e.lt_c)', 'count(DISTINCT e.order_id)')} AS DOUBLE) / 100 AS avg_basket_size,
         sum(e.lt_c) AS rev_c, {_half_up('sum(e.lt_c)', 'count(DISTINCT e.order_id)')} AS basket_c
  FROM enriched{p} e JOIN s_stores s ON e.store_id = s.store_id
  GROUP BY e.store_id, s.name, s.city, s.state, s.region),
m3{p} AS (
  SELECT e.product_id, p.name AS product_name, p.category, p.brand, p.price AS list_price, p.cost, p.margin_pct,
         CAST(count(DISTINCT e.order_id) AS BIGINT) AS num_orders, CAST(sum(e.quantity) AS BIGINT) AS units_sold,
         CAST(sum(e.lt_c) AS DOUBLE) / 100 AS gross_revenue,
         CAST({_PROFIT_C} AS DOUBLE) / 100 AS gross_profit,
         CAST({_DISC_T} AS DOUBLE) / 10 AS avg_discount_pct,
         sum(e.lt_c) AS rev_c, {_PROFIT_C} AS profit_c, {_DISC_T} AS disc_t
  FROM enriched{p} e JOIN s_products p ON e.product_id = p.product_id
  GROUP BY e.product_id, p.name, p.category, p.brand, p.price, p.cost, p.margin_pct),
m4{p} AS (
  SELECT customer_id, max(order_date) AS last_order_date, CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
         CAST(sum(lt_c) AS DOUBLE) / 100 AS monetary, sum(lt_c) AS mon_c
  FROM enriched{p} GROUP BY customer_id),
ref{p} AS (SELECT max(order_date) + 1 AS reference_date FROM orders{p}),
scores{p} AS (
  SELECT customer_id, recency_days, frequency, monetary, mon_c,
         CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id ASC NULLS FIRST) AS INTEGER) AS r_score,
         CAST(ntile(5) OVER (ORDER BY frequency ASC, customer_id ASC NULLS FIRST) AS INTEGER) AS f_score,
         CAST(ntile(5) OVER (ORDER BY monetary ASC, customer_id ASC NULLS FIRST) AS INTEGER) AS m_score
  FROM (SELECT m.*, CAST(r.reference_date - m.last_order_date AS INTEGER) AS recency_days
        FROM m4{p} m CROSS JOIN ref{p} r)),
m5{p} AS (
  SELECT s.customer_id, c.full_name, c.email, c.segment AS bronze_segment, s.recency_days, s.frequency,
         s.monetary, s.r_score, s.f_score, s.m_score, s.r_score + s.f_score + s.m_score AS rfm_score,
         {SEGMENT_CASE} AS rfm_segment, s.mon_c
  FROM scores{p} s JOIN {customers} c ON s.customer_id = c.customer_id)"""


_PROFIT_C = f"(sum(e.lt_c) - {_cents('p.cost')} * sum(e.quantity))"
_DISC_T = _half_up(f"10 * sum({_cents('e.discount')})", "count(*)")

SEGMENT_CASE = """CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
            WHEN r_score >= 4 THEN 'Recent'
            WHEN f_score >= 4 THEN 'Frequent'
            WHEN m_score >= 4 THEN 'Big Spenders'
            WHEN r_score <= 2 AND f_score <= 2 THEN 'At Risk'
            ELSE 'Needs Attention' END"""

# Order and customer change batches: latest change per key, ties dropped,
# then validated and merged into silver (audit columns left out).
CHANGES = f"""o_top AS (
  SELECT DISTINCT {ORDER_COLS}, updated_at, batch_id FROM bronze_order_updates
  WHERE order_id IS NOT NULL AND order_date IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY order_id ORDER BY updated_at DESC, batch_id DESC) = 1),
o_latest AS (SELECT * FROM o_top QUALIFY count(*) OVER (PARTITION BY order_id) = 1),
s_orders_upd AS (
  SELECT * FROM s_orders WHERE order_id NOT IN (SELECT order_id FROM o_latest WHERE {ORDER_VALID})
  UNION ALL SELECT {ORDER_COLS} FROM o_latest WHERE {ORDER_VALID}),
c_top AS (
  SELECT DISTINCT {CUSTOMER_COLS}, updated_at, batch_id FROM bronze_customer_updates
  WHERE customer_id IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, batch_id DESC) = 1),
c_latest AS (SELECT * FROM c_top QUALIFY count(*) OVER (PARTITION BY customer_id) = 1),
s_customers_upd AS (
  SELECT * FROM s_customers WHERE customer_id NOT IN (SELECT customer_id FROM c_latest WHERE {CUSTOMER_VALID})
  UNION ALL SELECT {CUSTOMER_COLS} FROM c_latest WHERE {CUSTOMER_VALID})"""

_LONG_OK = "coalesce(json_type(j, '$.{f}'), 'NULL') IN ('UBIGINT', 'BIGINT', 'NULL')"
_NUMBER_OK = "coalesce(json_type(j, '$.{f}'), 'NULL') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')"

# Landed JSON lines: one row per (file_name, line_no), parsed when the body is
# one JSON object whose fields have the declared JSON types.
LANDED = f"""landed_lines AS (
  SELECT file_name, line_no, CASE WHEN json_valid(body) THEN body END AS j
  FROM (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, body FROM landed_order_files)),
landed_good AS (
  SELECT file_name, line_no,
    CAST(json_extract_string(j, '$.order_item_id') AS BIGINT) AS order_item_id,
    CAST(json_extract_string(j, '$.order_id') AS BIGINT) AS order_id,
    CAST(json_extract_string(j, '$.product_id') AS BIGINT) AS product_id,
    CAST(json_extract_string(j, '$.quantity') AS BIGINT) AS quantity,
    CAST(json_extract_string(j, '$.unit_price') AS DOUBLE) AS unit_price,
    CAST(json_extract_string(j, '$.discount') AS DOUBLE) AS discount
  FROM landed_lines
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND {' AND '.join(_LONG_OK.format(f=f) for f in ('order_item_id', 'order_id', 'product_id', 'quantity'))}
    AND {' AND '.join(_NUMBER_OK.format(f=f) for f in ('unit_price', 'discount'))}),
{_dedup_keyed("l_items_raw", "order_item_id", ITEM_COLS, "landed_good", ITEM_VALID, "EXCLUDE (_n)")},
l_items AS (SELECT *, {_LINE_CENTS} AS lt_c, CAST({_LINE_CENTS} AS DOUBLE) / 100 AS line_total FROM l_items_raw),
all_items AS (
  SELECT * FROM s_items WHERE order_item_id NOT IN (SELECT order_item_id FROM l_items)
  UNION ALL SELECT * FROM l_items)"""

GOLD = ",\n".join([SILVER, CHANGES, LANDED, gold_ctes(), gold_ctes("_l", items="all_items"),
                   gold_ctes("_u", "s_orders_upd", "s_customers"),
                   gold_ctes("_a", "s_orders", "s_customers", as_of="2023-12-31"),
                   gold_ctes("_i", "s_orders_upd", "s_customers_upd")])


def _with(body: str) -> str:
    return f"WITH {GOLD}\n{body}"


def _period(y: str = "year", m: str = "month") -> str:
    return f"printf('%04d-%02d', {y}, {m})"


# --- silver, change batches, shared fact ---------------------------------------------

def _rejects(entity: str, key: str, cols: str, source: str, valid: str, reasons: list[tuple[str, str]]) -> str:
    case = " ".join(f"WHEN NOT coalesce({test}, false) THEN '{name}'" for name, test in reasons)
    return f"""SELECT '{entity}' AS entity, {key} AS record_key, reason FROM (
  SELECT {key}, CASE WHEN {key} IS NULL THEN 'null_key' {case} END AS reason FROM {source}) WHERE reason IS NOT NULL
UNION ALL
SELECT '{entity}', {key}, 'ambiguous_key' FROM {source} WHERE {key} IS NOT NULL AND {valid} AND {key} IN (
  SELECT {key} FROM (SELECT DISTINCT {cols} FROM {source} WHERE {key} IS NOT NULL AND {valid})
  GROUP BY {key} HAVING count(*) > 1)"""


SILVER_REJECTS = "\nUNION ALL\n".join([
    _rejects("silver_customers", "customer_id", CUSTOMER_COLS, "bronze_customers", CUSTOMER_VALID,
             [("bad_email", "contains(email, '@')"), ("bad_age", "age BETWEEN 18 AND 100")]),
    _rejects("silver_products", "product_id", PRODUCT_COLS, "bronze_products", PRODUCT_VALID,
             [("bad_cost", "cost > 0 AND NOT isnan(cost)"), ("price_not_above_cost", "price > cost AND NOT isnan(price)")]),
    _rejects("silver_stores", "store_id", STORE_COLS, "bronze_stores", "true", []),
    _rejects("silver_orders", "order_id", ORDER_COLS, "bronze_orders", ORDER_VALID,
             [("null_date", "order_date IS NOT NULL"), ("bad_status", "status IN ('completed', 'returned', 'cancelled')")]),
    _rejects("silver_order_items", "order_item_id", ITEM_COLS, "bronze_order_items", ITEM_VALID,
             [("bad_quantity", "quantity > 0"), ("bad_price", "unit_price > 0 AND NOT isnan(unit_price)"),
              ("bad_discount", "discount BETWEEN 0 AND 1 AND NOT isnan(discount)")]),
])


def _pass_rate(entity: str, source: str, key: str, valid: str) -> str:
    return f"""SELECT '{entity}' AS entity, CAST(count(*) AS BIGINT) AS bronze_rows,
  CAST(count(*) FILTER (WHERE {key} IS NOT NULL AND {valid}) AS BIGINT) AS passed,
  CASE WHEN count(*) = 0 THEN NULL ELSE
    CAST({_half_up(f"1000 * count(*) FILTER (WHERE {key} IS NOT NULL AND {valid})", "count(*)")} AS DOUBLE) / 10 END
    AS pass_rate FROM {source}"""


SILVER_REFRESH = "\nUNION ALL\n".join([
    _pass_rate("silver_customers", "bronze_customers", "customer_id", CUSTOMER_VALID),
    _pass_rate("silver_products", "bronze_products", "product_id", PRODUCT_VALID),
    _pass_rate("silver_stores", "bronze_stores", "store_id", "true"),
    _pass_rate("silver_orders", "bronze_orders", "order_id", ORDER_VALID),
    _pass_rate("silver_order_items", "bronze_order_items", "order_item_id", ITEM_VALID),
])

LOAD_ORDER_FILES = _with("SELECT * FROM landed_good")
STREAMING_CATEGORY_REVENUE = _with("SELECT * EXCLUDE (rev_c, aov_c) FROM m1_l")
LATE_LINE_RESTATEMENT = _with("""SELECT coalesce(n.year, o.year) AS year, coalesce(n.month, o.month) AS month,
  coalesce(n.category, o.category) AS category, coalesce(o.gross_revenue, 0.0) AS old_revenue,
  coalesce(n.gross_revenue, 0.0) AS new_revenue,
  CAST(coalesce(n.rev_c, 0) - coalesce(o.rev_c, 0) AS DOUBLE) / 100 AS delta,
  coalesce(o.num_orders, 0) AS old_orders, coalesce(n.num_orders, 0) AS new_orders
FROM m1 o FULL OUTER JOIN m1_l n ON o.year = n.year AND o.month = n.month AND o.category = n.category
WHERE coalesce(o.rev_c, 0) <> coalesce(n.rev_c, 0) OR coalesce(o.num_orders, 0) <> coalesce(n.num_orders, 0)""")

LATEST_ORDER_CHANGES = f"""WITH t AS (
  SELECT DISTINCT * FROM bronze_order_updates WHERE order_id IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY order_id ORDER BY updated_at DESC, batch_id DESC) = 1)
SELECT * FROM t QUALIFY count(*) OVER (PARTITION BY order_id) = 1"""

CLUSTER_SILVER_ORDERS = _with("SELECT * FROM s_orders")
ENRICHED_ITEMS = _with("SELECT * EXCLUDE (lt_c) FROM enriched")
ORDER_LINES_WITH_DIMENSIONS = _with("""SELECT e.order_item_id, e.order_date, e.quantity, e.line_total, p.category,
  p.brand, p.cost, s.region, c.segment
FROM enriched e JOIN s_products p ON e.product_id = p.product_id JOIN s_stores s ON e.store_id = s.store_id
JOIN s_customers c ON e.customer_id = c.customer_id""")
RFM_REFERENCE_DATE = _with("SELECT reference_date FROM ref")
DATE_DIMENSION = _with("""SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_id, d AS date,
  CAST(year(d) AS BIGINT) AS year, CAST(quarter(d) AS BIGINT) AS quarter, CAST(month(d) AS BIGINT) AS month,
  strftime(d, '%B') AS month_name, CAST(weekofyear(d) AS BIGINT) AS week_of_year,
  CAST(isodow(d) - 1 AS BIGINT) AS day_of_week, strftime(d, '%A') AS day_name, isodow(d) >= 6 AS is_weekend
FROM (SELECT CAST(unnest(generate_series(CAST(min(order_date) AS TIMESTAMP), CAST(max(order_date) AS TIMESTAMP),
  INTERVAL 1 DAY)) AS DATE) AS d FROM s_orders)""")

# --- marts ----------------------------------------------------------------------------------

REVENUE_BY_CATEGORY_MONTH = _with("SELECT * EXCLUDE (rev_c, aov_c) FROM m1")
STORE_KPIS = _with("SELECT * EXCLUDE (rev_c, basket_c) FROM m2")
PRODUCT_PERFORMANCE = _with("SELECT * EXCLUDE (rev_c, profit_c, disc_t) FROM m3")
CUSTOMER_ORDER_SUMMARY = _with("SELECT * EXCLUDE (mon_c) FROM m4")
RFM_SCORES = _with("SELECT * EXCLUDE (mon_c) FROM scores")
CUSTOMER_RFM = _with("SELECT * EXCLUDE (mon_c) FROM m5")
REGION_CHANNEL_MART = _with(f"""SELECT s.region, o.channel, CAST(count(DISTINCT e.order_id) AS BIGINT) AS num_orders,
  CAST(sum(e.lt_c) AS DOUBLE) / 100 AS total,
  CAST({_half_up('sum(e.lt_c)', 'count(*)')} AS DOUBLE) / 100 AS avg_line
FROM enriched e JOIN s_orders o ON e.order_id = o.order_id JOIN s_stores s ON e.store_id = s.store_id
GROUP BY s.region, o.channel""")
MASKED_CUSTOMER_RFM = _with("""SELECT customer_id, '****' AS full_name, '****' AS email, bronze_segment, rfm_score,
  rfm_segment, monetary FROM m5""")
INCREMENTAL_GOLD_REFRESH = _with("SELECT * EXCLUDE (rev_c, aov_c) FROM m1_i")
RFM_AS_OF = _with("""SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score, rfm_score,
  rfm_segment FROM m5_a""")
SEGMENT_MIGRATION = _with("""SELECT from_segment, to_segment, CAST(count(*) AS BIGINT) AS customers,
  count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY from_segment) AS share_pct
FROM (SELECT coalesce(o.rfm_segment, 'New Buyer') AS from_segment, coalesce(n.rfm_segment, 'Gone') AS to_segment
      FROM m5_a o FULL OUTER JOIN m5 n ON o.customer_id = n.customer_id)
GROUP BY from_segment, to_segment""")
GOLD_CHANGES = _with("""SELECT coalesce(n.customer_id, o.customer_id) AS customer_id,
  CASE WHEN o.customer_id IS NULL THEN 'insert' WHEN n.customer_id IS NULL THEN 'delete' ELSE 'update' END
    AS change_type,
  CASE WHEN n.customer_id IS NULL THEN o.rfm_segment ELSE n.rfm_segment END AS rfm_segment,
  CASE WHEN n.customer_id IS NULL THEN o.rfm_score ELSE n.rfm_score END AS rfm_score,
  CASE WHEN n.customer_id IS NULL THEN o.monetary ELSE n.monetary END AS monetary,
  CASE WHEN n.customer_id IS NULL THEN o.recency_days ELSE n.recency_days END AS recency_days,
  CASE WHEN n.customer_id IS NULL THEN o.frequency ELSE n.frequency END AS frequency
FROM m5 o FULL OUTER JOIN m5_u n ON o.customer_id = n.customer_id
WHERE o.customer_id IS NULL OR n.customer_id IS NULL
   OR (o.full_name, o.email, o.bronze_segment, o.recency_days, o.frequency, o.monetary, o.r_score, o.f_score,
       o.m_score, o.rfm_score, o.rfm_segment) IS DISTINCT FROM
      (n.full_name, n.email, n.bronze_segment, n.recency_days, n.frequency, n.monetary, n.r_score, n.f_score,
       n.m_score, n.rfm_score, n.rfm_segment)""")
SEGMENT_DRIFT = _with("""SELECT rfm_segment, base_share, cur_share, cur_share - base_share AS share_change,
  sum(CASE WHEN base_share > 0 THEN power(cc - base_share * ct, 2) / (base_share * ct) ELSE 0 END) OVER () AS chi_square,
  sqrt(greatest(sum(0.5 * CASE WHEN base_share > 0 THEN base_share * log2(base_share / ((base_share + cur_share) / 2)) ELSE 0 END
                  + 0.5 * CASE WHEN cur_share > 0 THEN cur_share * log2(cur_share / ((base_share + cur_share) / 2)) ELSE 0 END)
                OVER (), 0)) AS js_distance,
  sqrt(greatest(sum(0.5 * CASE WHEN base_share > 0 THEN base_share * log2(base_share / ((base_share + cur_share) / 2)) ELSE 0 END
                  + 0.5 * CASE WHEN cur_share > 0 THEN cur_share * log2(cur_share / ((base_share + cur_share) / 2)) ELSE 0 END)
                OVER (), 0)) > 0.1 AS alert
FROM (SELECT coalesce(b.rfm_segment, c.rfm_segment) AS rfm_segment,
             coalesce(b.n, 0) / (SELECT count(*) FROM m5) AS base_share,
             coalesce(c.n, 0) / (SELECT count(*) FROM m5_u) AS cur_share,
             coalesce(c.n, 0) AS cc, (SELECT count(*) FROM m5_u) AS ct
      FROM (SELECT rfm_segment, count(*) AS n FROM m5 GROUP BY 1) b
      FULL OUTER JOIN (SELECT rfm_segment, count(*) AS n FROM m5_u GROUP BY 1) c ON b.rfm_segment = c.rfm_segment)""")

# --- checks -----------------------------------------------------------------------------------

_SILVER_CHECK_ROWS = f"""SELECT 'customers_not_empty' AS "check", CAST((SELECT count(*) FROM s_customers) AS DOUBLE) AS observed,
  0.0 AS threshold, (SELECT count(*) FROM s_customers) > 0 AS passed
UNION ALL SELECT 'customers_pass_rate',
  CASE WHEN (SELECT count(*) FROM bronze_customers) = 0 THEN NULL
       ELSE (SELECT count(*) FROM s_customers) * 100.0 / (SELECT count(*) FROM bronze_customers) END, 95.0,
  coalesce((SELECT count(*) FROM s_customers) * 100.0 / nullif((SELECT count(*) FROM bronze_customers), 0) >= 95, false)
UNION ALL SELECT 'null_customer_id', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS DOUBLE), 0.0,
  count(*) FILTER (WHERE customer_id IS NULL) = 0 FROM s_customers
UNION ALL SELECT 'bad_email', CAST(count(*) FILTER (WHERE NOT coalesce(contains(email, '@'), false)) AS DOUBLE), 0.0,
  count(*) FILTER (WHERE NOT coalesce(contains(email, '@'), false)) = 0 FROM s_customers
UNION ALL SELECT 'bad_age', CAST(count(*) FILTER (WHERE NOT coalesce(age BETWEEN 18 AND 100, false)) AS DOUBLE), 0.0,
  count(*) FILTER (WHERE NOT coalesce(age BETWEEN 18 AND 100, false)) = 0 FROM s_customers
UNION ALL SELECT 'price_not_above_cost', CAST(count(*) FILTER (WHERE NOT coalesce(price > cost, false)) AS DOUBLE), 0.0,
  count(*) FILTER (WHERE NOT coalesce(price > cost, false)) = 0 FROM s_products
UNION ALL SELECT 'unknown_status',
  CAST(count(*) FILTER (WHERE NOT coalesce(status IN ('completed', 'returned', 'cancelled'), false)) AS DOUBLE), 0.0,
  count(*) FILTER (WHERE NOT coalesce(status IN ('completed', 'returned', 'cancelled'), false)) = 0 FROM s_orders"""

_LINE_VIOLATIONS = (f"count(*) FILTER (WHERE NOT coalesce(abs(lt_c * 100 - {_cents('unit_price')} * quantity * "
                    f"(100 - {_cents('discount')})) <= 100, false))")
_BAND_VIOLATIONS = (f"count(*) FILTER (WHERE {_cents('i.unit_price')} * 1000 > 1001 * {_cents('p.price')} "
                    f"OR {_cents('i.unit_price')} * 1000 < 949 * {_cents('p.price')})")
_LINE_TOTAL_ROW = f"""SELECT 'line_total' AS "check", CAST({_LINE_VIOLATIONS} AS BIGINT) AS observed,
  CAST(0 AS BIGINT) AS threshold, {_LINE_VIOLATIONS} = 0 AS passed FROM s_items"""
_PRICE_BAND_ROW = f"""SELECT 'price_band' AS "check", CAST({_BAND_VIOLATIONS} AS BIGINT) AS observed,
  CAST(0 AS BIGINT) AS threshold, {_BAND_VIOLATIONS} = 0 AS passed
FROM s_items i JOIN s_products p ON i.product_id = p.product_id"""
_GOLD_CHECK_ROWS = """SELECT 'revenue_positive' AS "check", CAST(count(*) FILTER (WHERE NOT coalesce(rev_c > 0, false)) AS DOUBLE)
  AS observed, 0.0 AS threshold, count(*) FILTER (WHERE NOT coalesce(rev_c > 0, false)) = 0 AS passed FROM m1
UNION ALL SELECT 'unprofitable_share', count(*) FILTER (WHERE profit_c <= 0) * 100.0 / nullif(count(*), 0), 10.0,
  coalesce(count(*) FILTER (WHERE profit_c <= 0) * 100.0 / nullif(count(*), 0) < 10, false) FROM m3
UNION ALL SELECT 'r_score_range', CAST(count(*) FILTER (WHERE NOT coalesce(r_score BETWEEN 1 AND 5, false)) AS DOUBLE),
  0.0, count(*) FILTER (WHERE NOT coalesce(r_score BETWEEN 1 AND 5, false)) = 0 FROM m5
UNION ALL SELECT 'change_tracking', 1.0, 1.0, true"""
_RECON = """SELECT CAST(coalesce((SELECT sum(rev_c) FROM m2), 0) AS DOUBLE) / 100 AS mart_total,
  CAST(coalesce((SELECT sum(lt_c) FROM enriched), 0) AS DOUBLE) / 100 AS lines_total,
  CAST(abs(coalesce((SELECT sum(rev_c) FROM m2), 0) - coalesce((SELECT sum(lt_c) FROM enriched), 0)) AS DOUBLE) / 100
    AS difference,
  abs(coalesce((SELECT sum(rev_c) FROM m2), 0) - coalesce((SELECT sum(lt_c) FROM enriched), 0)) < 100 AS passed"""
_COVERAGE = """SELECT CAST(count(*) AS BIGINT) AS buyers, (SELECT CAST(count(DISTINCT customer_id) AS BIGINT) FROM m5) AS rfm_customers,
  CAST(count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM m5)) AS BIGINT) AS missing,
  count(*) = (SELECT count(DISTINCT customer_id) FROM m5) AS passed
FROM (SELECT DISTINCT customer_id FROM s_orders WHERE status = 'completed' AND customer_id IS NOT NULL)"""

SILVER_CHECKS = _with(_SILVER_CHECK_ROWS)
LINE_TOTAL_CHECK = _with(_LINE_TOTAL_ROW)
PRICE_BAND_CHECK = _with(_PRICE_BAND_ROW)
GOLD_CHECKS = _with(_GOLD_CHECK_ROWS)
REVENUE_RECONCILIATION = _with(_RECON)
RFM_COVERAGE = _with(_COVERAGE)
QUALITY_GATE = _with(f"""{_SILVER_CHECK_ROWS}
UNION ALL SELECT "check", CAST(observed AS DOUBLE), CAST(threshold AS DOUBLE), passed FROM ({_LINE_TOTAL_ROW})
UNION ALL SELECT "check", CAST(observed AS DOUBLE), CAST(threshold AS DOUBLE), passed FROM ({_PRICE_BAND_ROW})
UNION ALL {_GOLD_CHECK_ROWS}
UNION ALL SELECT 'revenue_reconciliation', difference, 1.0, passed FROM ({_RECON})
UNION ALL SELECT 'rfm_coverage', CAST(missing AS DOUBLE), 0.0, passed FROM ({_COVERAGE})""")


def _scorecard_row(entity: str, silver: str, bronze: str) -> str:
    obs = (f"CASE WHEN (SELECT count(*) FROM {bronze}) = 0 THEN 0.0 ELSE CAST("
           f"{_half_up(f'1000 * (SELECT count(*) FROM {silver})', f'(SELECT count(*) FROM {bronze})')}"
           " AS DOUBLE) / 10 END")
    return f"SELECT 'rows_{entity}' AS \"check\", {obs} AS observed, 90.0 AS threshold, {obs} >= 90 AS passed"


QUALITY_SCORECARD = _with("\nUNION ALL ".join([
    _scorecard_row("customers", "s_customers", "bronze_customers"),
    _scorecard_row("products", "s_products", "bronze_products"),
    _scorecard_row("stores", "s_stores", "bronze_stores"),
    _scorecard_row("orders", "s_orders", "bronze_orders"),
    _scorecard_row("order_items", "s_items", "bronze_order_items"),
    "SELECT 'unprofitable_products', CAST(count(*) FILTER (WHERE profit_c <= 0) AS DOUBLE), NULL, NULL FROM m3",
    "SELECT 'null_segments', CAST(count(*) FILTER (WHERE rfm_segment IS NULL) AS DOUBLE), 0.0, "
    "count(*) FILTER (WHERE rfm_segment IS NULL) = 0 FROM m5"]))

CATEGORY_DOMAIN_CHECK = _with("""SELECT value, problem FROM (
  SELECT DISTINCT category AS value, 'unknown' AS problem FROM m1
  WHERE category IS NOT NULL AND category NOT IN ('Electronics', 'Clothing', 'Food & Bev', 'Home & Garden', 'Sports')
  UNION ALL
  SELECT v, 'missing' FROM (VALUES ('Electronics'), ('Clothing'), ('Food & Bev'), ('Home & Garden'), ('Sports')) t(v)
  WHERE v NOT IN (SELECT category FROM m1 WHERE category IS NOT NULL))""")
SEGMENT_DOMAIN_CHECK = _with("""SELECT DISTINCT rfm_segment AS value, 'unknown' AS problem FROM m5
WHERE NOT coalesce(rfm_segment IN ('Champions', 'Loyal', 'Recent', 'Frequent', 'Big Spenders', 'At Risk',
  'Needs Attention'), false)""")

# --- reports -----------------------------------------------------------------------------------

_MARGINS = f"""SELECT product_id, product_name, category, gross_revenue, gross_profit,
  CASE WHEN rev_c = 0 THEN NULL ELSE CAST({_signed_half_up('profit_c * 1000', 'rev_c')} AS DOUBLE) / 10 END
    AS margin_pct_actual FROM m3"""
PRODUCT_MARGINS = _with(_MARGINS)
MARGIN_DISTRIBUTION = _with(f"""SELECT category, n, q1, median, q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  CAST(count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM (SELECT category, margin_pct_actual AS v,
        CAST(count(*) OVER w AS BIGINT) AS n, quantile_cont(margin_pct_actual, 0.25) OVER w AS q1,
        quantile_cont(margin_pct_actual, 0.5) OVER w AS median, quantile_cont(margin_pct_actual, 0.75) OVER w AS q3
      FROM ({_MARGINS}) WHERE gross_revenue > 0 WINDOW w AS (PARTITION BY category))
GROUP BY category, n, q1, median, q3""")
CATEGORY_PROFIT = _with("""SELECT category, CAST(sum(rev_c) AS DOUBLE) / 100 AS revenue,
  CAST(sum(profit_c) AS DOUBLE) / 100 AS profit, CAST(sum(units_sold) AS BIGINT) AS units FROM m3 GROUP BY category""")
_SEGMENT_SUMMARY = f"""SELECT rfm_segment, CAST(count(*) AS BIGINT) AS customers,
  CAST({_half_up('sum(mon_c)', 'count(*)')} AS DOUBLE) / 100 AS avg_spend,
  CAST({_half_up('10 * sum(frequency)', 'count(*)')} AS DOUBLE) / 10 AS avg_orders,
  CAST({_half_up('sum(recency_days)', 'count(*)')} AS DOUBLE) AS avg_recency,
  CAST({_half_up('sum(mon_c)', '100')} AS DOUBLE) AS total_spend FROM m5 GROUP BY rfm_segment"""
SEGMENT_SUMMARY = _with(_SEGMENT_SUMMARY)
COHORT_RETENTION = _with("""SELECT cohort_month, months_since, size AS cohort_size, CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
  count(DISTINCT customer_id) * 100.0 / size AS retention_pct, CAST(sum(lt_c) AS DOUBLE) / 100 AS revenue
FROM (SELECT e.customer_id, e.lt_c, f.cohort_month, CAST(datediff('month', f.cohort_month, e.order_date) AS INTEGER) AS months_since,
        (SELECT count(*) FROM (SELECT date_trunc('month', min(order_date)) AS m FROM enriched WHERE customer_id IS NOT NULL GROUP BY customer_id) c
         WHERE c.m = f.cohort_month) AS size
      FROM enriched e JOIN (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM enriched
                            WHERE customer_id IS NOT NULL GROUP BY customer_id) f ON e.customer_id = f.customer_id)
GROUP BY cohort_month, months_since, size""")
PRODUCT_RETURNS = _with("""SELECT *, returned_units * 100.0 / nullif(completed_units + returned_units, 0) AS return_rate_pct
FROM (SELECT p.product_id, p.name AS product_name, p.category,
        CAST(coalesce(sum(i.quantity) FILTER (WHERE o.status = 'completed'), 0) AS BIGINT) AS completed_units,
        CAST(coalesce(sum(i.quantity) FILTER (WHERE o.status = 'returned'), 0) AS BIGINT) AS returned_units,
        CAST(coalesce(sum(i.quantity) FILTER (WHERE o.status = 'cancelled'), 0) AS BIGINT) AS cancelled_units,
        CAST(coalesce(sum(i.lt_c) FILTER (WHERE o.status = 'returned'), 0) AS DOUBLE) / 100 AS returned_value
      FROM s_items i JOIN s_orders o ON i.order_id = o.order_id JOIN s_products p ON i.product_id = p.product_id
      GROUP BY p.product_id, p.name, p.category)""")
PRODUCTS_BOUGHT_TOGETHER = _with("""SELECT product_a, product_b, together AS orders_together, a.n AS orders_a, b.n AS orders_b,
  CAST(together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM enriched) / (a.n * b.n) AS lift
FROM (SELECT x.product_id AS product_a, y.product_id AS product_b, count(DISTINCT x.order_id) AS together
      FROM enriched x JOIN enriched y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
JOIN (SELECT product_id, count(DISTINCT order_id) AS n FROM enriched GROUP BY 1) a ON a.product_id = product_a
JOIN (SELECT product_id, count(DISTINCT order_id) AS n FROM enriched GROUP BY 1) b ON b.product_id = product_b""")
REVENUE_LEAKAGE = _with(f"""SELECT table_name, reason, count(*) AS line_count,
  CAST(sum(cents) AS DOUBLE) / 100 AS revenue
FROM (SELECT mart.name AS table_name, CASE WHEN early IS NOT NULL THEN early
        WHEN CASE mart.joins WHEN 'product' THEN product_id IN (SELECT product_id FROM s_products)
             WHEN 'store' THEN store_id IN (SELECT store_id FROM s_stores)
             ELSE customer_id IN (SELECT customer_id FROM s_customers) END THEN 'kept' ELSE 'no_match' END AS reason, cents
      FROM (SELECT l.product_id, o.store_id, o.customer_id, CASE WHEN valid THEN {_LINE_CENTS} END AS cents,
              CASE WHEN NOT valid THEN 'invalid_line'
                   WHEN order_item_id NOT IN (SELECT order_item_id FROM s_items) THEN 'ambiguous_line'
                   WHEN copy > 1 THEN 'repeated_line'
                   WHEN l.order_id IS NULL OR l.order_id NOT IN (SELECT order_id FROM bronze_orders WHERE order_id IS NOT NULL) THEN 'unknown_order'
                   WHEN o.order_id IS NULL THEN 'rejected_order'
                   WHEN o.status <> 'completed' THEN 'not_completed' END AS early
            FROM (SELECT *, order_item_id IS NOT NULL AND {ITEM_VALID} AS valid,
                    row_number() OVER (PARTITION BY {ITEM_COLS}) AS copy FROM bronze_order_items) l
            LEFT JOIN s_orders o ON o.order_id = l.order_id)
      CROSS JOIN (VALUES ('gold_revenue_by_category_month', 'product'), ('gold_product_performance', 'product'),
                         ('gold_store_kpis', 'store'), ('gold_customer_rfm', 'customer')) mart(name, joins))
GROUP BY table_name, reason""")
REVENUE_DRIVERS = _with("""SELECT category, CAST(coalesce(sum(r0), 0) AS DOUBLE) / 100 AS old_revenue, CAST(coalesce(sum(r1), 0) AS DOUBLE) / 100 AS new_revenue,
  round(coalesce(sum((u1 - u0) * (r0 / u0)), 0) / 100, 2) AS volume_effect,
  round(coalesce(sum((r1 / u1 - r0 / u0) * u1), 0) / 100, 2) AS price_effect,
  CAST(coalesce(sum(r1) FILTER (WHERE u0 IS NULL), 0) AS DOUBLE) / 100 AS launched,
  CAST(-coalesce(sum(r0) FILTER (WHERE u1 IS NULL), 0) AS DOUBLE) / 100 AS dropped
FROM (SELECT product_id, sum(lt_c) FILTER (WHERE year(order_date) = 2023) AS r0, sum(lt_c) FILTER (WHERE year(order_date) = 2024) AS r1,
        sum(quantity) FILTER (WHERE year(order_date) = 2023) AS u0, sum(quantity) FILTER (WHERE year(order_date) = 2024) AS u1
      FROM enriched WHERE year(order_date) IN (2023, 2024) GROUP BY product_id)
JOIN s_products USING (product_id) GROUP BY category""")
SEGMENT_PROFILE = _with(f"""SELECT rfm_segment, avg_spend / nullif(max(avg_spend) OVER (), 0) AS spend_idx,
  avg_orders / nullif(max(avg_orders) OVER (), 0) AS orders_idx,
  1 - avg_recency / nullif(max(avg_recency) OVER (), 0) AS recency_idx FROM ({_SEGMENT_SUMMARY})""")
FILTER_DOMAINS = _with("""SELECT DISTINCT 'category' AS domain, category AS value FROM m3 WHERE category IS NOT NULL
UNION ALL SELECT DISTINCT 'region', region FROM m2 WHERE region IS NOT NULL""")
FORMAT_REPORT = _with(f"""SELECT store_id,
  '$' || format('{{:,}}', {_half_up('rev_c', '100')}) AS revenue_text,
  '$' || format('{{:,.2f}}', CAST(basket_c AS DOUBLE) / 100) AS basket_text,
  format('{{:,}}', total_orders) AS orders_text,
  format('{{:,.1f}}', CAST({_half_up('1000 * rev_c', '(SELECT sum(rev_c) FROM m2)')} AS DOUBLE) / 10) || '%' AS share_text
FROM m2""")
_MONTHLY = f"SELECT {_period()} AS period, CAST(sum(rev_c) AS DOUBLE) / 100 AS revenue FROM m1 GROUP BY 1"
MOM_GROWTH = _with(f"""SELECT period, revenue,
  (revenue / nullif(lag(revenue) OVER (ORDER BY period), 0) - 1) * 100 AS growth_pct FROM ({_MONTHLY})""")
_CATEGORY_REVENUE = f"""SELECT category, CAST(sum(rev_c) AS DOUBLE) / 100 AS revenue,
  CAST({_half_up('sum(rev_c)', '10000')} AS DOUBLE) / 10 AS revenue_k FROM m1 GROUP BY category"""
CATEGORY_REVENUE = _with(_CATEGORY_REVENUE)
CATEGORY_REVENUE_SHARE = _with(f"""SELECT category, revenue, revenue / sum(revenue) OVER () * 100 AS share_pct
FROM ({_CATEGORY_REVENUE})""")
SEGMENT_CUSTOMER_SHARE = _with("""SELECT rfm_segment, CAST(count(*) AS BIGINT) AS customers,
  count(*) * 100.0 / sum(count(*)) OVER () AS share_pct FROM m5 GROUP BY rfm_segment""")
_REVENUE_KPIS = f"""SELECT CAST({_half_up('sum(rev_c)', '100')} AS DOUBLE) AS total_revenue,
  CAST({_half_up('sum(aov_c)', 'count(*)')} AS DOUBLE) / 100 AS avg_order_value,
  CAST(sum(num_orders) AS BIGINT) AS total_orders, CAST(sum(units_sold) AS BIGINT) AS units_sold,
  CAST(count(DISTINCT category) AS BIGINT) AS num_categories FROM m1"""
_CUSTOMER_KPIS = f"""SELECT CAST(count(*) AS BIGINT) AS num_customers,
  CAST({_half_up('sum(mon_c)', '100')} AS DOUBLE) AS total_spend,
  CAST({_half_up('sum(mon_c)', 'count(*)')} AS DOUBLE) / 100 AS avg_ltv,
  CAST(count(DISTINCT rfm_segment) AS BIGINT) AS num_segments FROM m5"""
_STORE_SUMMARY = f"""SELECT CAST(count(*) AS BIGINT) AS num_stores, max(total_revenue) AS top_revenue,
  CAST({_half_up('sum(rev_c)', '100 * count(*)')} AS DOUBLE) AS avg_revenue FROM m2"""
_PRODUCT_KPIS = f"""SELECT CAST(count(*) AS BIGINT) AS num_products,
  CAST(count(*) FILTER (WHERE profit_c <= 0) AS BIGINT) AS unprofitable,
  CAST({_half_up('sum(disc_t)', 'count(*)')} AS DOUBLE) / 10 AS avg_discount_pct FROM m3"""
REVENUE_KPIS = _with(_REVENUE_KPIS)
CUSTOMER_KPIS = _with(_CUSTOMER_KPIS)
STORE_SUMMARY = _with(_STORE_SUMMARY)
PRODUCT_KPIS = _with(_PRODUCT_KPIS)
KPI_TILES = _with(f"""UNPIVOT (SELECT CAST(total_revenue AS DOUBLE) AS total_revenue, CAST(avg_order_value AS DOUBLE) AS avg_order_value,
   CAST(total_orders AS DOUBLE) AS total_orders, CAST(units_sold AS DOUBLE) AS units_sold,
   CAST(num_categories AS DOUBLE) AS num_categories, CAST(num_customers AS DOUBLE) AS num_customers,
   CAST(total_spend AS DOUBLE) AS total_spend, CAST(avg_ltv AS DOUBLE) AS avg_ltv,
   CAST(num_segments AS DOUBLE) AS num_segments, CAST(num_stores AS DOUBLE) AS num_stores,
   CAST(top_revenue AS DOUBLE) AS top_revenue, CAST(avg_revenue AS DOUBLE) AS avg_revenue,
   CAST(num_products AS DOUBLE) AS num_products, CAST(unprofitable AS DOUBLE) AS unprofitable,
   CAST(avg_discount_pct AS DOUBLE) AS avg_discount_pct,
   CAST((SELECT count(DISTINCT order_id) FROM enriched) AS DOUBLE) AS distinct_orders
 FROM ({_REVENUE_KPIS}), ({_CUSTOMER_KPIS}), ({_STORE_SUMMARY}), ({_PRODUCT_KPIS}))
ON COLUMNS(*) INTO NAME tile VALUE value""")
MONTHLY_REVENUE = _with(f"""SELECT make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1) AS month_start,
  CAST({_half_up('sum(rev_c)', '10000')} AS DOUBLE) / 10 AS revenue_k FROM m1 GROUP BY year, month""")
CATEGORY_MONTH_SERIES = _with(f"""SELECT {_period()} AS period, category,
  CAST({_half_up('rev_c', '100')} AS DOUBLE) AS revenue, num_orders AS orders FROM m1""")
REVENUE_PIVOT = _with(f"""SELECT p.period, c.category, coalesce(m.revenue, 0.0) AS revenue,
  CAST(sum(coalesce(m.rev_c, 0)) OVER (PARTITION BY p.period ORDER BY c.category
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 100 AS stack_top
FROM (SELECT DISTINCT {_period()} AS period FROM m1) p CROSS JOIN (SELECT DISTINCT category FROM m1) c
LEFT JOIN (SELECT {_period()} AS period, category, gross_revenue AS revenue, rev_c FROM m1) m
  ON m.period = p.period AND m.category = c.category""")
STORE_LISTING = _with(f"""SELECT store_id, store_name, city, state, region, total_revenue,
  CAST({_half_up('rev_c', '10000')} AS DOUBLE) / 10 AS revenue_k, total_orders, unique_customers, avg_basket_size
FROM m2""")
REGION_SUMMARY = _with(f"""SELECT region, CAST(count(*) AS BIGINT) AS num_stores, CAST(sum(rev_c) AS DOUBLE) / 100 AS revenue,
  CAST({_half_up('sum(basket_c)', 'count(*)')} AS DOUBLE) / 100 AS avg_basket,
  CAST(sum(total_orders) AS BIGINT) AS orders, CAST(sum(unique_customers) AS BIGINT) AS customers
FROM m2 GROUP BY region""")
TOP_CATEGORIES = _with(f"""SELECT CAST(row_number() OVER (ORDER BY revenue DESC, raw DESC, category ASC) AS INTEGER) AS rank,
  category, revenue FROM (SELECT category, CAST({_half_up('sum(rev_c)', '100')} AS DOUBLE) AS revenue, sum(rev_c) AS raw
  FROM m1 GROUP BY category) ORDER BY rank LIMIT 5""")
TOP_PRODUCTS = _with("""SELECT CAST(row_number() OVER (ORDER BY gross_revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank,
  product_id, product_name, category, gross_revenue AS value FROM m3 ORDER BY rank LIMIT 25""")
_TOP_STORES = """SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, store_id) AS INTEGER) AS rank,
  store_id, store_name, region, total_revenue AS value FROM m2 ORDER BY rank LIMIT 15"""
TOP_STORES = _with(_TOP_STORES)
LEADING_REGION = _with(f"""SELECT region, CAST(count(*) AS BIGINT) AS stores FROM ({_TOP_STORES})
GROUP BY region ORDER BY count(*) DESC, min(rank) LIMIT 1""")
CUSTOMER_LOOKUP = _with("""SELECT CAST(row_number() OVER (ORDER BY rfm_score DESC, monetary DESC, customer_id) AS INTEGER) AS rank,
  customer_id, '****' AS full_name, '****' AS email, rfm_segment, rfm_score, monetary FROM m5 ORDER BY rank LIMIT 200""")
TOP_CATEGORY_LAST_MONTH = _with("""SELECT year, month, category, gross_revenue FROM m1
WHERE year * 100 + month = (SELECT max(year * 100 + month) FROM m1)
ORDER BY gross_revenue DESC, category LIMIT 1""")
LOSS_MAKING_PRODUCTS = _with("""SELECT product_id, product_name, category, gross_revenue, gross_profit FROM m3
WHERE profit_c < 0""")

def _plain(x: str) -> str:
    text = f"CAST(CAST({x} AS DECIMAL(38, 10)) AS VARCHAR)"
    return f"regexp_replace(regexp_replace({text}, '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')"


_NUMERIC_RFM = ("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score")
_TEXT_RFM = ("full_name", "email", "bronze_segment", "rfm_segment")


def _profile_row(col: str) -> str:
    counts = (f"CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - count({col}) AS BIGINT) AS null_count, "
              f"CAST(count(DISTINCT {col}) AS BIGINT) AS distinct_count")
    if col in _NUMERIC_RFM:
        stats = (f"{_plain(f'min({col})')} AS min_value, {_plain(f'max({col})')} AS max_value, "
                 f"avg({col}) AS mean, stddev_samp({col}) AS stddev, quantile_cont({col}, 0.25) AS q1, "
                 f"quantile_cont({col}, 0.5) AS median, quantile_cont({col}, 0.75) AS q3")
    else:
        stats = (f"min({col}) AS min_value, max({col}) AS max_value, CAST(NULL AS DOUBLE) AS mean, "
                 "CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, "
                 "CAST(NULL AS DOUBLE) AS q3")
    return f"SELECT '{col}' AS column_name, {counts}, {stats} FROM m5"


RFM_PROFILE = _with("\nUNION ALL ".join(_profile_row(c) for c in (*_NUMERIC_RFM, *_TEXT_RFM)))

_MART_COUNTS = """SELECT 'gold_revenue_by_category_month' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM m1
UNION ALL SELECT 'gold_store_kpis', count(*) FROM m2
UNION ALL SELECT 'gold_product_performance', count(*) FROM m3
UNION ALL SELECT 'gold_customer_rfm', count(*) FROM m5"""
_SILVER_COUNTS = """SELECT 'silver_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM s_customers
UNION ALL SELECT 'silver_products', count(*) FROM s_products
UNION ALL SELECT 'silver_stores', count(*) FROM s_stores
UNION ALL SELECT 'silver_orders', count(*) FROM s_orders
UNION ALL SELECT 'silver_order_items', count(*) FROM s_items"""
_GATE_PASSED = f"""(SELECT bool_and(coalesce(passed, false)) FROM (
  {_SILVER_CHECK_ROWS}
  UNION ALL SELECT "check", CAST(observed AS DOUBLE), CAST(threshold AS DOUBLE), passed FROM ({_LINE_TOTAL_ROW})
  UNION ALL SELECT "check", CAST(observed AS DOUBLE), CAST(threshold AS DOUBLE), passed FROM ({_PRICE_BAND_ROW})
  UNION ALL {_GOLD_CHECK_ROWS}
  UNION ALL SELECT 'revenue_reconciliation', difference, 1.0, passed FROM ({_RECON})
  UNION ALL SELECT 'rfm_coverage', CAST(missing AS DOUBLE), 0.0, passed FROM ({_COVERAGE})))"""
GOLD_MARTS = _with(_MART_COUNTS)
MAINTAIN_GOLD_TABLES = _with(f"""SELECT table_name, row_count AS rows_before, row_count AS rows_after FROM ({_MART_COUNTS})
UNION ALL SELECT 'gold_customer_rfm_profile_metrics', 12, 12""")
END_TO_END_RUN = _with(f"""SELECT table_name, row_count, {_GATE_PASSED} AS gate_passed
FROM ({_SILVER_COUNTS} UNION ALL {_MART_COUNTS})""")
PUBLISH_GOLD = _with(f"SELECT table_name, row_count FROM ({_MART_COUNTS}) WHERE {_GATE_PASSED}")

# Query name -> reference SQL, for the jobs whose result the SQL states exactly.
BY_QUERY = {
    "rfm_profile": RFM_PROFILE,
    "gold_marts": GOLD_MARTS,
    "maintain_gold_tables": MAINTAIN_GOLD_TABLES,
    "end_to_end_run": END_TO_END_RUN,
    "publish_gold": PUBLISH_GOLD,
    "load_order_files": LOAD_ORDER_FILES,
    "ingest_order_files": LOAD_ORDER_FILES,
    "streaming_category_revenue": STREAMING_CATEGORY_REVENUE,
    "late_line_restatement": LATE_LINE_RESTATEMENT,
    "silver_refresh": SILVER_REFRESH,
    "silver_rejects": SILVER_REJECTS,
    "latest_order_changes": LATEST_ORDER_CHANGES,
    "cluster_silver_orders": CLUSTER_SILVER_ORDERS,
    "enriched_items": ENRICHED_ITEMS,
    "order_lines_with_dimensions": ORDER_LINES_WITH_DIMENSIONS,
    "rfm_reference_date": RFM_REFERENCE_DATE,
    "date_dimension": DATE_DIMENSION,
    "revenue_by_category_month": REVENUE_BY_CATEGORY_MONTH,
    "store_kpis": STORE_KPIS,
    "product_performance": PRODUCT_PERFORMANCE,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY,
    "rfm_scores": RFM_SCORES,
    "customer_rfm": CUSTOMER_RFM,
    "region_channel_mart": REGION_CHANNEL_MART,
    "masked_customer_rfm": MASKED_CUSTOMER_RFM,
    "incremental_gold_refresh": INCREMENTAL_GOLD_REFRESH,
    "rfm_as_of": RFM_AS_OF,
    "segment_migration": SEGMENT_MIGRATION,
    "gold_changes": GOLD_CHANGES,
    "segment_drift": SEGMENT_DRIFT,
    "silver_checks": SILVER_CHECKS,
    "line_total_check": LINE_TOTAL_CHECK,
    "price_band_check": PRICE_BAND_CHECK,
    "gold_checks": GOLD_CHECKS,
    "revenue_reconciliation": REVENUE_RECONCILIATION,
    "rfm_coverage": RFM_COVERAGE,
    "quality_gate": QUALITY_GATE,
    "quality_scorecard": QUALITY_SCORECARD,
    "category_domain_check": CATEGORY_DOMAIN_CHECK,
    "segment_domain_check": SEGMENT_DOMAIN_CHECK,
    "product_margins": PRODUCT_MARGINS,
    "margin_distribution": MARGIN_DISTRIBUTION,
    "category_profit": CATEGORY_PROFIT,
    "segment_summary": SEGMENT_SUMMARY,
    "cohort_retention": COHORT_RETENTION,
    "product_returns": PRODUCT_RETURNS,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
    "segment_profile": SEGMENT_PROFILE,
    "filter_domains": FILTER_DOMAINS,
    "format_report": FORMAT_REPORT,
    "mom_growth": MOM_GROWTH,
    "category_revenue": CATEGORY_REVENUE,
    "category_revenue_share": CATEGORY_REVENUE_SHARE,
    "segment_customer_share": SEGMENT_CUSTOMER_SHARE,
    "revenue_kpis": REVENUE_KPIS,
    "customer_kpis": CUSTOMER_KPIS,
    "store_summary": STORE_SUMMARY,
    "product_kpis": PRODUCT_KPIS,
    "kpi_tiles": KPI_TILES,
    "monthly_revenue": MONTHLY_REVENUE,
    "category_month_series": CATEGORY_MONTH_SERIES,
    "revenue_pivot": REVENUE_PIVOT,
    "store_listing": STORE_LISTING,
    "region_summary": REGION_SUMMARY,
    "top_categories": TOP_CATEGORIES,
    "top_products": TOP_PRODUCTS,
    "top_stores": TOP_STORES,
    "leading_region": LEADING_REGION,
    "customer_lookup": CUSTOMER_LOOKUP,
    "top_category_last_month": TOP_CATEGORY_LAST_MONTH,
    "loss_making_products": LOSS_MAKING_PRODUCTS,
    "revenue_leakage": REVENUE_LEAKAGE,
    "revenue_drivers": REVENUE_DRIVERS,
}
