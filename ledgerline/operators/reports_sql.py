"""Reference SQL (DuckDB) for the sales reports and rankings."""

from ledgerline.operators.raw_sql import (
    CATALOG_CTES,
    DEDUP_CTES,
    ENRICHED_CTES,
    ITEM_LINES_CTES,
    STRICT_DAY,
)

_AMOUNT = "unit_price * quantity * 1.03"

SELLER_TOTALS_SQL = f"""
WITH {ENRICHED_CTES.strip()}
SELECT seller_name, sum({_AMOUNT}) AS total_with_gst, count(*) AS n_lines
FROM enriched GROUP BY seller_name
"""

DAILY_TOTALS_SQL = f"""
WITH {ENRICHED_CTES.strip()}
SELECT {STRICT_DAY} AS purchase_day, sum({_AMOUNT}) AS total_with_gst,
       count(*) AS n_lines, count(DISTINCT client_name) AS n_clients
FROM enriched GROUP BY 1
"""

CATEGORY_TOTALS_SQL = f"""
WITH {ENRICHED_CTES.strip()}
SELECT Category, sum({_AMOUNT}) AS total_with_gst, sum(quantity)::BIGINT AS units,
       count(*) AS n_lines
FROM enriched GROUP BY Category
"""

PRODUCT_SALES_SQL = f"""
WITH {ITEM_LINES_CTES.strip()},
{CATALOG_CTES.strip()}
SELECT product_id, count(*) AS n_lines, sum(quantity)::BIGINT AS units,
       sum({_AMOUNT}) AS revenue_with_gst
FROM item_lines WHERE product_id IN (SELECT Id FROM catalog_ids)
GROUP BY product_id
"""

CLIENT_SELLER_TOTALS_SQL = f"""
WITH {ENRICHED_CTES.strip()}
SELECT client_name, seller_name, sum({_AMOUNT}) AS total_with_gst, count(*) AS n_lines
FROM enriched GROUP BY client_name, seller_name
"""

MONTHLY_CLIENT_TOTALS_SQL = f"""
WITH {ENRICHED_CTES.strip()}
SELECT client_name, CAST(date_trunc('month', {STRICT_DAY}) AS DATE) AS purchase_month,
       sum({_AMOUNT}) AS total_with_gst
FROM enriched GROUP BY 1, 2
"""

CLIENT_RUNNING_TOTALS_SQL = f"""
WITH {ENRICHED_CTES.strip()},
days AS (
    SELECT client_name, {STRICT_DAY} AS purchase_day, sum({_AMOUNT}) AS day_total
    FROM enriched
    WHERE client_name IS NOT NULL AND ({STRICT_DAY}) IS NOT NULL
    GROUP BY 1, 2
)
SELECT client_name, purchase_day, day_total,
       sum(day_total) OVER (PARTITION BY client_name ORDER BY purchase_day
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM days
"""

CLIENT_ORDER_STATS_SQL = f"""
WITH {ITEM_LINES_CTES.strip()}
SELECT client_name, count(*) AS n_records, count(DISTINCT purchase_id) AS n_orders,
       sum(coalesce(len(elems), 0))::BIGINT AS n_lines,
       min({STRICT_DAY}) AS first_day, max({STRICT_DAY}) AS last_day
FROM parsed_records GROUP BY client_name
"""

BRAND_COLOR_TOTALS_SQL = f"""
WITH {ENRICHED_CTES.strip()}
SELECT CASE WHEN grouping(Color) = 1 THEN 'brand' ELSE 'brand_color' END AS level,
       Brand, Color, sum({_AMOUNT}) AS total_with_gst, sum(quantity)::BIGINT AS units
FROM enriched GROUP BY GROUPING SETS ((Brand, Color), (Brand))
"""

SELLER_MONTH_ROLLUP_SQL = f"""
WITH {ENRICHED_CTES.strip()},
monthly AS (
    SELECT seller_name, CAST(date_trunc('month', {STRICT_DAY}) AS DATE) AS purchase_month, {_AMOUNT} AS amount
    FROM enriched
)
SELECT CASE grouping(seller_name, purchase_month) WHEN 0 THEN 'seller_month' WHEN 1 THEN 'seller' ELSE 'all' END
           AS level,
       seller_name, purchase_month, sum(amount) AS total_with_gst
FROM monthly GROUP BY ROLLUP (seller_name, purchase_month)
"""

REFUND_RATE_BY_SELLER_SQL = f"""
WITH {ENRICHED_CTES.strip()},
monthly AS (
    SELECT seller_name, CAST(date_trunc('month', {STRICT_DAY}) AS DATE) AS purchase_month, {_AMOUNT} AS amount,
           coalesce(quantity < 0, false) AS refund
    FROM enriched
),
sums AS (
    SELECT seller_name, purchase_month,
           coalesce(sum(amount) FILTER (NOT refund), 0) AS sales, -coalesce(sum(amount) FILTER (refund), 0) AS refunds
    FROM monthly GROUP BY ALL
)
SELECT seller_name, purchase_month, sales AS sales_with_gst, refunds AS refunds_with_gst,
       CASE WHEN sales <> 0 THEN refunds / sales END AS refund_rate
FROM sums
"""

REPEAT_PURCHASE_GAPS_SQL = """
WITH days AS (
    SELECT DISTINCT client_name, {day} AS day FROM purchases
    WHERE client_name IS NOT NULL AND ({day}) IS NOT NULL
),
gaps AS (
    SELECT client_name, day - lag(day) OVER (PARTITION BY client_name ORDER BY day) AS gap FROM days
)
SELECT client_name, count(*) AS n_days, avg(gap) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY client_name HAVING count(*) >= 2
""".format(day=STRICT_DAY)

BASKET_SIZE_HISTOGRAM_SQL = f"""
WITH {DEDUP_CTES.strip()},
{ITEM_LINES_CTES.strip().replace("FROM purchases", "FROM dedup_purchases", 1)}
SELECT CAST(coalesce(len(elems), 0) AS INTEGER) AS n_lines, count(*) AS n_orders
FROM parsed_records GROUP BY 1
"""

PRODUCT_PRICE_STATS_SQL = f"""
WITH {ITEM_LINES_CTES.strip()}
SELECT product_id, count(*) AS n_lines, min(unit_price) AS min_price, max(unit_price) AS max_price,
       avg(unit_price) AS avg_price, count(DISTINCT unit_price) AS n_prices
FROM item_lines
WHERE product_id IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)
GROUP BY product_id
"""

_RECEIPTS = f"""
WITH {ENRICHED_CTES.strip()},
receipts AS (
    SELECT client_name, sum({_AMOUNT}) AS total FROM enriched GROUP BY client_name
)"""

TOP_CLIENTS_SQL = f"""
{_RECEIPTS}
SELECT CAST(row_number() OVER (ORDER BY round(total, 4) DESC, client_name) AS INTEGER) AS rank,
       client_name, total AS Total_price_with_gst
FROM receipts
WHERE client_name IS NOT NULL AND total IS NOT NULL AND NOT isnan(total)
ORDER BY round(total, 4) DESC, client_name
LIMIT 100
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {ENRICHED_CTES.strip()},
units AS (
    SELECT Category, product_id, sum(quantity)::BIGINT AS units FROM enriched
    WHERE Category IS NOT NULL GROUP BY 1, 2 HAVING sum(quantity) IS NOT NULL
),
ranked AS (
    SELECT Category, CAST(row_number() OVER (PARTITION BY Category ORDER BY units DESC, product_id) AS INTEGER)
               AS rank,
           product_id, units
    FROM units
)
SELECT * FROM ranked WHERE rank <= 10
"""

RFM_SCORES_SQL = f"""
{_RECEIPTS},
stats AS (
    SELECT client_name, max({STRICT_DAY}) AS last_day, count(DISTINCT purchase_id) AS frequency
    FROM purchases WHERE client_name IS NOT NULL GROUP BY client_name
),
clients AS (
    SELECT s.client_name, CAST(DATE '2025-01-01' - s.last_day AS INTEGER) AS recency_days, s.frequency,
           round(r.total, 4) AS monetary
    FROM stats s JOIN receipts r ON s.client_name = r.client_name
    WHERE s.last_day IS NOT NULL AND r.total IS NOT NULL AND NOT isnan(r.total)
),
ranked AS (
    SELECT *, count(*) OVER () AS n,
           rank() OVER (ORDER BY recency_days DESC) - 1 AS w_r,
           rank() OVER (ORDER BY frequency) - 1 AS w_f,
           rank() OVER (ORDER BY monetary) - 1 AS w_m
    FROM clients
)
SELECT client_name, recency_days, frequency, monetary,
       CAST(least(5, 1 + (5 * w_r) // n) AS INTEGER) AS r_score,
       CAST(least(5, 1 + (5 * w_f) // n) AS INTEGER) AS f_score,
       CAST(least(5, 1 + (5 * w_m) // n) AS INTEGER) AS m_score
FROM ranked
"""

EXACT_TOP_PRODUCTS_SQL = f"""
WITH {ITEM_LINES_CTES.strip()}
SELECT product_id, count(*) AS approx_lines FROM item_lines WHERE product_id IS NOT NULL
GROUP BY product_id ORDER BY approx_lines DESC, product_id LIMIT 20
"""

REFUNDS_PER_CLIENT_SQL = f"""
WITH {ENRICHED_CTES.strip()}
SELECT client_name, count(*) AS n_refund_lines, sum({_AMOUNT}) AS refund_with_gst
FROM enriched WHERE quantity < 0 GROUP BY client_name
"""
