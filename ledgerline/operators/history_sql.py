"""DuckDB SQL stating the results of the history, retention and sequence operators."""

from ledgerline.operators.raw_sql import CATALOG_CTES, DEDUP_CTES, ITEM_LINES_CTES, STRICT_DAY

# Lines of the records kept, with their place in the item list.
_NUMBERED = f"""{DEDUP_CTES.strip()},
{ITEM_LINES_CTES.replace("FROM purchases", "FROM dedup_purchases").replace(
    "unnest(elems) AS _e", "unnest(elems) AS _e, generate_subscripts(elems, 1) AS line_no"
).replace("SELECT purchase_id, client_name, seller_name, purchase_date, received_at,\n           CASE", "SELECT purchase_id, client_name, received_at, line_no,\n           CASE").strip()}"""

PRICE_CHANGES_SQL = f"""
WITH {_NUMBERED}
SELECT purchase_id, line_no::INTEGER AS line_no, product_id, received_at, unit_price,
       lag(unit_price) OVER (PARTITION BY product_id ORDER BY received_at, purchase_id, line_no) AS previous_price
FROM item_lines WHERE product_id IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)
"""

# Each refund line taken in turn: what is left after a line depends on what was left before it.
REFUND_SETTLEMENT_SQL = f"""
WITH RECURSIVE {_NUMBERED},
{CATALOG_CTES.strip()},
known AS (
    SELECT *, row_number() OVER (PARTITION BY client_name, product_id ORDER BY received_at, purchase_id, line_no) AS n
    FROM item_lines
    WHERE client_name IS NOT NULL AND quantity IS NOT NULL AND product_id IN (SELECT Id FROM catalog_ids)
),
settled AS (
    SELECT client_name, product_id, n, purchase_id, line_no, unit_price, quantity,
           0::HUGEINT AS had, greatest(quantity::HUGEINT, 0) AS has FROM known WHERE n = 1
    UNION ALL
    SELECT k.client_name, k.product_id, k.n, k.purchase_id, k.line_no, k.unit_price, k.quantity,
           s.has, greatest(s.has + k.quantity, 0)
    FROM settled s JOIN known k ON k.client_name = s.client_name AND k.product_id = s.product_id AND k.n = s.n + 1
)
SELECT purchase_id, line_no::INTEGER AS line_no, client_name, product_id, (-quantity)::BIGINT AS refunded_units,
       (had - has)::BIGINT AS covered_units, (-quantity - (had - has))::BIGINT AS uncovered_units,
       (-quantity - (had - has))::DOUBLE * unit_price * 1.03 AS uncovered_with_gst
FROM settled WHERE quantity < 0
"""

CLIENT_RETENTION_SQL = f"""
WITH active AS (
    SELECT DISTINCT client_name, date_trunc('month', {STRICT_DAY})::DATE AS m FROM purchases
    WHERE client_name IS NOT NULL AND ({STRICT_DAY}) IS NOT NULL
),
cohorts AS (SELECT client_name, min(m) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS n_clients FROM cohorts GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, m)::INTEGER AS months_after, n_clients,
       count(*) AS n_active, count(*) / n_clients AS retention
FROM active JOIN cohorts USING (client_name) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, m, n_clients
"""

MEMBER_SEQUENCES_SQL = f"""
WITH {ITEM_LINES_CTES.replace("FROM purchases", "FROM member_purchases").strip()},
members AS (
    SELECT count(DISTINCT client_name) AS m FROM member_purchases WHERE ({STRICT_DAY}) IS NOT NULL
),
bought AS (
    SELECT DISTINCT client_name, {STRICT_DAY} AS d, product_id AS p FROM item_lines
    WHERE client_name IS NOT NULL AND ({STRICT_DAY}) IS NOT NULL AND product_id IS NOT NULL
),
usual AS (SELECT * FROM bought WHERE p IN (SELECT p FROM bought GROUP BY p HAVING count(DISTINCT client_name) >= 5)),
followed AS (
    SELECT [x.p, y.p] AS products, x.client_name FROM usual x JOIN usual y ON x.client_name = y.client_name AND y.d > x.d
    UNION ALL
    SELECT [x.p, y.p, z.p], x.client_name FROM usual x
    JOIN usual y ON x.client_name = y.client_name AND y.d > x.d
    JOIN usual z ON y.client_name = z.client_name AND z.d > y.d
)
SELECT products, count(DISTINCT client_name) AS n_members, count(DISTINCT client_name) / m AS support
FROM followed, members GROUP BY products, m
HAVING count(DISTINCT client_name) >= 5 AND count(DISTINCT client_name) * 1000 >= m
"""
