"""Reference SQL (DuckDB) for basket analysis, by plain self-joins."""

from ledgerline.operators.raw_sql import DEDUP_CTES, ITEM_LINES_CTES

_BASKETS = f"""
WITH {DEDUP_CTES.strip()},
{ITEM_LINES_CTES.strip().replace("FROM purchases", "FROM dedup_purchases", 1)},
basket_items AS (
    SELECT DISTINCT purchase_id, product_id FROM item_lines WHERE product_id IS NOT NULL
),
total AS (SELECT count(*) AS b FROM parsed_records)"""

PRODUCT_PAIR_COUNTS_SQL = f"""
{_BASKETS}
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_orders,
       count(*) / any_value(total.b) AS support
FROM basket_items x
JOIN basket_items y ON x.purchase_id = y.purchase_id AND x.product_id < y.product_id
CROSS JOIN total
GROUP BY 1, 2
HAVING count(*) >= 5
"""

FREQUENT_ITEMSETS_SQL = f"""
{_BASKETS},
singles AS (
    SELECT [product_id] AS items, count(*) AS n FROM basket_items GROUP BY product_id
),
pairs AS (
    SELECT [x.product_id, y.product_id] AS items, count(*) AS n
    FROM basket_items x JOIN basket_items y ON x.purchase_id = y.purchase_id AND x.product_id < y.product_id
    GROUP BY x.product_id, y.product_id
),
frequent_pair_items AS (
    SELECT DISTINCT unnest(items) AS product_id FROM pairs, total WHERE n >= 0.002 * total.b
),
pruned AS (
    SELECT * FROM basket_items WHERE product_id IN (SELECT product_id FROM frequent_pair_items)
),
triples AS (
    SELECT [x.product_id, y.product_id, z.product_id] AS items, count(*) AS n
    FROM pruned x
    JOIN pruned y ON x.purchase_id = y.purchase_id AND x.product_id < y.product_id
    JOIN pruned z ON y.purchase_id = z.purchase_id AND y.product_id < z.product_id
    GROUP BY x.product_id, y.product_id, z.product_id
),
all_sets AS (SELECT * FROM singles UNION ALL SELECT * FROM pairs UNION ALL SELECT * FROM triples)
SELECT items, CAST(len(items) AS INTEGER) AS size, n AS n_baskets, n / total.b AS support
FROM all_sets, total
WHERE n >= 0.002 * total.b
"""
