"""Reference SQL (DuckDB) for the data-quality checks and deduplication."""

from ledgerline.operators.raw_sql import (
    CATALOG_CTES,
    DEDUP_CTES,
    ITEM_LINES_CTES,
    STRICT_DAY,
    WS,
)

QUARANTINED_RECORDS_SQL = f"""
WITH {ITEM_LINES_CTES.strip()}
SELECT purchase_id, received_at, order_item_list,
       CASE WHEN elems IS NOT NULL AND len(elems) = 0 THEN 'empty'
            WHEN order_item_list IS NULL OR trim(order_item_list, {WS}) IN ('', 'null') THEN 'missing'
            WHEN NOT json_valid(trim(order_item_list, {WS})) THEN 'not_json'
            ELSE 'bad_shape' END AS reason
FROM parsed_records
WHERE elems IS NULL OR len(elems) = 0
"""

DOCS_WITHOUT_ID_SQL = f"""
WITH {CATALOG_CTES.strip()}
SELECT products,
       CASE WHEN products IS NULL OR trim(products, {WS}) IN ('', 'null') THEN 'missing'
            WHEN _dty IS NULL THEN 'not_json'
            WHEN _dty <> 'OBJECT' THEN 'not_object'
            ELSE 'no_id' END AS reason
FROM catalog
WHERE Id IS NULL
"""

ORPHAN_LINES_SQL = f"""
WITH {ITEM_LINES_CTES.strip()},
{CATALOG_CTES.strip()}
SELECT purchase_id, client_name, product_id, unit_price, quantity,
       CASE WHEN product_id IS NULL THEN 'null_product_id' ELSE 'unknown_product' END AS reason
FROM item_lines
WHERE product_id IS NULL OR product_id NOT IN (SELECT Id FROM catalog_ids)
"""

NULL_AMOUNT_LINES_SQL = f"""
WITH {ITEM_LINES_CTES.strip()},
{CATALOG_CTES.strip()}
SELECT purchase_id, client_name, product_id,
       CASE WHEN unit_price IS NULL AND quantity IS NULL THEN 'both'
            WHEN unit_price IS NULL THEN 'price'
            ELSE 'quantity' END AS reason
FROM item_lines
WHERE (unit_price IS NULL OR quantity IS NULL)
  AND product_id IN (SELECT Id FROM catalog_ids)
"""

DUPLICATE_PRODUCT_IDS_SQL = f"""
WITH {CATALOG_CTES.strip()},
versions AS (
    SELECT Id, Name, Category, Brand, Color, Material, count(*) AS copies
    FROM catalog WHERE Id IS NOT NULL
    GROUP BY Id, Name, Category, Brand, Color, Material
)
SELECT Id, sum(copies)::BIGINT AS n_docs, count(*) AS n_variants
FROM versions GROUP BY Id HAVING sum(copies) >= 2
"""

BAD_PURCHASE_DATES_SQL = f"""
SELECT purchase_id, purchase_date,
       CASE WHEN purchase_date IS NULL OR trim(purchase_date, {WS}) = '' THEN 'missing'
            WHEN regexp_full_match(purchase_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'impossible'
            ELSE 'bad_format' END AS reason
FROM purchases
WHERE ({STRICT_DAY}) IS NULL
"""

LATE_RECORDS_SQL = f"""
SELECT * FROM (
    SELECT purchase_id, {STRICT_DAY} AS purchase_day, received_at,
           CAST(CAST(received_at AS DATE) - ({STRICT_DAY}) AS INTEGER) AS days_late
    FROM purchases
)
WHERE days_late > 7
"""

ITEM_KEY_COUNTS_SQL = f"""
WITH {ITEM_LINES_CTES.strip()},
objects AS (
    SELECT unnest(elems) AS e FROM parsed_records WHERE elems IS NOT NULL
),
keys AS (
    SELECT unnest(list_distinct(json_keys(e))) AS k FROM objects WHERE json_type(e) = 'OBJECT'
)
SELECT k AS item_key, count(*) AS n_items, k IN ('product_id', 'unit_price', 'quantity') AS known
FROM keys GROUP BY k
"""

STAGE_COUNTS_SQL = f"""
WITH {ITEM_LINES_CTES.strip()},
{CATALOG_CTES.strip()},
enriched AS (SELECT l.client_name FROM item_lines l JOIN catalog c ON l.product_id = c.Id)
SELECT 'purchase_records' AS stage, count(*) AS row_count FROM parsed_records
UNION ALL SELECT 'records_with_lines', count(*) FROM parsed_records WHERE len(elems) > 0
UNION ALL SELECT 'quarantined_records', count(*) FROM parsed_records WHERE elems IS NULL OR len(elems) = 0
UNION ALL SELECT 'order_lines', count(*) FROM item_lines
UNION ALL SELECT 'orphan_lines', count(*) FROM item_lines
          WHERE product_id IS NULL OR product_id NOT IN (SELECT Id FROM catalog_ids)
UNION ALL SELECT 'catalog_rows', count(*) FROM catalog
UNION ALL SELECT 'catalog_ids', count(DISTINCT Id) FROM catalog
UNION ALL SELECT 'enriched_lines', count(*) FROM enriched
UNION ALL SELECT 'receipts', count(*) FROM (SELECT DISTINCT client_name FROM enriched)
"""

FIRST_DELIVERIES_SQL = f"""
WITH {DEDUP_CTES.strip()}
SELECT purchase_id, client_name, seller_name, purchase_date, order_item_list, received_at
FROM dedup_purchases
"""

REDELIVERED_MESSAGES_SQL = """
WITH m AS (
    SELECT *,
           first_value(feed_partition) OVER w AS original_partition,
           first_value(feed_offset) OVER w AS original_offset
    FROM order_feed
    WHERE payload IS NOT NULL
    WINDOW w AS (PARTITION BY payload ORDER BY published_at, feed_partition, feed_offset)
)
SELECT feed_partition, feed_offset, original_partition, original_offset
FROM m
WHERE feed_partition <> original_partition OR feed_offset <> original_offset
"""

UNBILLED_PRODUCTS_SQL = f"""
WITH {ITEM_LINES_CTES.strip()},
{CATALOG_CTES.strip()}
SELECT product_id, count(*) AS n_lines, sum(quantity)::BIGINT AS units,
       sum(unit_price * quantity * 1.03) AS value_with_gst, count(DISTINCT client_name) AS n_clients
FROM item_lines
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT Id FROM catalog_ids)
GROUP BY product_id
"""
