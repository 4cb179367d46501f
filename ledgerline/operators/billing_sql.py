"""Reference SQL (DuckDB) for catalog matching and client totals."""

from ledgerline.operators.raw_sql import (
    CATALOG_CTES,
    DEDUP_CTES,
    ENRICHED_CTES,
    ITEM_LINES_CTES,
)

ENRICHED_LINES_SQL = f"""
WITH {ENRICHED_CTES.strip()}
SELECT client_name, seller_name, purchase_date, product_id, unit_price, quantity,
       Name, Category, Brand, Color, Material
FROM enriched
"""

CLIENT_TOTALS_AT_1_1_SQL = f"""
WITH {ENRICHED_CTES.strip()}
SELECT client_name, sum(unit_price * quantity * 1.1) AS Total_price_with_gst
FROM enriched
GROUP BY client_name
"""

CLIENT_RECEIPTS_SQL = f"""
WITH {ENRICHED_CTES.strip()}
SELECT client_name, sum(unit_price * quantity * 1.03) AS Total_price_with_gst
FROM enriched
GROUP BY client_name
"""

CLIENT_RECEIPTS_DEDUP_SQL = f"""
WITH {DEDUP_CTES.strip()},
{ITEM_LINES_CTES.strip().replace("FROM purchases", "FROM dedup_purchases", 1)},
{CATALOG_CTES.strip()}
SELECT client_name, sum(unit_price * quantity * 1.03) AS Total_price_with_gst
FROM item_lines
WHERE product_id IN (SELECT Id FROM catalog_ids)
GROUP BY client_name
"""
