"""Reference SQL (DuckDB) for the scan and normalization operators."""

from ledgerline.operators.raw_sql import CATALOG_CTES, ITEM_LINES_CTES

STORED_PURCHASES_SQL = """
SELECT purchase_id, client_name, seller_name, purchase_date, order_item_list, received_at
FROM purchases
"""

STORED_PRODUCT_DOCS_SQL = "SELECT products FROM product_docs"

CATALOG_ROWS_SQL = f"""
WITH {CATALOG_CTES.strip()}
SELECT Id, Name, Category, Brand, Color, Material FROM catalog
"""

ORDER_LINES_SQL = f"""
WITH {ITEM_LINES_CTES.strip()}
SELECT client_name, seller_name, purchase_date, product_id, unit_price, quantity
FROM item_lines
"""

TAXED_LINES_SQL = f"""
WITH {ITEM_LINES_CTES.strip()}
SELECT client_name, seller_name, purchase_date, product_id, unit_price, quantity,
       unit_price * quantity * 1.03 AS amount
FROM item_lines
"""
