"""DuckDB SQL stating what the sales warehouse holds after loading all three order sources."""

from ledgerline.operators.raw_sql import CATALOG_CTES, DEDUP_CTES, ITEM_LINES_CTES, STRICT_DAY, WS
from ledgerline.streaming.jobs_sql import payload_text

_ORDER = "source, order_ref, client_name, seller_name, purchase_date"
_LINES = (
    ITEM_LINES_CTES.replace("FROM purchases", "FROM orders")
    .replace("purchase_id, client_name, seller_name, purchase_date, received_at,\n           CASE", f"{_ORDER}, line_no,\n           CASE")
    .replace("purchase_id, client_name, seller_name, purchase_date, received_at", f"{_ORDER}, generate_subscripts(elems, 1) AS line_no")
)

SALES_OF_ALL_SOURCES_SQL = f"""
WITH {DEDUP_CTES.strip()},
{DEDUP_CTES.replace("dedup_purchases", "dedup_members").replace("FROM purchases", "FROM member_purchases").strip()},
first_messages AS (
    SELECT * FROM order_feed WHERE payload IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payload ORDER BY published_at, feed_partition, feed_offset) = 1
),
objects AS (
    SELECT * FROM first_messages
    WHERE json_valid(trim(payload, {WS})) AND json_type(trim(payload, {WS})) = 'OBJECT'
),
orders AS (
    SELECT 'purchases' AS source, purchase_id::VARCHAR AS order_ref, client_name, seller_name, purchase_date, order_item_list FROM dedup_purchases
    UNION ALL
    SELECT 'member_purchases', purchase_id::VARCHAR, client_name, seller_name, purchase_date, order_item_list FROM dedup_members
    UNION ALL
    SELECT 'order_feed', feed_partition || ':' || feed_offset, {payload_text("client_name")}, {payload_text("seller_name")},
           {payload_text("purchase_date")}, {payload_text("order_item_list")} FROM objects
),
{_LINES.strip()},
{CATALOG_CTES.strip()},
names AS (SELECT Id, min(Name) AS product_name FROM catalog WHERE Id IS NOT NULL GROUP BY Id)
SELECT source, order_ref, line_no::INTEGER AS line_no, client_name, seller_name, {STRICT_DAY} AS purchase_day, product_id,
       product_name, Id IS NOT NULL AS in_catalog, unit_price, quantity, unit_price * quantity * 1.03 AS amount_with_gst
FROM item_lines LEFT JOIN names ON product_id = Id
"""
