"""Reference SQL (DuckDB) for the streaming jobs' final results.

Once a stream has processed all its input, its keyed result equals the
batch computation over the same rows.
"""

from ledgerline.operators.raw_sql import CATALOG_CTES, DEDUP_CTES, ENRICHED_CTES, ITEM_LINES_CTES, STRICT_DAY, WS

DAILY_REVENUE_SQL = f"""
WITH {ENRICHED_CTES.strip()}
SELECT {STRICT_DAY} AS purchase_day, sum(unit_price * quantity * 1.03) AS total_with_gst,
       count(*) AS n_lines
FROM enriched WHERE ({STRICT_DAY}) IS NOT NULL GROUP BY 1
"""

HOURLY_ARRIVALS_SQL = f"""
WITH {ITEM_LINES_CTES.strip()}
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS n_records,
       sum(coalesce(len(elems), 0))::BIGINT AS n_lines,
       count(*) FILTER (WHERE elems IS NULL OR len(elems) = 0) AS n_quarantined
FROM parsed_records GROUP BY 1
"""


def payload_text(name: str) -> str:
    return (
        f"CASE json_type(payload, '$.{name}') WHEN 'VARCHAR' THEN json_extract_string(payload, '$.{name}') "
        f"WHEN 'NULL' THEN NULL ELSE json_extract(payload, '$.{name}')::VARCHAR END AS {name}"
    )


_FEED_PURCHASES = f"""
feed_objects AS (
    SELECT DISTINCT payload FROM order_feed
    WHERE payload IS NOT NULL AND json_valid(trim(payload, {WS}))
      AND json_type(trim(payload, {WS})) = 'OBJECT'
),
feed_purchases AS (
    SELECT NULL::BIGINT AS purchase_id,
           {payload_text("client_name")},
           {payload_text("seller_name")},
           {payload_text("purchase_date")},
           {payload_text("order_item_list")},
           NULL::TIMESTAMPTZ AS received_at
    FROM feed_objects
)"""

FEED_RECEIPTS_SQL = f"""
WITH {_FEED_PURCHASES.strip()},
{ITEM_LINES_CTES.strip().replace("FROM purchases", "FROM feed_purchases", 1)},
{CATALOG_CTES.strip()}
SELECT l.client_name, sum(l.unit_price * l.quantity * 1.03) AS Total_price_with_gst
FROM item_lines l JOIN catalog c ON l.product_id = c.Id
GROUP BY l.client_name
"""

QUIET_SPELLS_SQL = f"""
WITH {DEDUP_CTES.strip()},
orders AS (
    SELECT client_name, received_at AS last_order_at,
           lead(received_at) OVER (PARTITION BY client_name ORDER BY received_at) AS returned_at
    FROM dedup_purchases WHERE client_name IS NOT NULL
)
SELECT client_name, last_order_at, returned_at FROM orders
WHERE epoch_us(coalesce(returned_at, (SELECT max(received_at) FROM purchases))) - epoch_us(last_order_at) > 90 * 86400000000
"""
