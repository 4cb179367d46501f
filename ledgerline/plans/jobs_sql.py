"""Reference SQL (DuckDB) for the jobs that write and read back, merge or run incrementally.

What a job reads back must equal the billing result, adjusted only for
what the storage layout does to values: a partition value is restored from
its folder name, where null and empty text both become null.
"""

from ledgerline.operators.billing_sql import CLIENT_RECEIPTS_SQL, ENRICHED_LINES_SQL
from ledgerline.operators.normalize_sql import ORDER_LINES_SQL

RECEIPTS_READ_BACK_SQL = CLIENT_RECEIPTS_SQL

RECEIPTS_BY_CLIENT_FOLDER_SQL = f"""
SELECT nullif(client_name, '') AS client_name, Total_price_with_gst
FROM ({CLIENT_RECEIPTS_SQL})
"""

ENRICHED_BY_SELLER_FOLDER_SQL = f"""
SELECT client_name, purchase_date, product_id, unit_price, quantity, Name, Category, Brand, Color, Material,
       nullif(seller_name, '') AS seller_name
FROM ({ENRICHED_LINES_SQL})
"""

RECEIPTS_AFTER_SECOND_WRITE_SQL = f"""
WITH r AS ({CLIENT_RECEIPTS_SQL}),
modes AS (
    SELECT * FROM (VALUES ('overwrite', 1), ('append', 2), ('ignore', 1), ('error', 1), ('errorifexists', 1))
        AS t(save_mode, copies)
)
SELECT m.save_mode, r.client_name, r.Total_price_with_gst
FROM modes m, r, range(m.copies)
"""

RECEIPTS_PER_FILE_FORMAT_SQL = f"""
WITH r AS ({CLIENT_RECEIPTS_SQL})
SELECT f.file_format, r.client_name, r.Total_price_with_gst
FROM (VALUES ('json'), ('parquet'), ('orc'), ('csv')) AS f(file_format), r
"""

RECEIPTS_PER_SOURCE_FORMAT_SQL = RECEIPTS_PER_FILE_FORMAT_SQL.replace("file_format", "source_format")

LINES_BY_DAY_FOLDER_SQL = f"""
SELECT client_name, seller_name, product_id, unit_price, quantity, nullif(purchase_date, '') AS purchase_date
FROM ({ORDER_LINES_SQL})
"""
