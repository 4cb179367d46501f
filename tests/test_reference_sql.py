"""Every query with a SQL statement of its result matches DuckDB on the odd tables.

The odd tables carry nulls, repeated rows and repeated keys; the DuckDB SQL
parses the JSON with DuckDB's own functions, so agreement checks the Spark
operators against an independent implementation of the same rules.
"""

import pytest

from ledgerline.operators import baskets_sql, graph_sql, quality_sql, reports_sql
from ledgerline.plans import from_folder, jobs_sql
from ledgerline.streaming import jobs_sql as stream_sql
from support import assert_matches_sql

CASES = {
    "approx_top_products": reports_sql.EXACT_TOP_PRODUCTS_SQL,
    "product_pairs": baskets_sql.PRODUCT_PAIR_COUNTS_SQL,
    "frequent_itemsets": baskets_sql.FREQUENT_ITEMSETS_SQL,
    "client_seller_components": graph_sql.TRADING_NETWORKS_SQL,
    "item_key_profile": quality_sql.ITEM_KEY_COUNTS_SQL,
    "bad_purchase_dates": quality_sql.BAD_PURCHASE_DATES_SQL,
    "late_purchases": quality_sql.LATE_RECORDS_SQL,
    "feed_duplicates": quality_sql.REDELIVERED_MESSAGES_SQL,
    "feed_receipts_stream": stream_sql.FEED_RECEIPTS_SQL,
    "daily_revenue_stream": stream_sql.DAILY_REVENUE_SQL,
    "arrival_rate_stream": stream_sql.HOURLY_ARRIVALS_SQL,
    "seller_month_rollup": reports_sql.SELLER_MONTH_ROLLUP_SQL,
    "refund_rate_by_seller": reports_sql.REFUND_RATE_BY_SELLER_SQL,
    "rfm_scores": reports_sql.RFM_SCORES_SQL,
    "repeat_purchase_gaps": reports_sql.REPEAT_PURCHASE_GAPS_SQL,
    "basket_size_histogram": reports_sql.BASKET_SIZE_HISTOGRAM_SQL,
    "product_price_stats": reports_sql.PRODUCT_PRICE_STATS_SQL,
    "brand_color_totals": reports_sql.BRAND_COLOR_TOTALS_SQL,
    "receipts_job": jobs_sql.RECEIPTS_BY_CLIENT_FOLDER_SQL,
    "order_lines_by_day": jobs_sql.LINES_BY_DAY_FOLDER_SQL,
    "purchase_quarantine": quality_sql.QUARANTINED_RECORDS_SQL,
    "dedup_purchases": quality_sql.FIRST_DELIVERIES_SQL,
    "receipts_upsert": jobs_sql.RECEIPTS_READ_BACK_SQL,
    "incremental_receipts": jobs_sql.RECEIPTS_READ_BACK_SQL,
    "receipts_stream": jobs_sql.RECEIPTS_READ_BACK_SQL,
    "scan_formats": jobs_sql.RECEIPTS_PER_SOURCE_FORMAT_SQL,
    "write_json": jobs_sql.RECEIPTS_READ_BACK_SQL,
    "write_partitioned": jobs_sql.ENRICHED_BY_SELLER_FOLDER_SQL,
    "write_modes": jobs_sql.RECEIPTS_AFTER_SECOND_WRITE_SQL,
    "write_formats": jobs_sql.RECEIPTS_PER_FILE_FORMAT_SQL,
    "write_table": jobs_sql.RECEIPTS_READ_BACK_SQL,
    "orphan_lines": quality_sql.ORPHAN_LINES_SQL,
    "null_amount_lines": quality_sql.NULL_AMOUNT_LINES_SQL,
    "duplicate_products": quality_sql.DUPLICATE_PRODUCT_IDS_SQL,
    "bad_product_docs": quality_sql.DOCS_WITHOUT_ID_SQL,
    "load_reconciliation": quality_sql.STAGE_COUNTS_SQL,
    "seller_totals": reports_sql.SELLER_TOTALS_SQL,
    "daily_totals": reports_sql.DAILY_TOTALS_SQL,
    "category_totals": reports_sql.CATEGORY_TOTALS_SQL,
    "product_sales": reports_sql.PRODUCT_SALES_SQL,
    "client_seller_totals": reports_sql.CLIENT_SELLER_TOTALS_SQL,
    "monthly_client_totals": reports_sql.MONTHLY_CLIENT_TOTALS_SQL,
    "top_clients": reports_sql.TOP_CLIENTS_SQL,
    "top_products_per_category": reports_sql.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "client_running_totals": reports_sql.CLIENT_RUNNING_TOTALS_SQL,
    "client_order_stats": reports_sql.CLIENT_ORDER_STATS_SQL,
    "missing_catalog_products": quality_sql.UNBILLED_PRODUCTS_SQL,
    "refund_totals": reports_sql.REFUNDS_PER_CLIENT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    assert_matches_sql(getattr(from_folder, name)(spark, odd), CASES[name], odd)


@pytest.mark.parametrize("name", ["client_receipts_dedup", "rfm_scores", "load_reconciliation", "top_clients"])
def test_matches_reference_sql_on_smallest_tables(spark, tiny, name):
    sql = CASES.get(name)
    if sql is None:
        from ledgerline.operators import billing_sql

        sql = billing_sql.CLIENT_RECEIPTS_DEDUP_SQL
    assert_matches_sql(getattr(from_folder, name)(spark, tiny), sql, tiny)
