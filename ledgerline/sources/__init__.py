"""Sources: declared-schema readers for purchases, catalog documents and the order log."""

from ledgerline.sources.tables import (
    read_raw,
    scan_jdbc,
    scan_order_feed,
    scan_orders,
    scan_products,
    scan_table,
    table_path,
)

__all__ = [
    "read_raw",
    "scan_jdbc",
    "scan_order_feed",
    "scan_orders",
    "scan_products",
    "scan_table",
    "table_path",
]
