"""Locating the raw tables inside a data folder.

A data folder holds one Parquet table per input (``purchases.parquet``,
``product_docs.parquet``, ``order_feed.parquet``, ``member_purchases.parquet``).  Every job that runs from a
folder resolves its inputs here, always with declared schemas.

For tables of a few large row groups, set ``spark.ledgerline.scan.tasks`` in
the session: raw rows are then dealt over that many tasks before parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.tables import (
    scan_order_feed,
    scan_orders,
    scan_products,
    spread_rows,
    table_path,
)

PURCHASES = "purchases"
PRODUCT_DOCS = "product_docs"
ORDER_FEED = "order_feed"
MEMBER_PURCHASES = "member_purchases"
SCAN_TASKS = "spark.ledgerline.scan.tasks"


def _spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spread_rows(df, int(spark.conf.get(SCAN_TASKS, "0")))


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchase records."""
    return _spread(spark, scan_orders(spark, table_path(data_dir, PURCHASES)))


def member_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchase records of club members, shaped like ``purchases``."""
    return _spread(spark, scan_orders(spark, table_path(data_dir, MEMBER_PURCHASES)))


def product_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalog documents."""
    return _spread(spark, scan_products(spark, table_path(data_dir, PRODUCT_DOCS)))


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-log messages as a bounded table."""
    return _spread(spark, scan_order_feed(spark, table_path(data_dir, ORDER_FEED)))
