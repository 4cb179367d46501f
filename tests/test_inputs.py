"""Inputs in other forms: folders of files, CSV, catalog tables, other split sizes, mistyped dates."""

import datetime as dt

import pytest

from ledgerline import schemas
from ledgerline.operators import approx
from ledgerline.plans import from_folder
from ledgerline.sources.tables import scan_orders, scan_products
from ledgerline.streaming import jobs as streams
from support import normalize_rows


@pytest.fixture(scope="module")
def folder(spark, tiny, tmp_path_factory):
    """The small tables again, each as a folder of several files."""
    root = tmp_path_factory.mktemp("tables")
    for name in ("purchases", "product_docs", "order_feed"):
        spark.read.parquet(f"{tiny}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def _rows(df):
    """Rows with money to four decimals; a sum's last digits depend on the order it is added up in."""
    return normalize_rows(df.collect())


def test_streams_read_folders_of_files(spark, tiny, folder):
    want = _rows(from_folder.client_receipts(spark, tiny))
    assert _rows(from_folder.receipts_stream(spark, tiny)) == want
    assert _rows(from_folder.receipts_stream(spark, folder)) == want
    assert from_folder.feed_ingest(spark, folder).count() == from_folder.feed_ingest(spark, tiny).count() > 0


def test_sample_does_not_depend_on_splits(spark, sf001):
    def sample():
        return _rows(approx.sample_orders(scan_orders(spark, f"{sf001}/purchases.parquet"), 0.05))

    first = sample()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        assert first and sample() == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_mistyped_year_closes_no_day(spark, tmp_path):
    items = '[{"product_id":1,"unit_price":10,"quantity":1}]'  # made-up records
    days = ["2099-01-01"] + [f"2024-01-{d:02}" for d in range(1, 15)]
    for k, day in enumerate(days):
        row = (k, "Ana", "Stall", day, items, dt.datetime(2024, 1, max(k, 1), 12))
        spark.createDataFrame([row], schemas.PURCHASES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = streams.stream_files(spark, f"{tmp_path}/in", schemas.PURCHASES)
        docs = spark.createDataFrame([('{"Id":1}',)], schemas.PRODUCT_DOCS)
        if k in (0, len(days) - 1):
            closed = streams.watermarked_daily_revenue(stream, docs, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    got = {str(r.purchase_day) for r in closed.collect()}
    assert {f"2024-01-{d:02}" for d in range(1, 10)} <= got and "2099-01-01" not in got
