"""Sinks, the billing job, partition-day loads, merges and incremental runs."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import billing
from ledgerline.plans import from_folder, jobs
from ledgerline.plans.receipts_table import ReceiptsTable
from support import assert_same_rows

# Made-up receipts covering every value a text format could mangle.
TRICKY = [
    ("Client A", 100.0),
    ("  spaced  ", 1.5),
    ("", 2.0),
    (None, 3.0),
    ("comma, and \"quote\"", 4.0),
    ("line\nbreak", 5.0),
    ("Zoé Ünïcode", None),
    ("not a number", float("nan")),
    ("007", -10.25),
    ("back\\slash", 6.0),
]


def _tricky(spark):
    return spark.createDataFrame(TRICKY, schemas.RECEIPTS)


def test_partition_folders_keep_values(spark, tmp_path):
    # made-up client names: spaces, digits, empty and null
    df = spark.createDataFrame([("Client A", 1), ("Client A", 2), ("Client B", 3), ("007", 4), ("", 5), (None, 6)], "client_name string, total long")
    path = str(tmp_path / "out")
    back = jobs.write_and_read(df, path, "json", "client_name")
    folders = set(os.listdir(path))
    assert {"client_name=Client A", "client_name=Client B", "client_name=007"} <= folders
    assert back.columns == ["total", "client_name"]
    assert sorted((r.total, r.client_name) for r in back.collect()) == [
        (1, "Client A"), (2, "Client A"), (3, "Client B"), (4, "007"), (5, None), (6, None)
    ]


def test_save_modes(spark, tmp_path):
    receipts = _tricky(spark)
    out = jobs.save_modes_demo(receipts, str(tmp_path / "modes"))
    counts = {r.save_mode: r.n for r in out.groupBy("save_mode").agg(F.count("*").alias("n")).collect()}
    n = len(TRICKY)
    assert counts == {"overwrite": n, "append": 2 * n, "ignore": n, "error": n, "errorifexists": n}


def test_table_saved_twice_holds_one_copy(spark):
    receipts = _tricky(spark)
    jobs.save_receipts_table(receipts, "test_receipts_table")
    back = jobs.save_receipts_table(receipts, "test_receipts_table")
    assert back.columns == ["client_name", "Total_price_with_gst"]
    assert_same_rows(back, TRICKY)


def test_many_client_folders_take_few_tasks(spark, tmp_path):
    # made-up purchases: 400 clients with one line each
    purchases, docs, out = (str(tmp_path / name) for name in ("purchases", "docs", "receipts"))
    item = '[{"product_id": 1, "unit_price": 2.0, "quantity": 3}]'
    bought = [(i, f"Client {i}", "Seller", "2024-01-01", item, dt.datetime(2024, 1, 1)) for i in range(400)]
    spark.createDataFrame(bought, schemas.PURCHASES).coalesce(1).write.parquet(purchases)
    spark.createDataFrame([('{"Id": 1}',)], schemas.PRODUCT_DOCS).coalesce(1).write.parquet(docs)
    context = spark.sparkContext
    context.setJobGroup("receipts", "receipts of many clients")
    try:
        back = jobs.receipts_job(spark, purchases, docs, out).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert sorted((r.client_name, round(r.Total_price_with_gst, 9)) for r in back) == sorted((f"Client {i}", 6.18) for i in range(400))
    assert len([name for name in os.listdir(out) if name.startswith("client_name=")]) == 400
    status = context.statusTracker()
    stages = {s for job in status.getJobIdsForGroup("receipts") for s in status.getJobInfo(job).stageIds}
    assert sum(info.numTasks for s in stages if (info := status.getStageInfo(s))) < 400


def test_lines_by_day_replaces_only_loaded_days(spark, tmp_path, tiny):
    raw = from_folder.scan_orders(spark, tiny)
    path = str(tmp_path / "lines")
    jobs.load_lines_by_day(raw, path)
    full = jobs.read_lines_by_day(spark, path)
    total = full.count()
    day = "2024-01-15"
    before_day = full.where(F.col("purchase_date") == day).count()
    assert before_day > 0
    # reload just that day twice over: it is replaced, not appended, and other days stay
    one_day = raw.where(F.col("purchase_date") == day)
    jobs.load_lines_by_day(one_day.unionByName(one_day), path)
    after = jobs.read_lines_by_day(spark, path)
    assert after.where(F.col("purchase_date") == day).count() == 2 * before_day
    assert after.count() == total + before_day


def test_scan_formats_agree(spark, tiny):
    out = from_folder.scan_formats(spark, tiny)
    per_format = {}
    for r in out.collect():
        per_format.setdefault(r.source_format, set()).add((r.client_name, None if r.Total_price_with_gst is None or math.isnan(r.Total_price_with_gst) else r.Total_price_with_gst))
    assert set(per_format) == {"parquet", "orc", "json", "csv"}
    assert len({frozenset(v) for v in per_format.values()}) == 1


def test_merge_is_applied_once(spark, tmp_path, tiny):
    purchases, docs = from_folder.scan_orders(spark, tiny), from_folder.scan_products(spark, tiny)
    table = ReceiptsTable(spark, str(tmp_path / "t"))
    batch = billing.client_receipts(purchases, docs)
    assert table.merge(batch, "b1") is True
    assert table.merge(batch, "b1") is False
    assert_same_rows(table.read(), batch.collect())


def test_upsert_equals_receipts(spark, tmp_path, tiny):
    purchases, docs = from_folder.scan_orders(spark, tiny), from_folder.scan_products(spark, tiny)
    root = str(tmp_path / "u")
    cut = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    first = jobs.receipts_upsert(spark, purchases, docs, root, cut)
    again = jobs.receipts_upsert(spark, purchases, docs, root, cut)
    want = billing.client_receipts(purchases, docs).collect()
    assert_same_rows(first, want)
    assert_same_rows(again, want)


def test_incremental_runs_survive_a_stop(spark, tmp_path, tiny):
    purchases, docs = from_folder.scan_orders(spark, tiny), from_folder.scan_products(spark, tiny)
    root = str(tmp_path / "inc")
    bounds = jobs.run_bounds(purchases, 3)
    jobs.incremental_run(spark, purchases, docs, root, bounds[0])
    # the second run stops after writing its version but before committing it
    assert jobs.incremental_run(spark, purchases, docs, root, bounds[1], stop_before_commit=True) is False
    assert jobs.incremental_run(spark, purchases, docs, root, bounds[1]) is True
    assert jobs.incremental_run(spark, purchases, docs, root, bounds[1]) is False
    jobs.incremental_run(spark, purchases, docs, root, bounds[2])
    assert_same_rows(ReceiptsTable(spark, root).read(), billing.client_receipts(purchases, docs).collect())
