"""Alerts for clients who stop ordering: equal to SQL however the stream is split."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline import schemas
from ledgerline.plans import from_folder
from ledgerline.streaming.jobs import stream_files
from ledgerline.streaming.jobs_sql import QUIET_SPELLS_SQL
from ledgerline.streaming.quiet import SPELLS, quiet_clients_stream
from support import assert_matches_sql, duckdb_rows, normalize_rows


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_one_batch_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_matches_sql(from_folder.quiet_clients_stream(spark, data), QUIET_SPELLS_SQL, data)


def test_batches_in_order_of_receipt_change_nothing(spark, tiny, tmp_path):
    rows = from_folder.scan_orders(spark, tiny)
    incoming, sink, checkpoint = (str(tmp_path / name) for name in ("incoming", "sink", "checkpoint"))
    dates = ["2023-05-01", "2023-12-24", "2024-04-02", "2030-01-01"]
    for start, end in zip(["2000-01-01", *dates], dates):
        rows.where(f"received_at >= '{start}' AND received_at < '{end}'").write.mode("append").parquet(incoming)
        # a new query each time, as after a restart
        found = quiet_clients_stream(stream_files(spark, incoming, schemas.PURCHASES), sink, checkpoint)
    assert normalize_rows(found.collect()) == normalize_rows(duckdb_rows(QUIET_SPELLS_SQL, tiny)[1])
    written = spark.read.schema(SPELLS).parquet(f"{sink}/alerts")
    assert written.count() == written.distinct().count()


def test_the_alert_comes_before_the_return(spark, tmp_path):
    # made-up orders: b keeps the stream going while a is silent for more than ninety days
    day = lambda n, hour=0: dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)
    batches = [
        [(1, "a", day(0)), (2, "b", day(0))],
        [(3, "b", day(90)), (1, "a", day(90))],  # exactly ninety days, and a repeated delivery
        [(4, "b", day(90, 1))],
        [(5, None, day(120)), (6, "a", day(121))],
    ]
    want = [set(), set(), {("a", day(0), None)}, {("a", day(0), day(121))}]
    incoming, sink, checkpoint = (str(tmp_path / name) for name in ("incoming", "sink", "checkpoint"))
    for rows, expected in zip(batches, want):
        orders = [(k, c, "s", None, None, t) for k, c, t in rows]
        spark.createDataFrame(orders, schemas.PURCHASES).write.mode("append").parquet(incoming)
        found = quiet_clients_stream(stream_files(spark, incoming, schemas.PURCHASES), sink, checkpoint)
        assert normalize_rows(found.collect()) == normalize_rows(expected)
