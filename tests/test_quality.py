"""Data-quality checks: reasons for set-aside rows, and the reconciliation laws."""

from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import normalize
from ledgerline.plans import from_folder, jobs


def _purchases(spark, item_lists, dates=None):
    import datetime as dt

    rows = [
        (i, f"c{i}", "s", (dates[i] if dates else "2024-01-01"), text, dt.datetime(2024, 1, 2))
        for i, text in enumerate(item_lists)
    ]
    return spark.createDataFrame(rows, schemas.PURCHASES)


# Made-up item lists, each broken in one way.
ITEM_LIST_REASONS = [
    (None, "missing"),
    ("", "missing"),
    ("  \n ", "missing"),
    (" null ", "missing"),
    ('[{"product_id":1,"unit_price":2,"quantity":1}', "not_json"),
    ("n/a", "not_json"),
    ("[1]", "bad_shape"),
    ("5", "bad_shape"),
    ('"text"', "bad_shape"),
    ('[{"product_id":1,"unit_price":2,"quantity":1},5]', "bad_shape"),
    ("[[]]", "bad_shape"),
    ("[]", "empty"),
    (" [ ] \n", "empty"),
    ('[{"product_id":1,"unit_price":2,"quantity":1}]', None),
    ("[null]", None),
    ('{"product_id":1}', None),
    ('[{"product_id":1,"unit_price":NaN,"quantity":1}]', None),
]


def test_quarantine_job_writes_its_own_table(spark, tmp_path, odd):
    raw = from_folder.scan_orders(spark, odd)
    good = jobs.quarantine_purchases(raw, str(tmp_path / "quarantine"))
    written = spark.read.parquet(str(tmp_path / "quarantine"))
    assert written.count() + good.count() == raw.count()
    assert set(written.columns) == {"purchase_id", "received_at", "order_item_list", "reason"}


# Made-up catalog documents, each unusable in one way.
DOC_REASONS = [
    (None, "missing"),
    ("", "missing"),
    ("  ", "missing"),
    ("null", "missing"),
    ("n/a", "not_json"),
    ('{"Id": 3', "not_json"),
    ("[1, 2]", "not_object"),
    ("42", "not_object"),
    ('{"id": 5, "Name": "x"}', "no_id"),
    ('{"Id": "5"}', "no_id"),
    ('{"Id": null}', "no_id"),
    ('{"Id": 1.5}', "no_id"),
    ('{"Id": 99999999999999999999}', "no_id"),
    ('  {"Id": 7}', None),
]


# Made-up purchase dates: good, impossible and misformatted.
DATE_REASONS = [
    ("2024-02-29", None),
    ("2023-02-29", "impossible"),
    ("2023-02-31", "impossible"),
    ("2023-13-01", "impossible"),
    ("2023/01/05", "bad_format"),
    ("05.01.2023", "bad_format"),
    (" 2023-01-05", "bad_format"),
    ("2023-01-05 10:00", "bad_format"),
    ("2023-01-05\n", "bad_format"),
    ("2023-1-5", "bad_format"),
    (None, "missing"),
    ("", "missing"),
    ("   ", "missing"),
]


def test_reconciliation_laws(spark, odd):
    counts = {r.stage: r.row_count for r in from_folder.load_reconciliation(spark, odd).collect()}
    assert counts["purchase_records"] == counts["records_with_lines"] + counts["quarantined_records"]
    assert counts["enriched_lines"] >= counts["order_lines"] - counts["orphan_lines"]
    assert counts["order_lines"] == from_folder.order_lines(spark, odd).count()
    assert counts["receipts"] == from_folder.client_receipts(spark, odd).count()


def test_orphans_plus_matched_are_all_lines(spark, odd):
    lines = from_folder.order_lines(spark, odd).count()
    orphans = from_folder.orphan_lines(spark, odd).count()
    catalog = from_folder.product_catalog(spark, odd).where(F.col("Id").isNotNull()).select("Id").distinct()
    matched = (
        from_folder.order_lines(spark, odd)
        .join(catalog, F.col("product_id") == F.col("Id"), "left_semi")
        .count()
    )
    assert orphans + matched == lines


def test_dates_do_not_depend_on_session_time_zone(spark, tiny):
    from ledgerline.operators import quality_sql
    from ledgerline.streaming import jobs_sql
    from support import assert_matches_sql

    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_matches_sql(from_folder.late_purchases(spark, tiny), quality_sql.LATE_RECORDS_SQL, tiny)
        assert_matches_sql(from_folder.arrival_rate_stream(spark, tiny), jobs_sql.HOURLY_ARRIVALS_SQL, tiny)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
