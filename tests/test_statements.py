"""Invoices, monthly statements, and billing from tables and delimited files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.json_text import parse_item_list
from ledgerline.operators.billing import client_receipts, client_receipts_dedup
from ledgerline.plans import jobs
from support import normalize_rows

# Orders, names and prices are made up for these tests.
DOCS = [('{"Id": 71, "Name": "Tin lamp"}',), ('{"Id": 71, "Name": "Brass lamp"}',), ('{"Id": 72}',), (None,)]


def _day(month, day):
    return dt.datetime(2031, month, day, 12)


ORDERS = [
    (1, "Ostrava; \"Kiosk\"", "Fen", "2031-01-05", '[{"product_id":72,"unit_price":4.5,"quantity":2},{"product_id":71,"unit_price":10.0,"quantity":1}]', _day(1, 6)),
    (1, "Ostrava; \"Kiosk\"", "Fen", "2031-01-05", '[{"product_id":72,"unit_price":4.5,"quantity":2},{"product_id":71,"unit_price":10.0,"quantity":1}]', _day(2, 6)),
    (2, "\\N", "Fen", "2031-01-20", '[{"product_id":71,"unit_price":20.0,"quantity":1}]', _day(2, 1)),
    (3, "\\N", "Fen", "2031-02-20", '[{"product_id":71,"unit_price":5.0,"quantity":-1},null]', _day(2, 21)),
    (4, None, " Fen\n", "soon", '[{"product_id":72,"unit_price":1.0,"quantity":1}]', _day(3, 1)),
    (5, "", None, None, '[{"product_id":72,"unit_price":null,"quantity":1}]', _day(3, 2)),
    (6, "Nobody", "Fen", "2031-02-20", '[{"product_id":99,"unit_price":5.0,"quantity":1}]', _day(3, 3)),
]


@pytest.fixture(scope="module")
def tables(spark):
    return spark.createDataFrame(ORDERS, schemas.PURCHASES), spark.createDataFrame(DOCS, schemas.PRODUCT_DOCS)


def test_invoice_lists_billed_lines_in_order_with_totals(tables, tmp_path):
    out = {r.purchase_id: r for r in jobs.issue_invoices(*tables, str(tmp_path / "invoices")).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5]
    assert [(x.product_id, x.name) for x in out[1].lines] == [(72, None), (71, "Brass lamp")]
    assert out[1].net_total == pytest.approx(19.0) and out[1].total_with_gst == pytest.approx(19.57)
    assert out[5].net_total is None and len(out[5].lines) == 1


def test_statements_split_late_charges_and_end_at_the_receipt(tables, tmp_path):
    rows = jobs.issue_statements(*tables, str(tmp_path / "s")).collect()
    found = {(r.client_name, r.statement_month.month): r for r in rows}
    late = found["\\N", 2]
    assert (late.current_charges, late.other_charges) == (pytest.approx(-5.15), pytest.approx(20.6))
    last = {name: found[name, max(m for n, m in found if n == name)].balance for name, _ in found}
    owed = {r.client_name: r.Total_price_with_gst or 0.0 for r in client_receipts_dedup(*tables).collect()}
    assert last == pytest.approx(owed)


def test_issuing_a_later_month_again_changes_nothing(tables, tmp_path):
    orders, docs = tables
    path = str(tmp_path / "s")
    before = jobs.issue_statements(orders.where(F.col("received_at") < _day(2, 1)), docs, path).collect()
    for _ in range(2):
        stepwise = jobs.issue_statements(orders, docs, path, first_month=dt.date(2031, 2, 1)).collect()
    assert normalize_rows(before) <= normalize_rows(stepwise)
    assert normalize_rows(stepwise) == normalize_rows(jobs.issue_statements(orders, docs, str(tmp_path / "all")).collect())


def test_tables_and_delimited_files_bill_alike(spark, tables, tmp_path):
    out = jobs.receipts_by_source(spark, *tables, str(tmp_path)).collect()
    owed = normalize_rows(client_receipts(*tables).collect())
    for source in ("table", "delimited"):
        assert normalize_rows([r[1:] for r in out if r.source == source]) == owed


@pytest.mark.parametrize(
    ("text", "prices"),
    [
        ('[{"unit_price":"NaN"},{"unit_price": \'Infinity\'}]', [None, None]),
        ('[{"unit_price":NaN}]', ["NaN"]),
        ("[{'unit_price':2}] and more", [2.0]),
        ('{"unit_price":"3"}', [None]),
    ],
)
def test_prices_are_numbers_only(spark, text, prices):
    row = spark.createDataFrame([(text,)], "t string").select(parse_item_list(F.col("t")).alias("i")).first()
    assert ["NaN" if x.unit_price != x.unit_price else x.unit_price for x in row.i] == prices
