"""Property tests: random orders against a plain-Python model of the billing rules.

All orders, clients and catalogs here are made up by the test generator.
"""

import datetime as dt
import json
import math
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline import schemas
from ledgerline.operators import billing

PRODUCT_IDS = st.integers(min_value=1, max_value=8)
PRICES = st.integers(min_value=-500, max_value=100_000).map(lambda cents: cents / 100)
ITEM = st.one_of(
    st.none(),
    st.fixed_dictionaries({"product_id": PRODUCT_IDS, "unit_price": PRICES, "quantity": st.integers(-3, 20)}),
)
ORDER = st.tuples(st.sampled_from(["Ana", "ana", "Bo", "", "Zoë"]), st.lists(ITEM, min_size=0, max_size=6))
CATALOG = st.lists(PRODUCT_IDS, min_size=0, max_size=10)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _purchases(spark, orders):
    rows = [
        (i, name, "s", "2024-01-01", json.dumps(items), dt.datetime(2024, 1, 2))
        for i, (name, items) in enumerate(orders)
    ]
    return spark.createDataFrame(rows, schemas.PURCHASES)


def _docs(spark, ids):
    return spark.createDataFrame([(json.dumps({"Id": i, "Name": f"p{i}"}),) for i in ids], schemas.PRODUCT_DOCS)


def _model(orders, catalog_ids, rate):
    docs = defaultdict(int)
    for i in catalog_ids:
        docs[i] += 1
    totals, seen = defaultdict(float), set()
    for name, items in orders:
        for item in items:
            if item is None or docs[item["product_id"]] == 0:
                continue
            seen.add(name)
            totals[name] += item["unit_price"] * item["quantity"] * rate * docs[item["product_id"]]
    return {name: totals[name] for name in seen}


def _collect(df):
    return {r.client_name: r.Total_price_with_gst for r in df.collect()}


def _assert_close(got, want):
    assert set(got) == set(want)
    for name, value in want.items():
        assert math.isclose(got[name], value, rel_tol=1e-9, abs_tol=1e-6), (name, got[name], value)


@SETTINGS
@given(orders=st.lists(ORDER, min_size=1, max_size=8), catalog=CATALOG)
def test_receipts_match_python_model(spark, orders, catalog):
    got = _collect(billing.client_receipts(_purchases(spark, orders), _docs(spark, catalog)))
    _assert_close(got, _model(orders, catalog, 1.03))


@SETTINGS
@given(orders=st.lists(ORDER, min_size=1, max_size=6), catalog=CATALOG, cut=st.integers(0, 6))
def test_splitting_an_order_keeps_totals(spark, orders, catalog, cut):
    split = []
    for name, items in orders:
        split.append((name, items[:cut]))
        split.append((name, items[cut:]))
    whole = _collect(billing.client_receipts(_purchases(spark, orders), _docs(spark, catalog)))
    parts = _collect(billing.client_receipts(_purchases(spark, split), _docs(spark, catalog)))
    _assert_close(parts, whole)


@SETTINGS
@given(orders=st.lists(ORDER, min_size=1, max_size=8), catalog=CATALOG, n=st.integers(1, 7))
def test_repartitioning_keeps_totals(spark, orders, catalog, n):
    purchases = _purchases(spark, orders)
    docs = _docs(spark, catalog)
    base = _collect(billing.client_receipts(purchases, docs))
    moved = _collect(billing.client_receipts(purchases.repartition(n), docs.repartition(n)))
    _assert_close(moved, base)


@pytest.mark.parametrize("rate", [1.0, 1.1, 2.5])
def test_totals_scale_with_rate(spark, rate):
    orders = [("Ana", [{"product_id": 1, "unit_price": 12.5, "quantity": 2}, None]), ("Bo", [])]
    got = _collect(billing.client_receipts(_purchases(spark, orders), _docs(spark, [1, 1]), rate))
    assert got == pytest.approx({"Ana": 50.0 * rate})


@SETTINGS
@given(
    dates=st.lists(
        st.tuples(st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)), min_size=1, max_size=40
    )
)
def test_strict_day_matches_python_calendar(spark, dates):
    from pyspark.sql import functions as F

    from ledgerline.functions.dates import strict_day

    texts = [f"{y:04d}-{m:02d}-{d:02d}" for y, m, d in dates]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.day for r in df.select("t", strict_day(F.col("t")).alias("day")).collect()}
    for (y, m, d), text in zip(dates, texts):
        try:
            want = dt.date(y, m, d)
        except ValueError:
            want = None
        assert got[text] == want, text
