"""Item lists and catalog documents whose JSON is unusual; all texts here are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.json_text import parse_item_list
from ledgerline.operators.normalize import parse_items, parse_product, product_catalog
from ledgerline.operators.statements import monthly_charges

MAX, MIN = 2**63 - 1, -(2**63)


def items(spark, texts: list[str]) -> list:
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, t string").select("k", parse_item_list(F.col("t")).alias("i")).collect()
    return [None if r.i is None else [x and tuple(x) for x in r.i] for r in sorted(rows)]


@pytest.mark.parametrize(
    ("fields", "want"),
    [
        ('"quantity":4,"quantity":"x"', (None, None, None)),
        ('"quantity":4,"quantity":{"quantity":5,"a":[1,{"b":"}"}]},"unit_price":2', (None, 2.0, None)),
        ('"quantity":4,"quantity":[5],"product_id":7', (7, None, None)),
        ('"quantity":4, "quantity" :\n 1.5', (None, None, None)),
        ('"quantity":4,"quantity":3.0', (None, None, None)),
        ('"quantity":4,"quantity":3e0', (None, None, None)),
        ('"quantity":4,"quantity":true', (None, None, None)),
        ('"quantity":4,"quantity":NaN', (None, None, None)),
        (f'"quantity":4,"quantity":{MAX}', (None, None, MAX)),
        (f'"quantity":4,"quantity":{MAX + 1}', (None, None, None)),
        (f'"quantity":4,"quantity":{MIN}', (None, None, MIN)),
        (f'"quantity":4,"quantity":{MIN - 1}', (None, None, None)),
        (f'"product_id":4,"product_id":{10**30}', (None, None, None)),
        ('"quantity":"x","quantity":4', (None, None, 4)),
        ('"unit_price":4,"unit_price":"5"', (None, None, None)),
        ('"unit_price":4,"unit_price":5,"Unit_price":"6"', (None, 5.0, None)),
        ("'quantity':4,'quantity':'x'", (None, None, None)),
        ('"quantity":4,"note":"it\'s \'quantity\': \'x\'"', (None, None, 4)),
        ('"quantity":4,"note":"\\"quantity\\": \\"x\\""', (None, None, 4)),
        ("'quantity':4,'note':'\"quantity\": \"x\"'", (None, None, 4)),
    ],
)
def test_the_last_value_of_a_key_counts(spark, fields, want):
    assert items(spark, ["[{" + fields + "}]", "{" + fields + "} more"]) == [[want], [want]]


VALUES = st.one_of(
    st.none(), st.booleans(), st.integers(-5, 5), st.integers(MIN - 3, MIN + 3), st.integers(MAX - 3, MAX + 3), st.integers(10**17, 10**21),
    st.floats(allow_nan=False, allow_infinity=False, width=32), st.sampled_from(["", "1", "quantity", '"', "'quantity': 'x'"]), st.just([1]), st.just({"quantity": 9}),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.tuples(st.sampled_from(["product_id", "unit_price", "quantity", "note"]), VALUES), max_size=6), min_size=20, max_size=60))
def test_items_equal_a_plain_reading(spark, objects):
    texts = ["[{" + ",".join(f"{json.dumps(k)}:{json.dumps(v)}" for k, v in pairs) + "}]" for pairs in objects]
    whole = lambda v: v if type(v) is int and MIN <= v <= MAX else None
    number = lambda v: float(v) if type(v) in (int, float) else None
    want = [(whole(d.get("product_id")), number(d.get("unit_price")), whole(d.get("quantity"))) for d in map(dict, objects)]
    assert items(spark, texts) == [[w] for w in want]


DOCS = {
    '{"Id":1,"Name":"a"}': (1, "a", None),
    ' \n{"Id":1,"Name":"a"}\t ': (1, "a", None),
    '{"Id":1,"Name":"a"} x': "not_json",
    '{"Id":1,"Name":"a"}{"Id":2}': "not_json",
    '{"Id":1},{"Id":2}': "not_json",
    '{"Id":1}]': "not_json",
    '{"Id":1}}': "not_json",
    '{"Id":1': "not_json",
    '[{"Id":1}]': "not_object",
    "5": "not_object",
    "null": "missing",
    "": "missing",
    None: "missing",
    '{"Id":"1","Color":5}': "no_id",
    '{"Id":2,"Id":3,"Color":{"a":1}}': (3, None, '{"a":1}'),
}


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_statement_months_are_utc_in_any_time_zone(spark):
    late = dt.datetime(2024, 1, 31, 20, tzinfo=dt.timezone.utc)
    one = spark.createDataFrame([(1, "c", "s", "2024-01-31", '{"product_id":1,"unit_price":0.00001,"quantity":1}', late)], schemas.PURCHASES)
    docs = spark.createDataFrame([('{"Id":1}',)], schemas.PRODUCT_DOCS)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        (charge,) = monthly_charges(one, docs).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(charge) == ("c", dt.date(2024, 1, 1), pytest.approx(0.0000103), 0.0)
