"""Billing core: parsing, order lines, catalog matching and client totals."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import billing, billing_sql, normalize, normalize_sql
from ledgerline.plans import from_folder
from support import assert_matches_sql, assert_same_rows

# Made up for these tests: a climbing club and a bakery buy from two invented stores.
DEMO_ORDERS = [
    (
        "Northwall Climbing Club",
        "Ridge Supply",
        "2023-08-21",
        '[{"product_id":301,"unit_price":82.5,"quantity":4},{"product_id":305,"unit_price":9.25,"quantity":12},'
        '{"product_id":308,"unit_price":140,"quantity":1}]',
    ),
    (
        "Early Oven Bakery",
        "Mill & Measure",
        "2023-11-02",
        """[
            {"product_id": 312, "unit_price": 31.4, "quantity": 5},
            {"product_id": 305, "unit_price": 9.25, "quantity": 2},
            {"product_id": 316, "unit_price": 4.75, "quantity": 20},
            {"product_id": 312, "unit_price": 30, "quantity": 1}
        ]""",
    ),
]
DEMO_PRODUCTS = [
    (301, "Static rope 40 m", "Climbing", "Karst", "Orange", "Polyamide"),
    (305, "Storage crate", "Household", "Tidewell", "Grey", "Polypropylene"),
    (308, "Rescue pulley", "Climbing", "Karst", "Silver", "Aluminium"),
    (312, "Proofing basket", "Baking", "Hearthline", "Natural", "Rattan"),
    (316, "Dough scraper", "Baking", "Hearthline", "Red", "Silicone"),
]


def _orders(spark, rows):
    return spark.createDataFrame(rows, "client_name string, seller_name string, purchase_date string, order_item_list string")


def _docs(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], schemas.PRODUCT_DOCS)


def _demo_docs(spark):
    import json

    keys = schemas.CATALOG_COLUMNS
    return _docs(spark, [json.dumps(dict(zip(keys, p))) for p in DEMO_PRODUCTS])


def test_demo_receipts(spark):
    receipts = billing.client_receipts(_orders(spark, DEMO_ORDERS), _demo_docs(spark))
    assert receipts.columns == ["client_name", "Total_price_with_gst"]
    assert dict(receipts.dtypes)["Total_price_with_gst"] == "double"
    got = {r.client_name: r.Total_price_with_gst for r in receipts.collect()}
    assert got == pytest.approx({"Northwall Climbing Club": 581 * 1.03, "Early Oven Bakery": 300.5 * 1.03}, rel=1e-9)


def test_demo_stages(spark):
    lines = normalize.order_lines(_orders(spark, DEMO_ORDERS))
    assert lines.columns == schemas.LINE_COLUMNS
    assert lines.count() == 7
    catalog = normalize.product_catalog(_demo_docs(spark))
    assert catalog.columns == schemas.CATALOG_COLUMNS
    enriched = billing.enrich_lines(lines, catalog)
    assert enriched.columns == [f.name for f in schemas.ENRICHED_LINES.fields]
    assert enriched.count() == 7


def test_unknown_product_dropped(spark):
    # made-up lines: one known product, one unknown
    lines = spark.createDataFrame(
        [("Ana", 17, 35, 2), ("Ana", 18, 5, 9)], "client_name string, product_id bigint, unit_price bigint, quantity bigint"
    )
    catalog = spark.createDataFrame([(17, "Tin whistle")], "Id bigint, Name string")
    rows = billing.enrich_lines(lines, catalog).collect()
    assert [tuple(r) for r in rows] == [("Ana", 17, 35, 2, "Tin whistle")]


def test_totals_at_caller_rate(spark):
    # made-up enriched lines with integer prices
    enriched = spark.createDataFrame(
        [("Ana", 35, 2), ("Ana", 130, 1), ("Bo", 70, 3)], "client_name string, unit_price bigint, quantity bigint"
    )
    got = {r[0]: r[1] for r in billing.client_totals(enriched, 1.1).collect()}
    assert got == pytest.approx({"Ana": 220.0, "Bo": 231.0})


# Made-up malformed item lists, one client each, covering every parse rule.
EDGE_ORDERS = [
    ("fractional price", '[{"product_id":1,"unit_price":12.5,"quantity":2}]', 25.75),
    ("bare object", '{"product_id":1,"unit_price":10,"quantity":1}', 10.3),
    ("duplicate product", '[{"product_id":2,"unit_price":10,"quantity":1}]', 20.6),
    ("refund", '[{"product_id":1,"unit_price":10,"quantity":-1}]', -10.3),
    ("one bad quantity", '[{"product_id":1,"unit_price":10,"quantity":1.5},{"product_id":1,"unit_price":10,"quantity":1}]', 10.3),
    ("quoted price", '[{"product_id":1,"unit_price":"10","quantity":1}]', None),
    ("not a number", '[{"product_id":1,"unit_price":NaN,"quantity":1}]', float("nan")),
    ("unknown product", '[{"product_id":9,"unit_price":10,"quantity":1}]', "absent"),
    ("wrong key case", '[{"Product_Id":1,"unit_price":10,"quantity":1}]', "absent"),
    ("null element", "[null]", "absent"),
    ("stray number", '[{"product_id":1,"unit_price":10,"quantity":1},5]', "absent"),
    ("empty order", "[]", "absent"),
    ("truncated", '[{"product_id":1,"unit_price":10,"quantity":1}', "absent"),
    ("whole number as decimal", '[{"product_id":1,"unit_price":10,"quantity":3.0}]', None),
]
# Made-up catalog: product 2 listed twice, one broken document.
EDGE_DOCS = ['{"Id":1}', '{"Id":2}', '{"Id":2}', "oops", None, ""]


def test_edge_fixture(spark):
    import math

    orders = _orders(spark, [(c, "s", "2024-01-01", t) for c, t, _ in EDGE_ORDERS])
    got = {r[0]: r[1] for r in billing.client_receipts(orders, _docs(spark, EDGE_DOCS)).collect()}
    for client, _, want in EDGE_ORDERS:
        if want == "absent":
            assert client not in got, client
        elif want is None:
            assert got[client] is None, client
        elif isinstance(want, float) and math.isnan(want):
            assert math.isnan(got[client])
        else:
            assert got[client] == pytest.approx(want), client


def test_edge_lines_and_join_counts(spark):
    orders = _orders(spark, [(c, "s", "2024-01-01", t) for c, t, _ in EDGE_ORDERS])
    lines = normalize.order_lines(orders)
    per_client = {r[0]: r[1] for r in lines.groupBy("client_name").count().collect()}
    assert per_client["one bad quantity"] == 2
    assert per_client["null element"] == 1
    assert "stray number" not in per_client and "empty order" not in per_client and "truncated" not in per_client
    enriched = billing.enrich_lines(lines, normalize.product_catalog(_docs(spark, EDGE_DOCS)))
    joined = {r[0]: r[1] for r in enriched.groupBy("client_name").count().collect()}
    assert joined["duplicate product"] == 2
    assert "wrong key case" not in joined


def test_fused_lines_equal_stepwise(spark, odd):
    raw = from_folder.scan_orders(spark, odd)
    stepwise = normalize.lines_from_parsed(normalize.explode_items(normalize.parse_items(raw)))
    fused = normalize.order_lines(raw)
    assert_same_rows(fused, stepwise.collect())


def test_explode_law(spark, odd):
    parsed = normalize.parse_items(from_folder.scan_orders(spark, odd))
    expected = parsed.where(F.col("items").isNotNull()).select(F.sum(F.size("items"))).first()[0]
    assert normalize.explode_items(parsed).count() == expected


def test_parse_items_keeps_every_record(spark, odd):
    raw = from_folder.scan_orders(spark, odd)
    parsed = from_folder.parse_items(spark, odd)
    assert parsed.count() == raw.count()
    assert parsed.columns == raw.columns + ["items"]


def test_product_catalog_row_per_document(spark, odd):
    assert from_folder.product_catalog(spark, odd).count() == from_folder.scan_products(spark, odd).count()


def test_amount_scales_with_rate(spark, tiny):
    lines = normalize.order_lines(from_folder.scan_orders(spark, tiny))
    a = normalize.line_amount(lines, 1.0).agg(F.sum("amount")).first()[0]
    b = normalize.line_amount(lines, 2.0).agg(F.sum("amount")).first()[0]
    assert b == pytest.approx(2 * a)


@pytest.mark.parametrize(
    "name,sql",
    [
        ("scan_orders", normalize_sql.STORED_PURCHASES_SQL),
        ("scan_products", normalize_sql.STORED_PRODUCT_DOCS_SQL),
        ("product_catalog", normalize_sql.CATALOG_ROWS_SQL),
        ("order_lines", normalize_sql.ORDER_LINES_SQL),
        ("line_amount", normalize_sql.TAXED_LINES_SQL),
        ("enrich_lines", billing_sql.ENRICHED_LINES_SQL),
        ("client_totals", billing_sql.CLIENT_TOTALS_AT_1_1_SQL),
        ("client_receipts", billing_sql.CLIENT_RECEIPTS_SQL),
        ("client_receipts_dedup", billing_sql.CLIENT_RECEIPTS_DEDUP_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, sql, folder):
    data = request.getfixturevalue(folder)
    assert_matches_sql(getattr(from_folder, name)(spark, data), sql, data)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_parse_per_item_list(spark, sf001):
    plan = _plan(from_folder.client_receipts(spark, sf001))
    assert plan.count("from_json(ArrayType(StructType(StructField(product_id") == 1
    plan = _plan(from_folder.explode_items(spark, sf001))
    assert plan.count("from_json(ArrayType(StructType(StructField(product_id") == 1


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = from_folder.client_receipts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<client_name:string,order_item_list:string>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_catalog_parsed_once(spark, sf001):
    for name in ("client_receipts", "enrich_lines", "daily_totals"):
        plan = _plan(getattr(from_folder, name)(spark, sf001))
        assert plan.count("from_json(ArrayType(StructType(StructField(Id") == 1, name


def test_reports_stay_in_the_jvm(spark, sf001):
    for name in ("seller_totals", "daily_totals", "category_totals", "client_running_totals", "top_clients"):
        plan = _plan(getattr(from_folder, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_dedup_shuffles_only_needed_columns(spark, sf001):
    plan = _plan(from_folder.client_receipts_dedup(spark, sf001))
    assert "seller_name" not in plan and "purchase_date" not in plan


def test_hot_client_is_presummed_before_the_shuffle(spark, sf001):
    plan = from_folder.client_receipts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    partial = plan.index("partial_sum")
    shuffle = plan.rindex("Exchange hashpartitioning(client_name")
    # the plan prints the final aggregate first: the shuffle by client sits above the partial sum
    assert shuffle < partial


def test_integer_prices_do_not_overflow(spark):
    # made-up line whose integer price times quantity exceeds 64 bits
    enriched = spark.createDataFrame([("A", 9_000_000_000_000_000_000, 4)], "client_name string, unit_price bigint, quantity bigint")
    total = billing.client_totals(enriched, 1.0).first()[1]
    assert total == pytest.approx(3.6e19)


def test_rows_are_spread_only_on_request(spark, sf001):
    from ledgerline.plans import inputs

    assert inputs.purchases(spark, sf001).rdd.getNumPartitions() == 1
    spark.conf.set(inputs.SCAN_TASKS, "8")
    try:
        assert inputs.purchases(spark, sf001).rdd.getNumPartitions() == 8
    finally:
        spark.conf.unset(inputs.SCAN_TASKS)


def test_failfast_option_stops_on_broken_payload(spark):
    # made-up order whose item list is cut off
    orders = _orders(spark, [("c", "s", "2024-01-01", '[{"product_id":1,"unit_price":10,"quantity":1}')])
    assert normalize.order_lines(orders).count() == 0
    with pytest.raises(Exception, match="(?i)malformed|FAILFAST"):
        normalize.order_lines(orders, options={"mode": "FAILFAST"}).collect()


def test_exploded_long_lists_are_stored_once(spark, tmp_path):
    # made-up orders of 150 products each, and some without a list
    rng = random.Random(3)
    orders = []
    for order in range(130):
        items = [{"product_id": rng.randrange(10**6), "unit_price": rng.randrange(10**4) / 100, "quantity": 1, "note": f"{rng.random():.16f}"} for _ in range(150)]
        orders.append((order, "c", "s", "2024-01-01", json.dumps(items), dt.datetime(2024, 1, 2)))
    orders += [(order, "c", "s", "2024-01-01", text, dt.datetime(2024, 1, 2)) for order, text in ((900, None), (901, ""), (902, "[]"))]
    purchases = spark.createDataFrame(orders, schemas.PURCHASES).coalesce(1)
    spread = normalize.spread_long_lists(purchases)
    assert sorted(spread.collect(), key=lambda r: r.purchase_id) == purchases.collect()
    normalize.explode_items(normalize.parse_items(spread)).write.parquet(f"{tmp_path}/lines")
    assert spark.read.parquet(f"{tmp_path}/lines").count() == 130 * 150
    written = sum(f.stat().st_size for f in (tmp_path / "lines").glob("*.parquet"))
    assert written < 3 * sum(len(row[4] or "") for row in orders)
