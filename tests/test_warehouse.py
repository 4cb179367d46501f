"""The sales warehouse against SQL, over repeated, stopped and later loads; small orders are made up."""

import re

import pytest

from ledgerline import schemas
from ledgerline.operators.billing import client_receipts_dedup
from ledgerline.plans import from_folder, inputs
from ledgerline.plans.warehouse import SalesWarehouse
from ledgerline.plans.warehouse_sql import SALES_OF_ALL_SOURCES_SQL
from support import assert_matches_sql, assert_same_rows, normalize_rows

ORDERS = "source string, order_ref string, client_name string, seller_name string, purchase_date string, order_item_list string"
LINE = '{"product_id":%d,"unit_price":2.0,"quantity":3}'


def docs(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], schemas.PRODUCT_DOCS)


def test_holds_every_order_once(spark, odd):
    sales = from_folder.sales_warehouse(spark, odd)
    assert_matches_sql(sales, SALES_OF_ALL_SOURCES_SQL, odd)
    billed = sales.where("source = 'purchases' AND in_catalog").groupBy("client_name").agg({"amount_with_gst": "sum"})
    assert_same_rows(billed, client_receipts_dedup(inputs.purchases(spark, odd), inputs.product_docs(spark, odd)).collect())


def test_later_loads_add_only_what_is_new(spark, tmp_path, monkeypatch):
    store = SalesWarehouse(spark, str(tmp_path))
    first = [("shop", "1", "Ann", None, "2024-01-01", f"[{LINE % 1},null,{LINE % 9}]"), ("shop", "2", None, "", "2024-02-31", f"[{LINE % 1}]")]
    catalog = docs(spark, '{"Id":1,"Name":"b"}', '{"Id":1,"Name":"a"}', '{"Id":2}', None)
    store.load(spark.createDataFrame(first, ORDERS), catalog)
    before = normalize_rows(store.order_lines().collect())
    keys = {t: normalize_rows(store.table(t).collect()) for t in ("clients", "sellers", "products", "sales")}
    assert sum(before.values()) == 4
    assert {(r.order_ref, r.line_no, r.product_name, r.in_catalog) for r in store.order_lines().collect()} == {
        ("1", 1, "a", True), ("1", 2, None, False), ("1", 3, None, False), ("2", 1, "a", True)}

    store.load(spark.createDataFrame(first, ORDERS), catalog)
    assert {t: normalize_rows(store.table(t).collect()) for t in keys} == keys

    later = spark.createDataFrame([*first, ("club", "1", "Ann", "", None, f"[{LINE % 2}]")], ORDERS)

    def stop(load):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(store, "_finish", stop)
        with pytest.raises(InterruptedError):
            store.load(later, docs(spark, '{"Id":1,"Name":"c"}'))
    assert normalize_rows(store.order_lines().collect()) == before

    store.load(later, docs(spark, '{"Id":1,"Name":"c"}'))
    rows = {(r.source, r.order_ref, r.line_no): r for r in store.order_lines().collect()}
    assert len(rows) == 5 and store.table("clients").count() == 1
    assert rows["shop", "1", 1].product_name == "c"
    new = rows["club", "1", 1]
    assert (new.client_name, new.seller_name, new.product_name, new.in_catalog) == ("Ann", "", None, True)


def test_sales_of_a_large_client_or_product_are_not_sorted_to_find_names(spark, tmp_path):
    store = SalesWarehouse(spark, str(tmp_path))
    orders = [("shop", str(i), "Ann", "Bo", "2024-01-01", f"[{LINE % 1}]") for i in range(3)]
    store.load(spark.createDataFrame(orders, ORDERS), docs(spark, '{"Id":1,"Name":"a"}'))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as for tables of names too large to send to every task
    try:
        lines = store.order_lines()
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"SortMergeJoin \[(client_key|product_id)", plan)
        assert {(r.client_name, r.seller_name, r.product_name) for r in lines.collect()} == {("Ann", "Bo", "a")}
    finally:
        spark.conf.set(limit, before)


def test_empty_warehouse_and_empty_load(spark, tmp_path):
    store = SalesWarehouse(spark, str(tmp_path))
    assert store.order_lines().count() == 0
    store.load(spark.createDataFrame([], ORDERS), docs(spark))
    assert store.order_lines().count() == 0
