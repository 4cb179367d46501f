"""Prices, refunds, retention and sequences against SQL, and across stretches of any length."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline import schemas
from ledgerline.operators import history, history_sql, sequences
from ledgerline.plans import from_folder
from support import assert_matches_sql, normalize_rows

CASES = {
    "price_changes": history_sql.PRICE_CHANGES_SQL,
    "refund_settlement": history_sql.REFUND_SETTLEMENT_SQL,
    "client_retention": history_sql.CLIENT_RETENTION_SQL,
    "member_sequences": history_sql.MEMBER_SEQUENCES_SQL,
}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    assert_matches_sql(getattr(from_folder, name)(spark, data), CASES[name], data)


START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def orders(spark, rows: list[tuple[int, str, list[tuple]]]):
    """Made-up orders an hour apart: ``(hour, client, [(product, price, quantity)])``."""
    item = lambda p, price, n: f'{{"product_id":{p},"unit_price":{price},"quantity":{n}}}'
    made = [(k, c, "s", "2024-01-01", "[" + ",".join(item(*x) for x in xs) + "]", START + dt.timedelta(hours=h)) for k, (h, c, xs) in enumerate(rows)]
    return spark.createDataFrame(made, schemas.PURCHASES)


@pytest.mark.parametrize("seconds", [1, 7200, 10**9])
def test_stretches_change_nothing(spark, seconds):
    bought = orders(spark, [(0, "a", [(1, 5, 3), (1, 6, -4)]), (1, "a", [(1, 7, 2)]), (1, "b", [(1, 8, -1)]), (9, "a", [(1, "null", -1), (2, 1, 1)]), (9, "a", [(1, 9, -5)])])
    docs = spark.createDataFrame([('{"Id":1}',)] * 2, schemas.PRODUCT_DOCS)
    prices = {(r.purchase_id, r.line_no): r.previous_price for r in history.price_changes(bought, seconds).collect()}
    assert prices == {(0, 1): None, (0, 2): 5, (1, 1): 6, (2, 1): 7, (3, 2): None, (4, 1): 8}
    settled = {(r.purchase_id, r.line_no): tuple(r)[4:] for r in history.refund_settlement(bought, docs, 1.0, seconds).collect()}
    assert settled == {(0, 2): (4, 3, 1, 6.0), (2, 1): (1, 0, 1, 8.0), (3, 1): (1, 1, 0, None), (4, 1): (5, 1, 4, 36.0)}


def test_sequences_may_repeat_a_product(spark):
    # made-up members who buy product 1 on three days, and once 2 on the last
    rows = [(k, f"m{k % 5}", "s", f"2024-01-0{1 + k // 5}", f'[{{"product_id":1}},{{"product_id":{1 + k // 10}}}]', START) for k in range(15)]
    found = sequences.purchase_sequences(spark.createDataFrame(rows, schemas.PURCHASES))
    assert normalize_rows(found.collect()) == normalize_rows([([1, 1], 5, 1.0), ([1, 2], 5, 1.0), ([1, 1, 1], 5, 1.0), ([1, 1, 2], 5, 1.0)])
    assert sequences.purchase_sequences(spark.createDataFrame([], schemas.PURCHASES)).count() == 0
