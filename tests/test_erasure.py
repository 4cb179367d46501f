"""Stored tables that lose a client; names and messages are made up."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest

from ledgerline import schemas
from ledgerline.plans.erasure import ReplaceableTable, erase_client

NOW = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
NAMES = ["José Silva", " jose\u0301  SILVA ", "JOSÉ SILVA", "Jose Silva", None, "", "José Silva & Co"]


def messages() -> list[tuple]:
    say = lambda name: json.dumps({"client_name": name, "order_item_list": []})
    pairs = [("Ann", say("Ann")), ("josé silva", None), (None, say(" José Silva")), ("Ann", say("JOSÉ SILVA")), ("José Silva", "{broken"), ("Ann", '{"client_name":"José Silva"'), (None, None)]
    return [(0, k, NOW, key, payload) for k, (key, payload) in enumerate(pairs)]


def stored(spark, root: Path) -> dict[str, ReplaceableTable]:
    rows = [(k, name, "s", "2024-01-01", "[]", NOW) for k, name in enumerate(NAMES)]
    tables = {
        "purchases": (rows + rows[:1], schemas.PURCHASES),
        "order_feed": (messages(), schemas.ORDER_FEED),
        "empty": ([], schemas.PURCHASES),
    }
    made = {name: ReplaceableTable(spark, str(root / name), schema) for name, (_, schema) in tables.items()}
    for name, (data, schema) in tables.items():
        made[name].replace(spark.createDataFrame(data, schema))
    return made


def files_naming(root: Path, spark, text: str) -> list[str]:
    """Stored Parquet files, current or not, in which a value holds ``text``."""
    found = []
    for file in root.rglob("*.parquet"):
        if text in json.dumps([list(map(str, r)) for r in spark.read.parquet(str(file)).collect()], ensure_ascii=False):
            found.append(str(file))
    return found


def test_every_spelling_goes_from_every_file(spark, tmp_path):
    tables = stored(spark, tmp_path)
    counts = {r.table_name: (r.rows_removed, r.rows_kept) for r in erase_client(spark, "josé silva", tables, feed="order_feed").collect()}
    assert counts == {"purchases": (4, 4), "order_feed": (4, 3), "empty": (0, 0)}
    assert {r.client_name for r in tables["purchases"].read().collect()} == {"Jose Silva", None, "", "José Silva & Co"}
    assert {r.feed_offset for r in tables["order_feed"].read().collect()} == {0, 5, 6}
    assert not files_naming(tmp_path, spark, "JOSÉ SILVA")
    again = erase_client(spark, "José Silva", tables, feed="order_feed").collect()
    assert {r.rows_removed for r in again} == {0}


def test_a_stopped_run_leaves_the_table_readable_and_is_completed(spark, tmp_path, monkeypatch):
    table = stored(spark, tmp_path)["purchases"]
    whole = table.read().count()

    def stop(folder):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(table, "_switch", stop)
        with pytest.raises(InterruptedError):
            erase_client(spark, "José Silva", {"purchases": table})
    assert table.read().count() == whole
    erase_client(spark, "José Silva", {"purchases": table})
    assert table.read().count() == 4
    assert not table.unused() and not files_naming(tmp_path / "purchases", spark, "JOSÉ SILVA")


def test_folders_of_earlier_runs_are_listed_and_left_alone(spark, tmp_path):
    earlier = stored(spark, tmp_path)["purchases"]
    (old,) = (tmp_path / "purchases").glob("rows-*")
    table = ReplaceableTable(spark, earlier.root, earlier.schema)
    erase_client(spark, "José Silva", {"purchases": table})
    assert table.read().count() == 4
    assert table.unused() == [str(old)]
    assert spark.read.parquet(str(old)).count() == 8
