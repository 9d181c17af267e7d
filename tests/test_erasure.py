"""Erased customers leave every stored table and every older version of it; nothing else changes."""

from __future__ import annotations

import pathlib
import warnings

import pytest
from pyspark.sql import functions as F
from test_operators import event, ts

from clickmart.functions import schemas
from clickmart.functions.expressions import DEFAULT_AS_OF
from clickmart.operators import dedup, sessions
from clickmart.plans import erasure, increments, jobs
from clickmart.sources import raw
from clickmart.sources.warehouse import Warehouse


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def report(df) -> dict:
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def order(order_id, user_id, day, currency="RUB"):
    row = {f.name: None for f in schemas.RAW_ORDERS.fields}
    row.update(order_id=order_id, user_id=user_id, order_status="delivered", created_at=ts(day), paid_at=ts(day),
               loaded_at=ts(day, 5), currency=currency, source_channel="vk")
    return tuple(row[f.name] for f in schemas.RAW_ORDERS.fields)


def rebuilt(wh):
    facts = sessions.build_sessions(dedup.events_latest(jobs.bronze_events(wh), sessions.SESSION_COLUMNS))
    return facts.select(*schemas.names(schemas.SESSIONS))


def stored_sessions(wh):
    return wh.read(jobs.SILVER, jobs.SESSIONS_TABLE).select(*schemas.names(schemas.SESSIONS))


# Made-up rows: customer 7 asks to be erased, customer 8 does not.
EVENTS = [
    event(1, 100, None, "page_view", ts(3, 10), ts(3, 11)),  # before the login of 7
    event(2, 100, 7, "page_view", ts(3, 10, 5), ts(3, 11)),
    event(3, 100, 8, "page_view", ts(3, 10, 9), ts(3, 11)),  # 8 used the same session
    event(4, 200, None, "page_view", ts(4, 10), ts(4, 11)),  # 7 shows only in a quarantined row here
    event(5, 200, 7, None, ts(4, 10), ts(4, 11)),
    event(6, 200, None, None, ts(4, 10), ts(4, 11)),
    event(7, 300, 8, "page_view", ts(5, 10), ts(5, 11)),  # an older version; the newer one is of 7
    event(7, 400, 7, "page_view", ts(5, 10), ts(5, 12)),
    event(8, 500, None, None, ts(5, 10), ts(5, 11)),
]
ORDERS = [order("1", "7", 3), order("2", "8", 3), order("3", "07", 4), order("4", "7", 4, "RU"), order("5", None, 5)]


def built(spark, events, orders, wh=None):
    wh = wh or Warehouse.fresh(spark, "test-erasure")
    jobs.load_bronze_events(wh, spark.createDataFrame(events, schemas.RAW_EVENTS), DEFAULT_AS_OF)
    jobs.load_bronze_orders(wh, spark.createDataFrame(orders, schemas.RAW_ORDERS), DEFAULT_AS_OF)
    jobs.build_session_table(wh, jobs.bronze_events(wh))
    jobs.refresh_revenue_mart(wh, jobs.bronze_orders(wh))
    return wh


def test_rows_of_an_erased_customer_by_hand(spark):
    wh = built(spark, EVENTS, ORDERS)
    jobs.build_visit_table(wh, jobs.bronze_events(wh))
    jobs.store_user_days(wh, jobs.bronze_events(wh))
    assert report(erasure.erase_customers(wh, ["7"])) == {
        "events": (6, 2, 0),
        "events_quarantine": (3, 1, 0),
        "orders": (4, 4, 1),
        "orders_quarantine": (1, 1, 1),
        "sessions": (3, 2, 0),
        "revenue": (3, 3, 1),
    }
    assert {r.session_id for r in stored_sessions(wh).collect()} == {100, 300}
    assert same(stored_sessions(wh), rebuilt(wh))
    mart = {str(r.revenue_date): (r.orders_count, r.buyers) for r in wh.read(jobs.GOLD, jobs.MART_TABLE).collect()}
    assert mart == {"2026-08-03": (2, ["8"]), "2026-08-04": (1, ["07"]), "2026-08-05": (1, [])}
    assert [r.user_id for r in wh.read(jobs.SILVER, jobs.USERS_TABLE).collect()] == [8]
    # No file that is left names the customer.
    for file in pathlib.Path(wh.root).rglob("*.parquet"):
        rows = spark.read.parquet(str(file))
        for column in {"user_id", "buyers"} & set(rows.columns):
            values = rows.select(F.explode(column) if column == "buyers" else F.col(column).cast("string")).collect()
            assert "7" not in {v[0] for v in values}, file


def test_second_run_changes_nothing(spark, odd_dir):
    wh = Warehouse.fresh(spark, "test-erasure-odd")
    increments.take_in_events(wh, raw.raw_events(spark, odd_dir), DEFAULT_AS_OF, "one")
    increments.take_in_orders(wh, raw.raw_orders(spark, odd_dir), DEFAULT_AS_OF, "one")
    first = report(erasure.erase_customers(wh, ["42", "500", "1000"]))
    assert first["events"][1] < first["events"][0]
    assert same(stored_sessions(wh), rebuilt(wh))
    places = [wh.live_folders(*place[:2]) for place in erasure.TABLES.values()]
    second = report(erasure.erase_customers(wh, ["42", "500", "1000"]))
    assert second == {name: (after, after, 0) for name, (_, after, _) in first.items()}
    assert places == [wh.live_folders(*place[:2]) for place in erasure.TABLES.values()]


def test_a_run_that_failed_half_way_can_be_repeated(spark, monkeypatch):
    wh = built(spark, EVENTS, ORDERS)
    rewrite = erasure.rewrite

    def failing(wh, name, *rest):
        if name == "events_quarantine":
            raise OSError("made-up failure")
        rewrite(wh, name, *rest)

    monkeypatch.setattr(erasure, "rewrite", failing)
    with pytest.raises(OSError):
        erasure.erase_customers(wh, ["7"])
    monkeypatch.undo()
    found = report(erasure.erase_customers(wh, ["7"]))
    assert (found["events"][1], found["events_quarantine"][1], found["sessions"][1]) == (2, 1, 2)


def test_files_of_earlier_runs_stay_and_are_named(spark):
    earlier = built(spark, EVENTS, ORDERS)
    wh = Warehouse(spark, earlier.root, earlier.namespace)
    with pytest.warns(UserWarning, match="earlier runs"):
        erasure.erase_customers(wh, ["7"])
    left = erasure.old_versions(wh)
    assert left and all(pathlib.Path(p.removeprefix("file:")).exists() for p in left)


def test_empty_tables_and_unknown_customers(spark):
    wh = Warehouse.fresh(spark, "test-erasure-empty")
    assert set(report(erasure.erase_customers(wh, ["7"])).values()) == {(0, 0, 0)}
    wh = built(spark, EVENTS, ORDERS)
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        found = report(erasure.erase_customers(wh, ["no number", "-0", str(2**70)]))
    assert all(before == after and lost == 0 for before, after, lost in found.values())
