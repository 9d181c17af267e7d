"""Visits, ordered steps, audiences, channel history and delay states on rows built here."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from test_operators import event, ts

from clickmart.functions import schemas
from clickmart.operators import audience, channels, customers, engagement, quality, user_bitmaps
from clickmart.plans import runs


def test_audiences_too_large_for_an_exact_sketch(spark):
    users = spark.range(400_000)
    a = users.where("id < 300000").select(F.lit("a").alias("channel"), "id")
    b = users.where("id >= 200000").select(F.lit("b").alias("channel"), "id")
    sketches = a.unionByName(b).groupBy("channel").agg(F.theta_sketch_agg("id", audience.THETA_LG_ENTRIES).alias("users"))
    row = audience.channel_overlap(sketches).first()
    for found, exact in ((row.users_a, 300_000), (row.users_b, 200_000), (row.shared_users, 100_000)):
        assert abs(found - exact) <= 0.02 * 400_000


def test_updates_in_the_wrong_order_open_no_period(spark):
    current = spark.createDataFrame([("search", "paid", None, True)], schemas.CHANNELS)
    # Made-up updates: number 2 was made after number 3 but is older by its number.
    rows = [(1, "search", "a", None, True, ts(3)), (3, "search", "c", None, True, ts(5)), (2, "search", "b", None, True, ts(6)), (4, "push", "d", None, True, ts(7))]
    history = channels.channel_history(current, spark.createDataFrame(rows, schemas.CHANNEL_UPDATES))
    periods = {(r.channel_name, r.channel_type, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.collect()}
    assert periods == {("search", "paid", None, 3), ("search", "a", 3, 5), ("search", "c", 5, None), ("push", "d", 7, None)}


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_delay_percentiles_are_within_one_percent(spark, tables):
    from tables import table_dir

    delay = F.unix_seconds("loaded_at") - F.unix_seconds("event_timestamp")
    rows = runs.accepted_events(spark, table_dir(tables)).select(F.floor(F.unix_seconds("event_timestamp") / 86_400), delay).collect()
    days = {}
    for day, seconds in rows:
        days.setdefault(day, []).append(seconds)

    def right(value: float, share: float, delays: list) -> bool:
        delays = sorted(delays)
        slack = max(0.01 * len(delays), 1)
        below, above = bisect_left(delays, value), len(delays) - bisect_right(delays, value)
        return below <= share * len(delays) + slack and above <= (1 - share) * len(delays) + slack

    found = {(r.day.toordinal() - 719_163): r for r in runs.run_dq_delay_percentiles(spark, table_dir(tables)).collect()}
    assert found.keys() == days.keys()
    for day, r in found.items():
        week = [x for d in range(day - 6, day + 1) for x in days.get(d, [])]
        assert (r.events, r.week_events) == (len(days[day]), len(week))
        assert right(r.p50_seconds, 0.5, days[day]) and right(r.p95_seconds, 0.95, days[day]) and right(r.week_p95_seconds, 0.95, week)


def test_days_without_events_can_be_alarms(spark):
    # Made-up traffic: ten events on each day of August but the 27th.
    rows = [event(10 * d + i, d, None, "search", ts(d, 12), ts(d, 13)) for d in range(1, 32) if d != 27 for i in range(10)]
    found = quality.seasonal_volume(spark.createDataFrame(rows, schemas.RAW_EVENTS), runs.DEFAULT_AS_OF).collect()
    assert len(found) == 14 and [r.day.day for r in found if r.is_alarm] == [27]
    nothing = quality.seasonal_volume(spark.createDataFrame([], schemas.RAW_EVENTS), runs.DEFAULT_AS_OF).collect()
    assert {tuple(r)[1:] for r in nothing} == {(0, None, None, False)}


def test_users_keep_their_numbers_and_new_ones_follow(spark):
    users = spark.createDataFrame([(u,) for u in [7, 7, None, 900, -3, 12]], "user_id long")
    first = user_bitmaps.number_users(users)
    assert sorted(r.number for r in first.collect()) == [0, 1, 2, 3]
    numbers = {r.user_id: r.number for r in first.collect()}
    more = user_bitmaps.number_users(users.union(spark.createDataFrame([(1,), (2,), (7,)], "user_id long")), first)
    got = {r.user_id: r.number for r in more.collect()}
    assert numbers.items() <= got.items() and sorted(got.values()) == list(range(6))
    assert user_bitmaps.number_users(users.limit(0)).count() == 0
    assert user_bitmaps.active_users(user_bitmaps.daily_bitmaps(users.limit(0).withColumn("day", F.current_date()), first)).count() == 0


def test_products_of_a_long_session_are_paired_once_in_blocks(spark):
    rows = [(1, p) for p in range(40)] + [(2, p) for p in (3, 5, 9)] + [(3, 4)]
    views = spark.createDataFrame(rows, "session_id long, product_id long")
    by_session = lambda block: sorted(map(tuple, customers.product_pairs(views, block).collect()))
    assert by_session(7) == by_session(1000) == sorted([*combinations(range(40), 2), (3, 5), (3, 9), (5, 9)])


def test_searches_with_odd_properties(spark):
    # Made-up searches.
    properties = ['{"q": " Red  SHOES ", "results": 0}', '{"q":"red shoes","results":"0"}', '{"q": 5}', '{"q": "  "}', "[1]", "{bad", "", None]
    rows = [(1, dt.datetime(2026, 8, 1, 10, i), i, "search", p) for i, p in enumerate(properties)]
    rows.append((1, dt.datetime(2026, 8, 1, 11), 99, "product_view", None))
    events = spark.createDataFrame(rows, "session_id long, event_timestamp timestamp, event_id long, event_type string, properties string")
    assert [tuple(r) for r in engagement.search_report(events).collect()] == [("red shoes", 2, 1, 1, 1)]
