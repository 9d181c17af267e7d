"""Continuous and nightly loads give the results of a rebuild, whatever the batch split, arrival order or repeats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from test_operators import event, ts

from clickmart.functions import schemas
from clickmart.functions.expressions import DEFAULT_AS_OF
from clickmart.operators import channels, dedup, ingest, revenue
from clickmart.operators import sessions as session_ops
from clickmart.plans import increments, jobs, runs, streams
from clickmart.sources import raw
from clickmart.sources.warehouse import Warehouse
from clickmart.streaming import feeds, landing


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def mart(wh):
    return wh.read(jobs.GOLD, jobs.MART_TABLE).select(*schemas.names(schemas.REVENUE_STATES))


def events_of(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_EVENTS)


def rebuilt(events):
    return session_ops.build_sessions(dedup.events_latest(ingest.accept_events(events, DEFAULT_AS_OF)))


def take_in(wh, *deliveries) -> list:
    return [increments.take_in_events(wh, rows, DEFAULT_AS_OF, f"test-{i}") for i, rows in enumerate(deliveries)]


def test_stream_sessions_equal_rebuild_on_odd_rows(spark, odd_dir):
    streamed = streams.run_stream_sessions(spark, odd_dir).drop("processed_at")
    assert same(streamed, runs.session_facts(spark, odd_dir).drop("processed_at"))


def test_stream_bronze_events_equal_batch_load(spark, odd_dir):
    streamed = streams.run_stream_bronze_events(spark, odd_dir)
    loaded = runs.run_load_bronze_events(spark, odd_dir)
    assert streamed.count() == loaded.count()
    stamped = F.col("loaded_at").isNotNull()
    raw_stamped = raw.raw_events(spark, odd_dir).where(stamped).select("event_id", "loaded_at")
    keep = ["event_id", "loaded_at"]
    assert same(streamed.join(raw_stamped, keep, "left_semi"), loaded.join(raw_stamped, keep, "left_semi"))
    assert same(streamed.drop("loaded_at"), loaded.drop("loaded_at"))


def test_revenue_stream_ignores_arrival_order(spark, odd_dir):
    wh = Warehouse.fresh(spark, "test-revenue-order")
    source = raw.raw_orders(spark, odd_dir)
    landing_dir, checkpoint = f"{wh.root}/_landing", f"{wh.root}/_checkpoint"
    for slice_no in (2, 0, 1):
        landing.land_slice(source, landing_dir, schemas.RAW_ORDERS, slice_no, 3)
        feeds.stream(wh, "raw_orders", landing_dir, checkpoint, increments.take_in_orders, DEFAULT_AS_OF).awaitTermination()
    assert same(mart(wh), runs.mart_states(spark, odd_dir))


def test_repeated_deliveries_change_nothing(spark, odd_dir):
    wh = Warehouse.fresh(spark, "test-repeats")
    orders = raw.raw_orders(spark, odd_dir)
    part = landing.arrival_slice(orders, 2)
    for number in (0, 1, 1, 0):
        increments.take_in_orders(wh, orders.where(part == number), DEFAULT_AS_OF, f"test-{number}")
    assert same(mart(wh), runs.mart_states(spark, odd_dir))
    assert same(jobs.bronze_orders(wh), runs.accepted_orders(spark, odd_dir))
    rejected = wh.read(jobs.BRONZE, jobs.ORDERS_QUARANTINE).drop("load_id")
    assert same(rejected, ingest.quarantine_orders(orders))


def test_redelivery_that_changes_values_rebuilds_the_session(spark):
    # A made-up session whose events are redelivered with changed user, utm source, time and session.
    first = [
        event(1, 100, 9, "page_view", ts(3, 10), ts(3, 11), utm_source="vk", page_type="home"),
        event(2, 100, 9, "search", ts(3, 10, 5), ts(3, 11)),
        event(3, 200, None, "page_view", ts(3, 12), ts(3, 12), utm_source="mail"),
    ]
    second = [
        event(1, 100, None, "page_view", ts(3, 10, 1), ts(4, 11), utm_source="google", page_type="home"),
        event(2, 200, 9, "search", ts(3, 10, 5), ts(4, 11)),
        event(4, 100, 5, "purchase", ts(3, 10, 7), ts(4, 11)),
    ]
    wh = Warehouse.fresh(spark, "test-session-changes")
    take_in(wh, events_of(spark, first), events_of(spark, second))
    assert same(streams.stored_sessions(wh), rebuilt(events_of(spark, first + second)))
    got = {r.session_id: r for r in streams.stored_sessions(wh).collect()}
    assert got[100].utm_source == "google" and got[100].user_id == 5 and got[100].events_count == 2
    assert got[200].events_count == 2 and got[200].user_id == 9


def test_session_that_loses_its_only_event_disappears(spark):
    # Made-up events: the only event of session 100 is delivered again as part of session 300.
    first = [event(1, 100, 9, "page_view", ts(3, 10), ts(3, 11)), event(2, 200, 8, "search", ts(3, 10), ts(3, 11))]
    second = [event(1, 300, 9, "page_view", ts(3, 10), ts(4, 11))]
    third = [event(3, 300, 9, "search", ts(3, 11), ts(5, 11))]
    wh = Warehouse.fresh(spark, "test-empty-session")
    take_in(wh, *[events_of(spark, rows) for rows in (first, second)])
    jobs.compact_bronze_events(wh)
    increments.take_in_events(wh, events_of(spark, third), DEFAULT_AS_OF, "test-3")
    assert {r.session_id: r.events_count for r in streams.stored_sessions(wh).collect()} == {200: 1, 300: 2}


def test_event_that_moved_stays_out_of_its_old_session(spark):
    # Made-up events: 1 moves from session 100 to 300 on one day; later, 100 gets an event of another day.
    first = [event(1, 100, 9, "page_view", ts(3, 10), ts(3, 11)), event(2, 100, 9, "search", ts(3, 11), ts(3, 12))]
    second = [event(1, 300, 7, "page_view", ts(3, 10), ts(4, 11))]
    third = [event(3, 100, 9, "purchase", ts(5, 10), ts(5, 11))]
    wh = Warehouse.fresh(spark, "test-moved-event")
    take_in(wh, *[events_of(spark, rows) for rows in (first, second, third)])
    assert same(streams.stored_sessions(wh), rebuilt(events_of(spark, first + second + third)))
    assert {r.session_id: r.events_count for r in streams.stored_sessions(wh).collect()} == {100: 2, 300: 1}


def test_sessions_of_one_delivery_are_built_from_it_alone(spark, monkeypatch):
    # Made-up events: the second delivery continues session 100, moves event 2 from 200 to 400, and has all of 300.
    first = [event(1, 100, 9, "page_view", ts(3, 10), ts(3, 11)), event(2, 200, 9, "search", ts(3, 10), ts(3, 11))]
    second = [event(3, 100, 9, "search", ts(3, 11), ts(4, 11)), event(2, 400, 9, "search", ts(3, 10), ts(4, 11))]
    second += [event(i, 300, 7, "page_view", ts(3, 12), ts(4, 11), utm_source="mail") for i in (4, 5, 5)]
    wh = Warehouse.fresh(spark, "test-alone")
    take_in(wh, events_of(spark, first))
    build, read = session_ops.build_sessions, {}

    def noted(events, *args):
        read.update({r.session_id: bool(events.inputFiles()) for r in events.select("session_id").collect()})
        return build(events, *args)

    with monkeypatch.context() as patched:
        patched.setattr(session_ops, "build_sessions", noted)
        changes = increments.take_in_events(wh, events_of(spark, second), DEFAULT_AS_OF, "second")
    assert read == {100: True, 400: True, 300: False}
    assert changes.months == {202608: (2, 1, 1)}
    assert same(streams.stored_sessions(wh), rebuilt(events_of(spark, first + second)))
    again = increments.take_in_events(wh, events_of(spark, second), DEFAULT_AS_OF, "second")
    assert again.months == {} and streams.stored_sessions(wh).count() == 3


def test_events_delivered_once_are_added_up_where_they_lie(spark, monkeypatch):
    # Made-up events: 20 sessions of 10 events, each spread over 4 partitions; event 0 comes twice.
    rows = [event(i, i % 20, 9, "page_view", ts(3, 10), ts(3, 11)) for i in range(200)]
    rows += [event(0, 0, 9, "search", ts(3, 10), ts(4, 11))]
    delivery = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), schemas.RAW_EVENTS)
    build, places = session_ops.build_sessions, {}

    def places_of(events) -> dict:
        return dict(events.where("event_id > 0").select("event_id", F.spark_partition_id()).collect())

    def noted(latest, *args):
        places.update(places_of(latest))
        return build(latest, *args)

    wh = Warehouse.fresh(spark, "test-in-place")
    with monkeypatch.context() as patched:
        patched.setattr(session_ops, "build_sessions", noted)
        take_in(wh, delivery)
    assert places == places_of(delivery) and len(set(places.values())) == 4
    assert same(streams.stored_sessions(wh), rebuilt(delivery))


@pytest.mark.parametrize("few", [100, 0])
def test_few_and_many_repeated_events_give_the_same_sessions(spark, monkeypatch, few):
    # Made-up events: 1 comes again later, 2 moves to session 200, two have no id, and 4 is another event on another day.
    first = [event(i, 100, 9, "page_view", ts(3, 10), ts(3, 11)) for i in (1, 2, 3, 4, None, None)]
    second = [event(1, 100, 8, "page_view", ts(3, 10), ts(4, 11)), event(2, 200, 9, "page_view", ts(3, 10), ts(4, 11))]
    second += [event(4, 100, 9, "page_view", ts(4, 10), ts(4, 11)), event(5, 300, 7, "search", ts(4, 10), ts(4, 11))] * 2
    monkeypatch.setattr(increments, "FEW_IDS", few)
    wh = Warehouse.fresh(spark, "test-repeated")
    take_in(wh, events_of(spark, first), events_of(spark, second))
    assert same(streams.stored_sessions(wh), rebuilt(events_of(spark, first + second)))
    assert {r.session_id: r.events_count for r in streams.stored_sessions(wh).collect()} == {100: 5, 200: 1, 300: 1}


def test_session_build_brings_a_sessions_events_together(spark, monkeypatch):
    # Made-up events: 20 sessions of 10 events; event 0 is delivered again in another session.
    rows = [event(i, i % 20, 9, "page_view", ts(3, 10), ts(3, 11)) for i in range(200)]
    rows += [event(0, 19, 9, "page_view", ts(3, 10), ts(4, 11))]
    events = ingest.accept_events(events_of(spark, rows), DEFAULT_AS_OF)
    build, places = session_ops.build_sessions, []

    def noted(latest, *args):
        places.append(latest.select("session_id", F.spark_partition_id()).distinct().count())
        return build(latest, *args)

    wh = Warehouse.fresh(spark, "test-together")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with monkeypatch.context() as patched:
            patched.setattr(session_ops, "build_sessions", noted)
            jobs.build_session_table(wh, events)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert places == [20]
    assert same(streams.stored_sessions(wh), build(dedup.events_latest(events)))


def test_update_computes_the_new_rows_once(spark):
    wh = Warehouse.fresh(spark, "test-once")
    take_in(wh, events_of(spark, [event(i, i, 9, "page_view", ts(3, 10), ts(3, 11)) for i in range(5)]))
    facts, built = wh.read(jobs.SILVER, jobs.SESSIONS_TABLE), spark.sparkContext.accumulator(0)

    @F.udf("long")
    def longer(count):
        built.add(1)
        return count + 1

    new = facts.withColumn("events_count", longer.asNondeterministic()("events_count"))
    changes = increments.merge(
        wh, jobs.SILVER, jobs.SESSIONS_TABLE, schemas.SILVER_SESSIONS, ("session_id",), facts, new, ("events_count",)
    )
    assert changes.months == {202608: (0, 0, 5)} and built.value == 5
    assert {r.events_count for r in streams.stored_sessions(wh).collect()} == {2}


def test_only_months_with_changes_are_written(spark):
    # Made-up events: a late one moves session 100 from August to July; June has nothing new.
    june, july, august = (ts(3, 10).replace(month=m) for m in (6, 7, 8))
    first = [event(i, 100 * i, 9, "page_view", at, at) for i, at in ((1, august), (2, july), (3, june))]
    second = [event(4, 100, 9, "search", july, august), event(3, 300, 9, "page_view", june, june)]
    wh = Warehouse.fresh(spark, "test-months")

    def files() -> dict:
        table = wh.read(jobs.SILVER, jobs.SESSIONS_TABLE).select("yyyymm", F.input_file_name().alias("file"))
        return {r.yyyymm: r.file for r in table.distinct().collect()}

    take_in(wh, events_of(spark, first))
    before = files()
    changes = increments.take_in_events(wh, events_of(spark, second), DEFAULT_AS_OF, "late")
    assert changes.months == {202607: (1, 0, 0), 202608: (0, 1, 0)}
    assert files()[202606] == before[202606] and files().keys() == {202606, 202607}
    assert same(streams.stored_sessions(wh), rebuilt(events_of(spark, first + second)))


@pytest.mark.parametrize("load", ["sessions", "revenue", "enriched"])
def test_stream_restarts_after_a_batch_that_failed_late(spark, odd_dir, load):
    wh = Warehouse.fresh(spark, f"test-restart-{load}")
    dictionary = channels.ChannelDictionary(lambda: runs.current_channels(spark, odd_dir))
    table, apply, current, expected = {
        "sessions": ("raw_app_events", increments.take_in_events, streams.stored_sessions, runs.session_facts),
        "revenue": ("raw_orders", increments.take_in_orders, mart, runs.mart_states),
        "enriched": (
            "raw_orders", feeds.enriched_orders(dictionary),
            lambda wh: wh.read(jobs.GOLD, feeds.ENRICHED_TABLE).drop("yyyymm"), runs.run_enrich_revenue_report,
        ),
    }[load]
    landing_dir, checkpoint = f"{wh.root}/_landing", f"{wh.root}/_checkpoint"
    landing.land_slice(raw.read_raw(spark, odd_dir, table), landing_dir, raw.RAW_TABLES[table])

    def fail_late(*args, **named):
        apply(*args, **named)
        assert current(wh).count() > 0
        raise RuntimeError("stopped after the write")

    with pytest.raises(Exception, match="stopped after the write"):
        feeds.stream(wh, table, landing_dir, checkpoint, fail_late, DEFAULT_AS_OF).awaitTermination()
    feeds.stream(wh, table, landing_dir, checkpoint, apply, DEFAULT_AS_OF).awaitTermination()
    assert same(current(wh), expected(spark, odd_dir))


def test_channel_changes_reach_only_days_with_new_orders(spark, odd_dir):
    wh = Warehouse.fresh(spark, "test-enriched")
    orders = raw.raw_orders(spark, odd_dir)
    old = runs.current_channels(spark, odd_dir)
    new = old.withColumn("monthly_budget_rub", F.lit(1).cast(schemas.MONEY))  # a made-up budget
    last = F.coalesce(F.col("paid_at") >= F.lit("2026-08-25").cast("timestamp"), F.lit(False))
    for dimension, rows in ((old, orders.where(~last)), (new, orders.where(last))):
        feeds.enriched_orders(channels.ChannelDictionary(lambda d=dimension: d))(wh, rows, DEFAULT_AS_OF, str(dimension is new))
    stored = wh.read(jobs.GOLD, feeds.ENRICHED_TABLE).where("channel = 'search'")
    budgets = stored.groupBy((F.col("revenue_date") >= "2026-08-25").alias("new")).agg(F.collect_set("monthly_budget_rub").alias("b"))
    found = {r.new: {int(x) for x in r.b} for r in budgets.collect()}
    assert found[True] == {1} and 1 not in found[False]


def test_report_takes_the_latest_version_when_a_load_time_is_missing(spark, monkeypatch):
    # Made-up events: a row without a load time counts as loaded at the report's clock, before a later delivery.
    rows = [event(1, 100, 9, "page_view", ts(3, 10), None), event(1, 200, 9, "page_view", ts(3, 10), ts(28).replace(month=9))]
    rows += [event(2, 200, 9, "purchase", ts(3, 11), ts(3, 12))]
    wh = Warehouse.fresh(spark, "test-report")
    landing_dir, checkpoint = f"{wh.root}/_landing", f"{wh.root}/_checkpoint"
    for row in rows:
        landing.land_slice(events_of(spark, [row]), landing_dir, schemas.RAW_EVENTS)
        feeds.stream(wh, "raw_app_events", landing_dir, checkpoint, increments.take_in_events, DEFAULT_AS_OF).awaitTermination()
    increments.take_in_orders(wh, spark.createDataFrame([], schemas.RAW_ORDERS), DEFAULT_AS_OF, "none")
    assert [tuple(r)[1:5] for r in jobs.daily_report(wh).collect()] == [(1, 1, 100.0, 0)]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_incremental_refresh_equals_rebuild(spark, tables):
    from tables import table_dir

    data_dir = table_dir(tables)
    cutoff = runs.DEFAULT_CUTOFF
    wh = runs.warehouse_before(spark, data_dir, DEFAULT_AS_OF, cutoff)
    inputs = raw.raw_events(spark, data_dir), raw.raw_orders(spark, data_dir)
    stored = {
        "sessions": (lambda: wh.read(jobs.SILVER, jobs.SESSIONS_TABLE), ["session_id"], ["events_count", "processed_at"]),
        "revenue": (lambda: wh.read(jobs.GOLD, jobs.MART_TABLE), ["revenue_date", "channel"], ["orders_count", "gmv", "nmv", "buyers"]),
    }

    def content() -> dict:
        return {
            name: {(r.yyyymm, *[r[k] for k in key]): [r[c] for c in compared] for r in table().collect()}
            for name, (table, key, compared) in stored.items()
        }

    before = content()
    found = increments.incremental_refresh(wh, *inputs, DEFAULT_AS_OF, cutoff)
    after = content()
    expected = []
    for name, old in before.items():
        new = after[name]
        for month in {k[0] for k in old.keys() | new.keys()}:
            was, now = ({k for k in rows if k[0] == month} for rows in (old, new))
            changed = sum(old[k] != new[k] for k in was & now)
            expected.append((name, month, len(was), len(now), len(now - was), len(was - now), changed))
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert same(streams.stored_sessions(wh), runs.session_facts(spark, data_dir))
    assert same(mart(wh), runs.mart_states(spark, data_dir))
    again = increments.incremental_refresh(wh, *inputs, DEFAULT_AS_OF, cutoff).collect()
    assert all(r.rows_before == r.rows_after and r[4:] == (0, 0, 0) for r in again)
    assert same(jobs.bronze_events(wh), runs.accepted_events(spark, data_dir))


def test_rebuilds_can_leave_empty_tables(spark, smallest_dir):
    wh = Warehouse.fresh(spark, "test-empty")
    orders, events = runs.accepted_orders(spark, smallest_dir), runs.accepted_events(spark, smallest_dir)
    for rows in (orders.where("order_status != 'delivered'"), orders, orders.limit(0)):
        jobs.refresh_revenue_mart(wh, rows)
        assert same(mart(wh), revenue.revenue_states(dedup.orders_latest(rows)))
    for rows in (events.limit(0), events, events.limit(0)):
        jobs.build_session_table(wh, rows)
        assert streams.stored_sessions(wh).isEmpty() == rows.isEmpty()


def test_failed_rebuild_keeps_the_old_table(spark, smallest_dir):
    wh = Warehouse.fresh(spark, "test-rebuild")
    orders = runs.accepted_orders(spark, smallest_dir)
    jobs.refresh_revenue_mart(wh, orders)
    before = sorted(wh.read(jobs.GOLD, jobs.MART_TABLE).collect())
    broken = orders.withColumn("gross_amount", F.raise_error(F.lit("broken input")).cast("decimal(18,2)"))
    with pytest.raises(Exception, match="broken input"):
        jobs.refresh_revenue_mart(wh, broken)
    assert sorted(wh.read(jobs.GOLD, jobs.MART_TABLE).collect()) == before
    jobs.refresh_revenue_mart(wh, orders)
    assert sorted(wh.read(jobs.GOLD, jobs.MART_TABLE).collect()) == before
