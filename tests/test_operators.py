"""Operators on small rows built here, odd rows included, checked against brute force."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from clickmart.functions import schemas
from clickmart.functions.expressions import ratio_even
from clickmart.operators import channels, dedup, ingest, quality, revenue, sessions
from clickmart.plans import runs

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 8, day, hour, minute, second, tzinfo=UTC)


def event(event_id, session_id, user_id, event_type, at, loaded, **extra):
    row = {f.name: None for f in schemas.RAW_EVENTS.fields}
    row.update(event_id=event_id, session_id=session_id, user_id=user_id, event_type=event_type,
               event_timestamp=at, loaded_at=loaded, device_type="mobile", os="ios", browser="safari", ip="")
    row.update(extra)
    return tuple(row[f.name] for f in schemas.RAW_EVENTS.fields)


def half_even(n: int, d: int, digits: int) -> float:
    """Brute-force half-to-even rounding of n / d with exact fractions."""
    q = Fraction(n, d) * 10**digits
    lo = q.numerator // q.denominator
    rest = q - lo
    up = rest > Fraction(1, 2) or (rest == Fraction(1, 2) and lo % 2 == 1)
    return float(Fraction(lo + int(up), 10**digits))


def test_ratio_even_is_exact_half_to_even(spark):
    pairs = [(87, 40), (469, 200), (1, 8), (3, 8), (5, 8), (-433, 200), (2, 3), (0, 7), (29, 200), (7, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(ratio_even(F.col("n"), F.col("d"), 2).alias("r"), "n", "d").collect()
    for row in got:
        want = None if row.d == 0 else half_even(row.n, row.d, 2)
        assert row.r == want, (row.n, row.d, row.r, want)


def test_latest_rows_ties_and_nulls(spark):
    rows = [
        event(1, 10, None, "page_view", ts(3, 10), ts(3, 11), properties="{}"),
        event(1, 10, None, "page_view", ts(3, 10), ts(3, 11), properties='{"a":1}'),
        event(1, 10, 7, "page_view", ts(3, 10), ts(4, 11)),
        event(1, 10, None, "PAGE_VIEW", ts(3, 10), ts(3, 11)),
        event(2, 10, None, "search", ts(3, 23), None),
        event(2, 10, None, "search", ts(3, 23), None),
    ]
    raw = spark.createDataFrame(rows, schemas.RAW_EVENTS)
    latest = dedup.events_latest(ingest.accept_events(raw, ts(31)))
    got = {(r.event_id, r.event_type): r for r in latest.collect()}
    assert len(got) == 3
    assert got[(1, "page_view")].user_id == 7
    assert got[(1, "PAGE_VIEW")].loaded_at.replace(tzinfo=None) == dt.datetime(2026, 8, 3, 11)
    assert latest.count() == dedup.events_latest(latest).count()


def test_tie_on_version_keeps_greatest_remaining_columns(spark):
    rows = [
        event(5, 1, None, "search", ts(3, 10), ts(3, 11), properties='{"q":"a"}'),
        event(5, 1, None, "search", ts(3, 10), ts(3, 11), properties='{"q":"b"}'),
        event(5, 1, None, "search", ts(3, 10), ts(3, 11), properties=None),
    ]
    raw = spark.createDataFrame(rows, schemas.RAW_EVENTS)
    latest = dedup.events_latest(ingest.accept_events(raw, ts(31))).collect()
    assert [r.properties for r in latest] == ['{"q":"b"}']


def test_quarantine_and_accept_partition_the_input(spark):
    rows = [
        event(1, 1, None, "page_view", ts(3), ts(3)),
        event(2, 1, None, None, ts(3), ts(3)),
        event(3, 1, None, "page_view", None, ts(3)),
        event(4, 1, None, None, None, None),
    ]
    raw = spark.createDataFrame(rows, schemas.RAW_EVENTS)
    accepted = ingest.accept_events(raw, ts(31)).collect()
    rejected = ingest.quarantine_events(raw).collect()
    assert [r.event_id for r in accepted] == [1]
    assert sorted((r.event_id, r.reason) for r in rejected) == [
        (2, "missing event_type"), (3, "missing event_timestamp"), (4, "missing event_timestamp")]


def test_sessions_against_brute_force(spark):
    rows = [
        event(1, 100, None, "app_open", ts(3, 23, 59, 50), ts(4, 1), utm_source=None, page_type="home"),
        event(2, 100, 9, "page_view", ts(4, 0, 0, 10), ts(4, 1), utm_source="vk", utm_medium="cpc"),
        event(3, 100, 9, "purchase", ts(4, 0, 5), ts(4, 1), utm_source="google"),
        event(4, 100, None, "PAGE_VIEW", ts(4, 0, 6), ts(4, 2)),
        event(5, 200, None, "page_view", ts(5, 9), ts(5, 10)),
        event(6, 300, 1, "add_to_cart", ts(5, 9), ts(5, 10), utm_source="vk"),
        event(7, 300, 2, "add_to_cart", ts(5, 9), ts(5, 11), utm_source="a"),
    ]
    raw = spark.createDataFrame(rows, schemas.RAW_EVENTS)
    got = {r.session_id: r for r in sessions.build_sessions(ingest.accept_events(raw, ts(31))).collect()}
    s = got[100]
    assert s.session_date == dt.date(2026, 8, 3)
    assert s.duration_seconds == 6 * 60 + 10
    assert (s.page_views, s.events_count, s.has_purchase, s.is_bounce) == (1, 4, True, False)
    assert (s.utm_source, s.utm_medium, s.entry_page_type, s.user_id) == ("vk", "cpc", "home", 9)
    assert got[200].is_bounce and got[200].utm_source == "" and got[200].user_id is None
    assert got[300].utm_source == "vk" and got[300].add_to_cart_count == 2


def test_session_keys_group_exactly_by_owner_and_bucket(spark, smallest_dir):
    from clickmart.plans import runs

    keys = runs.run_assign_session_keys(spark, smallest_dir)
    owner = F.coalesce(F.col("user_id"), F.col("event_id"))
    bucket = F.floor(F.col("event_id") / 10)
    groups = keys.select(owner.alias("o"), bucket.alias("b"), "session_key").distinct()
    assert groups.groupBy("o", "b").count().where("count > 1").count() == 0
    assert groups.groupBy("session_key").count().where("count > 1").count() == 0


def test_sketch_buyers_within_error_of_exact(spark):
    from tables import table_dir
    from clickmart.plans import runs

    data_dir = table_dir("sf0.01")
    sketch = runs.run_revenue_states_sketch(spark, data_dir).select("revenue_date", "channel", "unique_buyers")
    exact = revenue.revenue_report(runs.mart_states(spark, data_dir)).select(
        "revenue_date", "channel", F.col("unique_buyers").alias("exact"))
    joined = sketch.join(exact, ["revenue_date", "channel"], "full").collect()
    assert joined
    for r in joined:
        assert abs(r.unique_buyers - r.exact) <= max(1, 0.03 * r.exact), r


def test_sketch_states_merge_like_one_load(spark, smallest_dir):
    from clickmart.plans import runs

    orders = runs.latest_orders(spark, smallest_dir).withColumn("_half", F.pmod(F.crc32("order_id"), F.lit(2)))
    split = revenue.revenue_sketch_states(orders, extra_keys=["_half"]).drop("_half")
    merged = revenue.revenue_report_from_sketches(split).select("revenue_date", "channel", "unique_buyers")
    whole = revenue.revenue_report_from_sketches(revenue.revenue_sketch_states(orders)).select(
        "revenue_date", "channel", "unique_buyers")
    assert merged.exceptAll(whole).count() == 0


def test_upsert_channels_is_idempotent(spark, smallest_dir):
    from clickmart.sources import raw

    current = raw.dim_channels(spark, smallest_dir)
    updates = raw.channel_updates(spark, smallest_dir)
    once = channels.upsert_channels(current, updates)
    twice = channels.upsert_channels(once, updates)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_enrichment_neither_adds_nor_loses_rows(spark):
    dim = spark.createDataFrame(
        [("vk", "paid", Decimal("10.00"), False), ("email ", "owned", Decimal("1.00"), True)], schemas.CHANNELS)
    facts = spark.createDataFrame([("vk",), ("VK",), ("",), ("email",), (None,)], "utm_source string")
    out = channels.enrich_channels(facts, dim, "utm_source").collect()
    assert len(out) == 5
    got = {r.utm_source: (r.channel_type, r.monthly_budget_rub) for r in out}
    miss = ("", Decimal("0.00"))
    assert got == {"vk": ("paid", Decimal("10.00")), "VK": miss, "": miss, "email": miss, None: miss}


def test_volume_anomaly_threshold_is_strict(spark):
    trend = spark.createDataFrame(
        [(dt.date(2026, 8, 1), 10, 10.0, 0.3), (dt.date(2026, 8, 2), 10, 10.0, -0.31),
         (dt.date(2026, 8, 3), 10, 10.0, 0.31), (dt.date(2026, 8, 4), 10, 10.0, 0.5)],
        "day date, count_events long, ma7 double, deviation double")
    days = [r.day.day for r in quality.volume_anomalies(trend).collect()]
    assert days == [4, 2, 3]


def test_completeness_is_null_when_no_rows(spark):
    raw = spark.createDataFrame([event(1, 1, None, "page_view", ts(3), ts(3))], schemas.RAW_EVENTS)
    row = quality.completeness(ingest.accept_events(raw, ts(31)), ts(31)).first()
    assert (row.check_users, row.check_utm_sources, row.check_products) == (None, None, None)


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Tokyo"])
def test_results_do_not_depend_on_session_time_zone(spark, smallest_dir, zone):
    from clickmart.plans import runs

    base = runs.run_daily_engagement(spark, smallest_dir).collect()
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        shifted = runs.run_daily_engagement(spark, smallest_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(base) == sorted(shifted)


def test_row_delta_follows_an_event_to_its_new_session(spark):
    # Made-up events: the only event of session 10 is delivered again, after the cutoff, as part of session 20.
    rows = [
        event(1, 10, 7, "search", ts(3, 10), ts(3, 11)),
        event(1, 20, 7, "search", ts(3, 10), ts(5, 11)),
        event(2, 20, 7, "search", ts(3, 12), ts(3, 13)),
        event(3, 30, 7, "search", ts(4, 12), ts(5, 13)),
    ]
    events = ingest.accept_events(spark.createDataFrame(rows, schemas.RAW_EVENTS), ts(31))
    assert tuple(quality.row_delta(events, ts(5)).first()) == (2, 2, 0)
    assert tuple(quality.row_delta(events, ts(1)).first()) == (0, 2, 2)


def test_deduplication_reads_no_column_after_the_last_one_needed(spark, smallest_dir):
    def scanned(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        columns = " ".join(re.findall(r"FileScan parquet \[(.*?)\]", plan))
        assert "session_id" in columns
        return [c for c in ("properties", "product_id", "page_url") if c in columns]

    assert scanned(runs.session_facts(spark, smallest_dir)) == ["page_url"]
    assert scanned(runs.run_monthly_active_users(spark, smallest_dir)) == []


def test_completeness_trend_by_hand(spark):
    rows = [
        event(1, 1, None, "search", ts(30, 1), ts(30, 2), utm_source="a"),
        event(2, 1, 5, "search", ts(30, 3), ts(30, 4), product_id=3),
        event(3, 1, 5, "search", ts(30, 3), ts(30, 4), utm_source=""),
        event(4, 1, 5, "search", ts(31, 3), ts(31, 4)),
        event(5, 1, 5, "search", ts(20, 3), ts(31, 4)),
    ]
    trend = quality.completeness_trend(spark.createDataFrame(rows, schemas.RAW_EVENTS), dt.datetime(2026, 9, 1, tzinfo=UTC))
    assert sorted(map(tuple, trend.collect())) == [
        (dt.date(2026, 8, 30), 33.33, 33.33, 66.67), (dt.date(2026, 8, 31), 0.0, 100.0, 100.0)
    ]


def test_return_rate_by_hand(spark):
    rows = [
        ("1", "delivered", ts(3), "search"), ("1", "returned", ts(3), "search"),
        ("2", "delivered", ts(9), "search"), ("2", "delivered", ts(4), "email"), ("2", "Returned", None, "email"),
        ("3", "delivered", None, "search"), ("3", "returned", None, "search"),
        ("4", "returned", None, "search"), ("5", "delivered", ts(5), "search"),
    ]
    orders = spark.createDataFrame(rows, "order_id string, order_status string, delivered_at timestamp, source_channel string")
    assert sorted(map(tuple, revenue.return_rate(orders).collect())) == [
        (dt.date(2026, 8, 1), "email", 1, 0, 0.0), (dt.date(2026, 8, 1), "search", 2, 1, 0.5)
    ]


def test_channel_dictionary_reloads_after_its_lifetime(spark, smallest_dir):
    from clickmart.sources import raw

    dimension = raw.dim_channels(spark, smallest_dir)
    states = iter([dimension, dimension.limit(1)])
    dictionary = channels.ChannelDictionary(lambda: next(states), lifetime_seconds=300)
    before = dictionary.current().count()
    assert dictionary.current().count() == before > 1
    dictionary._loaded_at -= 301
    assert dictionary.current().count() == 1


def test_reports_read_only_their_months_of_the_session_table(spark, smallest_dir):
    from clickmart.operators import engagement
    from clickmart.plans import jobs
    from clickmart.sources.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "test-months")
    jobs.build_session_table(wh, runs.accepted_events(spark, smallest_dir))
    as_of = dt.datetime(2026, 9, 1, tzinfo=UTC)
    stored = engagement.monthly_active_users(wh.read(jobs.SILVER, jobs.SESSIONS_TABLE), as_of)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*yyyymm", plan)
    assert stored.collect() == runs.run_monthly_active_users(spark, smallest_dir).collect()
