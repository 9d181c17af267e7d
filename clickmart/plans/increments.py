"""Bring sessions and revenue up to date with newly stored rows, changing only what these touch.

New rows name the sessions, or the days of revenue, that they can change. Those
are built again from all their stored rows, so late rows, redeliveries and
events that move to another session need no rule of their own, and doing it
twice changes nothing. Only months with a row that differs are written.

Stored rows are looked up by day: filters on the month and on ranges of the
stored time let the scan skip the rest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from clickmart.functions import schemas
from clickmart.functions.expressions import midnight, ts_lit, utc_date
from clickmart.operators import dedup, ingest, revenue, sessions
from clickmart.plans import jobs
from clickmart.sources.warehouse import Warehouse

#: So many keys of stored rows, or plain ids, can be sent to every task.
FEW_SESSIONS = 2_000_000
FEW_IDS = 5_000_000

#: So many new rows of a merge are written by one task.
ROWS_PER_TASK = 250_000

MONTH_CHANGES = schemas._schema(
    ("table_name", StringType()),
    ("yyyymm", IntegerType()),
    *[(name, LongType()) for name in ("rows_before", "rows_after", "rows_added", "rows_removed", "rows_changed")],
)


@dataclass(frozen=True)
class Feed:
    """A bronze table whose rows may be delivered again: `key` and the date of `time` name what a row is a version of."""

    table: str
    time: str
    key: tuple[str, ...]

    def versions(self, stored: DataFrame, rows: DataFrame) -> DataFrame:
        """All stored versions of the events or order rows that `rows` has."""
        day = utc_date(self.time)
        keys = rows.select(*self.key, day.alias("_day")).distinct()
        near = on_days(stored, self.time, days_of(rows, day), "yyyymm").withColumn("_day", day)
        return near.join(keys, [*self.key, "_day"], "left_semi").drop("_day")


EVENTS = Feed(jobs.EVENTS_TABLE, "event_timestamp", ("event_type", "event_id"))
ORDERS = Feed(jobs.ORDERS_TABLE, "created_at", ("order_status", "order_id"))


@dataclass
class Changes:
    """Rows of each month before an update, and the keys that it added, removed and changed."""

    before: dict[int, int] = field(default_factory=dict)
    months: dict[int, tuple[int, int, int]] = field(default_factory=dict)


def days_of(rows: DataFrame, day: Column) -> list[dt.date]:
    """The different dates of `rows`: as many as the calendar has at most."""
    return sorted(r[0] for r in rows.select(day.alias("day")).distinct().collect() if r[0] is not None)


def on_days(stored: DataFrame, time: str, days: Sequence[dt.date], month: str | None = None) -> DataFrame:
    """Stored rows whose `time` is on one of `days` (UTC), as ranges of days in a row.

    `month` names the partition column if it holds the month of `time`.
    """
    ranges: list[list[dt.date]] = []
    for day in days:
        if not ranges or day != ranges[-1][1]:
            ranges.append([day, day])
        ranges[-1][1] = day + dt.timedelta(days=1)
    found = F.lit(False)
    for first, end in ranges:
        found = found | ((F.col(time) >= ts_lit(midnight(first))) & (F.col(time) < ts_lit(midnight(end))))
    if month:
        found = F.col(month).isin(*{d.year * 100 + d.month for d in days}) & found if days else found
    return stored.where(found)


def row_counts(wh: Warehouse, layer: str, table: str) -> dict[int, int]:
    return {r[0]: r[1] for r in wh.read(layer, table).groupBy("yyyymm").count().collect()}


def merge(
    wh: Warehouse,
    layer: str,
    table: str,
    schema: StructType,
    key: Sequence[str],
    old: DataFrame,
    new: DataFrame,
    compared: Sequence[str],
    added: DataFrame | None = None,
) -> Changes:
    """Replace the stored rows `old` by `new`, which has one row per key, writing only months with rows that differ.

    `compared` are the columns whose difference counts as a changed row. Both
    sides are computed once and brought together by key and month. `added` are
    more new rows, whose keys neither side has, so they need no comparison.
    """
    place = [*key, "yyyymm"]
    row = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    sides = old.select(*place, row.alias("was")).unionByName(new.select(*place, row.alias("now")), allowMissingColumns=True)
    pairs = sides.groupBy(*place).agg(F.max("was").alias("was"), F.max("now").alias("now"), F.count("was").alias("copies"))
    pairs = pairs.where((F.col("copies") > 1) | ~F.col("was").eqNullSafe(F.col("now")))
    if added is not None:
        pairs = pairs.unionByName(added.select(*place, row.alias("now")), allowMissingColumns=True)
    pairs = pairs.persist()
    was, now = F.col("was").isNotNull(), F.col("now").isNotNull()
    values = [F.struct(*[F.col(f"{side}.{c}") for c in compared]) for side in ("was", "now")]
    differs = F.count_if(was & now & ~values[0].eqNullSafe(values[1]))
    changes = Changes(row_counts(wh, layer, table))
    replaced = written = 0
    counts = F.count_if(now & ~was), F.count_if(was & ~now), differs, F.count_if(was), F.count_if(now)
    for found in pairs.groupBy("yyyymm").agg(*counts).collect():
        changes.months[found[0]] = tuple(found[1:4])
        replaced += found[4]
        written += found[5]
    months = set(changes.months)
    if months:
        gone = pairs.where(was).select(*[F.col(c).alias(f"gone_{c}") for c in place])
        is_gone = reduce(and_, [F.col(c).eqNullSafe(F.col(f"gone_{c}")) for c in place])
        gone = F.broadcast(gone) if replaced <= FEW_SESSIONS else gone
        kept = wh.read(layer, table).where(F.col("yyyymm").isin(*months)).join(gone, is_gone, "left_anti")
        fresh = pairs.where(now).select("now.*").coalesce(1 + written // ROWS_PER_TASK)
        rows = kept.select(*schemas.names(schema)).unionByName(fresh)
        wh.replace_partitions(rows, layer, table, schema, key, scope=months, as_they_lie=True)
    pairs.unpersist()
    return changes


def update_sessions(wh: Warehouse, new: DataFrame, stored: DataFrame | None = None, load_id: str | None = None) -> Changes:
    """Bring the session table up to date with `new` events, which bronze already holds.

    Touched are the sessions of the new events, and those of events that moved
    from one session to another on the same days. The table itself tells where
    a session's events lie.

    Few events are delivered again, so the others go into their sessions as they
    are, added up where they lie before anything is moved.

    Most sessions lie within one delivery. If `load_id` names that of the new
    events, sessions that no other delivery has are built from these alone.
    Only the others are built again from all their stored events.

    If events go instead of coming, `new` are those and `stored` are the ones that stay.
    """
    wh.create_table(jobs.SILVER, jobs.SESSIONS_TABLE, schemas.SILVER_SESSIONS)
    facts = wh.read(jobs.SILVER, jobs.SESSIONS_TABLE)
    columns = schemas.names(schemas.BRONZE_EVENTS)
    if stored is None:
        stored = versions = wh.read(jobs.BRONZE, EVENTS.table)
    else:
        stored = stored.select(*columns)
        versions = stored.unionByName(new.select(*columns))
    new_days = days_of(new, utc_date(EVENTS.time))
    same_days = on_days(versions, EVENTS.time, new_days, "yyyymm")
    repeated = dedup.repeated_ids(same_days).persist()
    moved = moved_among(same_days, repeated).persist()
    any_moved = moved.count() > 0
    touched = new.select("session_id").distinct()
    if load_id is not None:
        others = same_days.where(~F.col("load_id").eqNullSafe(load_id)).select("session_id")
        touched = touched.join(others.unionByName(facts.select("session_id")).distinct(), "session_id", "left_semi")
    if any_moved:
        touched = touched.unionByName(same_days.join(moved, dedup.is_moved(), "left_semi").select("session_id")).distinct()
    touched = touched.persist()
    of_touched = F.broadcast(touched) if touched.count() <= FEW_IDS else touched
    old = facts.join(of_touched, "session_id", "left_semi")
    spans = old.select(F.explode(F.sequence(utc_date("session_start"), utc_date("session_end"))).alias("day"))
    other_days = sorted(set(days_of(spans, F.col("day"))) - set(new_days))
    on_other_days = on_days(stored, EVENTS.time, other_days, "yyyymm")
    repeated_before = dedup.repeated_ids(on_other_days).persist()
    moved_before = moved_among(on_other_days, repeated_before).persist()
    near = on_days(stored, EVENTS.time, sorted({*new_days, *other_days}), "yyyymm").select(*columns)
    if (other_days and moved_before.count() > 0) or any_moved:
        near = dedup.settle_moved(near, moved.unionByName(moved_before))
    own = near.join(of_touched, "session_id", "left_semi")
    added = None
    if load_id is not None:
        added = facts_of(new.where("session_id IS NOT NULL").join(of_touched, "session_id", "left_anti"), repeated)
    compared = ("events_count", "processed_at")
    changes = merge(
        wh,
        jobs.SILVER,
        jobs.SESSIONS_TABLE,
        schemas.SILVER_SESSIONS,
        ("session_id",),
        old,
        facts_of(own, repeated.unionByName(repeated_before)),
        compared,
        added,
    )
    for kept in (repeated, moved, repeated_before, moved_before, touched):
        kept.unpersist()
    return changes


def moved_among(events: DataFrame, repeated: DataFrame) -> DataFrame:
    """`dedup.moved_events`, looked for among the events with `repeated` ids if these are few."""
    return dedup.moved_events(dedup.with_repeated_id(events, repeated) if repeated.count() <= FEW_IDS else events)


def facts_of(events: DataFrame, repeated: DataFrame) -> DataFrame:
    """Rows of the session table for events whose versions are all in one session; `repeated` has their repeated ids."""
    events = events.select(*schemas.names(schemas.RAW_EVENTS))
    if repeated.count() <= FEW_IDS:
        latest = dedup.events_latest_of_repeated(events, repeated, sessions.SESSION_COLUMNS)
    else:
        latest = dedup.events_latest_by_session(events, sessions.SESSION_COLUMNS)
    return sessions.with_session_month(sessions.build_sessions(latest))


def update_days(wh: Warehouse, new: DataFrame, table: str, schema: StructType, build: Callable[[DataFrame], DataFrame]) -> Changes:
    """Bring a table of revenue per day and channel up to date with `new` order rows, which bronze already holds.

    `build` makes its rows from the newest order rows. Touched are the days on
    which any version of the new rows was paid.
    """
    wh.create_table(jobs.GOLD, table, schema)
    stored, mart = wh.read(jobs.BRONZE, ORDERS.table), wh.read(jobs.GOLD, table)
    days = days_of(revenue.delivered_rows(ORDERS.versions(stored, new)), F.col("revenue_date"))
    if not days:
        return Changes(row_counts(wh, jobs.GOLD, table))
    paid = on_days(stored.where("order_status = 'delivered'"), "paid_at", days)
    latest = dedup.orders_latest(ORDERS.versions(stored, paid).select(*schemas.names(schemas.RAW_ORDERS)))
    built = revenue.with_revenue_month(build(latest)).where(F.col("revenue_date").isin(*days))
    old = mart.where(F.col("yyyymm").isin(*{d.year * 100 + d.month for d in days}) & F.col("revenue_date").isin(*days))
    values = [c for c in schemas.names(schema) if c not in (*revenue.KEY, "yyyymm")]
    return merge(wh, jobs.GOLD, table, schema, revenue.KEY, old, built, values)


def update_revenue(wh: Warehouse, new: DataFrame) -> Changes:
    """Bring the revenue mart up to date with `new` order rows, which bronze already holds."""
    return update_days(wh, new, jobs.MART_TABLE, schemas.GOLD_REVENUE, revenue.revenue_states)


def take_in_events(wh: Warehouse, raw: DataFrame, as_of: dt.datetime | Column, load_id: str) -> Changes:
    """Store a delivery of raw events and update the sessions that it touches; repeating it changes nothing."""
    jobs.load_bronze_events(wh, raw, as_of, load_id=load_id)
    return update_sessions(wh, ingest.accept_events(raw, as_of), load_id=load_id)


def take_in_orders(wh: Warehouse, raw: DataFrame, as_of: dt.datetime | Column, load_id: str) -> Changes:
    """Store a delivery of raw order rows and update the revenue that it touches; repeating it changes nothing."""
    jobs.load_bronze_orders(wh, raw, as_of, load_id=load_id)
    return update_revenue(wh, ingest.accept_orders(raw, as_of))


def month_changes(wh: Warehouse, name: str, layer: str, table: str, changes: Changes) -> list[tuple]:
    after = row_counts(wh, layer, table)
    return [
        (name, month, changes.before.get(month, 0), after.get(month, 0), *changes.months.get(month, (0, 0, 0)))
        for month in sorted(changes.before.keys() | after.keys())
    ]


def incremental_refresh(wh: Warehouse, raw_events: DataFrame, raw_orders: DataFrame, as_of: dt.datetime, cutoff: dt.datetime) -> DataFrame:
    """Take in the raw rows loaded from `cutoff` on; report per table and month how many rows changed.

    Rows without a load time count as loaded at `as_of`. The delivery is named
    after the cutoff, so a run that failed, or is repeated, takes up where the
    tables are.
    """
    is_new = F.coalesce("loaded_at", ts_lit(as_of)) >= ts_lit(cutoff)
    load_id = f"from-{cutoff:%Y%m%dT%H%M%S}"
    found = take_in_events(wh, raw_events.where(is_new), as_of, load_id)
    rows = month_changes(wh, "sessions", jobs.SILVER, jobs.SESSIONS_TABLE, found)
    found = take_in_orders(wh, raw_orders.where(is_new), as_of, load_id)
    rows += month_changes(wh, "revenue", jobs.GOLD, jobs.MART_TABLE, found)
    return wh.spark.createDataFrame(rows, MONTH_CHANGES)
