"""Batch jobs that write warehouse tables: bronze loads, silver rebuilds, gold refreshes.

Each job takes DataFrames and a `Warehouse`, writes its tables and returns
their qualified names; it never collects data to the driver. Jobs that
rebuild a layer replace the previous content, so a rerun on the same input
leaves the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions import schemas
from clickmart.functions.expressions import percent, utc_date, yyyymm
from clickmart.operators import channels, dedup, ingest, quality, revenue, sessions, user_bitmaps, visits
from clickmart.sources.warehouse import Buckets, Warehouse

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
EVENTS_TABLE = "raw_app_events"
EVENTS_QUARANTINE = "quarantine_app_events"
ORDERS_TABLE = "raw_orders"
ORDERS_QUARANTINE = "quarantine_orders"
SESSIONS_TABLE = "fact_sessions"
CHANNELS_TABLE = "dim_channels"
LOOKUP_TABLE = "dict_channels"
HISTORY_TABLE = "channel_history"
VISITS_TABLE = "fact_visits"
DELAYS_TABLE = "event_delays"
USERS_TABLE = "dim_users"
BITMAPS_TABLE = "user_days"
MART_TABLE = "mart_daily_revenue"
MART_SORT = ("revenue_date", "channel")


def store(wh: Warehouse, rows: DataFrame, table: str, schema, sort, partition_col, mode: str, load_id: str | None) -> str:
    if mode == "overwrite":
        rows = rows.withColumn("load_id", F.lit(load_id).cast("string"))
        return wh.write(rows, BRONZE, table, schema, sort, mode, partition_col)
    return wh.append_load(rows, BRONZE, table, schema, load_id, sort, partition_col)


def create_bucketed_events(wh: Warehouse, buckets: int | None = None) -> str:
    """Create the bronze event table bucketed by event, unless it exists.

    All deliveries of an event then lie in one bucket, so finding the newest
    needs no shuffle, however often the table is read. Each load pays for it
    with a shuffle of its own rows and a file for each bucket and month. That
    suits large loads whose events are read many times; otherwise leave the
    table unbucketed.
    `buckets` defaults to the session's number of shuffle partitions.
    """
    number = buckets or int(wh.spark.conf.get("spark.sql.shuffle.partitions"))
    layout = Buckets(number, ("event_id",), ("event_type", "event_id"))
    return wh.create_table(BRONZE, EVENTS_TABLE, schemas.STORED_EVENTS, buckets=layout)


def load_bronze_events(
    wh: Warehouse, raw: DataFrame, as_of: dt.datetime | Column, mode: str = "append", load_id: str | None = None
) -> tuple[str, str]:
    """Conform raw events, append accepted rows month-partitioned, quarantine the rest.

    A delivery with a `load_id` can be loaded again, also after a failure,
    without doubling rows. The quarantine pass filters on NULL tests, which
    Parquet answers from row-group null counts, so it skips nearly all of a
    clean input.
    """
    accepted = ingest.accept_events(raw, as_of)
    name = store(wh, accepted, EVENTS_TABLE, schemas.STORED_EVENTS, ingest.event_sort(), "yyyymm", mode, load_id)
    return name, quarantine_bronze_events(wh, raw, mode, load_id)


def quarantine_bronze_events(wh: Warehouse, raw: DataFrame, mode: str = "append", load_id: str | None = None) -> str:
    """Store the raw events that cannot be loaded, each with its reason."""
    rejected = ingest.quarantine_events(raw)
    return store(wh, rejected, EVENTS_QUARANTINE, schemas.STORED_EVENT_QUARANTINE, (), None, mode, load_id)


def load_bronze_orders(
    wh: Warehouse, raw: DataFrame, as_of: dt.datetime | Column, mode: str = "append", load_id: str | None = None
) -> tuple[str, str]:
    """Conform raw orders, append accepted rows month-partitioned, quarantine bad currencies; see `load_bronze_events`."""
    accepted = ingest.accept_orders(raw, as_of)
    name = store(wh, accepted, ORDERS_TABLE, schemas.STORED_ORDERS, ingest.order_sort(), "yyyymm", mode, load_id)
    return name, quarantine_bronze_orders(wh, raw, mode, load_id)


def quarantine_bronze_orders(wh: Warehouse, raw: DataFrame, mode: str = "append", load_id: str | None = None) -> str:
    """Store the order rows with a malformed currency."""
    rejected = ingest.quarantine_orders(raw)
    return store(wh, rejected, ORDERS_QUARANTINE, schemas.STORED_ORDER_QUARANTINE, (), None, mode, load_id)


def bronze_events(wh: Warehouse) -> DataFrame:
    """The stored events of all loads, batch and streamed."""
    return wh.read(BRONZE, EVENTS_TABLE).select(*schemas.names(schemas.BRONZE_EVENTS))


def bronze_orders(wh: Warehouse) -> DataFrame:
    """The stored order rows of all loads, batch and streamed."""
    return wh.read(BRONZE, ORDERS_TABLE).select(*schemas.names(schemas.BRONZE_ORDERS))


def compact_bronze_events(wh: Warehouse, months: set[int] | None = None) -> str:
    """Rewrite bronze event months so only the newest delivery of each event remains.

    Duplicates of an event share its date, hence its month, so each month is
    deduplicated on its own: one bounded shuffle per month, pruned to that
    partition, and a partition switch per month.
    """
    todo = sorted(wh.partitions(BRONZE, EVENTS_TABLE) if months is None else months)
    for month in todo:
        part = wh.read(BRONZE, EVENTS_TABLE).where(F.col("yyyymm") == month)
        wh.replace_partitions(
            dedup.events_latest(part), BRONZE, EVENTS_TABLE, schemas.STORED_EVENTS, ingest.event_sort(), scope={month}
        )
    return wh.table_name(BRONZE, EVENTS_TABLE)


def build_session_table(wh: Warehouse, events: DataFrame) -> str:
    """Rebuild the session fact table from bronze events (deduplicated first)."""
    moved = dedup.moved_events(events).persist()
    settled = dedup.settle_moved(events, moved) if moved.count() > 0 else events
    latest = dedup.events_latest_by_session(settled, sessions.SESSION_COLUMNS)
    facts = sessions.with_session_month(sessions.build_sessions(latest))
    name = wh.write(facts, SILVER, SESSIONS_TABLE, schemas.SILVER_SESSIONS, sessions.SESSION_SORT, "overwrite")
    moved.unpersist()
    return name


def build_visit_table(wh: Warehouse, events: DataFrame, idle_minutes: int = visits.IDLE_MINUTES) -> str:
    """Rebuild the visit table from bronze events (deduplicated first)."""
    built = visits.build_visits(dedup.events_latest(events, sessions.VISIT_COLUMNS), idle_minutes)
    built = built.withColumn("yyyymm", yyyymm(utc_date("visit_start")))
    return wh.write(built, SILVER, VISITS_TABLE, schemas.SILVER_VISITS, visits.VISIT_SORT, "overwrite")


def store_delay_states(wh: Warehouse, events: DataFrame) -> str:
    """Rebuild the daily states of load delays from bronze events."""
    states = quality.delay_states(events).withColumn("yyyymm", yyyymm("day"))
    return wh.write(states, SILVER, DELAYS_TABLE, schemas.DELAY_STATES, ("day",), "overwrite")


def store_user_days(wh: Warehouse, events: DataFrame) -> str:
    """Rebuild the daily user bitmaps from bronze events; users who have a number keep it."""
    days = events.select("user_id", utc_date("event_timestamp").alias("day"))
    known = wh.read(SILVER, USERS_TABLE) if wh.exists(SILVER, USERS_TABLE) else None
    wh.replace_unpartitioned(user_bitmaps.number_users(days, known), SILVER, USERS_TABLE, schemas.USER_NUMBERS)
    bitmaps = user_bitmaps.daily_bitmaps(days, wh.read(SILVER, USERS_TABLE)).withColumn("yyyymm", yyyymm("day"))
    return wh.write(bitmaps, SILVER, BITMAPS_TABLE, schemas.USER_BITMAPS, ("day", "bucket"), "overwrite")


def store_channel_history(wh: Warehouse, current: DataFrame, updates: DataFrame) -> str:
    """Write the channel history, replacing it."""
    return wh.replace_unpartitioned(channels.channel_history(current, updates), SILVER, HISTORY_TABLE, schemas.CHANNEL_HISTORY)


def daily_report(wh: Warehouse) -> DataFrame:
    """Traffic, conversion and revenue per day, read from the stored sessions and mart."""
    traffic = wh.read(SILVER, SESSIONS_TABLE).groupBy(F.col("session_date").alias("dt")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("has_purchase").alias("purchase_sessions")
    )
    sales = wh.read(GOLD, MART_TABLE).groupBy(F.col("revenue_date").alias("dt")).agg(
        F.sum("orders_count").alias("orders_count"), F.sum("gmv").cast(schemas.MONEY_TOTAL).alias("gmv")
    )
    none = F.lit(0).cast("long")
    return traffic.join(sales, "dt", "full").select(
        "dt",
        F.coalesce("sessions", none).alias("sessions"),
        F.coalesce("purchase_sessions", none).alias("purchase_sessions"),
        percent(F.col("purchase_sessions"), F.col("sessions")).alias("conv"),
        F.coalesce("orders_count", none).alias("orders_count"),
        F.coalesce("gmv", F.lit(0).cast(schemas.MONEY_TOTAL)).alias("gmv"),
    )


def publish_channels(wh: Warehouse, current: DataFrame, updates: DataFrame) -> str:
    """Write the upserted channel dimension and its published lookup, replacing both."""
    dim = channels.upsert_channels(current, updates)
    name = wh.replace_unpartitioned(dim, SILVER, CHANNELS_TABLE, schemas.CHANNELS)
    lookup_schema = schemas._schema(
        ("channel_name", schemas.CHANNELS["channel_name"].dataType),
        ("channel_type", schemas.CHANNELS["channel_type"].dataType),
        ("monthly_budget_rub", schemas.MONEY),
    )
    wh.replace_unpartitioned(channels.channel_lookup(wh.read(SILVER, CHANNELS_TABLE)), GOLD, LOOKUP_TABLE, lookup_schema)
    return name


def refresh_revenue_mart(wh: Warehouse, orders: DataFrame) -> str:
    """Drop the mart content and write fresh states from deduplicated bronze orders."""
    states = revenue.with_revenue_month(revenue.revenue_states(dedup.orders_latest(orders)))
    return wh.write(states, GOLD, MART_TABLE, schemas.GOLD_REVENUE, MART_SORT, "overwrite")


def append_revenue_states_by_load_day(wh: Warehouse, orders: DataFrame) -> str:
    """Append one set of mart states per UTC day of `loaded_at`, as successive loads leave them."""
    latest = dedup.orders_latest(orders).withColumn("_load_day", utc_date("loaded_at"))
    states = revenue.revenue_states(latest, extra_keys=["_load_day"]).drop("_load_day")
    return wh.write(revenue.with_revenue_month(states), GOLD, MART_TABLE, schemas.GOLD_REVENUE, MART_SORT, "append")


def compact_revenue_mart(wh: Warehouse) -> str:
    """Fold the mart's state rows to one per key, switching each month partition."""
    folded = revenue.with_revenue_month(revenue.compact_revenue_states(wh.read(GOLD, MART_TABLE)))
    return wh.replace_partitions(folded, GOLD, MART_TABLE, schemas.GOLD_REVENUE, MART_SORT)


def warehouse_refresh(
    wh: Warehouse,
    raw_events: DataFrame,
    raw_orders: DataFrame,
    dim_channels: DataFrame,
    channel_updates: DataFrame,
    as_of: dt.datetime,
) -> dict[str, str]:
    """Nightly rebuild: bronze loads, then the channel dimension and sessions, then the mart."""
    ev, ev_q = load_bronze_events(wh, raw_events, as_of, mode="overwrite")
    od, od_q = load_bronze_orders(wh, raw_orders, as_of, mode="overwrite")
    ch = publish_channels(wh, dim_channels, channel_updates)
    se = build_session_table(wh, bronze_events(wh))
    mart = refresh_revenue_mart(wh, bronze_orders(wh))
    return {
        "events_loaded": ev,
        "events_quarantined": ev_q,
        "orders_loaded": od,
        "orders_quarantined": od_q,
        "channels": ch,
        "sessions": se,
        "mart_rows": mart,
    }
