"""Entry points of the continuous loads over a folder of raw tables: `(spark, data_dir)` in, DataFrame out.

Each run creates a fresh warehouse and landing folder under the session's
shared folder, then delivers the raw table to the landing folder in several
slices. After each slice the stream is started from its checkpoint with an
`availableNow` trigger, processes what has arrived and stops, as a
scheduled load does; so every run also exercises a stop and a restart from
the checkpoint. The result is the table that the stream keeps, as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions import schemas
from clickmart.functions.expressions import DEFAULT_AS_OF, as_utc, ts_lit
from clickmart.operators import channels, quality
from clickmart.plans import increments, jobs
from clickmart.sources import raw
from clickmart.sources.warehouse import Warehouse
from clickmart.streaming import feeds, landing

SLICES = 3
DICTIONARY_LIFETIME_SECONDS = 60.0


def deliver_in_slices(wh: Warehouse, data_dir: str, name: str, take_in: feeds.TakeIn, as_of: dt.datetime | None = None) -> tuple[str, str]:
    """Land the raw table `name` slice by slice; after each slice run the stream to completion.

    Returns the landing folder and the checkpoint, so more files can be delivered later.
    """
    source = raw.read_raw(wh.spark, data_dir, name)
    landing_dir, checkpoint = f"{wh.root}/_landing/{name}", f"{wh.root}/_checkpoints/{name}"
    for slice_no in range(SLICES):
        landing.land_slice(source, landing_dir, raw.RAW_TABLES[name], slice_no, SLICES)
        feeds.stream(wh, name, landing_dir, checkpoint, take_in, as_of).awaitTermination()
    return landing_dir, checkpoint


def run_stream_bronze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw events into bronze; return the stored rows."""
    wh = Warehouse.fresh(spark, "stream-bronze-events")
    deliver_in_slices(wh, data_dir, "raw_app_events", jobs.load_bronze_events)
    return jobs.bronze_events(wh)


def run_stream_bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw orders into bronze; return the stored rows."""
    wh = Warehouse.fresh(spark, "stream-bronze-orders")
    deliver_in_slices(wh, data_dir, "raw_orders", jobs.load_bronze_orders)
    return jobs.bronze_orders(wh)


def stored_sessions(wh: Warehouse) -> DataFrame:
    return wh.read(jobs.SILVER, jobs.SESSIONS_TABLE).select(*schemas.names(schemas.SESSIONS))


def run_stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw events into bronze and the session table; return the sessions as stored."""
    wh = Warehouse.fresh(spark, "stream-sessions")
    deliver_in_slices(wh, data_dir, "raw_app_events", increments.take_in_events)
    return stored_sessions(wh)


def propagate_topup(wh: Warehouse, landing_dir: str, checkpoint: str, topup: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Deliver an extra event batch to a session stream and check it arrived.

    Counts sessions before, appends `topup` to the landing folder, runs the
    stream from its checkpoint until the batch is processed, then counts
    sessions again and those processed within the freshness window of as_of.
    """
    as_of = as_utc(as_of)
    before = stored_sessions(wh).count()
    landing.land_slice(topup, landing_dir, schemas.RAW_EVENTS)
    feeds.stream(wh, "raw_app_events", landing_dir, checkpoint, increments.take_in_events).awaitTermination()
    since = as_of - dt.timedelta(minutes=quality.FRESHNESS_MINUTES)
    counts = stored_sessions(wh).agg(
        F.count(F.lit(1)).cast("long").alias("sessions_after"),
        F.count_if(F.col("processed_at") > ts_lit(since)).cast("long").alias("fresh_sessions"),
    )
    return counts.select(F.lit(before).cast("long").alias("sessions_before"), "sessions_after", "fresh_sessions")


def run_stream_revenue(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stream raw orders into bronze and the revenue mart; return the mart as stored."""
    wh = Warehouse.fresh(spark, "stream-revenue")
    deliver_in_slices(wh, data_dir, "raw_orders", increments.take_in_orders, as_utc(as_of))
    return wh.read(jobs.GOLD, jobs.MART_TABLE).select(*schemas.names(schemas.REVENUE_STATES))


def run_stream_daily_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Keep sessions and the mart current from both feeds; return the daily report read from them."""
    wh = Warehouse.fresh(spark, "stream-daily-report")
    deliver_in_slices(wh, data_dir, "raw_app_events", increments.take_in_events, as_utc(as_of))
    deliver_in_slices(wh, data_dir, "raw_orders", increments.take_in_orders, as_utc(as_of))
    return jobs.daily_report(wh)


def run_stream_enriched_revenue(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish the channel dimension, stream raw orders with channel lookups, return the stored revenue."""
    wh = Warehouse.fresh(spark, "stream-enriched-revenue")
    jobs.publish_channels(wh, raw.dim_channels(spark, data_dir), raw.channel_updates(spark, data_dir))
    dictionary = channels.ChannelDictionary(lambda: wh.read(jobs.GOLD, jobs.LOOKUP_TABLE), DICTIONARY_LIFETIME_SECONDS)
    deliver_in_slices(wh, data_dir, "raw_orders", feeds.enriched_orders(dictionary), as_utc(as_of))
    return wh.read(jobs.GOLD, feeds.ENRICHED_TABLE).drop("yyyymm")
