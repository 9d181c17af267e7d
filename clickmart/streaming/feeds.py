"""Continuous loads: each micro-batch of arriving raw files is taken in as a delivery of its own.

A batch is stored in the same bronze tables as batch loads, and what it touches
in sessions or revenue is brought up to date at once, by the rules of the
nightly load. The batch's number names the delivery, so one that Spark repeats
after a failure changes nothing. Late rows are always taken.

A NULL `loaded_at` takes the time of its micro-batch, which Spark keeps in the
checkpoint, or `as_of` if that is given.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmart.functions import schemas
from clickmart.functions.expressions import ts_lit
from clickmart.operators import channels, ingest, revenue
from clickmart.plans import increments, jobs
from clickmart.sources import raw
from clickmart.sources.warehouse import Warehouse

BATCH_TIME = "_batch_time"
ENRICHED_TABLE = "enriched_daily_revenue"

#: Takes in one delivery: (warehouse, raw rows, load time of rows without one, name of the delivery).
TakeIn = Callable[[Warehouse, DataFrame, object, str], object]


def enriched_orders(dictionary: channels.ChannelDictionary) -> TakeIn:
    """Store raw order rows and revenue with the channel attributes that hold at this batch."""

    def take_in(wh: Warehouse, rows: DataFrame, as_of: object, load_id: str) -> None:
        def build(orders: DataFrame) -> DataFrame:
            daily = revenue.daily_revenue(orders, buyers=False).drop("nmv")
            return channels.enrich_channels(daily, dictionary.current(), "channel")

        jobs.load_bronze_orders(wh, rows, as_of, load_id=load_id)
        increments.update_days(
            wh, ingest.accept_orders(rows, as_of), ENRICHED_TABLE, schemas.GOLD_ENRICHED_REVENUE, build
        )

    return take_in


def stream(
    wh: Warehouse,
    table: str,
    source_dir: str,
    checkpoint: str,
    take_in: TakeIn,
    as_of: dt.datetime | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str = "15 minutes",
) -> StreamingQuery:
    """Take in the files of the raw `table` that arrive in `source_dir`, with progress kept in `checkpoint`.

    `take_in` is `jobs.load_bronze_events` or `jobs.load_bronze_orders`, which only store
    rows, `increments.take_in_events`, `increments.take_in_orders` or `enriched_orders(...)`.
    `available_now` takes in all that has arrived and stops, the way a scheduled
    load runs; otherwise the query keeps running on a timer.
    """
    arriving = raw.stream_raw(wh.spark, source_dir, table, max_files_per_trigger)
    arriving = arriving.withColumn(BATCH_TIME, ts_lit(as_of) if as_of else F.current_timestamp())
    name = f"{zlib.crc32(checkpoint.encode()):08x}"

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            take_in(wh, batch, F.col(BATCH_TIME), load_id=f"{name}-{batch_id}")
        finally:
            batch.unpersist()

    writer = arriving.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
