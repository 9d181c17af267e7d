"""Bronze ingest: conform raw batches to the declared schemas and split off unusable rows.

Every input row lands in exactly one of the accepted or the quarantined
output; the split is a pair of complementary filters over one scan, so it is
a narrow, shuffle-free stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions import schemas
from clickmart.functions.expressions import EPOCH, as_utc, utc_date, yyyymm


def _load_time(as_of: dt.datetime | Column | None) -> Column:
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_utc(as_of)).cast("timestamp")


def conform(df: DataFrame, schema, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bind columns by name and cast them to the declared types; absent columns become NULL.

    Columns named in `keep` are passed through after the declared ones.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ],
        *keep,
    )


DEFAULT_LOAD = "_default_load"


def _with_default_load(raw: DataFrame, schema, as_of: dt.datetime | Column | None) -> DataFrame:
    """Conform `raw`, carrying the load time that fills a NULL `loaded_at` as a column.

    The load time may be a column of `raw` itself, such as a micro-batch time.
    """
    return conform(raw.withColumn(DEFAULT_LOAD, _load_time(as_of)), schema, keep=(DEFAULT_LOAD,))


# Events -------------------------------------------------------------------------------------

def _event_usable() -> Column:
    return F.col("event_type").isNotNull() & F.col("event_timestamp").isNotNull()


def accept_events(raw: DataFrame, as_of: dt.datetime | Column | None = None) -> DataFrame:
    """Accepted bronze events: the 18 columns with defaults filled, plus `yyyymm`.

    A NULL `loaded_at` becomes the load time; NULL `page_url`, `page_type` and
    `properties` become ''. Text is kept exactly as delivered.
    """
    ev = _with_default_load(raw, schemas.RAW_EVENTS, as_of).where(_event_usable())
    filled = {
        "loaded_at": F.coalesce(F.col("loaded_at"), F.col(DEFAULT_LOAD)),
        "page_url": F.coalesce(F.col("page_url"), F.lit("")),
        "page_type": F.coalesce(F.col("page_type"), F.lit("")),
        "properties": F.coalesce(F.col("properties"), F.lit("")),
    }
    out = ev.select(*[filled.get(c, F.col(c)).alias(c) for c in schemas.names(schemas.RAW_EVENTS)])
    return out.withColumn("yyyymm", yyyymm(utc_date("event_timestamp")))


def quarantine_events(raw: DataFrame) -> DataFrame:
    """Raw events that cannot be stored, unchanged, with the reason."""
    ev = conform(raw, schemas.RAW_EVENTS).where(~_event_usable())
    reason = (
        F.when(F.col("event_timestamp").isNull(), F.lit("missing event_timestamp"))
        .otherwise(F.lit("missing event_type"))
    )
    return ev.withColumn("reason", reason)


# Orders -------------------------------------------------------------------------------------

def _currency_ok() -> Column:
    return F.coalesce(F.length(F.col("currency")) == 3, F.lit(False))


def accept_orders(raw: DataFrame, as_of: dt.datetime | Column | None = None) -> DataFrame:
    """Accepted bronze orders: currency of exactly three characters, omitted fields filled.

    `user_id` '' becomes NULL; a NULL `created_at` becomes `paid_at`, else the
    epoch; a NULL `net_amount` becomes gross minus discount; a NULL
    `loaded_at` becomes the load time. `yyyymm` is the month of `created_at`.
    """
    od = _with_default_load(raw, schemas.RAW_ORDERS, as_of).where(_currency_ok())
    filled = {
        "user_id": F.when(F.col("user_id") == "", F.lit(None).cast("string")).otherwise(F.col("user_id")),
        "created_at": F.coalesce(F.col("created_at"), F.col("paid_at"), F.lit(EPOCH).cast("timestamp")),
        "net_amount": F.coalesce(
            F.col("net_amount"), (F.col("gross_amount") - F.col("discount_amount")).cast(schemas.MONEY)
        ),
        "loaded_at": F.coalesce(F.col("loaded_at"), F.col(DEFAULT_LOAD)),
    }
    out = od.select(*[filled.get(c, F.col(c)).alias(c) for c in schemas.names(schemas.RAW_ORDERS)])
    return out.withColumn("yyyymm", yyyymm(utc_date("created_at")))


def quarantine_orders(raw: DataFrame) -> DataFrame:
    """Raw orders whose currency code is malformed, unchanged, with the reason."""
    od = conform(raw, schemas.RAW_ORDERS).where(~_currency_ok())
    return od.withColumn("reason", F.lit("bad currency"))


def event_sort() -> tuple:
    """Sort order of stored bronze events within a month: type, event date, id."""
    return ("event_type", utc_date("event_timestamp"), "event_id")


def order_sort() -> tuple:
    """Sort order of stored bronze orders within a month: status, created date, id."""
    return ("order_status", utc_date("created_at"), "order_id")
