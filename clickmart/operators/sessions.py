"""Silver session facts built from bronze events.

A session row is one `groupBy("session_id")` aggregate. Every measure is
mergeable (min, max, count, bool_or, and "earliest non-null" as the minimum of
a `(timestamp, event_id, value)` struct), so Spark aggregates partially in
each map task before the shuffle: a crawler session holding a large share of
all rows still reaches the reducer as one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions import schemas
from clickmart.functions.expressions import first_non_null, floor_div, utc_date, yyyymm

FIRST_TOUCH = (
    ("utm_source", "utm_source"),
    ("utm_medium", "utm_medium"),
    ("device_type", "device_type"),
    ("page_type", "entry_page_type"),
)


def assign_session_keys(events: DataFrame, bucket: int = 10) -> DataFrame:
    """Bucketed session key: hash of (user, or the event when anonymous, event_id div bucket).

    Two events share a key exactly when they agree on both parts; the key is
    not based on time gaps and ignores the stored `session_id`.
    """
    owner = F.coalesce(F.col("user_id"), F.col("event_id"))
    key = F.xxhash64(owner, floor_div("event_id", bucket))
    return events.select("event_id", "user_id", key.alias("session_key"))


#: What sessions are made of, and what visits and users are counted by; see `dedup.events_latest`.
SESSION_COLUMNS = ("session_id", "user_id", *[src for src, _ in FIRST_TOUCH])
VISIT_COLUMNS = ("session_id", "user_id", "event_type", "event_timestamp")


def session_measures(first_touch: Sequence[tuple[str, str]] = FIRST_TOUCH) -> list:
    """Aggregate expressions of one session, in output order before finishing."""
    order = ["event_timestamp", "event_id"]
    return [
        F.max("user_id").alias("user_id"),
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        F.count_if(F.col("event_type") == "page_view").alias("page_views"),
        F.count(F.lit(1)).alias("events_count"),
        F.count_if(F.col("event_type") == "product_view").alias("products_viewed"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("add_to_cart_count"),
        F.coalesce(F.bool_or(F.col("event_type") == "purchase"), F.lit(False)).alias("has_purchase"),
        *[first_non_null(src, order).alias(dst) for src, dst in first_touch],
        F.max("loaded_at").alias("processed_at"),
    ]


def finish_sessions(agg: DataFrame, first_touch: Sequence[tuple[str, str]] = FIRST_TOUCH) -> DataFrame:
    """Derive date, duration, bounce and '' defaults from merged measures."""
    return agg.select(
        "session_id",
        "user_id",
        "session_start",
        "session_end",
        utc_date("session_start").alias("session_date"),
        F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end")).cast("long").alias("duration_seconds"),
        F.col("page_views").cast("long").alias("page_views"),
        F.col("events_count").cast("long").alias("events_count"),
        F.col("products_viewed").cast("long").alias("products_viewed"),
        F.col("add_to_cart_count").cast("long").alias("add_to_cart_count"),
        (F.col("events_count") == 1).alias("is_bounce"),
        "has_purchase",
        *[F.coalesce(F.col(dst), F.lit("")).alias(dst) for _, dst in first_touch],
        "processed_at",
    )


def build_sessions(
    events: DataFrame, extra_keys: Sequence[str] = (), first_touch: Sequence[tuple[str, str]] = FIRST_TOUCH
) -> DataFrame:
    """One row per session (and per `extra_keys` value) over the given events.

    Pass deduplicated events (`events_latest`) for the session fact table.
    Without `first_touch`, the events need only `VISIT_COLUMNS` and `loaded_at`.
    """
    agg = events.groupBy("session_id", *extra_keys).agg(*session_measures(first_touch))
    return finish_sessions(agg, first_touch)


def session_fragments(events: DataFrame) -> DataFrame:
    """Sessions as each load batch (rows sharing one `loaded_at`) alone produces them.

    Repeats are kept, so a repeated row counts twice, as an insert-triggered
    aggregation over each inserted block would count it.
    """
    frags = build_sessions(events, extra_keys=["loaded_at"])
    return frags.select(*schemas.names(schemas.SESSIONS))


def sessions_latest(fragments: DataFrame) -> DataFrame:
    """Newest stored session row per (session_date, session_id)."""
    from clickmart.operators.dedup import latest_rows

    return latest_rows(
        fragments, ["session_date", "session_id"], "processed_at", key_columns=("session_date", "session_id")
    )


def with_session_month(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("yyyymm", yyyymm("session_date"))


SESSION_SORT = ("session_date", "session_id")
