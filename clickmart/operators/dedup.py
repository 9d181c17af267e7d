"""Newest-row-per-key deduplication, the semantics of a replacing table.

The row with the highest version wins; ties are broken by the remaining
columns in table order, greatest first, NULL lowest, so the choice never
depends on arrival order. `row_number() == 1` over a key window plans as a
partial + final `WindowGroupLimit`: each map task keeps one row per key before
the shuffle, so a key with millions of copies never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.expressions import utc_date


def latest_rows(
    df: DataFrame,
    key: Sequence[Column | str],
    version: str,
    key_columns: Sequence[str] = (),
) -> DataFrame:
    """Keep one row per `key`: the highest `version`, then the greatest remaining columns."""
    skip = set(key_columns) | {version}
    tiebreak = [F.col(c).desc_nulls_last() for c in df.columns if c not in skip]
    w = Window.partitionBy(*[F.col(k) if isinstance(k, str) else k for k in key]).orderBy(
        F.col(version).desc_nulls_last(), *tiebreak
    )
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def up_to_last(df: DataFrame, needed: Sequence[str], always: Sequence[str]) -> DataFrame:
    """The columns of `df` up to the last one `needed`, and those in `always`.

    Ties are broken in table order, so later columns cannot change which
    values the needed ones take; without them the scan reads less.
    """
    last = max(df.columns.index(c) for c in needed)
    return df.select(*[c for i, c in enumerate(df.columns) if i <= last or c in always])


def events_latest(events: DataFrame, needed: Sequence[str] | None = None) -> DataFrame:
    """Newest delivery of each (event_type, UTC event date, event_id).

    With `needed`, only the columns that decide the values of those are kept.
    """
    if needed is not None:
        events = up_to_last(events, needed, ("event_type", "event_timestamp", "event_id", "loaded_at"))
    return latest_rows(
        events,
        ["event_type", utc_date("event_timestamp"), "event_id"],
        "loaded_at",
        key_columns=("event_type", "event_id"),
    )


def _id() -> Column:
    return F.coalesce("event_id", F.lit(0))


def repeated_ids(events: DataFrame) -> DataFrame:
    """The ids that several of `events` have, no id counting as 0: only these events can have several versions."""
    return events.groupBy(_id().alias("repeated_id")).count().where("count > 1").select("repeated_id")


def with_repeated_id(events: DataFrame, repeated: DataFrame, how: str = "left_semi") -> DataFrame:
    """The `events` whose id is in `repeated`, or the others with `how="left_anti"`; `repeated` goes to every task."""
    return events.join(F.broadcast(repeated), _id() == F.col("repeated_id"), how)


def events_latest_of_repeated(events: DataFrame, repeated: DataFrame, needed: Sequence[str]) -> DataFrame:
    """`events_latest` where `repeated` has all `repeated_ids` of `events`: only those events are shuffled."""
    once = with_repeated_id(events, repeated, "left_anti")
    newest = events_latest(with_repeated_id(events, repeated), needed)
    return once.select(*newest.columns).unionByName(newest)


def moved_events(events: DataFrame) -> DataFrame:
    """The events with versions in different sessions: few, as a redelivery seldom changes the session."""
    session = F.col("session_id")
    found = events.groupBy("event_type", "event_id", utc_date("event_timestamp").alias("day")).agg(
        F.min(session).alias("a"), F.max(session).alias("b"), F.bool_or(session.isNull()).alias("without")
    )
    found = found.where("a != b OR (without AND a IS NOT NULL)")
    return found.select(*[F.col(c).alias(f"moved_{c}") for c in ("event_type", "event_id", "day")])


def is_moved() -> Column:
    """The condition that joins events with `moved_events`."""
    same_event = F.col("event_type").eqNullSafe(F.col("moved_event_type")) & F.col("event_id").eqNullSafe(F.col("moved_event_id"))
    return same_event & (utc_date("event_timestamp") == F.col("moved_day"))


def settle_moved(events: DataFrame, moved: DataFrame) -> DataFrame:
    """`events` with only the newest version of those that `moved` names, so all versions of an event are in one session."""
    newest = events_latest(events.join(moved, is_moved(), "left_semi"))
    return events.join(moved, is_moved(), "left_anti").unionByName(newest)


def events_latest_by_session(events: DataFrame, needed: Sequence[str]) -> DataFrame:
    """`events_latest` for events whose versions are all in one session, in one shuffle by session and day.

    A session's events of a day then lie together, so grouping by session
    moves about one row per session and not one per event.
    """
    events = up_to_last(events, [*needed, "session_id"], ("event_type", "event_timestamp", "event_id", "loaded_at"))
    together = events.withColumn("_day", utc_date("event_timestamp")).repartition("session_id", "_day")
    key = ["session_id", "event_type", "_day", "event_id"]
    return latest_rows(together, key, "loaded_at", key_columns=key).drop("_day")


def orders_latest(orders: DataFrame) -> DataFrame:
    """Newest delivery per (order_status, UTC created date, order_id): each status survives."""
    return latest_rows(
        orders,
        ["order_status", utc_date("created_at"), "order_id"],
        "loaded_at",
        key_columns=("order_status", "order_id"),
    )


def order_current_state(orders: DataFrame) -> DataFrame:
    """Most recently loaded row of each order, whatever its status."""
    return latest_rows(orders, ["order_id"], "loaded_at", key_columns=("order_id",))
