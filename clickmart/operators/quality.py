"""Data-quality monitors over bronze events and session facts.

Every time bound is a half-open range on the stored `event_timestamp`, written
with timestamp literals, so it is pushed to the Parquet scan and prunes month
partitions of a stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.expressions import as_utc, hour_index, midnight, percent, ratio_even, ts_lit, utc_date
from clickmart.operators.dedup import events_latest

FRESHNESS_MINUTES = 2

COMPLETENESS_COLUMNS = (
    ("user_id", "check_users"),
    ("utm_source", "check_utm_sources"),
    ("product_id", "check_products"),
)


def completeness(events: DataFrame, as_of: dt.datetime, columns=COMPLETENESS_COLUMNS) -> DataFrame:
    """One row: percent of yesterday's events with each column NULL (NULLs when none).

    Percent NULL, not percent filled; '' is not NULL.
    """
    today = as_utc(as_of).date()
    start, end = midnight(today - dt.timedelta(days=1)), midnight(today)
    day = events.where((F.col("event_timestamp") >= ts_lit(start)) & (F.col("event_timestamp") < ts_lit(end)))
    return day.agg(*_missing(columns))


def _missing(columns) -> list[Column]:
    return [percent(F.count_if(F.col(c).isNull()), F.count(F.lit(1))).alias(name) for c, name in columns]


def completeness_trend(events: DataFrame, as_of: dt.datetime, days: int = 7, columns=COMPLETENESS_COLUMNS) -> DataFrame:
    """The percentages of `completeness` for each event date from `days` before as_of's date on.

    Later dates are included; a date without events has no row.
    """
    first_day = as_utc(as_of).date() - dt.timedelta(days=days)
    recent = events.where(F.col("event_timestamp") >= ts_lit(midnight(first_day)))
    return recent.groupBy(utc_date("event_timestamp").alias("day")).agg(*_missing(columns))


def timeliness(events: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Per event date from `days` before as_of's date on (later dates too): load delay in hours.

    The delay counts hour boundaries crossed from event time to load time, so
    10:59 to 11:01 is one hour; it is negative when the device clock ran ahead.
    """
    first_day = as_utc(as_of).date() - dt.timedelta(days=days)
    recent = events.where(F.col("event_timestamp") >= ts_lit(midnight(first_day)))
    diff = (hour_index("loaded_at") - hour_index("event_timestamp")).cast("long")
    return (
        recent.withColumn("_diff", diff)
        .groupBy(utc_date("event_timestamp").alias("day"))
        .agg(
            ratio_even(F.sum("_diff"), F.count(F.lit(1)), 2).alias("avg_diff_hours"),
            F.min("_diff").alias("min_diff_hours"),
            F.max("_diff").alias("max_diff_hours"),
        )
    )


def volume_trend(events: DataFrame, as_of: dt.datetime, lookback_days: int = 14, window_rows: int = 7) -> DataFrame:
    """Daily event counts since as_of minus `lookback_days`, against a trailing mean.

    The mean covers the day itself and up to `window_rows - 1` preceding
    *rows*: a date without events is skipped, not counted as zero, so such a
    date is never flagged, and the first and last dates may be partial days.
    The window has no partition key; it runs over one row per date.
    """
    since = as_utc(as_of) - dt.timedelta(days=lookback_days)
    daily = (
        events.where(F.col("event_timestamp") >= ts_lit(since))
        .groupBy(utc_date("event_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).cast("long").alias("count_events"))
    )
    frame = Window.orderBy("day").rowsBetween(-(window_rows - 1), 0)
    with_mean = daily.withColumn("_sum", F.sum("count_events").over(frame)).withColumn(
        "_rows", F.count(F.lit(1)).over(frame)
    )
    # m = _sum / _rows, so count / m - 1 = (_rows * count - _sum) / _sum.
    return with_mean.select(
        "day",
        "count_events",
        ratio_even(F.col("_sum"), F.col("_rows"), 0).alias("ma7"),
        ratio_even(F.col("_rows") * F.col("count_events") - F.col("_sum"), F.col("_sum"), 2).alias("deviation"),
    )


def volume_anomalies(trend: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Days whose rounded |deviation| is strictly above `threshold`, largest first."""
    flagged = trend.where(F.abs(F.col("deviation")) > F.lit(threshold))
    return flagged.orderBy(F.abs(F.col("deviation")).desc(), F.col("day").asc())


def seasonal_volume(events: DataFrame, as_of: dt.datetime, days: int = 14, weeks: int = 8, share: float = 0.3) -> DataFrame:
    """Each of the last `days` dates before as_of's, also without events, against the same weekdays of `weeks` weeks before.

    `expected` is the median of those counts and `spread` the median distance
    from it. A day is an alarm if it is off by more than `share` of what is
    expected and by more than three times the spread. Dates before the first
    event are no baseline; without one nothing is expected.
    """
    today = as_utc(as_of).date()
    since = today - dt.timedelta(days=days + 7 * weeks)
    recent = events.where((F.col("event_timestamp") >= ts_lit(midnight(since))) & (F.col("event_timestamp") < ts_lit(midnight(today))))
    counts = recent.groupBy(utc_date("event_timestamp").alias("date")).agg(F.count("*").alias("n"))
    first = events.agg(utc_date(F.min("event_timestamp")).alias("first_date"))

    # One row for each day and each date that it is compared with, the day itself included.
    calendar = events.sparkSession.range(1, days + 1).select(F.date_sub(F.lit(today), F.col("id").cast("int")).alias("day"))
    calendar = calendar.select("day", F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("back"))
    calendar = calendar.withColumn("date", F.date_sub("day", F.col("back") * 7)).join(first)  # `first` is one row
    known = calendar.join(counts, "date", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    earlier = F.when((F.col("back") > 0) & (F.col("date") >= F.col("first_date")), F.col("n"))
    known = known.withColumn("earlier", earlier).withColumn("expected", F.median("earlier").over(Window.partitionBy("day")))
    found = known.groupBy("day", "expected").agg(
        F.max(F.when(F.col("back") == 0, F.col("n"))).alias("count_events"), F.median(F.abs(F.col("earlier") - F.col("expected"))).alias("spread")
    )
    off = F.abs(F.col("count_events") - F.col("expected"))
    is_alarm = (off * 100 > F.col("expected") * round(share * 100)) & (off > 3 * F.col("spread"))
    return found.select("day", "count_events", "expected", "spread", F.coalesce(is_alarm, F.lit(False)).alias("is_alarm"))


#: Items that a delay sketch holds; its ranks are then right within about 0.4 %.
DELAY_SKETCH_ITEMS = 800


def delay_states(events: DataFrame) -> DataFrame:
    """Per event date: rows and a quantile sketch of the seconds from event to load; sketches merge into longer periods."""
    delay = F.unix_seconds("loaded_at") - F.unix_seconds("event_timestamp")
    return events.groupBy(utc_date("event_timestamp").alias("day")).agg(
        F.count("*").alias("events"), F.kll_sketch_agg_bigint(delay, DELAY_SKETCH_ITEMS).alias("delays")
    )


def delay_percentiles(states: DataFrame, days: int = 7) -> DataFrame:
    """Median and 95th percentile delay of each day, and the latter of the `days` up to it, from stored states."""
    periods = states.select(F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later"), "*")
    periods = periods.select(F.date_add("day", F.col("later")).alias("day"), "events", "delays")
    weeks = periods.groupBy("day").agg(
        F.sum("events").alias("week_events"), F.kll_merge_agg_bigint("delays", DELAY_SKETCH_ITEMS).alias("week_delays")
    )

    def percentile(sketch: str, share: float) -> Column:
        return F.kll_sketch_get_quantile_bigint(sketch, F.lit(share)).cast("double")

    return states.join(weeks, "day").select(
        "day",
        "events",
        percentile("delays", 0.5).alias("p50_seconds"),
        percentile("delays", 0.95).alias("p95_seconds"),
        "week_events",
        percentile("week_delays", 0.95).alias("week_p95_seconds"),
    )


def row_delta(events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Session count from rows loaded before `cutoff`, from all rows, and the difference.

    Each count takes the newest version of every event among its own rows, so
    a session whose only event a later delivery moved elsewhere is counted
    before the cutoff and not after it.
    """

    def count(rows: DataFrame, name: str) -> DataFrame:
        newest = events_latest(rows, needed=["session_id"])
        return newest.select("session_id").distinct().agg(F.count(F.lit(1)).alias(name))

    counts = count(events.where(F.col("loaded_at") < ts_lit(cutoff)), "sessions_before").join(
        count(events, "sessions_after")  # one row each
    )
    return counts.withColumn("delta", F.col("sessions_after") - F.col("sessions_before"))


def freshness(sessions: DataFrame, as_of: dt.datetime, minutes: int = FRESHNESS_MINUTES) -> DataFrame:
    """One row: sessions with `processed_at` strictly after as_of minus `minutes` (no upper bound)."""
    since = as_utc(as_of) - dt.timedelta(minutes=minutes)
    return sessions.agg(F.count_if(F.col("processed_at") > ts_lit(since)).cast("long").alias("fresh_sessions"))
