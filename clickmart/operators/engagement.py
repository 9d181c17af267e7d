"""Product engagement over session facts: DAU, WAU, MAU and stickiness.

The report month is the calendar month before `as_of`'s month. Distinct users
are exact by default (Spark plans them as a two-level aggregate over distinct
(key, user) pairs, which spreads across the cluster); `exact=False` uses
`approx_count_distinct` with a 1% relative error for a single-pass estimate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.expressions import date_lit, percent, ratio_even, report_month


def _distinct_users(exact: bool) -> Column:
    return F.count_distinct("user_id") if exact else F.approx_count_distinct("user_id", 0.01)


def _in_month(sessions: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Sessions of [start, end); in a table split by month, only those months are read."""
    cond = (F.col("session_date") >= date_lit(start)) & (F.col("session_date") < date_lit(end))
    if "yyyymm" in sessions.columns:
        last = end - dt.timedelta(days=1)
        cond &= F.col("yyyymm").between(start.year * 100 + start.month, last.year * 100 + last.month)
    return sessions.where(cond)


def daily_engagement(sessions: DataFrame, as_of: dt.datetime, exact: bool = True) -> DataFrame:
    """Per session date of the report month: dau, conv %, avg_views, avg_bounce (0..1).

    Anonymous sessions count in the ratios but not in `dau`.
    """
    start, end = report_month(as_of)
    daily = _in_month(sessions, start, end).groupBy(F.col("session_date").alias("dt")).agg(
        _distinct_users(exact).cast("long").alias("dau"),
        F.count_if("has_purchase").alias("_purchases"),
        F.count(F.lit(1)).alias("_sessions"),
        F.sum("page_views").alias("_views"),
        F.count_if("is_bounce").alias("_bounces"),
    )
    return daily.select(
        "dt",
        "dau",
        percent(F.col("_purchases"), F.col("_sessions")).alias("conv"),
        ratio_even(F.col("_views"), F.col("_sessions"), 2).alias("avg_views"),
        ratio_even(F.col("_bounces"), F.col("_sessions"), 2).alias("avg_bounce"),
    )


def monthly_active_users(sessions: DataFrame, as_of: dt.datetime, exact: bool = True) -> DataFrame:
    """One row: distinct logged-in users over the report month's sessions (0 if none)."""
    start, end = report_month(as_of)
    return _in_month(sessions, start, end).agg(_distinct_users(exact).cast("long").alias("mau"))


def stickiness(sessions: DataFrame, as_of: dt.datetime, exact: bool = True) -> DataFrame:
    """Daily engagement plus the month's `mau` and `stickiness = dau / mau * 100`.

    The month total is attached by an equi-join on the month start against
    the one-row monthly aggregate, which is broadcast.
    """
    start, _ = report_month(as_of)
    daily = daily_engagement(sessions, as_of, exact).withColumn("_month", date_lit(start))
    mau = monthly_active_users(sessions, as_of, exact).withColumn("_month", date_lit(start))
    joined = daily.join(F.broadcast(mau), "_month", "left")
    return joined.select(
        "dt",
        "dau",
        "conv",
        "avg_views",
        "avg_bounce",
        "mau",
        percent(F.col("dau"), F.col("mau")).alias("stickiness"),
    )


def month_calendar(spark, start: dt.date, end: dt.date) -> DataFrame:
    """One row per calendar day in [start, end)."""
    days = (end - start).days
    return spark.range(days).select(F.date_add(date_lit(start), F.col("id").cast("int")).alias("dt"))


def weekly_active_users(sessions: DataFrame, as_of: dt.datetime, exact: bool = True) -> DataFrame:
    """For every day d of the report month: distinct users with sessions in [d - 6, d].

    Each distinct (user, day) pair is spread to the seven report days whose
    window covers it, then users are counted per report day; distinct window
    aggregates are not available in Spark, and this keeps the work linear in
    user-days. Days without sessions report 0.
    """
    start, end = report_month(as_of)
    lookback = start - dt.timedelta(days=6)
    user_days = (
        _in_month(sessions, lookback, end)
        .where(F.col("user_id").isNotNull())
        .select("user_id", "session_date")
        .distinct()
    )
    spread = user_days.select(
        "user_id",
        F.explode(F.sequence(F.col("session_date"), F.date_add(F.col("session_date"), 6))).alias("dt"),
    ).where((F.col("dt") >= date_lit(start)) & (F.col("dt") < date_lit(end)))
    counts = spread.groupBy("dt").agg(_distinct_users(exact).cast("long").alias("wau"))
    calendar = month_calendar(sessions.sparkSession, start, end)
    return calendar.join(counts, "dt", "left").select(
        "dt", F.coalesce(F.col("wau"), F.lit(0).cast("long")).alias("wau")
    )


def session_funnel(sessions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per session date of the report month: sessions reaching each funnel step, and their shares.

    Steps are a product view, an add to cart and a purchase within the
    session; each rate is 100 * sessions at the step / all sessions of the
    day, rounded half to even at 2 decimals. Anonymous sessions count.
    """
    start, end = report_month(as_of)
    daily = _in_month(sessions, start, end).groupBy(F.col("session_date").alias("dt")).agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.count_if(F.col("products_viewed") > 0).cast("long").alias("viewed"),
        F.count_if(F.col("add_to_cart_count") > 0).cast("long").alias("carted"),
        F.count_if("has_purchase").cast("long").alias("purchased"),
    )
    return daily.select(
        "dt",
        "sessions",
        "viewed",
        "carted",
        "purchased",
        percent(F.col("viewed"), F.col("sessions")).alias("view_rate"),
        percent(F.col("carted"), F.col("sessions")).alias("cart_rate"),
        percent(F.col("purchased"), F.col("sessions")).alias("purchase_rate"),
    )


def search_report(events: DataFrame) -> DataFrame:
    """What visitors search for: searches and sessions of each term, how many found nothing, how many led to a product view.

    Pass deduplicated events. A search has a text `q` that is not blank in its
    properties; terms that differ in case or spacing only are one. A search led
    to a view if a product view comes before the session's next search.
    """
    is_search, space = F.col("event_type") == "search", r"[\s\p{Z}]+"
    about = F.when(is_search, F.try_parse_json("properties"))
    member = lambda name, kind: F.try_variant_get("about", f"$.{name}", kind)
    kind = lambda name: F.schema_of_variant(member(name, "variant"))
    rows = events.where(is_search | (F.col("event_type") == "product_view")).select(
        "session_id", "event_timestamp", "event_id", "event_type", about.alias("about")
    )
    term = F.regexp_replace(F.regexp_replace(F.lower(member("q", "string")), space, " "), "^ | $", "")
    found_nothing = ~kind("results").isin("STRING", "BOOLEAN") & (member("results", "double") == 0)
    rows = rows.select(
        "session_id", "event_timestamp", "event_id", "event_type",
        F.when(kind("q") == "STRING", term).alias("term"), F.coalesce(found_nothing, F.lit(False)).alias("is_empty"),
    ).where((F.col("event_type") == "product_view") | (F.col("term") != ""))
    following = F.lead("event_type").over(Window.partitionBy("session_id").orderBy("event_timestamp", "event_id", "event_type"))
    searches = rows.withColumn("is_clicked", F.coalesce(following == "product_view", F.lit(False))).where("event_type = 'search'")
    by_session = searches.groupBy("term", "session_id").agg(
        F.count("*").alias("searches"), F.count_if("is_empty").alias("empty"), F.count_if("is_clicked").alias("clicked")
    )
    return by_session.groupBy("term").agg(
        F.sum("searches").alias("searches"), F.count("*").alias("sessions"),
        F.sum("empty").alias("empty_searches"), F.sum("clicked").alias("clicked_searches"),
    )
