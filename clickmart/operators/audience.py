"""Who the users are that come: how channels share them, and how their number grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sketches of up to 65,536 users are exact; beyond that the error is well under 1 % of the users of both channels.
THETA_LG_ENTRIES = 16


def channel_audiences(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """The users that each channel reaches, as a sketch of one size that can be merged and intersected.

    A session belongs to all users seen in it. Pass deduplicated events and the
    sessions built from them.
    """
    tagged = sessions.where("utm_source != ''").select("session_id", F.col("utm_source").alias("channel"))
    users = events.where("user_id is not null").select("session_id", "user_id").distinct()
    return users.join(tagged, "session_id").groupBy("channel").agg(F.theta_sketch_agg("user_id", THETA_LG_ENTRIES).alias("users"))


def channel_overlap(audiences: DataFrame) -> DataFrame:
    """Users of each two channels and of both; `audiences` has a row per channel.

    All pairs of channels are the result, also those without common users.
    """
    count = F.theta_sketch_estimate
    a = audiences.select(F.col("channel").alias("channel_a"), F.col("users").alias("a"), count("users").alias("users_a"))
    b = audiences.select(F.col("channel").alias("channel_b"), F.col("users").alias("b"), count("users").alias("users_b"))
    pairs = a.join(b, F.col("channel_a") < F.col("channel_b"))
    shared = pairs.select("channel_a", "channel_b", "users_a", "users_b", count(F.theta_intersection("a", "b")).alias("shared_users"))
    return shared.withColumn("overlap", F.col("shared_users") / (F.col("users_a") + F.col("users_b") - F.col("shared_users")))


def user_growth(events: DataFrame) -> DataFrame:
    """Active users of each week (from Monday, UTC), and how many are new, stayed, came back or were lost.

    A user's events count once a week before the weeks are put in order.
    Weeks without users have a row of zeros, or of those lost.
    """
    days = F.floor(F.unix_seconds("event_timestamp") / 86_400)
    week = F.floor((days + 3) / 7)  # day 0 was a Thursday
    active = events.where("user_id is not null").select("user_id", week.alias("week")).distinct()
    user = Window.partitionBy("user_id").orderBy("week")
    active = active.select("week", F.lag("week").over(user).alias("before"), F.lead("week").over(user).alias("after"))
    is_lost = F.coalesce(F.col("after") > F.col("week") + 1, F.lit(True))
    counts = active.groupBy("week").agg(
        F.count("*").alias("active_users"),
        F.count_if(F.col("before").isNull()).alias("new_users"),
        F.count_if(F.col("before") == F.col("week") - 1).alias("retained_users"),
        F.count_if(F.col("before") < F.col("week") - 1).alias("returned_users"),
        F.count_if(is_lost).alias("lost"),
    )
    calendar = counts.agg(F.explode(F.sequence(F.min("week"), F.max("week"))).alias("week"))
    lost = counts.select((F.col("week") + 1).alias("week"), F.col("lost").alias("lost_users"))
    names = ["active_users", "new_users", "retained_users", "returned_users", "lost_users"]
    found = calendar.join(counts.drop("lost"), "week", "left").join(lost, "week", "left")
    monday = F.date_from_unix_date((F.col("week") * 7 - 3).cast("int"))
    return found.select(monday.alias("week_start"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in names])
