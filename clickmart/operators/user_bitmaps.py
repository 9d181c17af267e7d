"""Exact counts of active users over any period, from daily bitmaps that merge.

Users get numbers without gaps, so a day's users fit in few bitmaps: a bit for
each user instead of a row. Bitmaps of several days merge by OR, which counts a
user once however often they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUMBERING_PARTS = 4096


def number_users(users: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """A number from 0 on, without gaps, for each `user_id` of `users` (user_id, number).

    Users in `known`, an earlier result, keep their numbers and new ones follow,
    so stored bitmaps stay right. Users are numbered within parts of similar
    size, each after the parts before it; only the parts' sizes meet in one place.
    """
    fresh, start = users.where("user_id is not null").select("user_id").distinct(), 0
    if known is not None:
        fresh = fresh.join(known, "user_id", "left_anti")
        start = known.agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]
    fresh = fresh.withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(NUMBERING_PARTS)))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    offsets = fresh.groupBy("part").agg(F.count("*").alias("size")).select("part", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("user_id")) - 1
    numbered = fresh.withColumn("place", place).join(F.broadcast(offsets), "part")
    numbered = numbered.select("user_id", (F.lit(start).cast("long") + F.col("before") + F.col("place")).alias("number"))
    return known.select("user_id", "number").unionByName(numbered) if known is not None else numbered


def daily_bitmaps(user_days: DataFrame, numbers: DataFrame) -> DataFrame:
    """The users of each day (day, bucket, users): a bitmap for every bucket of numbers with a user that day."""
    days = user_days.where("user_id is not null").select("day", "user_id").distinct().join(numbers, "user_id")
    return days.groupBy("day", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("users")
    )


def users_by(bitmaps: DataFrame, period: str) -> DataFrame:
    """Distinct users of each value of the column `period` (period, n)."""
    merged = bitmaps.groupBy(period, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("users")).alias("n"))
    return merged.groupBy(period).agg(F.sum("n").alias("n"))


def active_users(bitmaps: DataFrame, window_days: int = 7) -> DataFrame:
    """Distinct users of each day, of the `window_days` up to it, and of its calendar month.

    Each day up to the last one has a row if anyone came in the days up to it.
    """
    last = F.lit(bitmaps.agg(F.max("day")).first()[0]).cast("date")
    reach = F.sequence("day", F.least(F.date_add("day", window_days - 1), last))
    trailing = users_by(bitmaps.withColumn("dt", F.explode(reach)), "dt")
    monthly = users_by(bitmaps.withColumn("month", F.trunc("day", "month")), "month").withColumnRenamed("n", "month_users")
    daily = users_by(bitmaps, "day").select(F.col("day").alias("dt"), F.col("n").alias("day_users"))
    found = trailing.withColumnRenamed("n", "week_users").withColumn("month", F.trunc("dt", "month"))
    found = found.join(daily, "dt", "left").join(monthly, "month", "left")
    return found.select("dt", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("day_users", "week_users", "month_users")])
