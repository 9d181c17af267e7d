"""Assign records to shards of nearly equal size by sampled splitters.

Keys drawn with a chance in proportion to record size give the borders of
ranges. Exact counts then show which ranges came out too large for one task;
those are cut again by splitters of their own. Running totals over the ranges
place every record in one ordered line, which is cut into equal shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.texts import stored

SHARDS = 24
MAX_RANGE_ROWS = 50_000
CUTS = 64
SAMPLES_PER_CUT = 40
MAX_BROADCAST_RANGES = 20_000


def borders(records: DataFrame, overfull: DataFrame) -> DataFrame:
    """(range, borders): for each overfull range, places that cut it into `CUTS` parts of similar size."""
    luck = F.pmod(F.xxhash64("place"), F.lit(1 << 30)) / (1 << 30)
    chance = F.col("size") * (CUTS * SAMPLES_PER_CUT) / F.col("range_size")
    drawn = records.select("range", "place", "size").join(overfull, "range").where(luck < chance)
    part = F.ntile(CUTS).over(Window.partitionBy("range").orderBy("place"))
    lasts = drawn.withColumn("part", part).groupBy("range", "part").agg(F.max("place").alias("last"))
    return lasts.groupBy("range").agg(F.collect_list("last").alias("borders"))


def ranged(records: DataFrame) -> DataFrame:
    """`records` with `range`, a number that follows the order of `place` and holds few enough rows for one task."""
    records = records.withColumn("range", F.lit(0).cast("long"))
    while True:
        sizes = records.groupBy("range").agg(F.count("*").alias("rows"), F.sum("size").alias("range_size"))
        overfull = stored(sizes.where(F.col("rows") > MAX_RANGE_ROWS).select("range", "range_size"), "overfull")
        if not (n := overfull.count()):
            return records
        # Until there are many ranges, each holds too much of the table for a shuffled join.
        sized = F.broadcast if n <= MAX_BROADCAST_RANGES else lambda df: df
        cut = stored(borders(records, sized(overfull)), "borders")
        below = F.size(F.filter("borders", lambda border: border < F.col("place")))
        number = F.col("range") * (CUTS + 1) + F.coalesce(below, F.lit(0))
        records = stored(records.join(sized(cut), "range", "left").withColumn("range", number).drop("borders"), "ranges")


def assign_shards(records: DataFrame, key: str, size: str, shards: int = SHARDS) -> DataFrame:
    """`records` with `shard`, from 0 to `shards` - 1, and `slot`, the place in the shard, from 0 without gaps.

    Shards follow the order of the key, and their total sizes differ by no
    more than the largest record. Rows of one key are ordered by chance, so
    a key with a large part of the table is cut like any other.

    A null key comes first, and a size that is null or under 1 counts as 1. Columns that are
    already called shard or slot are replaced. No rows give no rows.
    """
    kept = [c for c in records.columns if c not in ("shard", "slot")]
    placed = records.select(
        F.struct(*kept).alias("row"),
        F.struct(F.col(key).alias("key"), F.xxhash64(F.monotonically_increasing_id()).alias("luck")).alias("place"),
        F.greatest(F.col(size), F.lit(1)).cast("long").alias("size"),
    )
    placed = ranged(stored(placed, "records"))

    in_order = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    totals = placed.groupBy("range").agg(F.count("*").alias("rows"), F.sum("size").alias("range_size"))
    bases = totals.select(
        "range",
        F.coalesce(F.sum("range_size").over(in_order), F.lit(0)).alias("size_before"),
        F.coalesce(F.sum("rows").over(in_order), F.lit(0)).alias("rows_before"),
        F.sum("range_size").over(Window.partitionBy()).alias("total"),
    )
    in_range = Window.partitionBy("range").orderBy("place")
    middle = F.col("size_before") + F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    lined = placed.join(bases, "range").select(
        "row",
        F.floor(middle * shards / F.col("total")).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(in_range) - 1).alias("line"),
    )
    lined = stored(lined, "line")
    firsts = lined.groupBy("shard").agg(F.min("line").alias("first"))
    return lined.join(F.broadcast(firsts), "shard").select(
        "row.*", "shard", (F.col("line") - F.col("first")).alias("slot")
    )  # `firsts` has a row for each shard
