"""What acquisition channels add to customers' journeys, from their first touch to a purchase or to nothing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.operators.customers import customer_touches

CONTRIBUTION = "channel string, journeys long, removal_effect double, contribution double"


def journey_steps(touches: DataFrame, purchases: DataFrame) -> DataFrame:
    """How often journeys go from one place to the next: (source, target, sold, steps, journeys).

    `touches` has user_id, at, session_id and channel; `purchases` user_id and
    at. Each purchase ends a journey of the touches since the purchase before
    it. A null source is the start, a null target the end, with `sold` telling
    which one. `journeys` counts the journeys that reach the target for the first
    time by this step.
    """
    rows = touches.withColumn("bought", F.lit(0)).unionByName(
        purchases.select("user_id", "at", F.lit(1).alias("bought")), allowMissingColumns=True
    )
    in_time = Window.partitionBy("user_id").orderBy("at", "bought", "session_id")
    rows = rows.select(
        "user_id", "at", "bought", "session_id", "channel",
        F.lag("channel").over(in_time).alias("source"),  # null after a purchase too
        F.lead("at").over(in_time).isNull().alias("is_last"),
        F.sum("bought").over(in_time).alias("journey"),
    )
    # A user's rows are together already, so this window only sorts them again.
    in_journey = Window.partitionBy("user_id", "journey", "bought", "channel").orderBy("at", "session_id")
    rows = rows.withColumn("is_new", (F.row_number().over(in_journey) == 1) & (F.col("bought") == 0))
    step = F.struct("source", F.col("channel").alias("target"), (F.col("bought") == 1).alias("sold"), "is_new")
    lost = F.struct(F.col("channel").alias("source"), F.lit(None).cast("string").alias("target"), F.lit(False).alias("sold"), F.lit(False).alias("is_new"))
    ends_lost = F.col("is_last") & (F.col("bought") == 0)
    return (
        rows.where("bought = 0 or source is not null")
        .select(F.inline(F.when(ends_lost, F.array(step, lost)).otherwise(F.array(step))))
        .groupBy("source", "target", "sold")
        .agg(F.count("*").alias("steps"), F.count_if("is_new").alias("journeys"))
    )


def removal_effects(steps: DataFrame) -> DataFrame:
    """Each channel's journeys, and the part of all sales that would be lost if every step into it led nowhere.

    Journeys are read as a Markov chain. Without a channel, those sales are
    gone whose path meets it: the chance to meet it at all, times the chance of
    a sale from there. Both follow from the expected visits between channels,
    one matrix inverse for all channels together. The chain has a row for each
    two channels that follow each other, however many customers there are.
    """

    def solve(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for table in tables for row in table.to_pylist()]
        names = sorted({row["target"] for row in rows if row["target"] is not None})
        place = {name: i for i, name in enumerate(names)}
        n = len(names)
        counts = np.zeros((n + 1, n + 2))  # the last row is the start; the last columns are sold and lost
        journeys = [0] * n
        for row in rows:
            target = place.get(row["target"], n if row["sold"] else n + 1)
            counts[place.get(row["source"], n), target] += row["steps"]
            if target < n:
                journeys[target] += row["journeys"]
        if not n:
            return
        chance = counts / counts.sum(1, keepdims=True)
        visits = np.linalg.inv(np.eye(n) - chance[:n, :n])
        sold = visits @ chance[:n, n]
        met = chance[n, :n] @ visits / visits.diagonal()
        total = chance[n, :n] @ sold
        effect = met * sold / total if total > 0 else [None] * n
        share = effect / effect.sum() if total > 0 else [None] * n
        columns = [pa.array(names), pa.array(journeys, pa.int64()), pa.array(effect, pa.float64()), pa.array(share, pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, ["channel", "journeys", "removal_effect", "contribution"])

    return steps.repartition(1).mapInArrow(solve, CONTRIBUTION)


def channel_contribution(orders: DataFrame, events: DataFrame, sessions: DataFrame) -> DataFrame:
    """The part of each channel in the journeys that lead to purchases, which sums to 1 over all channels.

    Pass the current state of orders, deduplicated events and the sessions built from them.
    """
    touches = customer_touches(events, sessions).withColumnRenamed("utm_source", "channel")
    purchases = orders.where("user_id is not null and paid_at is not null").select("user_id", F.col("paid_at").alias("at"))
    return removal_effects(journey_steps(touches, purchases))
