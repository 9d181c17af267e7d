"""Acquisition-channel dimension: upserts, the published lookup, and enrichment.

The dimension has one row per marketing channel. Spark sees its size and
broadcasts it while it is small, else it joins by shuffle.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import schemas


def upsert_channels(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply channel changes: the update with the highest `update_id` per name wins.

    Untouched channels keep their row; names compare exactly (case and white
    space matter); a NULL budget in the winning update becomes 0.00.
    Applying the same updates again changes nothing.
    """
    w = Window.partitionBy("channel_name").orderBy(F.col("update_id").desc())
    winners = (
        updates.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(
            "channel_name",
            "channel_type",
            F.coalesce(F.col("monthly_budget_rub"), F.lit(0).cast(schemas.MONEY)).cast(schemas.MONEY).alias(
                "monthly_budget_rub"
            ),
            F.col("is_active").cast("boolean").alias("is_active"),
        )
    )
    kept = current.join(winners.select("channel_name"), "channel_name", "left_anti")
    return kept.select(*schemas.names(schemas.CHANNELS)).unionByName(winners)


def channel_lookup(channels: DataFrame) -> DataFrame:
    """The published dictionary: name to type and monthly budget; `is_active` is not exposed."""
    return channels.select("channel_name", "channel_type", "monthly_budget_rub")


def enrich_channels(df: DataFrame, lookup: DataFrame, on: str | Column, prefix_cols: bool = False) -> DataFrame:
    """Add `channel_type` and `monthly_budget_rub` by exact name; a miss gives '' and 0.00.

    A left join on one key against a dimension with unique names, so no row
    of `df` is added or lost.
    """
    key = F.col(on) if isinstance(on, str) else on
    dim = channel_lookup(lookup).withColumnRenamed("channel_name", "_channel_name")
    joined = df.join(dim, key == F.col("_channel_name"), "left")
    return joined.drop("_channel_name").withColumns(
        {
            "channel_type": F.coalesce(F.col("channel_type"), F.lit("")),
            "monthly_budget_rub": F.coalesce(F.col("monthly_budget_rub"), F.lit(0).cast(schemas.MONEY)).cast(
                schemas.MONEY
            ),
        }
    )


def channel_history(current: DataFrame, updates: DataFrame) -> DataFrame:
    """The terms of each channel over time: one row for each period in which they were valid.

    A period goes from `valid_from` up to `valid_to`, without it; NULL means
    from the beginning, or still valid. `current` holds from the beginning. Of
    the updates made so far, the one with the highest `update_id` counts, so
    one that arrives late in the wrong order opens no period.
    """
    channel = Window.partitionBy("channel_name")
    so_far = F.max("update_id").over(channel.orderBy("updated_at"))  # updates of the same time included
    budget = F.coalesce("monthly_budget_rub", F.lit(0).cast(schemas.MONEY)).cast(schemas.MONEY).alias("monthly_budget_rub")
    changes = updates.withColumn("_highest", so_far).where("update_id = _highest")
    terms = changes.select("channel_name", "channel_type", budget, F.col("updated_at").alias("valid_from")).unionByName(
        current.select("channel_name", "channel_type", budget, F.lit(None).cast("timestamp").alias("valid_from"))
    )
    return terms.withColumn("valid_to", F.lead("valid_from").over(channel.orderBy("valid_from")))


def channel_terms(df: DataFrame, history: DataFrame, channel: str, at: str) -> DataFrame:
    """Add the `channel_type` and `monthly_budget_rub` valid at the time `at`; an unknown channel gives '' and 0.00.

    Periods of a channel do not overlap, so no row of `df` is added or lost.
    """
    valid = (F.col("valid_from").isNull() | (F.col(at) >= F.col("valid_from"))) & (
        F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to"))
    )
    joined = df.join(history, (F.col(channel) == F.col("channel_name")) & valid, "left")
    return joined.select(
        *df.columns,
        F.coalesce("channel_type", F.lit("")).alias("channel_type"),
        F.coalesce("monthly_budget_rub", F.lit(0).cast(schemas.MONEY)).cast(schemas.MONEY).alias("monthly_budget_rub"),
    )


class ChannelDictionary:
    """A reloading view of the channel lookup, like a dictionary with a lifetime.

    `current()` re-reads the dimension through `loader` when the cached copy
    is older than `lifetime_seconds`, so readers see a changed dimension
    within that time. The cached DataFrame is the small published lookup.
    """

    def __init__(self, loader: Callable[[], DataFrame], lifetime_seconds: float = 60.0):
        self._loader = loader
        self._lifetime = lifetime_seconds
        self._loaded_at = float("-inf")
        self._lookup: DataFrame | None = None

    def current(self) -> DataFrame:
        now = time.monotonic()
        if self._lookup is None or now - self._loaded_at >= self._lifetime:
            if self._lookup is not None:
                self._lookup.unpersist()
            self._lookup = channel_lookup(self._loader()).cache()
            self._lookup.count()
            self._loaded_at = now
        return self._lookup
