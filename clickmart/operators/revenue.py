"""Gold daily revenue mart: mergeable per-day, per-channel states of delivered orders.

A state row holds an order count, GMV and NMV sums and the buyers seen, so
states from separate loads fold into the same answer as one load over all
rows. Buyers are kept either exactly (a sorted array of distinct ids) or as
an HLL sketch (`hll_sketch_agg`, lgConfigK 14) that merges with
`hll_union_agg`, which keeps a state row a few KB however many buyers it has.

Distinct buyers are found by grouping on (day, channel, user) first, so the
distinct work is spread over the whole cluster and the per-key collect sees
each buyer once; counts and sums aggregate partially before every shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import schemas
from clickmart.functions.expressions import percent, ratio_even, utc_date, yyyymm

KEY = ("revenue_date", "channel")
HLL_LG_K = 14


def delivered_rows(orders: DataFrame) -> DataFrame:
    """Orders counted as revenue: status exactly 'delivered' with a payment time."""
    return (
        orders.where((F.col("order_status") == "delivered") & F.col("paid_at").isNotNull())
        .withColumn("revenue_date", utc_date("paid_at"))
        .withColumn("channel", F.col("source_channel"))
    )


def daily_revenue(orders: DataFrame, buyers: bool = True) -> DataFrame:
    """Delivered orders, GMV and NMV per day and channel, and how many buyers, straight from orders.

    Gives what merged states give, without holding buyers in arrays.
    """
    distinct = [F.count_distinct("user_id").alias("unique_buyers")] if buyers else []
    return (
        delivered_rows(orders)
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).cast("long").alias("orders_count"),
            F.sum("gross_amount").cast(schemas.MONEY_TOTAL).alias("gmv"),
            F.sum("net_amount").cast(schemas.MONEY_TOTAL).alias("nmv"),
            *distinct,
        )
    )


def revenue_states(orders: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Exact mergeable states per (revenue_date, channel, *extra_keys)."""
    keys = [*KEY, *extra_keys]
    per_buyer = delivered_rows(orders).groupBy(*keys, "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("gross_amount").alias("gross"),
        F.sum("net_amount").alias("net"),
    )
    states = per_buyer.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("orders_count"),
        F.sum("gross").cast(schemas.MONEY_TOTAL).alias("gmv"),
        F.sum("net").cast(schemas.MONEY_TOTAL).alias("nmv"),
        F.sort_array(F.collect_list("user_id")).alias("buyers"),
    )
    return states.select(*keys, "orders_count", "gmv", "nmv", "buyers")


def revenue_sketch_states(orders: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Mergeable states with buyers as an HLL sketch instead of an id array."""
    keys = [*KEY, *extra_keys]
    return (
        delivered_rows(orders)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).cast("long").alias("orders_count"),
            F.sum("gross_amount").cast(schemas.MONEY_TOTAL).alias("gmv"),
            F.sum("net_amount").cast(schemas.MONEY_TOTAL).alias("nmv"),
            F.hll_sketch_agg(F.col("user_id"), HLL_LG_K).alias("buyers_sketch"),
        )
    )


def compact_revenue_states(states: DataFrame) -> DataFrame:
    """Fold several state rows per (revenue_date, channel) into one, still mergeable.

    Counts and sums add; buyer arrays union. Folding twice changes nothing.
    """
    sums = states.groupBy(*KEY).agg(
        F.sum("orders_count").cast("long").alias("orders_count"),
        F.sum("gmv").cast(schemas.MONEY_TOTAL).alias("gmv"),
        F.sum("nmv").cast(schemas.MONEY_TOTAL).alias("nmv"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("buyers")))).alias("buyers"),
    )
    return sums.select(*schemas.names(schemas.REVENUE_STATES))


def compact_sketch_states(states: DataFrame) -> DataFrame:
    """Fold sketch states per key; sketches union with `hll_union_agg`."""
    return states.groupBy(*KEY).agg(
        F.sum("orders_count").cast("long").alias("orders_count"),
        F.sum("gmv").cast(schemas.MONEY_TOTAL).alias("gmv"),
        F.sum("nmv").cast(schemas.MONEY_TOTAL).alias("nmv"),
        F.hll_union_agg("buyers_sketch").alias("buyers_sketch"),
    )


def _finish_report(merged: DataFrame, buyers: object) -> DataFrame:
    aov = ratio_even(F.col("gmv"), F.col("orders_count"), 2)
    return merged.select(
        "revenue_date",
        "channel",
        "orders_count",
        "gmv",
        buyers.alias("unique_buyers"),
        aov.alias("avg_order_value"),
    )


def revenue_report_from_orders(orders: DataFrame, limit: int | None = None) -> DataFrame:
    """The daily revenue report without a stored mart, in date then channel order."""
    report = _finish_report(daily_revenue(orders), F.col("unique_buyers")).orderBy(*KEY)
    return report.limit(limit) if limit is not None else report


def revenue_report(states: DataFrame, limit: int | None = None) -> DataFrame:
    """Merged daily revenue per channel, in date then channel order.

    `avg_order_value` is merged GMV over merged count, never a mean of means;
    `limit` keeps the first rows of that order.
    """
    merged = compact_revenue_states(states)
    report = _finish_report(merged, F.size("buyers").cast("long")).orderBy(*KEY)
    return report.limit(limit) if limit is not None else report


def revenue_report_from_sketches(states: DataFrame, limit: int | None = None) -> DataFrame:
    """The report over sketch states: distinct buyers are HLL estimates."""
    merged = compact_sketch_states(states)
    estimate = F.hll_sketch_estimate("buyers_sketch").cast("long")
    report = _finish_report(merged, estimate).orderBy(*KEY)
    return report.limit(limit) if limit is not None else report


def net_revenue(orders: DataFrame) -> DataFrame:
    """GMV and NMV (net of discounts) per day and channel."""
    return daily_revenue(orders, buyers=False).select("revenue_date", "channel", "gmv", "nmv")


def return_rate(orders: DataFrame) -> DataFrame:
    """Share of delivered orders that also have a returned row, per month of delivery and channel.

    An order counts once, in the month and channel of its earliest delivery.
    """
    delivered = F.when(
        (F.col("order_status") == "delivered") & F.col("delivered_at").isNotNull(),
        F.struct("delivered_at", "source_channel"),
    )
    per_order = orders.groupBy("order_id").agg(
        F.min(delivered).alias("delivery"), F.bool_or(F.col("order_status") == "returned").alias("returned")
    )
    month = F.trunc(utc_date("delivery.delivered_at"), "month")
    return (
        per_order.where(F.col("delivery").isNotNull())
        .groupBy(month.alias("delivery_month"), F.col("delivery.source_channel").alias("channel"))
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if("returned").alias("returned_orders"))
        .withColumn("return_rate", F.col("returned_orders") / F.col("delivered_orders"))
    )


def with_revenue_month(states: DataFrame) -> DataFrame:
    return states.withColumn("yyyymm", yyyymm("revenue_date"))


def order_status_mix(current_orders: DataFrame) -> DataFrame:
    """Per created month and current status: orders and their percent of the month's orders.

    `current_orders` holds one row per order (its most recently loaded row).
    The month total is a window over the few status rows of each month.
    """
    per_status = current_orders.groupBy(
        F.trunc(utc_date("created_at"), "month").alias("created_month"), "order_status"
    ).agg(F.count(F.lit(1)).cast("long").alias("orders"))
    total = F.sum("orders").over(Window.partitionBy("created_month"))
    return per_status.select(
        "created_month", "order_status", "orders", percent(F.col("orders"), total).alias("share_pct")
    )


def channel_budget_efficiency(states: DataFrame, channel_dim: DataFrame) -> DataFrame:
    """Per revenue month and channel: orders, GMV, the channel's monthly budget and GMV per budget rouble.

    Mart states are folded per day first, then summed per month; the budget
    comes from the channel dimension by exact name (0.00 when unknown), and
    `gmv_per_budget_rub` is NULL when the budget is 0.
    """
    from clickmart.operators import channels

    monthly = compact_revenue_states(states).groupBy(
        F.trunc("revenue_date", "month").alias("revenue_month"), "channel"
    ).agg(
        F.sum("orders_count").cast("long").alias("orders_count"),
        F.sum("gmv").cast(schemas.MONEY_TOTAL).alias("gmv"),
    )
    enriched = channels.enrich_channels(monthly, channel_dim, "channel")
    cents = (F.col("gmv") * F.lit(100)).cast("decimal(38,0)")
    budget_cents = (F.col("monthly_budget_rub") * F.lit(100)).cast("decimal(38,0)")
    return enriched.select(
        "revenue_month",
        "channel",
        "orders_count",
        "gmv",
        "monthly_budget_rub",
        ratio_even(cents, budget_cents, 2).alias("gmv_per_budget_rub"),
    )
