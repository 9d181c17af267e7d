"""Buyer cohorts by month of first qualifying payment, and the retention matrix.

Qualifying order rows (status exactly 'paid' or 'delivered', known buyer,
known payment time) are first reduced to one row per (buyer, pay month) with
partial aggregation, so a buyer with a large share of all orders costs one
row per month. The cohort month is then a window minimum over those few rows
per buyer, so the raw orders are scanned and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import schemas
from clickmart.functions.expressions import month_index, percent, utc_date

MAX_MONTHS = 12


def qualifying_orders(orders: DataFrame) -> DataFrame:
    return orders.where(
        F.col("order_status").isin("paid", "delivered")
        & F.col("user_id").isNotNull()
        & F.col("paid_at").isNotNull()
    ).withColumn("pay_date", F.trunc(utc_date("paid_at"), "month"))


def user_monthly_spend(orders: DataFrame) -> DataFrame:
    """Per (buyer, first day of pay month): the sum of `gross_amount`."""
    return (
        qualifying_orders(orders)
        .groupBy("user_id", "pay_date")
        .agg(F.sum("gross_amount").cast(schemas.MONEY_SUM).alias("amount"))
    )


def assign_cohorts(orders: DataFrame) -> DataFrame:
    """Per buyer: `first_pay`, the first day of the month of the earliest qualifying payment."""
    return user_monthly_spend(orders).groupBy("user_id").agg(F.min("pay_date").alias("first_pay"))


def _months_with_cohort(orders: DataFrame) -> DataFrame:
    spend = user_monthly_spend(orders)
    first = F.min("pay_date").over(Window.partitionBy("user_id"))
    return spend.withColumn("first_pay", first).withColumn(
        "month_number", (month_index("pay_date") - month_index("first_pay")).cast("int")
    )


def cohort_activity(orders: DataFrame, max_months: int = MAX_MONTHS) -> DataFrame:
    """One (buyer, month_number) row per pay month, 0 to `max_months` months after the cohort."""
    return _cohort_months(orders, max_months).select("user_id", "month_number")


def _cohort_months(orders: DataFrame, max_months: int) -> DataFrame:
    return _months_with_cohort(orders).where(F.col("month_number").between(0, max_months))


def retention_matrix(orders: DataFrame, max_months: int = MAX_MONTHS) -> DataFrame:
    """Per (cohort month, month_number): active buyers, cohort size, retention percent."""
    active = (
        _cohort_months(orders, max_months)
        .groupBy(F.col("first_pay").alias("cohort_month"), "month_number")
        .agg(F.count(F.lit(1)).cast("long").alias("active_users"))
    )
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_month")
    )
    with_size = active.withColumn("cohort_size", size.cast("long"))
    return with_size.select(
        "cohort_month",
        "month_number",
        "active_users",
        "cohort_size",
        percent(F.col("active_users"), F.col("cohort_size")).alias("retention_pct"),
    )


def retention_matrix_wide(orders: DataFrame, max_months: int = MAX_MONTHS) -> DataFrame:
    """One row per cohort month: cohort size and retention percent m0..m12 as columns."""
    months = list(range(max_months + 1))
    wide = (
        retention_matrix(orders, max_months)
        .groupBy("cohort_month", "cohort_size")
        .pivot("month_number", months)
        .agg(F.first("retention_pct"))
    )
    return wide.select(
        "cohort_month",
        "cohort_size",
        *[F.col(str(m)).cast("double").alias(f"m{m}") for m in months],
    )
