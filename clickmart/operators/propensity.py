"""How likely known buyers are to order again soon."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.expressions import ts_lit

HORIZON_DAYS = 30
FEATURES = ["log_orders", "log_recent_orders", "log_days_since_order", "log_recent_sessions"]
#: Score of every buyer when there is no earlier period to learn from.
UNKNOWN = 0.5


def buyer_history(events: DataFrame, orders: DataFrame, at: dt.datetime, days: int) -> DataFrame:
    """What rows loaded before `at` tell about each user who has an order in them.

    Recent means the last `days` days before `at`.
    """
    now, recent = ts_lit(at), ts_lit(at - dt.timedelta(days=days))
    bought = (
        orders.where(F.col("user_id").isNotNull() & (F.col("loaded_at") < now))
        .groupBy("user_id", "order_id")
        .agg(F.min("created_at").alias("created_at"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("orders_before"),
            F.count_if(F.col("created_at") >= recent).alias("recent_orders"),
            F.greatest(F.lit(0), F.unix_seconds(now) - F.unix_seconds(F.max("created_at"))).alias("since"),
        )
    )
    seen = events.where(F.col("user_id").isNotNull() & (F.col("loaded_at") < now) & (F.col("event_timestamp") >= recent))
    seen = seen.groupBy(F.col("user_id").cast("string").alias("user_id")).agg(F.count_distinct("session_id").alias("recent_sessions"))
    return bought.join(seen, "user_id", "left").select(
        "user_id",
        "orders_before",
        F.log1p("orders_before").alias("log_orders"),
        F.log1p("recent_orders").alias("log_recent_orders"),
        F.log1p(F.col("since") / 86_400).alias("log_days_since_order"),
        F.log1p(F.coalesce("recent_sessions", F.lit(0))).alias("log_recent_sessions"),
    )


def order_propensity(events: DataFrame, orders: DataFrame, cutoff: dt.datetime, days: int = HORIZON_DAYS) -> DataFrame:
    """The chance that each buyer known at `cutoff` creates an order in the `days` days after it.

    A logistic regression learns from the `days` days before the cutoff: what
    was known of each buyer when they began, and who ordered in them. Rows
    loaded from the cutoff on are never used, so later loads change no score.
    Without buyers known that early, every score is `UNKNOWN`.
    """
    begin = cutoff - dt.timedelta(days=days)
    known = orders.where(F.col("loaded_at") < ts_lit(cutoff))
    ordered = known.where((F.col("created_at") >= ts_lit(begin)) & (F.col("created_at") < ts_lit(cutoff)))
    ordered = ordered.select("user_id", F.lit(1.0).alias("ordered")).distinct()
    past = buyer_history(events, orders, begin, days).join(ordered, "user_id", "left").fillna(0.0, ["ordered"])
    buyers = buyer_history(events, orders, cutoff, days)
    if past.isEmpty():
        return buyers.select("user_id", "orders_before", F.lit(UNKNOWN).alias("score"))
    regression = LogisticRegression(labelCol="ordered", regParam=0.01)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(past)
    chance = vector_to_array("probability")[1]
    # The last digits depend on how the rows were dealt to tasks.
    return model.transform(buyers).select("user_id", "orders_before", F.round(chance, 6).alias("score"))
