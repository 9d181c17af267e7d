"""Customer views that join the clickstream with orders: profiles, attribution, lifetime value, related products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import schemas
from clickmart.functions.expressions import month_index, utc_date
from clickmart.operators.cohorts import assign_cohorts
from clickmart.operators.revenue import delivered_rows


def customer_profiles(events: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per user with visits or purchases; the side without rows gives zeros and NULLs.

    Pass deduplicated events and orders. Visits count distinct sessions, and
    purchases are the delivered orders of the revenue mart.
    """
    visits = (
        events.where(F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").cast("string").alias("user_id"))
        .agg(
            F.count_distinct("session_id").alias("sessions"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )
    purchases = (
        delivered_rows(orders)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            F.sum("gross_amount").cast(schemas.MONEY_TOTAL).alias("gmv"),
            F.min("paid_at").alias("first_order"),
            F.max("paid_at").alias("last_order"),
            F.min(F.struct("paid_at", "order_id", "source_channel"))["source_channel"].alias("first_channel"),
        )
    )
    return visits.join(purchases, "user_id", "full").select(
        "user_id",
        F.coalesce("sessions", F.lit(0).cast("long")).alias("sessions"),
        "first_seen",
        "last_seen",
        F.coalesce("orders_count", F.lit(0).cast("long")).alias("orders_count"),
        F.coalesce("gmv", F.lit(0).cast(schemas.MONEY_TOTAL)).alias("gmv"),
        "first_order",
        "last_order",
        "first_channel",
    )


def customer_touches(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """The tagged sessions of each user (user_id, at, session_id, utm_source); a session belongs to every user seen in it."""
    owners = events.where(F.col("user_id").isNotNull()).select("session_id", F.col("user_id").cast("string").alias("user_id")).distinct()
    tagged = sessions.where(F.col("utm_source") != "").select("session_id", F.col("session_start").alias("at"), "utm_source")
    return tagged.join(owners, "session_id").select("user_id", "at", "session_id", "utm_source")


def attribute_orders(orders: DataFrame, events: DataFrame, sessions: DataFrame) -> DataFrame:
    """The channel of the buyer's last tagged session before payment, beside the one that the order names.

    Touches and orders of a user are put in one order of time and each order
    takes the last touch before it, so a buyer with many of both costs a sort,
    not all their pairs.
    """
    touches = customer_touches(events, sessions).select("user_id", "at", F.struct("session_id", "utm_source").alias("touch"))
    known = F.col("user_id").isNotNull() & F.col("paid_at").isNotNull()
    order = F.struct("order_id", "source_channel").alias("order")
    both = touches.withColumn("order", F.lit(None).cast("struct<order_id:string,source_channel:string>")).unionByName(
        orders.where(known).select("user_id", F.col("paid_at").alias("at"), order), allowMissingColumns=True
    )
    so_far = Window.partitionBy("user_id").orderBy("at", F.col("order").isNotNull(), "touch.session_id")
    attributed = both.withColumn("last", F.last("touch", ignorenulls=True).over(so_far)).where(F.col("order").isNotNull())
    return attributed.select(
        "order.*", F.col("last.session_id").alias("touch_session_id"), F.col("last.utm_source").alias("attributed_channel")
    ).unionByName(orders.where(~known).select("order_id", "source_channel"), allowMissingColumns=True)


def cohort_revenue(orders: DataFrame, months: int = 12) -> DataFrame:
    """Revenue of each cohort by months since its first payment, and what a member has brought so far."""
    cohorts = assign_cohorts(orders).select("user_id", F.col("first_pay").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    number = month_index("pay_month") - month_index("cohort_month")
    monthly = (
        delivered_rows(orders)
        .groupBy("user_id", F.trunc(utc_date("paid_at"), "month").alias("pay_month"))
        .agg(F.sum("gross_amount").alias("gmv"))
        .join(cohorts, "user_id")
        .groupBy("cohort_month", number.cast("int").alias("month_number"))
        .agg(F.sum("gmv").cast(schemas.MONEY_TOTAL).alias("gmv"))
        .where(F.col("month_number").between(0, months))
    )
    so_far = Window.partitionBy("cohort_month").orderBy("month_number")
    return (
        monthly.withColumn("cumulative_gmv", F.sum("gmv").over(so_far).cast(schemas.MONEY_TOTAL))
        .join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "month_number",
            "cohort_size",
            "gmv",
            "cumulative_gmv",
            (F.col("cumulative_gmv").cast("double") / F.col("cohort_size")).alias("ltv"),
        )
    )


def open_carts(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Users who put products in the cart and bought nothing since, with these products and the last time.

    Pass deduplicated events and the current state of orders. Any purchase, seen
    in the app or as an order, settles all that was in the cart until then. So a
    user's last purchase decides, and of each product only the last time counts.
    """
    users = events.where("user_id is not null").withColumn("buyer", F.col("user_id").cast("string"))
    carts = users.where("event_type = 'add_to_cart'").groupBy("user_id", "buyer", "product_id").agg(F.max("event_timestamp").alias("at"))
    bought = users.where("event_type = 'purchase'").select("buyer", F.col("event_timestamp").alias("bought_at"))
    bought = bought.unionByName(orders.where("user_id is not null").select(F.col("user_id").alias("buyer"), F.col("created_at").alias("bought_at")))
    last = bought.groupBy("buyer").agg(F.max("bought_at").alias("bought_at"))
    still_open = carts.join(last, "buyer", "left").where(F.col("bought_at").isNull() | (F.col("at") > F.col("bought_at")))
    return still_open.groupBy("user_id").agg(
        F.sort_array(F.collect_set("product_id")).alias("products"), F.max("at").alias("last_added_at")
    )


def product_pairs(views: DataFrame, block: int) -> DataFrame:
    """Each two products of a session once (product_id, related_id), for distinct `views` (session_id, product_id).

    The products of a long session are dealt to blocks of about `block`, and
    every two blocks are paired in a place of their own, so no task gets all
    pairs of a session.
    """
    sizes = views.groupBy("session_id").agg(F.count("*").alias("size")).where(F.col("size") > block)
    dealt = views.join(sizes, "session_id", "left").withColumn("blocks", F.coalesce(F.ceil(F.col("size") / block), F.lit(1)).cast("int"))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    one = dealt.select("session_id", "product_id", F.col("own").alias("a"), F.col("other").alias("b"))
    two = dealt.select("session_id", F.col("product_id").alias("related_id"), F.col("other").alias("a"), F.col("own").alias("b"))
    return one.join(two, ["session_id", "a", "b"]).where("product_id < related_id").select("product_id", "related_id")


def related_products(events: DataFrame, k: int = 10, block: int = 500) -> DataFrame:
    """The `k` products most often viewed in the same sessions as each product.

    Views are distinct per session before pairs are formed, and each pair is
    counted once and then given in both directions; see `product_pairs` for `block`.
    """
    views = events.where((F.col("event_type") == "product_view") & F.col("product_id").isNotNull())
    pairs = product_pairs(views.select("session_id", "product_id").distinct(), block)
    pairs = pairs.groupBy("product_id", "related_id").agg(F.count(F.lit(1)).alias("sessions_together"))
    mirrored = pairs.select(F.col("related_id").alias("product_id"), F.col("product_id").alias("related_id"), "sessions_together")
    best = Window.partitionBy("product_id").orderBy(F.col("sessions_together").desc(), "related_id")
    return pairs.unionByName(mirrored).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
