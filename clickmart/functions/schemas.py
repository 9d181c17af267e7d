"""Declared schemas of every table the warehouse reads or writes.

Raw inputs are always read with these schemas so that columns bind by name and
types are fixed up front, never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)
MONEY_TOTAL = DecimalType(38, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LOAD_ID = ("load_id", StringType())

EVENT_COLUMNS = (
    ("event_id", LongType()),
    ("session_id", LongType()),
    ("user_id", LongType()),
    ("event_type", StringType()),
    ("event_timestamp", TimestampType()),
    ("page_url", StringType()),
    ("page_type", StringType()),
    ("device_type", StringType()),
    ("os", StringType()),
    ("browser", StringType()),
    ("ip", StringType()),
    ("utm_source", StringType()),
    ("utm_medium", StringType()),
    ("utm_campaign", StringType()),
    ("properties", StringType()),
    ("product_id", LongType()),
    ("category_id", LongType()),
    ("loaded_at", TimestampType()),
)
RAW_EVENTS = _schema(*EVENT_COLUMNS)
BRONZE_EVENTS = _schema(*EVENT_COLUMNS, ("yyyymm", IntegerType()))
EVENT_QUARANTINE = _schema(*EVENT_COLUMNS, ("reason", StringType()))
#: Stored rows name the delivery that brought them, so that it can be repeated.
STORED_EVENTS = _schema(*EVENT_COLUMNS, LOAD_ID, ("yyyymm", IntegerType()))
STORED_EVENT_QUARANTINE = _schema(*EVENT_COLUMNS, ("reason", StringType()), LOAD_ID)

ORDER_COLUMNS = (
    ("order_id", StringType()),
    ("user_id", StringType()),
    ("order_status", StringType()),
    ("created_at", TimestampType()),
    ("paid_at", TimestampType()),
    ("delivered_at", TimestampType()),
    ("returned_at", TimestampType()),
    ("gross_amount", MONEY),
    ("discount_amount", MONEY),
    ("net_amount", MONEY),
    ("shipping_cost", MONEY),
    ("currency", StringType()),
    ("source_channel", StringType()),
    ("promo_code", StringType()),
    ("loaded_at", TimestampType()),
)
RAW_ORDERS = _schema(*ORDER_COLUMNS)
BRONZE_ORDERS = _schema(*ORDER_COLUMNS, ("yyyymm", IntegerType()))
ORDER_QUARANTINE = _schema(*ORDER_COLUMNS, ("reason", StringType()))
STORED_ORDERS = _schema(*ORDER_COLUMNS, LOAD_ID, ("yyyymm", IntegerType()))
STORED_ORDER_QUARANTINE = _schema(*ORDER_COLUMNS, ("reason", StringType()), LOAD_ID)

CHANNELS = _schema(
    ("channel_name", StringType()),
    ("channel_type", StringType()),
    ("monthly_budget_rub", MONEY),
    ("is_active", BooleanType()),
)
CHANNEL_UPDATES = _schema(
    ("update_id", LongType()),
    ("channel_name", StringType()),
    ("channel_type", StringType()),
    ("monthly_budget_rub", MONEY),
    ("is_active", BooleanType()),
    ("updated_at", TimestampType()),
)

CHANNEL_HISTORY = _schema(
    ("channel_name", StringType()),
    ("channel_type", StringType()),
    ("monthly_budget_rub", MONEY),
    ("valid_from", TimestampType()),
    ("valid_to", TimestampType()),
)

SESSION_COLUMNS = (
    ("session_id", LongType()),
    ("user_id", LongType()),
    ("session_start", TimestampType()),
    ("session_end", TimestampType()),
    ("session_date", DateType()),
    ("duration_seconds", LongType()),
    ("page_views", LongType()),
    ("events_count", LongType()),
    ("products_viewed", LongType()),
    ("add_to_cart_count", LongType()),
    ("is_bounce", BooleanType()),
    ("has_purchase", BooleanType()),
    ("utm_source", StringType()),
    ("utm_medium", StringType()),
    ("device_type", StringType()),
    ("entry_page_type", StringType()),
    ("processed_at", TimestampType()),
)
SESSIONS = _schema(*SESSION_COLUMNS)
SILVER_SESSIONS = _schema(*SESSION_COLUMNS, ("yyyymm", IntegerType()))

VISIT_COLUMNS = (
    ("visitor_id", StringType()),
    ("visit_number", IntegerType()),
    ("visit_start", TimestampType()),
    ("visit_end", TimestampType()),
    ("events_count", LongType()),
    ("sessions_count", LongType()),
    ("has_purchase", BooleanType()),
)
SILVER_VISITS = _schema(*VISIT_COLUMNS, ("yyyymm", IntegerType()))

#: How late the events of a day were loaded, as a sketch that merges into longer periods.
DELAY_STATES = _schema(("day", DateType()), ("events", LongType()), ("delays", BinaryType()), ("yyyymm", IntegerType()))

#: Numbers without gaps for users, and the users of each day as bitmaps over these numbers.
USER_NUMBERS = _schema(("user_id", LongType()), ("number", LongType()))
USER_BITMAPS = _schema(("day", DateType()), ("bucket", LongType()), ("users", BinaryType()), ("yyyymm", IntegerType()))

REVENUE_STATE_COLUMNS = (
    ("revenue_date", DateType()),
    ("channel", StringType()),
    ("orders_count", LongType()),
    ("gmv", MONEY_TOTAL),
    ("nmv", MONEY_TOTAL),
    ("buyers", ArrayType(StringType())),
)
REVENUE_STATES = _schema(*REVENUE_STATE_COLUMNS)
GOLD_REVENUE = _schema(*REVENUE_STATE_COLUMNS, ("yyyymm", IntegerType()))
GOLD_ENRICHED_REVENUE = _schema(
    *REVENUE_STATE_COLUMNS[:4], ("channel_type", StringType()), ("monthly_budget_rub", MONEY), ("yyyymm", IntegerType())
)


def names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]


def sql_columns(schema: StructType) -> str:
    """Column list for a CREATE TABLE statement."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
