"""Entry points over a folder of raw tables: each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` holds `raw_app_events`, `raw_orders`, `dim_channels` and
`channel_updates` as Parquet. Reports are lazy DataFrames over the raw input;
jobs that write tables do so in a fresh warehouse under the session's shared
folder (`spark.checkpoint.dir`, else the SQL warehouse dir) and return the
written table as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions import schemas
from clickmart.functions.expressions import DEFAULT_AS_OF, as_utc, ts_lit
from clickmart.operators import audience, channels, cohorts, customers, dedup, engagement, ingest, journeys, propensity, quality, revenue, sessions, user_bitmaps
from clickmart.operators import visits as visit_ops
from clickmart.plans import erasure, increments, jobs
from clickmart.sources import raw
from clickmart.sources.warehouse import Warehouse

DEFAULT_CUTOFF = dt.datetime(2026, 8, 31, tzinfo=dt.timezone.utc)
DEFAULT_ERASED = ("42", "500", "1000")
PROPENSITY_CUTOFF = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)


# Shared lazy inputs ------------------------------------------------------------------------

def accepted_events(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ingest.accept_events(raw.raw_events(spark, data_dir), as_utc(as_of))


def accepted_orders(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ingest.accept_orders(raw.raw_orders(spark, data_dir), as_utc(as_of))


def latest_events(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, needed=None) -> DataFrame:
    return dedup.events_latest(accepted_events(spark, data_dir, as_of), needed)


def latest_orders(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dedup.orders_latest(accepted_orders(spark, data_dir, as_of))


def session_facts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return sessions.build_sessions(latest_events(spark, data_dir, as_of, sessions.SESSION_COLUMNS))


def visits(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Session facts without first-touch values, which reads far fewer columns."""
    return sessions.build_sessions(latest_events(spark, data_dir, as_of, sessions.VISIT_COLUMNS), first_touch=())


def current_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.upsert_channels(raw.dim_channels(spark, data_dir), raw.channel_updates(spark, data_dir))


def mart_states(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return revenue.revenue_states(latest_orders(spark, data_dir, as_of))


# Bronze ------------------------------------------------------------------------------------

def _bronze_events_run(spark: SparkSession, data_dir: str, as_of) -> Warehouse:
    wh = Warehouse.fresh(spark, "bronze-events")
    jobs.load_bronze_events(wh, raw.raw_events(spark, data_dir), as_utc(as_of))
    return wh


def _bronze_orders_run(spark: SparkSession, data_dir: str, as_of) -> Warehouse:
    wh = Warehouse.fresh(spark, "bronze-orders")
    jobs.load_bronze_orders(wh, raw.raw_orders(spark, data_dir), as_utc(as_of))
    return wh


def run_load_bronze_events(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load raw events to the bronze table and return the stored rows."""
    wh = _bronze_events_run(spark, data_dir, as_of)
    return jobs.bronze_events(wh)


def run_quarantine_bronze_events(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Store the raw events that cannot be loaded and return them."""
    wh = Warehouse.fresh(spark, "bronze-events")
    jobs.quarantine_bronze_events(wh, raw.raw_events(spark, data_dir))
    return wh.read(jobs.BRONZE, jobs.EVENTS_QUARANTINE).select(*schemas.names(schemas.EVENT_QUARANTINE))


def run_load_bronze_orders(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load raw orders to the bronze table and return the stored rows."""
    wh = _bronze_orders_run(spark, data_dir, as_of)
    return jobs.bronze_orders(wh)


def run_quarantine_bronze_orders(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Store the raw orders that cannot be loaded and return them."""
    wh = Warehouse.fresh(spark, "bronze-orders")
    jobs.quarantine_bronze_orders(wh, raw.raw_orders(spark, data_dir))
    return wh.read(jobs.BRONZE, jobs.ORDERS_QUARANTINE).select(*schemas.names(schemas.ORDER_QUARANTINE))


def run_events_latest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Newest delivery of each bronze event."""
    return latest_events(spark, data_dir, as_of).select(*schemas.names(schemas.RAW_EVENTS))


def run_orders_latest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Newest delivery of each order status row."""
    return latest_orders(spark, data_dir, as_of).select(*schemas.names(schemas.RAW_ORDERS))


def run_order_current_state(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Most recently loaded row of each order."""
    rows = dedup.order_current_state(accepted_orders(spark, data_dir, as_of))
    return rows.select(*schemas.names(schemas.RAW_ORDERS))


def run_compact_bronze_events(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load raw events to bronze, compact the table in place, and return its content."""
    wh = _bronze_events_run(spark, data_dir, as_of)
    jobs.compact_bronze_events(wh)
    return jobs.bronze_events(wh)


# Silver ------------------------------------------------------------------------------------

def run_assign_session_keys(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bucketed session key of every accepted event."""
    return sessions.assign_session_keys(accepted_events(spark, data_dir, as_of))


def run_build_sessions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the session fact table from bronze and return it as stored."""
    wh = _bronze_events_run(spark, data_dir, as_of)
    jobs.build_session_table(wh, jobs.bronze_events(wh))
    return wh.read(jobs.SILVER, jobs.SESSIONS_TABLE).select(*schemas.names(schemas.SESSIONS))


def run_session_fragments(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sessions as each load batch alone produces them."""
    return sessions.session_fragments(accepted_events(spark, data_dir, as_of))


def run_sessions_latest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Newest session fragment per session date and session id."""
    return sessions.sessions_latest(run_session_fragments(spark, data_dir, as_of))


def run_upsert_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply channel updates, write the dimension, and return it as stored."""
    wh = Warehouse.fresh(spark, "channels")
    jobs.publish_channels(wh, raw.dim_channels(spark, data_dir), raw.channel_updates(spark, data_dir))
    return wh.read(jobs.SILVER, jobs.CHANNELS_TABLE)


def run_channel_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the channel dictionary and return it as stored."""
    wh = Warehouse.fresh(spark, "channels")
    jobs.publish_channels(wh, raw.dim_channels(spark, data_dir), raw.channel_updates(spark, data_dir))
    return wh.read(jobs.GOLD, jobs.LOOKUP_TABLE)


def run_enrich_session_channels(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sessions with the type and budget of their first-touch channel."""
    facts = session_facts(spark, data_dir, as_of).select("session_id", "session_date", "utm_source")
    return channels.enrich_channels(facts, current_channels(spark, data_dir), "utm_source")


# Data quality ------------------------------------------------------------------------------

def run_dq_completeness(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.completeness(accepted_events(spark, data_dir, as_of), as_utc(as_of))


def run_dq_completeness_trend(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.completeness_trend(accepted_events(spark, data_dir, as_of), as_utc(as_of))


def run_dq_timeliness(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.timeliness(accepted_events(spark, data_dir, as_of), as_utc(as_of))


def run_dq_volume_trend(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.volume_trend(accepted_events(spark, data_dir, as_of), as_utc(as_of))


def run_dq_volume_anomalies(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, threshold: float = 0.3) -> DataFrame:
    trend = quality.volume_trend(accepted_events(spark, data_dir, as_of), as_utc(as_of))
    return quality.volume_anomalies(trend, threshold)


def run_dq_row_delta(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return quality.row_delta(accepted_events(spark, data_dir, as_of), as_utc(cutoff))


def run_dq_freshness(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.freshness(visits(spark, data_dir, as_of), as_utc(as_of))


# Product analytics -------------------------------------------------------------------------

def run_daily_engagement(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return engagement.daily_engagement(visits(spark, data_dir, as_of), as_utc(as_of))


def run_monthly_active_users(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return engagement.monthly_active_users(visits(spark, data_dir, as_of), as_utc(as_of))


def run_stickiness(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return engagement.stickiness(visits(spark, data_dir, as_of), as_utc(as_of))


def run_weekly_active_users(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return engagement.weekly_active_users(visits(spark, data_dir, as_of), as_utc(as_of))


def run_assign_cohorts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cohorts.assign_cohorts(latest_orders(spark, data_dir, as_of))


def run_user_monthly_spend(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cohorts.user_monthly_spend(latest_orders(spark, data_dir, as_of))


def run_cohort_activity(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cohorts.cohort_activity(latest_orders(spark, data_dir, as_of))


def run_retention_matrix(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cohorts.retention_matrix(latest_orders(spark, data_dir, as_of))


def run_retention_matrix_wide(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cohorts.retention_matrix_wide(latest_orders(spark, data_dir, as_of))


# Gold --------------------------------------------------------------------------------------

def run_revenue_states(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """States over accepted rows as inserted, before deduplication."""
    return revenue.revenue_states(accepted_orders(spark, data_dir, as_of))


def run_revenue_states_sketch(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mart states with buyers as HLL sketches, plus the estimate each sketch gives."""
    states = revenue.revenue_sketch_states(latest_orders(spark, data_dir, as_of))
    return states.withColumn("unique_buyers", F.hll_sketch_estimate("buyers_sketch").cast("long"))


def run_refresh_revenue_mart(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load orders to bronze, rebuild the mart, and return its states as stored."""
    wh = _bronze_orders_run(spark, data_dir, as_of)
    jobs.refresh_revenue_mart(wh, jobs.bronze_orders(wh))
    return wh.read(jobs.GOLD, jobs.MART_TABLE).select(*schemas.names(schemas.REVENUE_STATES))


def run_compact_revenue_states(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Append states per load day to the mart, fold them in place, return the mart."""
    wh = _bronze_orders_run(spark, data_dir, as_of)
    jobs.append_revenue_states_by_load_day(wh, jobs.bronze_orders(wh))
    jobs.compact_revenue_mart(wh)
    return wh.read(jobs.GOLD, jobs.MART_TABLE).select(*schemas.names(schemas.REVENUE_STATES))


def run_revenue_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return revenue.revenue_report_from_orders(latest_orders(spark, data_dir, as_of))


def run_revenue_report_first100(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return revenue.revenue_report_from_orders(latest_orders(spark, data_dir, as_of), limit=100)


def run_net_revenue(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return revenue.net_revenue(latest_orders(spark, data_dir, as_of))


def run_return_rate(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of delivered orders later returned, per delivery month and channel."""
    return revenue.return_rate(latest_orders(spark, data_dir, as_of))


def run_enrich_revenue_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    report = revenue.daily_revenue(latest_orders(spark, data_dir, as_of), buyers=False).select(
        "revenue_date", "channel", "orders_count", "gmv"
    )
    return channels.enrich_channels(report, current_channels(spark, data_dir), "channel")


def run_warehouse_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild every layer from the raw input and report the row count of each table."""
    wh = Warehouse.fresh(spark, "refresh")
    return refresh_counts(
        wh,
        jobs.warehouse_refresh(
            wh,
            raw.raw_events(spark, data_dir),
            raw.raw_orders(spark, data_dir),
            raw.dim_channels(spark, data_dir),
            raw.channel_updates(spark, data_dir),
            as_utc(as_of),
        ),
    )


def refresh_counts(wh: Warehouse, tables: dict[str, str]) -> DataFrame:
    """One row with the row count of each written table, in the order given."""
    counts = {name: wh.spark.table(table).count() for name, table in tables.items()}
    schema = schemas._schema(*[(name, schemas.LongType()) for name in counts])
    return wh.spark.createDataFrame([tuple(counts.values())], schema)


# Further reports -------------------------------------------------------------------------

def run_session_funnel(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily sessions of the report month reaching product view, add to cart and purchase."""
    return engagement.session_funnel(visits(spark, data_dir, as_of), as_utc(as_of))


def run_order_status_mix(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders per created month by their current status, with each status's share."""
    return revenue.order_status_mix(dedup.order_current_state(accepted_orders(spark, data_dir, as_of)))


def run_channel_budget_efficiency(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly revenue per channel against the channel's monthly budget."""
    return revenue.channel_budget_efficiency(mart_states(spark, data_dir, as_of), current_channels(spark, data_dir))


# Customers -------------------------------------------------------------------------------

def run_customer_profiles(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Visits, delivered orders and revenue of every customer."""
    events = latest_events(spark, data_dir, as_of, sessions.VISIT_COLUMNS)
    return customers.customer_profiles(events, latest_orders(spark, data_dir, as_of))


def run_attribute_orders(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The channel of the buyer's last tagged session before each order's payment."""
    return customers.attribute_orders(
        dedup.order_current_state(accepted_orders(spark, data_dir, as_of)),
        latest_events(spark, data_dir, as_of, ("session_id", "user_id")),
        session_facts(spark, data_dir, as_of),
    )


def run_channel_contribution(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The part of each channel in customers' whole journeys to a purchase."""
    return journeys.channel_contribution(
        dedup.order_current_state(accepted_orders(spark, data_dir, as_of)),
        latest_events(spark, data_dir, as_of, ("session_id", "user_id")),
        session_facts(spark, data_dir, as_of),
    )


def run_order_propensity(spark: SparkSession, data_dir: str, cutoff=PROPENSITY_CUTOFF) -> DataFrame:
    """How likely each buyer known at `cutoff` is to order in the 30 days after it."""
    cutoff = as_utc(cutoff)
    early = F.col("loaded_at") < ts_lit(cutoff)  # rows without a load time count as later
    events = ingest.accept_events(raw.raw_events(spark, data_dir).where(early), cutoff)
    orders = ingest.accept_orders(raw.raw_orders(spark, data_dir).where(early), cutoff)
    return propensity.order_propensity(events, orders, cutoff)


def run_cohort_revenue(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lifetime value of each cohort by months since its first payment."""
    return customers.cohort_revenue(latest_orders(spark, data_dir, as_of))


def run_related_products(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The products most often viewed in the same sessions as each product."""
    return customers.related_products(latest_events(spark, data_dir, as_of, ("session_id", "product_id")), k)


# Incremental loads -----------------------------------------------------------------------

def warehouse_before(spark: SparkSession, data_dir: str, as_of: dt.datetime, cutoff: dt.datetime) -> Warehouse:
    """A warehouse whose tables are built from the rows loaded before `cutoff`."""
    wh = Warehouse.fresh(spark, "incremental")
    is_old = F.coalesce("loaded_at", ts_lit(as_of)) < ts_lit(cutoff)
    jobs.load_bronze_events(wh, raw.raw_events(spark, data_dir).where(is_old), as_of)
    jobs.load_bronze_orders(wh, raw.raw_orders(spark, data_dir).where(is_old), as_of)
    jobs.build_session_table(wh, jobs.bronze_events(wh))
    jobs.refresh_revenue_mart(wh, jobs.bronze_orders(wh))
    return wh


def run_incremental_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Take in the rows loaded from `cutoff` on; report what changed in sessions and revenue, month by month."""
    as_of, cutoff = as_utc(as_of), as_utc(cutoff)
    wh = warehouse_before(spark, data_dir, as_of, cutoff)
    return increments.incremental_refresh(wh, raw.raw_events(spark, data_dir), raw.raw_orders(spark, data_dir), as_of, cutoff)


def run_erase_customers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, user_ids=DEFAULT_ERASED) -> DataFrame:
    """Build the tables from both feeds, erase the customers from all of them, and report each table's rows."""
    wh = Warehouse.fresh(spark, "erase-customers")
    jobs.load_bronze_events(wh, raw.raw_events(spark, data_dir), as_utc(as_of))
    jobs.load_bronze_orders(wh, raw.raw_orders(spark, data_dir), as_utc(as_of))
    jobs.build_session_table(wh, jobs.bronze_events(wh))
    jobs.refresh_revenue_mart(wh, jobs.bronze_orders(wh))
    return erasure.erase_customers(wh, user_ids)


# Visits and audiences --------------------------------------------------------------------

def run_build_visits(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, idle_minutes: int = visit_ops.IDLE_MINUTES) -> DataFrame:
    """Store the visits of every visitor, parted by idle time, and return them as stored."""
    wh = Warehouse.fresh(spark, "visits")
    jobs.build_visit_table(wh, accepted_events(spark, data_dir, as_of), idle_minutes)
    return wh.read(jobs.SILVER, jobs.VISITS_TABLE).drop("yyyymm")


def run_ordered_funnel(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, limit_minutes: int = visit_ops.FUNNEL_MINUTES
) -> DataFrame:
    """Sessions per day and channel that view, cart and purchase in order and in time."""
    events = latest_events(spark, data_dir, as_of, sessions.VISIT_COLUMNS)
    return visit_ops.ordered_funnel(events, session_facts(spark, data_dir, as_of), limit_minutes)


def run_channel_overlap(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many users each two channels share."""
    events = latest_events(spark, data_dir, as_of, ("session_id", "user_id"))
    return audience.channel_overlap(audience.channel_audiences(events, session_facts(spark, data_dir, as_of)))


def run_user_growth(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly active users, and how many of them are new, stayed, came back or were lost."""
    return audience.user_growth(latest_events(spark, data_dir, as_of, ("user_id",)))


def run_order_channel_terms(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The channel type and budget that were valid when each order was created."""
    wh = Warehouse.fresh(spark, "channel-history")
    jobs.store_channel_history(wh, raw.dim_channels(spark, data_dir), raw.channel_updates(spark, data_dir))
    orders = dedup.order_current_state(accepted_orders(spark, data_dir, as_of)).select("order_id", "source_channel", "created_at")
    return channels.channel_terms(orders, wh.read(jobs.SILVER, jobs.HISTORY_TABLE), "source_channel", "created_at")


def run_dq_seasonal_volume(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The last two weeks' daily event counts against earlier same weekdays."""
    return quality.seasonal_volume(accepted_events(spark, data_dir, as_of), as_utc(as_of))


def run_dq_delay_percentiles(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Store daily delay states; return median and 95th percentile delays per day and trailing week."""
    wh = Warehouse.fresh(spark, "delays")
    jobs.store_delay_states(wh, accepted_events(spark, data_dir, as_of))
    return quality.delay_percentiles(wh.read(jobs.SILVER, jobs.DELAYS_TABLE))


def run_active_users(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Store each day's users as bitmaps; return daily, weekly and monthly users merged from them."""
    wh = Warehouse.fresh(spark, "user-days")
    jobs.store_user_days(wh, accepted_events(spark, data_dir, as_of))
    return user_bitmaps.active_users(wh.read(jobs.SILVER, jobs.BITMAPS_TABLE))


def run_open_carts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Users with products in the cart who bought nothing since."""
    events = latest_events(spark, data_dir, as_of, ("user_id", "product_id"))
    return customers.open_carts(events, dedup.order_current_state(accepted_orders(spark, data_dir, as_of)))


def run_search_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Searches per term, how many found nothing and how many led to a product view."""
    return engagement.search_report(latest_events(spark, data_dir, as_of, ("session_id", "properties")))
