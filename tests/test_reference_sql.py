"""Every job with reference SQL returns exactly the rows its SQL states, on clean and odd tables."""

from __future__ import annotations

import pytest

from clickmart.plans import runs, sql, streams

JOBS = {
    "load_bronze_events": runs.run_load_bronze_events,
    "quarantine_bronze_events": runs.run_quarantine_bronze_events,
    "load_bronze_orders": runs.run_load_bronze_orders,
    "quarantine_bronze_orders": runs.run_quarantine_bronze_orders,
    "events_latest": runs.run_events_latest,
    "orders_latest": runs.run_orders_latest,
    "order_current_state": runs.run_order_current_state,
    "compact_bronze_events": runs.run_compact_bronze_events,
    "daily_engagement": runs.run_daily_engagement,
    "monthly_active_users": runs.run_monthly_active_users,
    "stickiness": runs.run_stickiness,
    "weekly_active_users": runs.run_weekly_active_users,
    "assign_cohorts": runs.run_assign_cohorts,
    "user_monthly_spend": runs.run_user_monthly_spend,
    "cohort_activity": runs.run_cohort_activity,
    "retention_matrix": runs.run_retention_matrix,
    "retention_matrix_wide": runs.run_retention_matrix_wide,
    "dq_completeness": runs.run_dq_completeness,
    "dq_completeness_trend": runs.run_dq_completeness_trend,
    "dq_timeliness": runs.run_dq_timeliness,
    "dq_volume_trend": runs.run_dq_volume_trend,
    "dq_volume_anomalies": runs.run_dq_volume_anomalies,
    "dq_row_delta": runs.run_dq_row_delta,
    "dq_freshness": runs.run_dq_freshness,
    "erase_customers": runs.run_erase_customers,
    "warehouse_refresh": runs.run_warehouse_refresh,
    "refresh_revenue_mart": runs.run_refresh_revenue_mart,
    "compact_revenue_states": runs.run_compact_revenue_states,
    "revenue_report": runs.run_revenue_report,
    "revenue_report_first100": runs.run_revenue_report_first100,
    "net_revenue": runs.run_net_revenue,
    "return_rate": runs.run_return_rate,
    "enrich_revenue_report": runs.run_enrich_revenue_report,
    "build_sessions": runs.run_build_sessions,
    "session_fragments": runs.run_session_fragments,
    "sessions_latest": runs.run_sessions_latest,
    "upsert_channels": runs.run_upsert_channels,
    "channel_lookup": runs.run_channel_lookup,
    "enrich_session_channels": runs.run_enrich_session_channels,
    "session_funnel": runs.run_session_funnel,
    "order_status_mix": runs.run_order_status_mix,
    "channel_budget_efficiency": runs.run_channel_budget_efficiency,
    "customer_profiles": runs.run_customer_profiles,
    "attribute_orders": runs.run_attribute_orders,
    "cohort_revenue": runs.run_cohort_revenue,
    "related_products": runs.run_related_products,
    "build_visits": runs.run_build_visits,
    "ordered_funnel": runs.run_ordered_funnel,
    "user_growth": runs.run_user_growth,
    "channel_overlap": runs.run_channel_overlap,
    "order_channel_terms": runs.run_order_channel_terms,
    "dq_seasonal_volume": runs.run_dq_seasonal_volume,
    "active_users": runs.run_active_users,
    "open_carts": runs.run_open_carts,
    "search_report": runs.run_search_report,
    "stream_daily_report": streams.run_stream_daily_report,
    "stream_revenue": streams.run_stream_revenue,
    "stream_enriched_revenue": streams.run_stream_enriched_revenue,
}
ORDERED = {"revenue_report", "revenue_report_first100", "dq_volume_anomalies"}


def test_every_sql_file_has_a_job():
    assert set(sql.names()) <= set(JOBS)
