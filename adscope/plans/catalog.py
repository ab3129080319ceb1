"""Catalogue of the report jobs by name, and their reference SQL.

Each job takes ``(spark, base_dir)`` plus keyword parameters with defaults,
reads the raw tables under ``base_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adscope.plans import (
    attribution, billing, campaigns, client_monitoring, clients, daily, delivery, ingest, lift, monitoring, placements, propensity,
    reach_summaries, restatements, universe, usage,
)
from adscope.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]


def reports() -> dict[str, Job]:
    """Every report job by name."""
    return {
        "dedup_identity_map": universe.dedup_identity_map,
        "identity_map_snapshot": universe.identity_map_snapshot,
        "identity_map_quality": universe.identity_map_quality,
        "identity_clusters": universe.identity_clusters,
        "hardware_device_audience": universe.hardware_device_audience,
        "delivery_device_audience": universe.delivery_device_audience,
        "delivery_device_audience_direct": universe.delivery_device_audience_direct,
        "app_open_device_audience": universe.app_open_device_audience,
        "device_universe_v1": universe.device_universe_v1,
        "app_usage_report": usage.app_usage_report,
        "app_daily_usage": usage.app_daily_usage,
        "top_apps_by_devices": usage.top_apps_by_devices,
        "device_viewing_time": usage.device_viewing_time,
        "app_category_audiences": usage.app_category_audiences,
        "session_length_histogram": usage.session_length_histogram,
        "resolve_requests": campaigns.resolve_requests,
        "ticket_parse_failures": campaigns.ticket_parse_failures,
        "order_details_for_requests": campaigns.order_details_for_requests,
        "order_first_revision": campaigns.order_first_revision,
        "order_revision_history": campaigns.order_revision_history,
        "campaign_rates": campaigns.campaign_rates,
        "campaign_flights": campaigns.campaign_flights,
        "delivered_creatives": campaigns.delivered_creatives,
        "campaign_ids_for_request": campaigns.campaign_ids_for_request,
        "campaign_metadata_report": campaigns.campaign_metadata_report,
        "exposures_in_universe": lift.exposures_in_universe,
        "audience_counts": lift.audience_counts,
        "campaign_lift_report": lift.campaign_lift_report,
        "lift_significance": lift.lift_significance,
        "lift_by_flight": lift.lift_by_flight,
        "lift_by_creative": lift.lift_by_creative,
        "lift_by_day": lift.lift_by_day,
        "exposed_app_minutes": lift.exposed_app_minutes,
        "lookback_qualifier": lift.lookback_qualifier,
        "qualified_universe_v2": lift.qualified_universe_v2,
        "request_reach_in_universe": lift.request_reach_in_universe,
        "request_lift_report": lift.request_lift_report,
        "app_usage_in_qualified_universe": lift.app_usage_in_qualified_universe,
        "universe_v2_size_by_request": lift.universe_v2_size_by_request,
        "client_report_batch": clients.client_report_batch,
        "monitored_client_reports": client_monitoring.monitored_client_reports,
        "app_use_attribution": attribution.app_use_attribution,
        "conversion_paths": attribution.conversion_paths,
        "campaign_audience_export": attribution.campaign_audience_export,
        "daily_reach_frequency": delivery.daily_reach_frequency,
        "campaign_day_restatements": restatements.campaign_day_restatements,
        "cumulative_reach_by_day": delivery.cumulative_reach_by_day,
        "frequency_distribution": delivery.frequency_distribution,
        "frequency_cap_report": delivery.frequency_cap_report,
        "campaign_audience_overlap": delivery.campaign_audience_overlap,
        "creative_rotation": delivery.creative_rotation,
        "seller_mix_by_campaign": delivery.seller_mix_by_campaign,
        "campaign_pacing": delivery.campaign_pacing,
        "deliveries_outside_flight": delivery.deliveries_outside_flight,
        "orphan_deliveries": delivery.orphan_deliveries,
        "duplicate_delivery_report": delivery.duplicate_delivery_report,
        "delivery_quality_summary": delivery.delivery_quality_summary,
        "late_arrival_profile": delivery.late_arrival_profile,
        "campaign_delivered_cost": delivery.campaign_delivered_cost,
        "sampled_deliveries": delivery.sampled_deliveries,
        "approx_reach_by_campaign": delivery.approx_reach_by_campaign,
        "reach_for_any_period": reach_summaries.reach_for_any_period,
        "approx_frequency_quantiles": delivery.approx_frequency_quantiles,
        "approx_top_apps": delivery.approx_top_apps,
        "device_activity_summary": delivery.device_activity_summary,
        "unmapped_token_rate": delivery.unmapped_token_rate,
        "run_log_trail": monitoring.run_log_trail,
        "run_durations": monitoring.run_durations,
        "process_failure_rates": monitoring.process_failure_rates,
        "task_failure_alerts": monitoring.task_failure_alerts,
        "webhook_delivery": monitoring.webhook_delivery,
        "custom_webhook_alerts": monitoring.custom_webhook_alerts,
        "webhook_retry_report": monitoring.webhook_retry_report,
        "placement_files_load": placements.placement_files_load,
        "placement_delivery_report": placements.placement_delivery_report,
        "placement_file_reconciliation": placements.placement_file_reconciliation,
        "order_monthly_billing": billing.order_monthly_billing,
        "universe_size_by_day": daily.universe_size_by_day,
        "approx_universe_size": daily.approx_universe_size,
        "universe_source_overlap": daily.universe_source_overlap,
        "universe_daily_table": daily.universe_daily_table,
        "ingest_deliveries": ingest.ingest_deliveries,
        "ingest_sessions": ingest.ingest_sessions,
        "opportunity_current_state": ingest.opportunity_current_state,
        "sales_order_dimension_merge": ingest.sales_order_dimension_merge,
        "delivery_stream_dedup": streaming.delivery_stream_dedup,
        "stream_hourly_impressions": streaming.stream_hourly_impressions,
        "stream_campaign_reach": streaming.stream_campaign_reach,
        "stream_universe_by_day": streaming.stream_universe_by_day,
        "stream_app_minutes": streaming.stream_app_minutes,
        "stream_task_alerts": streaming.stream_task_alerts,
        "conversion_propensity_scores": propensity.conversion_propensity_scores,
        "propensity_adjusted_lift": propensity.propensity_adjusted_lift,
    }


REFERENCE_SQL: dict[str, str] = {
    "dedup_identity_map": universe.DEDUP_IDENTITY_MAP_SQL,
    "identity_map_snapshot": universe.DEDUP_IDENTITY_MAP_SQL,
    "identity_map_quality": universe.IDENTITY_MAP_QUALITY_SQL,
    "hardware_device_audience": universe.HARDWARE_DEVICE_AUDIENCE_SQL,
    "delivery_device_audience": universe.DELIVERY_DEVICE_AUDIENCE_SQL,
    "delivery_device_audience_direct": universe.DELIVERY_DEVICE_AUDIENCE_DIRECT_SQL,
    "app_open_device_audience": universe.APP_OPEN_DEVICE_AUDIENCE_SQL,
    "device_universe_v1": universe.DEVICE_UNIVERSE_V1_SQL,
    "app_usage_report": usage.APP_USAGE_REPORT_SQL,
    "app_daily_usage": usage.APP_DAILY_USAGE_SQL,
    "top_apps_by_devices": usage.TOP_APPS_BY_DEVICES_SQL,
    "device_viewing_time": usage.DEVICE_VIEWING_TIME_SQL,
    "app_category_audiences": usage.APP_CATEGORY_AUDIENCES_SQL,
    "session_length_histogram": usage.SESSION_LENGTH_HISTOGRAM_SQL,
    "resolve_requests": campaigns.RESOLVE_REQUESTS_SQL,
    "ticket_parse_failures": campaigns.TICKET_PARSE_FAILURES_SQL,
    "order_details_for_requests": campaigns.ORDER_DETAILS_FOR_REQUESTS_SQL,
    "order_first_revision": campaigns.ORDER_FIRST_REVISION_SQL,
    "order_revision_history": campaigns.ORDER_REVISION_HISTORY_SQL,
    "campaign_rates": campaigns.CAMPAIGN_RATES_SQL,
    "campaign_flights": campaigns.CAMPAIGN_FLIGHTS_SQL,
    "delivered_creatives": campaigns.DELIVERED_CREATIVES_SQL,
    "campaign_ids_for_request": campaigns.CAMPAIGN_IDS_FOR_REQUEST_SQL,
    "campaign_metadata_report": campaigns.CAMPAIGN_METADATA_REPORT_SQL,
    "exposures_in_universe": lift.EXPOSURES_IN_UNIVERSE_SQL,
    "audience_counts": lift.AUDIENCE_COUNTS_SQL,
    "campaign_lift_report": lift.CAMPAIGN_LIFT_REPORT_SQL,
    "lift_by_flight": lift.LIFT_BY_FLIGHT_SQL,
    "lift_by_creative": lift.LIFT_BY_CREATIVE_SQL,
    "lift_by_day": lift.LIFT_BY_DAY_SQL,
    "lookback_qualifier": lift.LOOKBACK_QUALIFIER_SQL,
    "qualified_universe_v2": lift.QUALIFIED_UNIVERSE_V2_SQL,
    "request_reach_in_universe": lift.REQUEST_REACH_IN_UNIVERSE_SQL,
    "daily_reach_frequency": delivery.DAILY_REACH_FREQUENCY_SQL,
    "campaign_day_restatements": restatements.CAMPAIGN_DAY_RESTATEMENTS_SQL,
    "cumulative_reach_by_day": delivery.CUMULATIVE_REACH_BY_DAY_SQL,
    "frequency_distribution": delivery.FREQUENCY_DISTRIBUTION_SQL,
    "frequency_cap_report": delivery.FREQUENCY_CAP_REPORT_SQL,
    "campaign_audience_overlap": delivery.CAMPAIGN_AUDIENCE_OVERLAP_SQL,
    "creative_rotation": delivery.CREATIVE_ROTATION_SQL,
    "seller_mix_by_campaign": delivery.SELLER_MIX_BY_CAMPAIGN_SQL,
    "duplicate_delivery_report": delivery.DUPLICATE_DELIVERY_REPORT_SQL,
    "delivery_quality_summary": delivery.DELIVERY_QUALITY_SUMMARY_SQL,
    "orphan_deliveries": delivery.ORPHAN_DELIVERIES_SQL,
    "campaign_delivered_cost": delivery.CAMPAIGN_DELIVERED_COST_SQL,
    "late_arrival_profile": delivery.LATE_ARRIVAL_PROFILE_SQL,
    "run_log_trail": monitoring.RUN_LOG_TRAIL_SQL,
    "run_durations": monitoring.RUN_DURATIONS_SQL,
    "task_failure_alerts": monitoring.TASK_FAILURE_ALERTS_SQL,
    "custom_webhook_alerts": monitoring.CUSTOM_WEBHOOK_ALERTS_SQL,
    "webhook_retry_report": monitoring.WEBHOOK_RETRY_REPORT_SQL,
    "process_failure_rates": monitoring.PROCESS_FAILURE_RATES_SQL,
    "placement_files_load": placements.PLACEMENT_FILES_LOAD_SQL,
    "placement_delivery_report": placements.PLACEMENT_DELIVERY_REPORT_SQL,
    "order_monthly_billing": billing.ORDER_MONTHLY_BILLING_SQL,
    "placement_file_reconciliation": placements.PLACEMENT_FILE_RECONCILIATION_SQL,
    "universe_size_by_day": daily.UNIVERSE_SIZE_BY_DAY_SQL,
    "universe_daily_table": daily.UNIVERSE_DAILY_TABLE_SQL,
    "campaign_pacing": delivery.CAMPAIGN_PACING_SQL,
    "deliveries_outside_flight": delivery.DELIVERIES_OUTSIDE_FLIGHT_SQL,
    "device_activity_summary": delivery.DEVICE_ACTIVITY_SUMMARY_SQL,
    "unmapped_token_rate": delivery.UNMAPPED_TOKEN_RATE_SQL,
    "universe_source_overlap": daily.UNIVERSE_SOURCE_OVERLAP_SQL,
    "exposed_app_minutes": lift.EXPOSED_APP_MINUTES_SQL,
    "request_lift_report": lift.REQUEST_LIFT_REPORT_SQL,
    "app_usage_in_qualified_universe": lift.APP_USAGE_IN_QUALIFIED_UNIVERSE_SQL,
    "universe_v2_size_by_request": lift.UNIVERSE_V2_SIZE_BY_REQUEST_SQL,
    "client_report_batch": clients.CLIENT_REPORT_BATCH_SQL,
    "app_use_attribution": attribution.APP_USE_ATTRIBUTION_SQL,
    "conversion_paths": attribution.CONVERSION_PATHS_SQL,
    "campaign_audience_export": attribution.CAMPAIGN_AUDIENCE_EXPORT_SQL,
    "ingest_deliveries": ingest.INGEST_DELIVERIES_SQL,
    "ingest_sessions": ingest.INGEST_SESSIONS_SQL,
    "opportunity_current_state": ingest.OPPORTUNITY_CURRENT_STATE_SQL,
    "sales_order_dimension_merge": ingest.SALES_ORDER_DIMENSION_MERGE_SQL,
    "delivery_stream_dedup": streaming.DELIVERY_STREAM_DEDUP_SQL,
    "stream_campaign_reach": streaming.STREAM_CAMPAIGN_REACH_SQL,
    "stream_hourly_impressions": streaming.STREAM_HOURLY_IMPRESSIONS_SQL,
    "stream_app_minutes": streaming.STREAM_APP_MINUTES_SQL,
    "stream_universe_by_day": streaming.STREAM_UNIVERSE_BY_DAY_SQL,
    "stream_task_alerts": streaming.STREAM_TASK_ALERTS_SQL,
}
