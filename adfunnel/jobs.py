"""The catalogue of jobs by name, for the command-line runner.

Every entry takes ``(spark, folder)`` plus optional keyword parameters and returns a
DataFrame.  Jobs that accept a day range take ``begin``/``end``; jobs that depend on age take
``as_of_year``.
"""

from __future__ import annotations

from adfunnel.plans import (
    acquisition,
    backfill,
    click_through,
    cube_storage,
    details,
    devices,
    frequency,
    models,
    period_audience,
    primitives,
    quality,
    reports,
    restatement,
    segments,
    sessions,
    sharing,
    volume_shifts,
)
from adfunnel.sources import ingest
from adfunnel.streaming import jobs as streaming

CATALOGUE = {
    # Detail tables and reports.
    "customer_detail": details.customer_detail,
    "exposure_detail": details.exposure_detail,
    "click_detail": details.click_detail,
    "click_detail_as_written": details.click_detail_as_written,
    "registration_detail": details.registration_detail,
    "session_payload_build": details.session_payload_build,
    "exposure_customer_join": reports.exposure_customer_join,
    "customer_summary": reports.customer_summary,
    "customer_cube": reports.customer_cube,
    "exposure_summary": reports.exposure_summary,
    "exposure_cube": reports.exposure_cube,
    "click_summary": reports.click_summary,
    "registration_cube": reports.registration_cube,
    "ad_click_through": click_through.ad_click_through,
    "creative_click_through": click_through.creative_click_through,
    "model_version_comparison": click_through.model_version_comparison,
    "top_ads_per_day": click_through.top_ads_per_day,
    "approx_top_ads": click_through.approx_top_ads,
    "top_channels_by_ctr": click_through.top_channels_by_ctr,
    "rolling_7day_ctr": click_through.rolling_7day_ctr,
    "day_over_day_exposure_change": click_through.day_over_day_exposure_change,
    "hourly_exposure_profile": click_through.hourly_exposure_profile,
    "device_type_share": click_through.device_type_share,
    "channel_registration_rate": click_through.channel_registration_rate,
    "registration_distinct_users": click_through.registration_distinct_users,
    "cumulative_registrations": click_through.cumulative_registrations,
    "daily_kpi_overview": click_through.daily_kpi_overview,
    "daily_funnel_pivot": click_through.daily_funnel_pivot,
    "funnel_conversion_rates": click_through.funnel_conversion_rates,
    "bid_win_rate": click_through.bid_win_rate,
    "acquisition_cost": acquisition.acquisition_cost,
    "incremental_reach_ranking": acquisition.incremental_reach_ranking,
    "removal_effect_attribution": acquisition.removal_effect_attribution,
    "period_audience_cube": period_audience.period_audience_cube,
    "frequency_cap_curve": frequency.frequency_cap_curve,
    "model_click_intervals": click_through.model_click_intervals,
    "exposure_restatement": restatement.exposure_restatement,
    "deidentified_customer_export": sharing.deidentified_customer_export,
    # Data quality.
    "session_log_ingest": ingest.session_log_ingest,
    "session_log_quarantine": ingest.session_log_quarantine,
    "session_log_dedup": quality.session_log_dedup,
    "duplicate_row_report": quality.duplicate_row_report,
    "late_row_report": quality.late_row_report,
    "null_field_report": quality.null_field_report,
    "idcard_quality_report": quality.idcard_quality_report,
    "payload_parse_failures": quality.payload_parse_failures,
    "payload_conflicts": quality.payload_conflicts,
    "source_channel_validation": quality.source_channel_validation,
    "hot_device_detection": quality.hot_device_detection,
    "demographic_rule_diff": quality.demographic_rule_diff,
    "unmatched_exposures": quality.unmatched_exposures,
    "clicks_without_payload": quality.clicks_without_payload,
    "clicks_without_exposure": quality.clicks_without_exposure,
    "cross_day_sessions": quality.cross_day_sessions,
    "delivery_mismatches": quality.delivery_mismatches,
    "stage_volume_shifts": volume_shifts.stage_volume_shifts,
    # Sessions, devices and accounts.
    "session_summary": sessions.session_summary,
    "session_funnel_depth": sessions.session_funnel_depth,
    "session_duration_stats": sessions.session_duration_stats,
    "approx_session_duration_quantiles": sessions.approx_session_duration_quantiles,
    "time_to_click_stats": sessions.time_to_click_stats,
    "session_customer_profile": sessions.session_customer_profile,
    "session_sample": sessions.session_sample,
    "device_active_days": devices.device_active_days,
    "first_touch_source_per_device": devices.first_touch_source_per_device,
    "device_retention_cohorts": devices.device_retention_cohorts,
    "device_sessionization": devices.device_sessionization,
    "device_profile_upsert": devices.device_profile_upsert,
    "device_profile_history": devices.device_profile_history,
    "registered_user_first_seen": devices.registered_user_first_seen,
    "registration_last_touch": devices.registration_last_touch,
    "identity_clusters": devices.identity_clusters,
    # Models.
    "click_propensity_model": models.click_propensity_model,
    "audience_segments": segments.audience_segments,
    "registration_forecast": segments.registration_forecast,
    # Storage.
    "funnel_backfill": backfill.funnel_backfill,
    "exposure_cube_storage": cube_storage.exposure_cube_storage,
    "funnel_resume_after_stop": backfill.funnel_resume_after_stop,
    "incremental_day_refresh": backfill.incremental_day_refresh,
    # Streams over the folder's log, processing what is available and returning the result.
    "streaming_stage_counts": streaming.streaming_stage_counts,
    "streaming_customer_detail": streaming.streaming_customer_detail,
    "streaming_exposure_summary": streaming.streaming_exposure_summary,
    "streaming_windowed_ctr": streaming.streaming_windowed_ctr,
    # Primitives.
    "table_scan": primitives.table_scan,
    "project_exprs": primitives.project_exprs,
    "filter_day": primitives.filter_day,
    "filter_stage": primitives.filter_stage,
    "filter_stages": primitives.filter_stages,
    "filter_day_range": primitives.filter_day_range,
    "stage_flags": primitives.stage_flags,
    "join_using": primitives.join_using,
    "join_click_payload": primitives.join_click_payload,
    "group_count": primitives.group_count,
    "count_distinct": primitives.count_distinct,
    "conditional_sum": primitives.conditional_sum,
    "ratio_of_sums": primitives.ratio_of_sums,
    "group_max": primitives.group_max,
    "cube": primitives.cube,
    "payload_fields": primitives.payload_fields,
    "id_age": primitives.id_age,
    "id_gender": primitives.id_gender,
    "id_age_scaled": primitives.id_age_scaled,
    "id_tail_parity": primitives.id_tail_parity,
    "age_band": primitives.age_band_of_customers,
    "age_band_sql": primitives.age_band_sql,
    "partition_write": primitives.partition_write,
    "output_rebalance": primitives.output_rebalance,
}

STREAMS = {
    "stage_counts": streaming.start_stage_counts,
    "customer_detail": streaming.start_customer_detail,
    "exposure_summary": streaming.start_exposure_summary,
    "windowed_ctr": streaming.start_windowed_ctr,
}
