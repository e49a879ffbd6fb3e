"""Named jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
The command line (``python -m gridshare``) runs them by name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridshare.plans import (checks, cycle, feeds, filters, history, loads, marts, outlook,
                             quality, rebuild, reconcile, requests, series, serving, staging)
from gridshare.streaming import ingest, silence

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # staging and marts
    "stg_energy_data": staging.run_stg_energy_data,
    "energy_report": staging.run_energy_report,
    "dedup_first": staging.run_dedup_first,
    "dedup_preferred_zone": staging.run_dedup_preferred_zone,
    "surrogate_key": staging.run_surrogate_key,
    "local_time": staging.run_local_time,
    "daily_share": marts.run_daily_share,
    "monthly_share": marts.run_monthly_share,
    "daily_share_guarded": marts.run_daily_share_guarded,
    "daily_totals": marts.run_daily_totals,
    "monthly_totals": marts.run_monthly_totals,
    "respondent_daily_share": marts.run_respondent_daily_share,
    "code_monthly_share": marts.run_code_monthly_share,
    "preferred_zone_daily_share": marts.run_preferred_zone_daily_share,
    "operator_monthly_share": marts.run_operator_monthly_share,
    "revision_impact": marts.run_revision_impact,
    # quality of the raw table
    "zone_conflicts": quality.run_zone_conflicts,
    "zone_duplicate_share": quality.run_zone_duplicate_share,
    "value_revisions": quality.run_value_revisions,
    "late_arrivals": quality.run_late_arrivals,
    "duplicate_key_stats": quality.run_duplicate_key_stats,
    "label_code_conflicts": quality.run_label_code_conflicts,
    "label_variants": quality.run_label_variants,
    "raw_quality_report": quality.run_raw_quality_report,
    "data_freshness": quality.run_data_freshness,
    "approx_distinct_keys": quality.run_approx_distinct_keys,
    "approx_value_quantiles": quality.run_approx_value_quantiles,
    "missing_days": quality.run_missing_days,
    # mart checks and rankings
    "zero_total_days": checks.run_zero_total_days,
    "share_sum_check": checks.run_share_sum_check,
    "monthly_daily_consistency": checks.run_monthly_daily_consistency,
    "top_fuel_per_day": checks.run_top_fuel_per_day,
    "daily_share_rank": checks.run_daily_share_rank,
    "monthly_share_rank": checks.run_monthly_share_rank,
    # serving
    "date_bounds": serving.run_date_bounds,
    "fuel_options": serving.run_fuel_options,
    "daily_share_series": serving.run_daily_share_series,
    "request_summary": serving.run_request_summary,
    "chart_as_seen": history.run_chart_as_seen,
    "monthly_energy_series": serving.run_monthly_energy_series,
    "fuel_monthly_share": serving.run_fuel_monthly_share,
    "share_year_over_year": serving.run_share_year_over_year,
    # raw selections and load planning
    "facet_filter": filters.run_facet_filter,
    "period_filter": filters.run_period_filter,
    "newest_page": filters.run_newest_page,
    "trailing_month": requests.run_trailing_month,
    "month_slices": requests.run_month_slices,
    "backfill_gaps": requests.run_backfill_gaps,
    "refetch_plan": requests.run_refetch_plan,
    "stalled_series": requests.run_stalled_series,
    # landed pages
    "parse_envelope": feeds.run_parse_envelope,
    "coerce_value": feeds.run_coerce_value,
    "value_rejects": feeds.run_value_rejects,
    "page_audit": feeds.run_page_audit,
    "record_key_drift": feeds.run_record_key_drift,
    "page_completeness": feeds.run_page_completeness,
    "slice_record_counts": feeds.run_slice_record_counts,
    "facet_coverage": feeds.run_facet_coverage,
    # landed pages against the raw table
    "source_reconciliation": reconcile.run_source_reconciliation,
    "value_history": reconcile.run_value_history,
    # series and shares over time
    "value_outliers": series.run_value_outliers,
    "gap_estimates": series.run_gap_estimates,
    "share_forecast": outlook.run_share_forecast,
    "share_change_points": outlook.run_share_change_points,
    # loads
    "incremental_load": loads.run_incremental_load,
    "historical_backfill": loads.run_historical_backfill,
    "union_loads": loads.run_union_loads,
    "load_counts": loads.run_load_counts,
    "full_rebuild": rebuild.run_full_rebuild,
    "scheduled_refresh": cycle.run_scheduled_refresh,
    # streaming
    "stream_ingest": ingest.run_stream_ingest,
    "stream_mart_refresh": ingest.run_stream_mart_refresh,
    "silent_series_alerts": silence.run_silent_series_alerts,
}
