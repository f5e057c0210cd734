"""Registry of batch and streaming jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from giftwright.learning import (
    clusters,
    lapse_risk,
    ltv_forecast,
    peak_forecast,
    propensity,
    seasonality,
)
from giftwright.plans import (
    audit,
    gift_versions,
    incremental,
    ingest,
    refresh,
    rules,
    tables,
)
from giftwright.reports import (
    acceptance,
    backfill,
    companies,
    dropoff_causes,
    funnel,
    health_score,
    history,
    maturity,
    monitoring,
    quality,
    recipients,
    revenue,
    segments,
    senders,
    update_feed,
)
from giftwright.streaming import gifts, updates

# Each job takes ``(spark, source)`` and returns a DataFrame.
BATCH_JOBS_BY_SUBJECT = {
    "Core tables": (
        refresh.full_refresh,
        audit.audited_refresh,
        tables.stg_companies,
        tables.stg_users,
        tables.stg_gift_batches,
        tables.stg_products,
        tables.stg_gifts,
        tables.int_gifts_enriched,
        tables.int_sender_segment,
        tables.fct_gmv_daily,
        tables.fct_acceptance_rate,
        tables.fct_sender_ltv,
        tables.table_replace,
    ),
    "Loading": (
        ingest.ingest_csv_exports,
        ingest.gift_csv_quarantine,
        incremental.gift_upsert,
        gift_versions.gift_history,
        incremental.gmv_daily_incremental,
        incremental.acceptance_rate_incremental,
        incremental.sender_ltv_incremental,
    ),
    "Single rules": (
        rules.lifecycle_flags,
        rules.days_to_accept,
        rules.anomaly_flag,
        rules.censoring_flag,
        rules.scheduled_flag,
        rules.matured_gifts,
        rules.batch_sizes,
        rules.median_batch_size,
        rules.company_acceptance,
        rules.classify_segment,
        rules.sender_first_activity,
        rules.sender_lifetime,
        rules.sender_window_gmv,
        rules.sender_window_gate,
        rules.sender_tenure,
    ),
    "Funnel and acceptance": (
        funnel.lifecycle_funnel,
        funnel.days_to_accept_cdf,
        funnel.in_flight_gifts,
        funnel.funnel_stage_durations,
        funnel.open_dropoff_cube,
        funnel.fulfilment_backlog_daily,
        dropoff_causes.open_to_accept_decay,
        dropoff_causes.open_dropoff_causes,
        acceptance.acceptance_shift_alerts,
        acceptance.censored_acceptance_impact,
        acceptance.acceptance_mix_shift,
        acceptance.acceptance_survival_curve,
        acceptance.approx_accept_time_quantiles,
        maturity.maturity_window_sweep,
        maturity.acceptance_nowcast,
    ),
    "Revenue": (
        revenue.gmv_rollup,
        revenue.gmv_category_mix,
        revenue.gmv_anchor_comparison,
        revenue.gmv_year_over_year,
        revenue.gmv_seasonality,
        revenue.swap_price_gap,
        revenue.censored_gmv_impact,
        revenue.year_end_distortion,
        revenue.censored_gmv_reallocation,
    ),
    "Segments": (
        segments.segment_concentration,
        segments.threshold_calibration,
        segments.segment_rule_audit,
        segments.segment_threshold_sweep,
        segments.batch_size_variance,
        segments.approx_sender_segment,
        history.segment_drift,
        history.segment_history,
        history.gmv_by_historical_segment,
    ),
    "Senders, companies and recipients": (
        senders.ltv_cohort_summary,
        senders.unconverted_senders,
        senders.top_senders,
        senders.sender_cohort_curves,
        senders.launch_window_comparison,
        senders.sender_activation,
        senders.signup_anchor_comparison,
        companies.q4_readiness_pacing,
        companies.fct_company_health,
        companies.company_gmv_pareto,
        companies.batch_performance,
        companies.repeated_gift_impact,
        health_score.company_health_score,
        recipients.repeat_recipient_acceptance,
        recipients.shared_recipient_groups,
        recipients.approx_active_reach,
    ),
    "Fitted models": (
        seasonality.seasonal_adjusted_acceptance,
        clusters.company_behaviour_clusters,
        propensity.acceptance_propensity,
        ltv_forecast.sender_ltv_forecast,
        peak_forecast.q4_gmv_forecast,
        lapse_risk.company_lapse_risk,
    ),
    "Quality and monitoring": (
        quality.key_profile,
        quality.category_domains,
        quality.orphan_keys,
        quality.anomaly_breakdown,
        quality.censoring_profile,
        quality.amount_consistency,
        quality.signup_integrity,
        quality.scheduling_profile,
        quality.unreadable_values,
        quality.quality_weekly_alerts,
        monitoring.fct_metrics_daily,
        backfill.metrics_backfill,
        monitoring.mart_reconciliation,
        monitoring.gmv_restatement,
        update_feed.update_effects,
        update_feed.pending_stage_outcomes,
    ),
}
BATCH_JOBS = {
    job.__name__: job for jobs in BATCH_JOBS_BY_SUBJECT.values() for job in jobs
}

# Maps each streaming job name to its source feed and start function.
STREAMING_JOBS = {
    "gift_staging": ("gifts", gifts.start_gift_staging),
    "gmv_daily": ("gifts", gifts.start_gmv_daily),
    "acceptance_cohorts": ("gifts", gifts.start_acceptance_cohorts),
    "sender_segment": ("gifts", gifts.start_sender_segment),
    "gift_upsert": ("gift_updates", updates.start_gift_upsert),
    "quality_monitor": ("gift_updates", updates.start_quality_monitor),
}


def summary(job: Callable[..., object]) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
