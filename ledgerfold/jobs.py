"""Job registry. Each job takes a SparkSession and a source folder, and returns its result as a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerfold.audit import amounts, digits, matching, recurring, reversals
from ledgerfold.currency import conversion
from ledgerfold.history import as_known, as_of, corrections, extract_diff, versions
from ledgerfold.layers import changes, deduplicated, gold, silver
from ledgerfold.learning import anomalies, coding, forecast
from ledgerfold.plans import (
    backfill,
    export,
    full_refresh,
    incremental,
    landing_load,
    reload,
    reporting_pack,
    upkeep,
)
from ledgerfold.quality import (
    freshness,
    housekeeping,
    keys,
    labels,
    profile,
    reconciliation,
    repairs,
    senders,
)
from ledgerfold.reports import (
    allocation,
    budgets,
    estimates,
    largest,
    lateness,
    ledger,
    movements,
    periods,
)
from ledgerfold.streaming import balances, deliveries, ingest, live_layers

Job = Callable[..., DataFrame]

# Maps each job to a DuckDB query that independently computes its expected result with default parameters. Approximate
# and ML jobs have no reference query; their tests measure error and accuracy instead.
REFERENCE_QUERIES: dict[Job, str | None] = {
    full_refresh.journal_full_refresh: gold.JOURNAL_SUMMARY_SQL,
    full_refresh.bronze_load: full_refresh.BRONZE_INVENTORY_SQL,
    full_refresh.deploy_views: full_refresh.VIEW_INVENTORY_SQL,
    silver.silver_posting_type: silver.ACTIVE_POSTING_TYPES_SQL,
    silver.silver_cost_centre: silver.ACTIVE_COST_CENTRES_SQL,
    silver.silver_journal_entry: silver.COMPLETE_ENTRIES_SQL,
    silver.silver_journal_entry_enriched: silver.ENRICHED_ENTRIES_SQL,
    gold.gold_journal_summary: gold.JOURNAL_SUMMARY_SQL,
    changes.journal_entry_latest: changes.CURRENT_ROWS_SQL,
    deduplicated.gold_deduplicated_summary: deduplicated.DEDUPLICATED_SUMMARY_SQL,
    reload.bronze_reload_new_schema: reload.RELOADED_COST_CENTRES_SQL,
    reload.gold_after_bronze_reload: reload.RELOADED_SUMMARY_SQL,
    reload.gold_environment_diff: reload.RESTATED_FIGURES_SQL,
    landing_load.landing_typed_load: landing_load.LANDING_OUTCOMES_SQL,
    incremental.journal_entry_upsert: changes.CHANGED_JOURNAL_SQL,
    incremental.gold_incremental_refresh: incremental.REFRESHED_SUMMARY_SQL,
    backfill.silver_monthly_backfill: backfill.CONTROL_TOTALS_SQL,
    export.gold_export_csv: gold.JOURNAL_SUMMARY_SQL,
    ingest.stream_bronze_ingest: ingest.INGESTED_ENTRIES_SQL,
    live_layers.stream_silver_enriched: silver.ENRICHED_ENTRIES_SQL,
    live_layers.stream_gold_summary: gold.JOURNAL_SUMMARY_SQL,
    balances.stream_centre_balances: balances.CURRENT_BALANCES_SQL,
    deliveries.stream_delivery_monitor: deliveries.DELIVERIES_SQL,
    extract_diff.cost_centre_reload_diff: extract_diff.CHANGED_CENTRES_SQL,
    versions.cost_centre_history: versions.VALIDITY_PERIODS_SQL,
    as_of.entry_department_as_of: as_of.DEPARTMENT_AS_OF_SQL,
    corrections.entry_change_trail: corrections.AUDIT_TRAIL_SQL,
    corrections.closed_period_restatements: corrections.RESTATEMENTS_SQL,
    as_known.gold_summary_as_known: as_known.KNOWN_SUMMARY_SQL,
    freshness.source_freshness: freshness.FRESHNESS_SQL,
    keys.bronze_key_audit: keys.DUPLICATE_IDS_SQL,
    keys.entry_id_gaps: keys.ID_GAPS_SQL,
    profile.bronze_column_profile: profile.COLUMN_PROFILE_SQL,
    labels.unresolved_references: labels.UNRESOLVED_SQL,
    labels.label_fanout_impact: labels.FANOUT_SQL,
    labels.label_variants: labels.SPELLING_VARIANTS_SQL,
    reconciliation.layer_reconciliation: reconciliation.RECONCILIATION_SQL,
    housekeeping.incomplete_entry_backlog: housekeeping.BACKLOG_SQL,
    housekeeping.dormant_cost_centres: housekeeping.DORMANT_SQL,
    senders.landing_source_scorecard: senders.SCORECARD_SQL,
    repairs.quarantine_repair_suggestions: repairs.REPAIRS_SQL,
    periods.gold_period_rollup: periods.ROLLUP_SQL,
    periods.gold_month_crosstab: periods.CROSSTAB_SQL,
    periods.gold_period_variance: periods.VARIANCE_SQL,
    movements.department_variance_causes: movements.LARGEST_MOVEMENTS_SQL,
    largest.gold_drill_through: largest.DRILL_THROUGH_SQL,
    largest.top_cost_centres: largest.TOP_CENTRES_SQL,
    ledger.cost_centre_ledger: ledger.RUNNING_BALANCES_SQL,
    ledger.cost_centre_trial_balance: ledger.TRIAL_BALANCE_SQL,
    lateness.late_postings: lateness.LATE_ENTRIES_SQL,
    estimates.approx_amount_quantiles: None,
    estimates.approx_distinct_activity: None,
    estimates.frequent_descriptions: None,
    matching.suspected_double_postings: matching.DUPLICATE_POSTINGS_SQL,
    matching.offsetting_entry_pairs: matching.OFFSETTING_PAIRS_SQL,
    reversals.open_accruals: reversals.UNREVERSED_ACCRUALS_SQL,
    reversals.reversal_chains: reversals.REVERSAL_CHAINS_SQL,
    reversals.reversal_exceptions: reversals.INVALID_REVERSALS_SQL,
    recurring.missed_recurring_entries: recurring.SKIPPED_MONTHS_SQL,
    amounts.amount_outliers: amounts.OUTLIERS_SQL,
    amounts.monetary_unit_sample: amounts.MONETARY_UNIT_SAMPLE_SQL,
    digits.first_digit_deviations: digits.FIRST_DIGITS_SQL,
    incremental.journal_delivery_cycle: incremental.DELIVERY_TOTALS_SQL,
    reporting_pack.group_reporting_pack: reporting_pack.PACK_SQL,
    full_refresh.stored_layers_reopen: full_refresh.CONTENTS_SQL,
    reload.bronze_schema_drift: reload.COLUMN_DRIFT_SQL,
    conversion.gold_group_currency: conversion.CONVERTED_SUMMARY_SQL,
    conversion.currency_revaluation: conversion.REVALUATION_SQL,
    conversion.stale_rate_exposure: conversion.EXPOSURE_SQL,
    budgets.budget_variance: budgets.BUDGET_VARIANCE_SQL,
    allocation.shared_cost_allocation: allocation.ALLOCATION_SQL,
    coding.posting_type_suggestion: None,
    forecast.department_forecast: None,
    anomalies.entry_anomaly_score: None,
}

JOBS: dict[str, Job] = {job.__name__: job for job in REFERENCE_QUERIES}

# The CLI also exposes maintenance commands for the persisted layers.
COMMANDS = JOBS | {
    job.__name__: job for job in (upkeep.bronze_restore, upkeep.superseded_folders)
}
