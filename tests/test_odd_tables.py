"""Every job runs on the odd tables (nulls, repeated rows, repeated keys) and keeps its key unique."""

import pytest

from trialframe.plans import current, history, landing, streams

# Job -> the columns that identify one output row.
KEYS = {
    current.recruiting_count: ["term"],
    current.current_studies: ["nct_id"],
    current.silver_studies: ["nct_id"],
    current.study_phases: ["nct_id", "ordinal"],
    current.study_conditions: ["nct_id", "ordinal"],
    current.study_keywords: ["nct_id", "ordinal"],
    current.study_interventions: ["nct_id", "ordinal"],
    current.study_locations: ["nct_id", "ordinal"],
    current.study_sponsors: ["nct_id", "role", "ordinal"],
    current.phase_distribution: ["phase_label"],
    current.active_by_country: ["rank"],
    current.top_sponsors: ["rank"],
    current.intervention_types: ["intervention_type"],
    current.trial_duration: [],
    current.duration_by_phase: ["phase_label"],
    current.stale_studies: ["nct_id"],
    current.imaging_usage: ["modality"],
    current.imaging_cohort: ["nct_id"],
    current.trial_trends: ["start_year", "overall_status"],
    current.recruiting_by_country: ["country"],
    current.condition_cooccurrence: ["condition_a", "condition_b"],
    current.results_reporting_rate: ["lead_sponsor_class"],
    current.sponsor_portfolio: ["sponsor_name"],
    current.overdue_studies: ["nct_id"],
    current.filter_condition: ["nct_id"],
    current.studies_as_of: ["nct_id"],
    current.quality_report: ["rule"],
    current.approx_country_reach: ["country"],
    current.approx_duration_quantiles: [],
    current.approx_top_sponsors: ["sponsor_name"],
    current.sponsor_collaboration_components: ["sponsor_name"],
    current.sponsor_name_clusters: ["name"],
    current.termination_risk_model: ["nct_id"],
    current.enrollment_by_phase: ["phase_label"],
    current.imaging_trends: ["start_year"],
    current.site_footprint: ["sponsor_name"],
    current.sponsor_class_trends: ["start_year", "lead_sponsor_class"],
    landing.scan_pages: ["page_id"],
    landing.page_quarantine: ["page_id"],
    landing.unnest_studies: ["page_id", "position"],
    landing.require_id: ["page_id", "position"],
    landing.dedupe_in_run: ["run_id", "nct_id"],
    landing.skip_loaded: ["run_id", "nct_id"],
    landing.assign_record_id: ["run_id", "nct_id"],
    landing.stamp_run: ["page_id", "position"],
    landing.load_outcomes: ["page_id", "position"],
    landing.load_bronze: ["run_id"],
    landing.count_studies: ["run_id"],
    landing.first_study: ["page_id"],
    landing.limit_studies: ["page_id", "position"],
    landing.study_keys: ["page_id", "position"],
    landing.study_headlines: ["page_id", "position"],
    landing.study_profile: ["page_id", "position"],
    landing.status_dates: ["page_id", "position"],
    landing.sponsor_detail: ["page_id", "position"],
    landing.conditions_keywords: ["page_id", "position"],
    landing.study_design: ["page_id", "position"],
    landing.first_intervention: ["page_id", "position"],
    landing.first_location: ["page_id", "position"],
    landing.child_counts: ["page_id", "position"],
    landing.study_modules: ["page_id", "position"],
    landing.describe_envelope: ["key", "kind"],
    landing.describe_study: ["level", "key", "kind"],
    landing.describe_module_fields: ["module", "field", "kind"],
    landing.module_availability: ["module"],
    landing.study_history: ["record_id"],
    landing.changed_studies: ["nct_id"],
    landing.upsert_current_studies: ["nct_id"],
    landing.land_pages: ["page_id"],
    landing.build_layers: ["table_name"],
    history.check_bronze: ["rule"],
    history.freshness: ["run_id"],
    history.status_transitions: ["from_status", "to_status"],
    history.update_cadence: ["nct_id"],
    history.late_snapshots: ["record_id"],
    history.redundant_snapshots: ["record_id"],
    history.study_versions: ["nct_id", "version"],
    history.schema_drift: ["path"],
    streams.incremental_load: ["nct_id", "ingestion_run_id"],
    streams.streaming_current_studies: ["nct_id"],
    streams.streaming_run_audit: ["run_id"],
}


@pytest.mark.parametrize("job", list(KEYS), ids=lambda job: job.__name__)
def test_job_on_odd_tables_keeps_its_key(spark, data_root, job):
    df = job(spark, f"{data_root}/odd")
    keys = KEYS[job]
    total = df.count()
    if keys:
        assert df.select(*keys).distinct().count() == total
    else:
        assert total == 1
