"""Every job with an exact result equals its DuckDB reference query."""

import datetime as dt

import pytest

from support import assert_same
from thermaudit import jobs
from thermaudit.operators.images import GROUPED_IMAGES_SQL
from thermaudit.plans import coverage, fleet, followup, grades, incremental, layout, protocol, quality, register, statistics
from thermaudit.plans.params import bind_sql
from thermaudit.sources import ingest
from thermaudit.streaming import overdue, steps


def _d(text):
    return dt.date.fromisoformat(text)


REQUEST = dict(plant=jobs.PLANT, start=_d(jobs.PERIOD_START), end=_d(jobs.PERIOD_END),
               include_developing=jobs.INCLUDE_DEVELOPING)
PERIOD = dict(plant=jobs.PLANT, start=_d(jobs.PERIOD_START), end=_d(jobs.PERIOD_END))
REG = bind_sql(register.DEFECT_REGISTER_SQL, **REQUEST)

CASES = {
    "defect_register": (jobs.defect_register, REG),
    "defect_register_docx": (jobs.defect_register_docx, bind_sql(register.DEFECT_REGISTER_DOCX_SQL, **REQUEST)),
    "grouped_images": (jobs.grouped_images, GROUPED_IMAGES_SQL),
    "inspection_summary": (jobs.inspection_summary, bind_sql(coverage.INSPECTION_SUMMARY_SQL, **PERIOD)),
    "inspection_dates": (jobs.inspection_dates, bind_sql(coverage.INSPECTION_DATES_SQL, **PERIOD)),
    "plant_list": (jobs.plant_list, coverage.PLANT_LIST_SQL),
    "summary_listing": (jobs.summary_listing, bind_sql(coverage.SUMMARY_LISTING_SQL, **PERIOD)),
    "coverage_rollup": (jobs.coverage_rollup, bind_sql(coverage.COVERAGE_ROLLUP_SQL, start=PERIOD["start"], end=PERIOD["end"])),
    "uninspected_equipment": (
        jobs.uninspected_equipment,
        bind_sql(coverage.UNINSPECTED_EQUIPMENT_SQL, plant=jobs.PLANT, start=_d(jobs.PERIOD_B[0]), end=_d(jobs.PERIOD_B[1])),
    ),
    "coverage_by_facility": (jobs.coverage_by_facility, coverage.COVERAGE_BY_FACILITY_SQL),
    "step_current_state": (jobs.step_current_state, grades.STEP_CURRENT_STATE_SQL),
    "step_grades": (jobs.step_grades, grades.STEP_GRADES_SQL),
    "fleet_graded_steps": (jobs.fleet_graded_steps, grades.FLEET_GRADED_STEPS_SQL),
    "protocol_header": (
        jobs.protocol_header, bind_sql(protocol.PROTOCOL_HEADER_SQL, protocol_number=jobs.PROTOCOL_NUMBER, **REQUEST)
    ),
    "protocol_batch": (jobs.protocol_batch, protocol.PROTOCOL_BATCH_SQL),
    "request_rejects": (jobs.request_rejects, protocol.REQUEST_REJECTS_SQL),
    "register_as_of_sync": (
        jobs.register_as_of_sync,
        bind_sql(protocol.REGISTER_AS_OF_SYNC_SQL, moment=dt.datetime.fromisoformat(jobs.AS_OF_MOMENT), **REQUEST),
    ),
    "late_data_impact": (jobs.late_data_impact, protocol.LATE_DATA_IMPACT_SQL),
    "register_listing": (jobs.register_listing, layout.REGISTER_LISTING_SQL.replace("{register}", REG)),
    "defect_verdicts": (jobs.defect_verdicts, layout.DEFECT_VERDICTS_SQL.replace("{register}", REG)),
    "photo_manifest": (
        jobs.photo_manifest,
        bind_sql(layout.PHOTO_MANIFEST_SQL.replace("{register}", REG), base_url=jobs.PHOTO_BASE_URL),
    ),
    "formatted_register": (
        jobs.formatted_register,
        bind_sql(layout.FORMATTED_REGISTER_SQL.replace("{register}", REG), period_end=_d(jobs.PERIOD_END)),
    ),
    "monthly_severity_counts": (jobs.monthly_severity_counts, fleet.MONTHLY_SEVERITY_COUNTS_SQL),
    "defect_type_profile": (jobs.defect_type_profile, fleet.DEFECT_TYPE_PROFILE_SQL),
    "repeat_defects": (jobs.repeat_defects, fleet.REPEAT_DEFECTS_SQL),
    "severity_transitions": (jobs.severity_transitions, fleet.SEVERITY_TRANSITIONS_SQL),
    "worsening_defects": (jobs.worsening_defects, fleet.WORSENING_DEFECTS_SQL),
    "latest_equipment_status": (jobs.latest_equipment_status, fleet.LATEST_EQUIPMENT_STATUS_SQL),
    "open_defects_asof": (jobs.open_defects_asof, bind_sql(fleet.OPEN_DEFECTS_ASOF_SQL, as_of=_d(jobs.OPEN_AS_OF))),
    "threshold_what_if": (jobs.threshold_what_if, fleet.THRESHOLD_WHAT_IF_SQL),
    "sticker_thermal_agreement": (jobs.sticker_thermal_agreement, fleet.STICKER_THERMAL_AGREEMENT_SQL),
    "top_hotspots": (jobs.top_hotspots, fleet.TOP_HOTSPOTS_SQL),
    "equipment_risk_ranking": (
        jobs.equipment_risk_ranking,
        bind_sql(fleet.EQUIPMENT_RISK_RANKING_SQL, start=PERIOD["start"], end=PERIOD["end"]),
    ),
    "period_comparison": (
        jobs.period_comparison,
        bind_sql(fleet.PERIOD_COMPARISON_SQL, a_start=_d(jobs.PERIOD_A[0]), a_end=_d(jobs.PERIOD_A[1]),
                 b_start=_d(jobs.PERIOD_B[0]), b_end=_d(jobs.PERIOD_B[1])),
    ),
    "equipment_hierarchy_rollup": (jobs.equipment_hierarchy_rollup, fleet.EQUIPMENT_HIERARCHY_ROLLUP_SQL),
    "photo_coverage": (jobs.photo_coverage, fleet.PHOTO_COVERAGE_SQL),
    "orphan_references": (jobs.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    "sticker_reading_audit": (jobs.sticker_reading_audit, quality.STICKER_READING_AUDIT_SQL),
    "unit_name_variants": (jobs.unit_name_variants, quality.UNIT_NAME_VARIANTS_SQL),
    "plant_name_mismatches": (jobs.plant_name_mismatches, quality.PLANT_NAME_MISMATCHES_SQL),
    "step_corrections": (jobs.step_corrections, quality.STEP_CORRECTIONS_SQL),
    "missing_limits_impact": (jobs.missing_limits_impact, quality.MISSING_LIMITS_IMPACT_SQL),
    "measurement_completeness": (jobs.measurement_completeness, quality.MEASUREMENT_COMPLETENESS_SQL),
    "overload_contacts": (jobs.overload_contacts, quality.OVERLOAD_CONTACTS_SQL),
    "phase_imbalance": (jobs.phase_imbalance, quality.PHASE_IMBALANCE_SQL),
    "duplicate_inspections": (jobs.duplicate_inspections, quality.DUPLICATE_INSPECTIONS_SQL),
    "daily_activity": (jobs.daily_activity, quality.DAILY_ACTIVITY_SQL),
    "late_arrival_report": (jobs.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    "inspector_workload": (jobs.inspector_workload, quality.INSPECTOR_WORKLOAD_SQL),
    "inspector_roster_by_plant": (jobs.inspector_roster_by_plant, quality.INSPECTOR_ROSTER_BY_PLANT_SQL),
    "inspection_rounds": (jobs.inspection_rounds, quality.INSPECTION_ROUNDS_SQL),
    "rise_load_curve_fit": (jobs.rise_load_curve_fit, statistics.RISE_LOAD_CURVE_FIT_SQL),
    "streaming_step_grades": (jobs.streaming_step_grades, steps.STREAMING_STEP_GRADES_SQL),
    "streaming_daily_severity_counts": (jobs.streaming_daily_severity_counts, steps.STREAMING_DAILY_SEVERITY_COUNTS_SQL),
    "streaming_critical_alerts": (jobs.streaming_critical_alerts, steps.STREAMING_CRITICAL_ALERTS_SQL),
    "incremental_register_merge": (jobs.incremental_register_merge, incremental.INCREMENTAL_REGISTER_MERGE_SQL),
    "publish_protocol_tables": (jobs.publish_protocol_tables, protocol.PUBLISH_PROTOCOL_TABLES_SQL),
    "nearest_ambient_reading": (jobs.nearest_ambient_reading, followup.NEAREST_AMBIENT_READING_SQL),
    "register_changes": (
        jobs.register_changes,
        bind_sql(followup.REGISTER_CHANGES_SQL, **{k: dt.datetime.fromisoformat(m) for k, m in zip(("since", "until"), jobs.CHANGED_BETWEEN)}),
    ),
    "skipped_serious_defects": (jobs.skipped_serious_defects, followup.SKIPPED_SERIOUS_DEFECTS_SQL),
    "overdue_reinspection_alerts": (
        jobs.overdue_reinspection_alerts, bind_sql(overdue.OVERDUE_REINSPECTION_ALERTS_SQL, days=90)
    ),
    "load_inspection_tables": (jobs.load_inspection_tables, ingest.LOAD_INSPECTION_TABLES_SQL),
}

# The protocol jobs are also compared on the regular small tables.
ALSO_SMALL = ("defect_register", "defect_register_docx", "inspection_summary", "inspection_dates", "protocol_batch",
              "protocol_header")


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, odd_duck, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), odd_duck, sql)


@pytest.mark.parametrize("name", ALSO_SMALL)
def test_small_tables(spark, small_dir, small_duck, name):
    job, sql = CASES[name]
    assert_same(job(spark, small_dir), small_duck, sql)
