"""Standard runs of every job: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls. Protocol jobs use the standard request
below (the fleet's largest plant over the whole two-year inspection period, developing
defects included); every job reads whole tables and applies the library's join
settings to the session it is given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from thermaudit.plans import comparisons, coverage, documents, fleet, followup, grades, layout, profile, protocol, quality, register, statistics
from thermaudit.session import JOIN_SETTINGS, apply_recommended_settings, ensure_checkpoint_dir
from thermaudit.sources.tables import scan_tables

# The standard protocol request.
PLANT = "ГРЭС Озёрная"
PERIOD_START = "2024-01-01"
PERIOD_END = "2025-12-31"
INCLUDE_DEVELOPING = True
PROTOCOL_NUMBER = "ТК-2025/100"
# The camera named in protocols whose request doesn't name one.
CAMERA = {
    "thermal_device_type": "FLIR E6 Рег.№ 79822-20",
    "thermal_device_serial": "639095800",
    "thermal_device_certificate": "С-АКЗ/04-12-2025/486553148",
    "thermal_device_certificate_valid_until": "2026-12-03",
}
# Base address of the object store holding the photos.
PHOTO_BASE_URL = "https://photos.example.org/inspection/"
# Comparison periods: the first and the second year of inspections.
PERIOD_A = ("2024-01-01", "2024-12-31")
PERIOD_B = ("2025-01-01", "2025-12-31")
# Moment of a past issue of the standard protocol, for the as-of-sync register.
AS_OF_MOMENT = "2025-06-30 00:00:00"
# Date for the open-defects report.
OPEN_AS_OF = "2025-06-30"
# The moments between which changes of the fleet-wide register are reported.
CHANGED_BETWEEN = ("2025-06-30 00:00:00", "2025-09-30 00:00:00")


def _tables(spark: SparkSession, location: str):
    # Every job plans its joins under the join settings the library is tuned for.
    apply_recommended_settings(spark, JOIN_SETTINGS)
    return scan_tables(spark, location)


def _register(spark, location, variant=register.PDF, columns=None):
    return register.defect_register(
        _tables(spark, location), PLANT, PERIOD_START, PERIOD_END, INCLUDE_DEVELOPING, variant, columns
    )


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the session's shared checkpoint directory for one run's output."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def defect_register(spark: SparkSession, location: str) -> DataFrame:
    return _register(spark, location)


def defect_register_docx(spark: SparkSession, location: str) -> DataFrame:
    return _register(spark, location, register.DOCX)


def grouped_images(spark: SparkSession, location: str) -> DataFrame:
    from thermaudit.operators.images import grouped_images as group

    t = _tables(spark, location)
    return group(t.links, t.image)


def inspection_summary(spark: SparkSession, location: str) -> DataFrame:
    return coverage.inspection_summary(_tables(spark, location), PLANT, PERIOD_START, PERIOD_END)


def inspection_dates(spark: SparkSession, location: str) -> DataFrame:
    return coverage.inspection_dates(_tables(spark, location), PLANT, PERIOD_START, PERIOD_END)


def plant_list(spark: SparkSession, location: str) -> DataFrame:
    return coverage.plant_list(_tables(spark, location))


def summary_listing(spark: SparkSession, location: str) -> DataFrame:
    return coverage.summary_listing(_tables(spark, location), PLANT, PERIOD_START, PERIOD_END)


def coverage_rollup(spark: SparkSession, location: str) -> DataFrame:
    return coverage.coverage_rollup(_tables(spark, location), PERIOD_START, PERIOD_END)


def uninspected_equipment(spark: SparkSession, location: str) -> DataFrame:
    return coverage.uninspected_equipment(_tables(spark, location), PLANT, *PERIOD_B)


def coverage_by_facility(spark: SparkSession, location: str) -> DataFrame:
    return coverage.coverage_by_facility(_tables(spark, location))


def step_current_state(spark: SparkSession, location: str) -> DataFrame:
    return grades.merge_steps(_tables(spark, location).steps, scratch_folder(spark, "steps"))


def step_grades(spark: SparkSession, location: str) -> DataFrame:
    return grades.step_grades(_tables(spark, location))


def fleet_graded_steps(spark: SparkSession, location: str) -> DataFrame:
    return grades.fleet_graded_steps(_tables(spark, location))


def _fleet(spark, location):
    t = _tables(spark, location)
    return t, grades.fleet_graded_steps(t)


def protocol_header(spark: SparkSession, location: str) -> DataFrame:
    return protocol.protocol_header(
        _tables(spark, location), PLANT, PERIOD_START, PERIOD_END, INCLUDE_DEVELOPING, PROTOCOL_NUMBER
    )


def protocol_batch(spark: SparkSession, location: str) -> DataFrame:
    """Publishes every valid request's register, summary, dates and header, and the rejected
    requests, and returns the registers as published."""
    from thermaudit.sources.sinks import published_table, write_report_tables

    outputs = protocol.protocol_outputs(_tables(spark, location), CAMERA)
    target = scratch_folder(spark, "protocols")
    write_report_tables(outputs, target, sorted_sets=("register",))
    return published_table(spark, target, "register").select(outputs["register"].columns)


def request_rejects(spark: SparkSession, location: str) -> DataFrame:
    return protocol.request_rejects(_tables(spark, location))


def register_as_of_sync(spark: SparkSession, location: str) -> DataFrame:
    return protocol.register_as_of_sync(
        _tables(spark, location), PLANT, PERIOD_START, PERIOD_END, INCLUDE_DEVELOPING, AS_OF_MOMENT
    )


def late_data_impact(spark: SparkSession, location: str) -> DataFrame:
    return protocol.late_data_impact(_tables(spark, location))


def register_listing(spark: SparkSession, location: str) -> DataFrame:
    return layout.register_listing(_register(spark, location, columns=layout.LISTING_COLUMNS))


def defect_verdicts(spark: SparkSession, location: str) -> DataFrame:
    return layout.defect_verdicts(_register(spark, location, columns=layout.VERDICT_COLUMNS))


def photo_manifest(spark: SparkSession, location: str) -> DataFrame:
    return layout.photo_manifest(_register(spark, location, columns=layout.PHOTO_COLUMNS), PHOTO_BASE_URL)


def finding_lines(spark: SparkSession, location: str) -> DataFrame:
    return layout.finding_lines(_register(spark, location, columns=layout.FINDING_COLUMNS))


def debug_fields(spark: SparkSession, location: str) -> DataFrame:
    return layout.debug_fields(_register(spark, location, columns=("step_id", "row_no", *layout.GRADE_TRAIL)))


def formatted_register(spark: SparkSession, location: str) -> DataFrame:
    return layout.formatted_register(_register(spark, location, columns=layout.PRINTED_COLUMNS), PERIOD_END)


def monthly_severity_counts(spark: SparkSession, location: str) -> DataFrame:
    return fleet.monthly_severity_counts(_fleet(spark, location)[1])


def defect_type_profile(spark: SparkSession, location: str) -> DataFrame:
    t, rows = _fleet(spark, location)
    return fleet.defect_type_profile(rows, t)


def repeat_defects(spark: SparkSession, location: str) -> DataFrame:
    t, rows = _fleet(spark, location)
    return fleet.repeat_defects(rows, t)


def severity_transitions(spark: SparkSession, location: str) -> DataFrame:
    return fleet.severity_transitions(_fleet(spark, location)[1])


def worsening_defects(spark: SparkSession, location: str) -> DataFrame:
    return fleet.worsening_defects(_fleet(spark, location)[1])


def latest_equipment_status(spark: SparkSession, location: str) -> DataFrame:
    return fleet.latest_equipment_status(_fleet(spark, location)[1])


def open_defects_asof(spark: SparkSession, location: str) -> DataFrame:
    return fleet.open_defects_asof(_fleet(spark, location)[1], OPEN_AS_OF)


def threshold_what_if(spark: SparkSession, location: str) -> DataFrame:
    return fleet.threshold_what_if(_tables(spark, location))


def sticker_thermal_agreement(spark: SparkSession, location: str) -> DataFrame:
    return fleet.sticker_thermal_agreement(_fleet(spark, location)[1])


def top_hotspots(spark: SparkSession, location: str) -> DataFrame:
    return fleet.top_hotspots(_fleet(spark, location)[1])


def equipment_risk_ranking(spark: SparkSession, location: str) -> DataFrame:
    return fleet.equipment_risk_ranking(_fleet(spark, location)[1], PERIOD_START, PERIOD_END)


def period_comparison(spark: SparkSession, location: str) -> DataFrame:
    return fleet.period_comparison(_fleet(spark, location)[1], PERIOD_A, PERIOD_B)


def equipment_hierarchy_rollup(spark: SparkSession, location: str) -> DataFrame:
    return fleet.equipment_hierarchy_rollup(_tables(spark, location))


def photo_coverage(spark: SparkSession, location: str) -> DataFrame:
    t, rows = _fleet(spark, location)
    return fleet.photo_coverage(rows, t)


def orphan_references(spark: SparkSession, location: str) -> DataFrame:
    return quality.orphan_references(_tables(spark, location))


def sticker_reading_audit(spark: SparkSession, location: str) -> DataFrame:
    return quality.sticker_reading_audit(_tables(spark, location))


def unit_name_variants(spark: SparkSession, location: str) -> DataFrame:
    return quality.unit_name_variants(_tables(spark, location))


def plant_name_mismatches(spark: SparkSession, location: str) -> DataFrame:
    return quality.plant_name_mismatches(_tables(spark, location))


def step_corrections(spark: SparkSession, location: str) -> DataFrame:
    return quality.step_corrections(_tables(spark, location))


def missing_limits_impact(spark: SparkSession, location: str) -> DataFrame:
    return quality.missing_limits_impact(_tables(spark, location))


def measurement_completeness(spark: SparkSession, location: str) -> DataFrame:
    return quality.measurement_completeness(_tables(spark, location))


def overload_contacts(spark: SparkSession, location: str) -> DataFrame:
    return quality.overload_contacts(_tables(spark, location))


def phase_imbalance(spark: SparkSession, location: str) -> DataFrame:
    return quality.phase_imbalance(_tables(spark, location))


def duplicate_inspections(spark: SparkSession, location: str) -> DataFrame:
    return quality.duplicate_inspections(_tables(spark, location))


def daily_activity(spark: SparkSession, location: str) -> DataFrame:
    return quality.daily_activity(_tables(spark, location))


def late_arrival_report(spark: SparkSession, location: str) -> DataFrame:
    return quality.late_arrival_report(_tables(spark, location))


def inspector_workload(spark: SparkSession, location: str) -> DataFrame:
    t, rows = _fleet(spark, location)
    return quality.inspector_workload(t, rows)


def inspector_roster_by_plant(spark: SparkSession, location: str) -> DataFrame:
    return quality.inspector_roster_by_plant(_tables(spark, location))


def inspection_rounds(spark: SparkSession, location: str) -> DataFrame:
    return quality.inspection_rounds(_tables(spark, location))


def sync_lag_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return statistics.sync_lag_quantiles(_tables(spark, location))


def rise_quantiles_by_type(spark: SparkSession, location: str) -> DataFrame:
    return statistics.rise_quantiles_by_type(_fleet(spark, location)[1])


def distinct_units_approx(spark: SparkSession, location: str) -> DataFrame:
    return statistics.distinct_units_approx(_fleet(spark, location)[1])


def audit_sample(spark: SparkSession, location: str) -> DataFrame:
    return statistics.audit_sample(_fleet(spark, location)[1])


def severity_markov_steady_state(spark: SparkSession, location: str) -> DataFrame:
    return statistics.severity_markov_steady_state(_fleet(spark, location)[1])


def rise_load_curve_fit(spark: SparkSession, location: str) -> DataFrame:
    return statistics.rise_load_curve_fit(_tables(spark, location))


def _exact_glob(path: str) -> str:
    """A glob matching exactly one file: a stream source must be a folder or a pattern."""
    folder, name = os.path.split(path.rstrip("/"))
    return os.path.join(folder, f"{name[:-1]}[{name[-1]}]")


def _step_source(location: str) -> str:
    return _exact_glob(os.path.join(location, "inspection_step.parquet"))


def streaming_step_grades(spark: SparkSession, location: str) -> DataFrame:
    from thermaudit.streaming.steps import stream_step_grades

    return stream_step_grades(spark, _step_source(location), _tables(spark, location), scratch_folder(spark, "step-grades"))


def streaming_daily_severity_counts(spark: SparkSession, location: str) -> DataFrame:
    from thermaudit.streaming.steps import stream_daily_severity_counts

    return stream_daily_severity_counts(
        spark, _step_source(location), _tables(spark, location), scratch_folder(spark, "daily-counts")
    )


def streaming_critical_alerts(spark: SparkSession, location: str) -> DataFrame:
    from thermaudit.streaming.steps import stream_critical_alerts

    return stream_critical_alerts(
        spark, _step_source(location), _tables(spark, location), scratch_folder(spark, "critical-alerts")
    )


def incremental_register_merge(spark: SparkSession, location: str) -> DataFrame:
    from thermaudit.plans.incremental import daily_cutoffs, incremental_register

    t = _tables(spark, location)
    return incremental_register(t, scratch_folder(spark, "fleet-register"), daily_cutoffs(t))


def publish_protocol_tables(spark: SparkSession, location: str) -> DataFrame:
    from thermaudit.sources.sinks import published_counts, write_report_tables

    outputs = protocol.protocol_outputs(_tables(spark, location), CAMERA)
    published = {k: outputs[k] for k in ("register", "summary", "dates", "header")}
    target = scratch_folder(spark, "protocols")
    write_report_tables(published, target, sorted_sets=("register",))
    return published_counts(spark, target, published)


def load_inspection_tables(spark: SparkSession, location: str) -> DataFrame:
    from thermaudit.sources.ingest import load_inspection_tables as load

    return load(_tables(spark, location), scratch_folder(spark, "ingest"))


def next_severity_model(spark: SparkSession, location: str) -> DataFrame:
    from thermaudit.plans.models import next_severity_model as model

    return model(grades.graded_fleet_rows(_tables(spark, location)))


def reading_anomaly_scores(spark: SparkSession, location: str) -> DataFrame:
    from thermaudit.plans.models import reading_anomaly_scores as scores

    return scores(grades.graded_fleet_rows(_tables(spark, location)))


def missing_twin_imputation(spark: SparkSession, location: str) -> DataFrame:
    from thermaudit.plans.models import missing_twin_imputation as impute

    return impute(_tables(spark, location))


def protocol_headers_batch(spark: SparkSession, location: str) -> DataFrame:
    """Header rows of every valid report request, built with their registers."""
    return protocol.batch_headers(_tables(spark, location), CAMERA)


def twin_imputation_accuracy(spark: SparkSession, location: str) -> DataFrame:
    from thermaudit.plans.models import twin_imputation_accuracy as accuracy

    return accuracy(_tables(spark, location))


def defect_repair_times(spark: SparkSession, location: str) -> DataFrame:
    """Spells of serious findings and how long their repair took."""
    return fleet.defect_repair_times(_fleet(spark, location)[1])


def table_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile of every column delivered."""
    return profile.table_profile(_tables(spark, location))


def defect_free_survival(spark: SparkSession, location: str) -> DataFrame:
    """How long contacts of each kind stay free of serious findings."""
    return comparisons.defect_free_survival(_fleet(spark, location)[1])


def inspector_reading_bias(spark: SparkSession, location: str) -> DataFrame:
    """Each inspector's mean rise, corrected for the contacts measured."""
    return comparisons.inspector_reading_bias(_tables(spark, location))


def protocol_documents(spark: SparkSession, location: str) -> DataFrame:
    """Writes every requested protocol in both layouts and returns the documents as written."""
    tables, target = _tables(spark, location), scratch_folder(spark, "documents")
    documents.write_documents(tables, target, CAMERA)
    return documents.written_documents(tables, target)


def nearest_ambient_reading(spark: SparkSession, location: str) -> DataFrame:
    """Serious defects that protocols hide because the ambient temperature wasn't noted."""
    return followup.nearest_ambient_reading(_tables(spark, location))


def rise_change_points(spark: SparkSession, location: str) -> DataFrame:
    """Contacts whose temperature rise shifted to another lasting level."""
    return followup.rise_change_points(_fleet(spark, location)[1])


def register_changes(spark: SparkSession, location: str) -> DataFrame:
    """What changed in the fleet-wide register between two moments."""
    return followup.register_changes(_tables(spark, location), *CHANGED_BETWEEN)


def inspection_plan(spark: SparkSession, location: str) -> DataFrame:
    """Equipment to revisit within 200 control points per plant."""
    return followup.inspection_plan(_tables(spark, location), OPEN_AS_OF)


def skipped_serious_defects(spark: SparkSession, location: str) -> DataFrame:
    """Serious defects that later visits to their equipment left out."""
    return followup.skipped_serious_defects(_tables(spark, location))


def overdue_reinspection_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Alerts for serious findings not measured again within 90 days."""
    from thermaudit.streaming.overdue import stream_overdue_alerts

    return stream_overdue_alerts(spark, _step_source(location), _tables(spark, location), scratch_folder(spark, "overdue"))
