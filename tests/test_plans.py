"""Physical plans keep the properties the jobs rely on at scale."""

import re

from thermaudit import jobs
from thermaudit.plans import fleet, grades
from thermaudit.sources.tables import scan_tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_lines(plan: str, table: str):
    return [line for line in plan.splitlines() if "FileScan" in line and f"{table}.parquet" in line]


def test_register_pushes_the_period_and_plant_to_the_scans(spark, small_dir):
    t = scan_tables(spark, small_dir)
    from thermaudit.plans import register

    plan = _plan(register.selected_visits(t, jobs.PLANT, jobs.PERIOD_START, jobs.PERIOD_END))
    inspection = " ".join(_scan_lines(plan, "inspection"))
    assert "GreaterThanOrEqual(started_at" in inspection and "LessThanOrEqual(started_" in inspection
    equipment = " ".join(_scan_lines(plan, "equipment_detailed_view"))
    assert "EqualTo(plant_name" in equipment
    assert not any(word in plan for word in FORBIDDEN)


def test_dates_read_only_the_columns_they_need(spark, small_dir):
    from thermaudit.plans import coverage

    plan = _plan(coverage.inspection_dates(scan_tables(spark, small_dir), jobs.PLANT, jobs.PERIOD_START, jobs.PERIOD_END))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", " ".join(_scan_lines(plan, "inspection"))).group(1)
    assert "synced_at" not in schema and "inspector_id" not in schema


def test_fleet_has_no_cartesian_or_python(spark, small_dir):
    plan = _plan(grades.fleet_graded_steps(scan_tables(spark, small_dir)))
    assert not any(word in plan for word in FORBIDDEN)


def test_current_versions_limit_before_the_shuffle(spark, small_dir):
    plan = _plan(grades.step_grades(scan_tables(spark, small_dir)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_hotspots_limit_before_the_shuffle(spark, small_dir):
    rows = grades.fleet_graded_steps(scan_tables(spark, small_dir))
    plan = _plan(fleet.top_hotspots(rows, 3))
    assert "WindowGroupLimit" in plan


def test_only_the_visits_own_steps_and_photos_are_shuffled(spark, small_dir):
    from thermaudit.operators.images import step_photo_arrays
    from thermaudit.operators.versions import latest_versions
    from thermaudit.plans import register

    t = scan_tables(spark, small_dir)
    wanted = register.candidate_steps(t, register.selected_visits(t, jobs.PLANT, "2024-05-01", "2024-05-31"))
    steps = _plan(latest_versions(register.steps_of(t, wanted)))
    assert steps.index("Exchange hashpartitioning(id") < steps.index("LeftSemi")  # the shuffle is above the filter
    photos = _plan(step_photo_arrays(t.links, t.image, wanted))
    join_images = re.search(r"Join \[image_id\S*\], \[image_id\S*\], Inner", photos)
    assert join_images.start() < photos.index("LeftSemi")


def test_late_data_reads_the_readings_once(spark, small_dir):
    scans = _scan_lines(_plan(jobs.late_data_impact(spark, small_dir)), "inspection_step")
    assert len(scans) == 1


def test_documents_sort_their_registers_once_without_grades(spark, small_dir, monkeypatch):
    from thermaudit.operators import ordering
    from thermaudit.plans import documents

    pinned, sort = [], ordering._sorted
    monkeypatch.setattr(ordering, "_sorted", lambda df, keys: pinned.append(df.columns) or sort(df, keys))
    documents.document_rows(scan_tables(spark, small_dir), jobs.CAMERA)
    registers = [columns for columns in pinned if "step_id" in columns]
    assert len(registers) == 1 and "load_factor" not in registers[0]
