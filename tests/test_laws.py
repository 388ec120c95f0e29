"""Laws the jobs must keep, checked on the small and the dirty tables."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from support import normalized_rows, spark_rows
from thermaudit import jobs
from thermaudit.operators import ordering
from thermaudit.plans import fleet, grades, incremental, protocol, register, statistics
from thermaudit.sources.parted import PartedTable
from thermaudit.sources.sinks import published_counts, write_report_tables
from thermaudit.sources.tables import scan_tables
from thermaudit.streaming.steps import stream_step_grades


def test_register_numbers_follow_the_sort_keys(spark, odd_dir):
    t = scan_tables(spark, odd_dir)
    rows = register.register_rows(t, jobs.PLANT, jobs.PERIOD_START, jobs.PERIOD_END, True)
    rows = rows.select("step_id", "criticality_sort", "is_panel", "full_equipment_name", "defect_type_name", "unit_name")
    window = F.row_number().over(Window.orderBy(*register.sort_keys()))
    expected = spark_rows(rows.select("step_id", window.alias("row_no")))
    assert spark_rows(ordering.number_rows(rows, register.sort_keys()).select("step_id", "row_no")) == expected


def test_docx_steps_are_a_subset_of_pdf_steps(spark, odd_dir):
    t = scan_tables(spark, odd_dir)
    for flag in (False, True):
        pdf = register.defect_register(t, jobs.PLANT, "2024-03-01", "2024-09-30", flag).select("step_id")
        docx = register.defect_register_docx(t, jobs.PLANT, "2024-03-01", "2024-09-30", flag).select("step_id")
        assert docx.subtract(pdf).count() == 0


def test_batch_equals_separate_registers(spark, small_dir):
    t = scan_tables(spark, small_dir)
    batch = protocol.protocol_batch(t)
    requests = protocol.valid_requests(t).collect()
    assert requests
    for req in requests[:4]:
        one = register.defect_register(t, req["plant_name"], req["period_start"], req["period_end"], req["include_developing"])
        mine = batch.filter(F.col("report_id") == req["report_id"]).drop("report_id")
        assert spark_rows(mine) == spark_rows(one)


def test_rejects_and_batch_never_overlap(spark, odd_dir):
    t = scan_tables(spark, odd_dir)
    rejected = protocol.request_rejects(t).select("report_id")
    produced = protocol.protocol_batch(t).select("report_id").distinct()
    assert rejected.join(produced, "report_id").count() == 0


def test_as_of_after_last_sync_is_the_register(spark, small_dir):
    t = scan_tables(spark, small_dir)
    late = dt.datetime(2100, 1, 1)
    now = register.defect_register(t, jobs.PLANT, "2024-06-01", "2024-12-31", True)
    then = protocol.register_as_of_sync(t, jobs.PLANT, "2024-06-01", "2024-12-31", True, late)
    assert spark_rows(then) == spark_rows(now)


def test_what_if_factor_one_reproduces_classes(spark, small_dir):
    t = scan_tables(spark, small_dir)
    what_if = fleet.threshold_what_if(t, (1.0, 1.5)).filter(F.col("factor") == 1.0).select("criticality", "steps")
    actual = grades.fleet_graded_steps(t).groupBy("criticality").count()
    assert spark_rows(what_if) == spark_rows(actual)


def _split_steps(spark, location, folder, parts):
    steps = spark.read.parquet(os.path.join(location, "inspection_step.parquet"))
    ordered = steps.orderBy("updated_at").collect()
    size = (len(ordered) + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        spark.createDataFrame(chunk, steps.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_restart_gives_the_batch_grades(spark, small_dir):
    t = scan_tables(spark, small_dir)
    scratch = tempfile.mkdtemp(prefix="thermaudit-stream-test-")
    staged = os.path.join(scratch, "staged")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    paths = _split_steps(spark, small_dir, staged, 4)
    state = os.path.join(scratch, "state")
    # First run sees half of the deliveries, then stops.
    for p in paths[:2]:
        shutil.copytree(p, os.path.join(landing, os.path.basename(p)))
    stream_step_grades(spark, landing + "/*", t, state, max_files_per_trigger=1).count()
    for p in paths[2:]:
        shutil.copytree(p, os.path.join(landing, os.path.basename(p)))
    resumed = stream_step_grades(spark, landing + "/*", t, state, max_files_per_trigger=1)
    assert spark_rows(resumed) == spark_rows(grades.step_grades(t))
    # A run with nothing new changes nothing.
    again = stream_step_grades(spark, landing + "/*", t, state)
    assert spark_rows(again) == spark_rows(resumed)


def test_incremental_merge_is_idempotent_and_complete(spark, odd_dir):
    t = scan_tables(spark, odd_dir)
    target = tempfile.mkdtemp(prefix="thermaudit-merge-test-")
    cutoffs = incremental.daily_cutoffs(t, 3)
    incremental.merge_run(t, target, cutoffs[0])
    incremental.merge_run(t, target, cutoffs[0])
    merged = incremental.incremental_register(t, target, cutoffs[1:])
    full = grades.graded_fleet_rows(t).select(
        "step_id", "plant_name", "started_at", F.trunc(F.to_date("started_at"), "month").alias("inspection_month"),
        "criticality", "criticality_numeric", "t_over_max_excess", "load_factor_range",
    )
    assert spark_rows(merged) == spark_rows(full)


@pytest.mark.parametrize("stopped_at, stopped_table", [("_commit", "register"), ("replace", "register"), ("_commit", "places")])
def test_merge_stopped_before_its_commit_can_be_repeated(spark, odd_dir, monkeypatch, stopped_at, stopped_table):
    t = scan_tables(spark, odd_dir)
    target = tempfile.mkdtemp(prefix="thermaudit-merge-test-")
    cutoffs = incremental.daily_cutoffs(t, 2)
    incremental.merge_run(t, target, cutoffs[0])
    before = spark_rows(incremental.register_table(spark, target))

    real = getattr(PartedTable, stopped_at)

    def stop(table, *args):
        if table.target.endswith("places") != (stopped_table == "places"):
            return real(table, *args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(PartedTable, stopped_at, stop)
        with pytest.raises(RuntimeError):
            incremental.merge_run(t, target, cutoffs[1])
    assert spark_rows(incremental.register_table(spark, target)) == before
    incremental.merge_run(t, target, cutoffs[1])
    full = spark_rows(grades.graded_fleet_rows(t).select("step_id", "criticality", "updated_at"))
    assert spark_rows(incremental.register_table(spark, target).select("step_id", "criticality", "updated_at")) == full


def test_steps_delivered_again_or_late_change_nothing(spark, odd_dir):
    steps = scan_tables(spark, odd_dir).steps
    whole = spark_rows(grades.merge_steps(steps, tempfile.mkdtemp(prefix="thermaudit-steps-test-")))
    target = tempfile.mkdtemp(prefix="thermaudit-steps-test-")
    middle = steps.select(F.expr("timestampadd(DAY, 300, min(updated_at))")).first()[0]
    grades.merge_steps(steps.filter(F.col("updated_at") > middle), target)
    # The older half comes last.
    assert spark_rows(grades.merge_steps(steps.filter(F.col("updated_at") <= middle), target)) == whole
    assert spark_rows(grades.merge_steps(steps.limit(500), target)) == whole


def test_a_report_that_lost_its_rows_is_republished_empty(spark):
    target = tempfile.mkdtemp(prefix="thermaudit-publish-test-")
    rows = spark.createDataFrame([("001", 1), ("2", 2), ("2", 3)], "report_id string, step_id long")
    write_report_tables({"register": rows}, target)
    assert spark_rows(published_counts(spark, target, ["register"])) == [("register", "001", 1), ("register", "2", 2)]
    write_report_tables({"register": rows.where("report_id = '001'")}, target, reports=["001", "2"])
    assert spark_rows(published_counts(spark, target, ["register"])) == [("register", "001", 1)]


def test_republishing_one_report_leaves_the_others(spark, small_dir):
    t = scan_tables(spark, small_dir)
    outputs = protocol.protocol_outputs(t)
    target = tempfile.mkdtemp(prefix="thermaudit-publish-test-")
    sets = {k: outputs[k] for k in ("register", "summary", "dates", "header")}
    write_report_tables(sets, target)
    first = spark_rows(published_counts(spark, target, sets))
    write_report_tables(sets, target)
    assert spark_rows(published_counts(spark, target, sets)) == first
    some = outputs["header"].select("report_id").first()["report_id"]
    write_report_tables({k: v.filter(F.col("report_id") == some) for k, v in sets.items()}, target)
    assert spark_rows(published_counts(spark, target, sets)) == first


def test_sync_lag_quantiles_within_rank_error(spark, small_dir):
    t = scan_tables(spark, small_dir)
    got = {r["inspector_id"]: r for r in statistics.sync_lag_quantiles(t).collect()}
    insp = t.inspection.filter(F.col("inspector_id").isNotNull() & F.col("started_at").isNotNull())
    lags = insp.select(
        "inspector_id",
        (F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("synced_at")).cast("double") / 3.6e9).alias("h"),
    ).collect()
    by = {}
    for r in lags:
        by.setdefault(r["inspector_id"], []).append(r["h"])
    for k, values in by.items():
        values.sort()
        n = len(values)
        slack = max(1, int(0.01 * n))
        for q, col in ((0.5, "p50_hours"), (0.95, "p95_hours")):
            import math

            exact = math.ceil(q * n)
            v = got[k][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(r - exact) <= slack for r in ranks)


def test_distinct_estimates(spark, small_dir):
    t = scan_tables(spark, small_dir)
    rows = grades.fleet_graded_steps(t)
    approx = statistics.distinct_units_approx(rows)
    exact = (
        rows.filter(F.col("started_at").isNotNull())
        .groupBy("plant_name", F.trunc(F.to_date("started_at"), "month").alias("month"))
        .agg(F.count_distinct("defect_id").alias("exact"))
    )
    joined = approx.join(exact, [approx["plant_name"].eqNullSafe(exact["plant_name"]), approx["month"] == exact["month"]])
    for r in joined.collect():
        if r["exact"] < 100:
            assert r["defects_approx"] == r["exact"]
        else:
            assert abs(r["defects_approx"] - r["exact"]) <= 0.05 * r["exact"]


def test_audit_sample_is_a_repeatable_stratified_sample(spark, small_dir):
    t = scan_tables(spark, small_dir)
    rows = grades.fleet_graded_steps(t)
    a = statistics.audit_sample(rows, 5, seed=7)
    assert spark_rows(a) == spark_rows(statistics.audit_sample(rows, 5, seed=7))
    sizes = {(r["plant_name"], r["criticality"]): r["count"] for r in rows.groupBy("plant_name", "criticality").count().collect()}
    got = {(r["plant_name"], r["criticality"]): r["count"] for r in a.groupBy("plant_name", "criticality").count().collect()}
    assert got == {k: min(5, v) for k, v in sizes.items()}
    assert a.select("step_id").distinct().count() == a.count()
    same = [a[c].eqNullSafe(rows[c]) for c in a.columns]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    assert a.join(rows, cond, "left_anti").count() == 0


def test_markov_shares_are_stationary(spark, small_dir):
    t = scan_tables(spark, small_dir)
    out = {r["criticality"]: r for r in statistics.severity_markov_steady_state(grades.fleet_graded_steps(t)).collect()}
    assert abs(sum(r["share"] for r in out.values()) - 1) < 1e-9
    counts = {(r["from_criticality"], r["to_criticality"]): r["transitions"]
              for r in fleet.severity_transitions(grades.fleet_graded_steps(t)).collect()}
    for b in statistics.CLASSES:
        flow = 0.0
        for a in statistics.CLASSES:
            total = sum(counts.get((a, c), 0) for c in statistics.CLASSES)
            p = counts.get((a, b), 0) / total if total else float(a == b)
            flow += out[a]["share"] * p
        assert abs(flow - out[b]["share"]) < 1e-6


def test_normalized_rows_helper_sorts_nulls():
    assert normalized_rows([(None, 1), (2, None)]) == normalized_rows([(2, None), (None, 1)])


def test_batch_headers_equal_single_headers(spark, small_dir):
    t = scan_tables(spark, small_dir)
    headers = {r["report_id"]: r for r in protocol.protocol_outputs(t)["header"].collect()}
    requests = protocol.valid_requests(t).collect()
    for req in requests[:3]:
        single = protocol.protocol_header(
            t, req["plant_name"], req["period_start"], req["period_end"], req["include_developing"],
            req["protocol_number"], {k: req[k] for k in protocol.DEVICE_FIELDS},
        ).first()
        batch = headers[req["report_id"]]
        for col in protocol.HEADER_COLUMNS:
            assert batch[col] == single[col], col


def test_loaded_rows_give_the_same_protocol(spark, odd_dir):
    from thermaudit.plans import coverage
    from thermaudit.sources.ingest import load_inspection_tables, loaded_tables

    raw = scan_tables(spark, odd_dir)
    target = tempfile.mkdtemp(prefix="thermaudit-ingest-test-")
    counts = {r["table_name"]: r for r in load_inspection_tables(raw, target).collect()}
    assert all(r["rows_read"] == r["rows_loaded"] + r["rows_quarantined"] for r in counts.values())
    loaded = loaded_tables(raw, target)
    args = (jobs.PLANT, jobs.PERIOD_START, jobs.PERIOD_END)
    assert spark_rows(register.defect_register(loaded, *args, True)) == spark_rows(register.defect_register(raw, *args, True))
    assert spark_rows(coverage.inspection_summary(loaded, *args)) == spark_rows(coverage.inspection_summary(raw, *args))
    assert spark_rows(coverage.inspection_dates(loaded, *args)) == spark_rows(coverage.inspection_dates(raw, *args))
    assert spark_rows(protocol.protocol_header(loaded, *args, True, "N1")) == spark_rows(
        protocol.protocol_header(raw, *args, True, "N1")
    )


@pytest.mark.parametrize("stopped_table", ["counts", "places"])
def test_day_counts_survive_a_stop_and_restart(spark, small_dir, monkeypatch, stopped_table):
    from thermaudit.plans import grades as g
    from thermaudit.streaming.steps import stream_daily_severity_counts

    t = scan_tables(spark, small_dir)
    scratch = tempfile.mkdtemp(prefix="thermaudit-counts-test-")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    paths = _split_steps(spark, small_dir, os.path.join(scratch, "staged"), 4)
    state = os.path.join(scratch, "state")
    shutil.copytree(paths[0], os.path.join(landing, os.path.basename(paths[0])))
    stream_daily_severity_counts(spark, landing + "/*", t, state, max_files_per_trigger=1).count()
    for p in paths[1:]:
        shutil.copytree(p, os.path.join(landing, os.path.basename(p)))
    # The next micro-batch stops just before one of its two tables is committed.
    real = PartedTable._commit

    def stop(table, *args):
        if table.target.endswith(stopped_table):
            raise RuntimeError("stopped")
        real(table, *args)

    with monkeypatch.context() as patched:
        patched.setattr(PartedTable, "_commit", stop)
        with pytest.raises(StreamingQueryException):
            stream_daily_severity_counts(spark, landing + "/*", t, state, max_files_per_trigger=1)
    counts = stream_daily_severity_counts(spark, landing + "/*", t, state, max_files_per_trigger=1)
    rows = g.graded_fleet_rows(t).filter(F.col("started_at").isNotNull())
    expected = rows.groupBy("plant_name", F.to_date("started_at").alias("day"), "criticality").agg(
        F.count(F.lit(1)).alias("steps")
    )
    assert spark_rows(counts) == spark_rows(expected)


def test_no_valid_request_gives_empty_protocols(spark, small_dir):
    t = scan_tables(spark, small_dir)
    none_valid = t.replace(report_request=t.report_request.filter(F.col("plant_name").isNull()))
    outputs = protocol.protocol_outputs(none_valid)
    assert [outputs[k].count() for k in ("register", "summary", "dates", "header")] == [0, 0, 0, 0]
    assert outputs["rejects"].count() == none_valid.report_request.distinct().count()


def test_alerts_are_raised_once_across_a_restart(spark, small_dir):
    from support import duck
    from thermaudit.streaming.steps import STREAMING_CRITICAL_ALERTS_SQL, alerts_table, stream_critical_alerts

    t = scan_tables(spark, small_dir)
    scratch = tempfile.mkdtemp(prefix="thermaudit-alerts-test-")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    paths = _split_steps(spark, small_dir, os.path.join(scratch, "staged"), 4)
    state = os.path.join(scratch, "state")
    shutil.copytree(paths[0], os.path.join(landing, os.path.basename(paths[0])))
    stream_critical_alerts(spark, landing + "/*", t, state, max_files_per_trigger=1).count()
    sent = spark_rows(alerts_table(spark, state).read().select("defect_id", "raised_in"))
    for p in paths[1:]:
        shutil.copytree(p, os.path.join(landing, os.path.basename(p)))
    alerts = stream_critical_alerts(spark, landing + "/*", t, state, max_files_per_trigger=1)
    want = sorted(duck(small_dir).execute(STREAMING_CRITICAL_ALERTS_SQL).fetchall(), key=repr)
    assert spark_rows(alerts) == normalized_rows(want)
    raised = spark_rows(alerts_table(spark, state).read().select("defect_id", "raised_in"))
    assert len({defect for defect, _ in raised}) == len(raised)
    assert sent and set(sent) == {row for row in raised if row[1] == 0}


def test_rise_quantiles_within_rank_error(spark, small_dir):
    import math

    rows = grades.fleet_graded_steps(scan_tables(spark, small_dir))
    got = {r["defect_type_id"]: r for r in statistics.rise_quantiles_by_type(rows).collect()}
    values = {}
    for r in rows.filter(F.col("t_observed_excess").isNotNull()).select("defect_type_id", "t_observed_excess").collect():
        values.setdefault(r["defect_type_id"], []).append(float(r["t_observed_excess"]))
    assert set(got) == set(values)
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[k]["steps"] == n
        slack = max(1, int(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == got[k][col]]
            assert ranks and min(abs(r - exact) for r in ranks) <= slack, (k, col)
