"""Models by held-out accuracy; text layouts against a plain-Python rendering."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from support import spark_rows
from thermaudit import jobs
from thermaudit.plans import grades, layout, models, register
from thermaudit.sources.tables import scan_tables


def test_twin_estimate_beats_ambient(spark, small_dir):
    t = scan_tables(spark, small_dir)
    acc = models.twin_imputation_accuracy(t).first()
    assert acc["holdout_steps"] > 0
    assert acc["mae"] <= acc["naive_mae"]


def test_twin_imputation_regrades_only_missing_twins(spark, small_dir):
    out = models.missing_twin_imputation(scan_tables(spark, small_dir))
    assert out.filter(F.col("t_similar_unit_estimate").isNull()).count() == 0
    assert out.select("step_id").distinct().count() == out.count()


def test_next_class_model_ranks_risk_better_than_a_constant_guess(spark, small_dir):
    t = scan_tables(spark, small_dir)
    out = models.next_severity_model(grades.graded_fleet_rows(t))
    first = out.first()
    assert first["risk_auc"] > 0.55
    assert sum(first[f"recall_{c}"] for c in ("critical", "emergency", "developing")) > 1
    sums = out.select((F.col("p_critical") + F.col("p_emergency") + F.col("p_developing")).alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-9 for r in sums)
    assert out.select("defect_id").distinct().count() == out.count()


def test_injected_reading_scores_highest(spark, small_dir):
    t = scan_tables(spark, small_dir)
    rows = grades.graded_fleet_rows(t)
    # A made-up step: a camera reading far above every similar contact.
    biggest = rows.groupBy("defect_type_id", "load_factor_range").count().orderBy(
        F.col("count").desc(), "defect_type_id", "load_factor_range"
    ).first()
    template = rows.filter(
        (F.col("defect_type_id") == biggest["defect_type_id"])
        & (F.col("load_factor_range") == biggest["load_factor_range"])
    ).orderBy("step_id").limit(1)
    odd = template.withColumns(
        {"step_id": F.lit(-1).cast("long"), "t_observed_excess": F.lit(decimal.Decimal("900.00")).cast("decimal(8,2)")}
    )
    scores = models.reading_anomaly_scores(rows.unionByName(odd))
    mine = scores.filter(F.col("step_id") == -1).first()
    group = scores.filter(
        (F.col("defect_type_id") == mine["defect_type_id"]) & (F.col("load_factor_range") == mine["load_factor_range"])
    )
    top = group.orderBy(F.col("robust_z").desc_nulls_last()).first()
    assert top["step_id"] == -1


def _fmt(x, places):
    return None if x is None else f"{float(x):.{places}f}"


def test_formatted_register_matches_python_formatting(spark, small_dir):
    reg = jobs.defect_register(spark, small_dir)
    out = {r["step_id"]: r for r in layout.formatted_register(reg, jobs.PERIOD_END).collect()}
    for r in reg.collect():
        f = out[r["step_id"]]
        assert f["t_observed_text"] == _fmt(r["t_observed"], 1)
        assert f["excess_100_text"] == _fmt(r["t_observed_excess_100"], 1)
        assert f["over_max_text"] == _fmt(r["t_over_max_excess"], 1)
        assert f["period_end_text"] == jobs.PERIOD_END


def test_finding_lines_follow_the_rules(spark, small_dir):
    reg = jobs.defect_register(spark, small_dir)
    lines = {}
    for r in layout.finding_lines(reg).collect():
        lines.setdefault(r["step_id"], []).append((r["line_no"], r["kind"], r["value"]))
    for r in reg.collect():
        got = sorted(lines[r["step_id"]])
        kinds = [k for _, k, _ in got]
        assert [n for n, _, _ in got] == list(range(1, len(got) + 1))
        assert kinds[0] == "sticker"
        ready = bool(r["is_test_ready"])
        expect = ["sticker"]
        if ready:
            if r["t_observed"]:
                expect.append("observed")
            if r["t_environment"]:
                expect.append("ambient")
            if r["t_similar_unit"]:
                expect.append("twin")
            if r["nominal_current"]:
                expect.append("nominal_current")
            if r["measured_current"]:
                expect.append("measured_current")
            if r["nominal_current"] and r["measured_current"]:
                expect.append("load_ratio")
                ratio = next(v for _, kind, v in got if kind == "load_ratio")
                assert abs(ratio - float(r["measured_current"]) / float(r["nominal_current"])) < 1e-12
            if r["t_observed"] and r["t_environment"]:
                expect.append("rise")
            if r["load_factor_range"] == "MEDIUM" and r["t_observed_excess_50"]:
                expect.append("rise_half_load")
            elif r["load_factor_range"] == "HIGH" and r["t_observed_excess_100"]:
                expect.append("rise_full_load")
        assert kinds == expect, (r["step_id"], kinds, expect)


def test_debug_fields_show_na_for_missing_values(spark, small_dir):
    reg = jobs.defect_register(spark, small_dir)
    rows = {(r["step_id"], r["field"]): r["value"] for r in layout.debug_fields(reg).collect()}
    for r in reg.collect():
        for name in ("t_observed_excess", "t_sticker_min", "criticality"):
            assert rows[(r["step_id"], name)] == ("N/A" if r[name] is None else str(r[name]))


def test_register_on_a_day_without_data_is_empty(spark, small_dir):
    t = scan_tables(spark, small_dir)
    empty = register.defect_register(t, jobs.PLANT, dt.date(2030, 1, 1), dt.date(2030, 1, 2), True)
    assert spark_rows(empty) == []


def test_docx_sections_are_runs(spark, odd_dir):
    t = scan_tables(spark, odd_dir)
    reg = register.defect_register_docx(t, jobs.PLANT, jobs.PERIOD_START, jobs.PERIOD_END, True)
    listing = {r["row_no"]: r for r in layout.register_listing(reg).collect()}
    rows = sorted(reg.collect(), key=lambda r: r["row_no"])
    prev = None
    for r in rows:
        key = (r["criticality"], r["is_panel"])
        got = listing[r["row_no"]]
        assert got["section_start"] == (prev is None or key != prev)
        assert got["path_lines"] == (r["full_equipment_name"].split(" > ") if r["full_equipment_name"] else None)
        prev = key
