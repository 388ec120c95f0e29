"""Survival, inspector effects and protocol documents against worked-out or brute-force results."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from support import assert_same, spark_rows
from thermaudit import jobs
from thermaudit.plans import comparisons, protocol, register
from thermaudit.plans.documents import SUMMARY_FIELDS
from thermaudit.plans.grades import current_steps
from thermaudit.sources.tables import scan_tables


def test_survival_counts_defects_until_they_leave(spark):
    start = dt.datetime(2025, 1, 1, 23)
    # (defect, day, class): two events, one defect seen for 20 days without any, one serious at first.
    seen = [(1, 0, 3), (1, 10, 2), (2, 0, 3), (2, 20, 3), (3, 5, 3), (3, 35, 1), (3, 40, 1), (4, 0, 1), (4, 3, 3)]
    rows = [(d, k, 7, start + dt.timedelta(days=day), c) for k, (d, day, c) in enumerate(seen)] + [(2, 99, 7, None, 1)]
    df = spark.createDataFrame(rows, "defect_id long, step_id long, defect_type_id long, started_at timestamp_ntz, criticality_numeric int")
    got = sorted(tuple(r) for r in comparisons.defect_free_survival(df).collect())
    assert [r[:4] for r in got] == [(7, 10, 3, 1), (7, 30, 1, 1)]
    assert [round(r[4], 9) for r in got] == [round(2 / 3, 9), 0]


def test_survival_equals_its_reference(spark, odd_dir, odd_duck):
    assert_same(jobs.defect_free_survival(spark, odd_dir), odd_duck, comparisons.DEFECT_FREE_SURVIVAL_SQL)


def _fitted(cells):
    """Inspector effects by a dense least-squares fit of single readings, for one linked group."""
    inspectors, kinds = sorted({c[0] for c in cells}), sorted({c[1] for c in cells})
    design = np.zeros((len(cells) + 1, len(inspectors) + len(kinds)))
    for row, (inspector, kind, _) in enumerate(cells):
        design[row, inspectors.index(inspector)] = design[row, len(inspectors) + kinds.index(kind)] = 1
        design[-1, len(inspectors) + kinds.index(kind)] += 1  # type effects average 0
    target = np.array([c[2] for c in cells] + [0.0])
    return dict(zip(inspectors, np.linalg.lstsq(design, target, rcond=None)[0]))


def test_inspector_effects_equal_a_dense_fit(spark, odd_dir):
    t = scan_tables(spark, odd_dir)
    insp = t.inspection.select(F.col("id").alias("inspection_id"), "inspector_id").filter("inspector_id IS NOT NULL")
    read = current_steps(t).join(insp, "inspection_id").withColumn("rise", (F.col("t_observed") - F.col("t_environment")).cast("double"))
    # Two groups that have no contact type in common.
    apart = F.col("inspector_id") % 2 == F.col("defect_type_id") % 2
    read = read.filter(F.col("rise").isNotNull() & apart)
    cells = [tuple(r) for r in read.select("inspector_id", "defect_type_id", "rise").collect()]
    expected = _fitted([c for c in cells if c[0] % 2]) | _fitted([c for c in cells if not c[0] % 2])
    got = comparisons.inspector_reading_bias(t.replace(inspection_step=read)).collect()
    assert {r["inspector_id"] for r in got} == set(expected)
    for r in got:
        assert abs(r["adjusted_rise"] - expected[r["inspector_id"]]) < 1e-6
    assert comparisons.inspector_reading_bias(t.replace(inspection_step=t.steps.limit(0))).count() == 0


def test_documents_hold_what_single_protocols_do(spark, small_dir):
    t = scan_tables(spark, small_dir)
    documents = {(r["report_id"], r["layout"]): r for r in jobs.protocol_documents(spark, small_dir).collect()}
    requests = protocol.valid_requests(t, jobs.CAMERA).collect()
    assert set(documents) == {(r["report_id"], layout) for r in requests for layout in ("pdf", "docx")}
    assert len({r["generated_at"] for r in documents.values()}) == 1
    for req in requests[:3]:
        args = (req["plant_name"], req["period_start"], req["period_end"])
        for layout in ("pdf", "docx"):
            doc = documents[req["report_id"], layout]
            steps = register.defect_register(t, *args, req["include_developing"], layout).orderBy("row_no").select("step_id")
            assert doc["register_step_ids"] == [r[0] for r in steps.collect()]
            assert doc["thermal_device_type"] == req["thermal_device_type"]
        summary = protocol.inspection_summary(t, *args).orderBy("row_no").select(*SUMMARY_FIELDS)
        assert [tuple(r) for r in doc["summary"]] == [tuple(r) for r in summary.collect()]
        assert [(d,) for d in doc["dates"]] == sorted(spark_rows(protocol.inspection_dates(t, *args)))
        assert documents[req["report_id"], "pdf"]["summary"] == doc["summary"]
