"""Relational edge cases on a tiny hand-built set of tables (all rows made up for the test)."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from thermaudit.plans import coverage, register
from thermaudit.sources.schemas import TABLE_SCHEMAS
from thermaudit.sources.tables import InspectionTables

D = decimal.Decimal


def _tables(spark):
    ts = dt.datetime
    rows = {
        "plant": [(1, "P", False)],
        "defect_type": [(10, "Contact", "C", D("90.00"), D("40.00"))],
        "sticker_type": [(1, "S1")],
        "inspector": [(1, "Ivanov")],
        "report_request": [],
        "equipment_detailed_view": [
            (1, "C", "P", "F", "A > B > C", "Электродвигатель", False, 5, 2),
            (2, "A", "P", "F", "x > A1 > A", "Двигатель", False, 3, 1),
            (3, "Z", "P", "F", "Z", None, True, 7, 7),
        ],
        "equipment_defect": [(100, 1, None), (101, 2, None), (102, 3, None)],
        "inspection": [
            (1, 1, 1, ts(2025, 3, 31, 0, 0), ts(2025, 4, 1)),
            (2, 2, 1, ts(2025, 3, 31, 10, 0), ts(2025, 4, 1)),
            (3, 1, 1, ts(2025, 4, 1, 0, 0), ts(2025, 4, 2)),
            (4, 2, 1, ts(2025, 4, 1, 0, 0, 1), ts(2025, 4, 2)),
            (5, 3, 1, ts(2025, 3, 15, 0, 0), ts(2025, 4, 2)),
            (6, 1, 1, ts(2025, 3, 20, 9, 0), ts(2025, 4, 2)),
        ],
        "inspection_step": [
            # One hot reading per inspection: LOW load, rise 30 -> CRITICAL.
            (i, i, 100 if i in (1, 3, 6) else (101 if i in (2, 4) else 102), 10, 1, "u", True, ">100", True, None,
             D("20.00"), None, D("50.00"), D("10.00"), D("100.00"), ts(2025, 4, 3))
            for i in range(1, 7)
        ],
        "image": [(1, "VISUAL", "x_CCD.jpg"), (2, "THERMAL", "x_ccd.jpg")],
        "inspection_image_link": [(1, 1), (1, 2), (1, 2)],
    }
    frames = {name: spark.createDataFrame(data, TABLE_SCHEMAS[name]) for name, data in rows.items()}
    return InspectionTables(spark, None, frames)


def test_period_ends_and_layout_rules(spark):
    t = _tables(spark)
    reg = register.defect_register(t, "P", "2025-03-01", "2025-03-31", True)
    by_step = {r["step_id"]: r for r in reg.collect()}
    # The register runs to the next midnight inclusive; 00:00:01 of the next day is out.
    assert set(by_step) == {1, 2, 3, 5, 6}
    assert by_step[1]["is_panel"] == "MOTOR" and by_step[2]["is_panel"] == "PANEL"
    assert by_step[5]["is_panel"] == "PANEL"
    # Photos: 'CCD' drops the visual one; lower-case 'ccd' stays, repeated links repeat.
    assert by_step[1]["visual_image_ids"] is None
    assert by_step[1]["thermal_image_ids"] == ["2.jpg", "2.jpg"]
    assert by_step[2]["visual_image_ids"] is None and by_step[2]["thermal_image_ids"] is None
    # The summary and the dates stop at 00:00 of the last day; containers stay out of the summary.
    dates = sorted(r["inspection_date"] for r in coverage.inspection_dates(t, "P", "2025-03-01", "2025-03-31").collect())
    assert dates == [dt.date(2025, 3, 15), dt.date(2025, 3, 20), dt.date(2025, 3, 31)]
    summary = {r["full_folder_name"]: r for r in coverage.inspection_summary(t, "P", "2025-03-01", "2025-03-31").collect()}
    assert set(summary) == {"A - B"}
    assert summary["A - B"]["total_point_count"] == 10
    assert summary["A - B"]["total_sticker_count"] == 4


def test_folder_name_removes_every_occurrence(spark):
    from thermaudit.functions.text import folder_name

    rows = spark.createDataFrame(
        [("A > B > C", "C"), ("x > A1 > A", "A"), ("solo", "solo"), (None, "A"), ("A > B", None)], "p string, n string"
    ).select(folder_name(F.col("p"), F.col("n")).alias("f")).collect()
    assert [r["f"] for r in rows] == ["A - B", "x1", "solo", None, None]
