"""Repair spells and column profiles on small tables with worked-out results."""

import datetime as dt

from thermaudit import jobs
from thermaudit.plans import fleet
from thermaudit.plans.profile import column_profile


def test_spells_end_with_the_next_normal_observation(spark):
    day = lambda n: dt.datetime(2025, 1, n, 12)
    rows = [(1, k, 5, "P", day(k), c) for k, c in enumerate([3, 2, 1, 3, 3, 1], start=1)] + [(2, 9, 6, None, day(2), 3), (2, 8, 6, None, None, 1)]
    df = spark.createDataFrame(rows, "defect_id long, step_id long, equipment_id long, plant_name string, started_at timestamp_ntz, criticality_numeric int")
    got = sorted(tuple(r) for r in fleet.defect_repair_times(df).collect())
    assert got == [(1, 2, 5, "P", day(2), day(3), 2, 1, day(4), 2), (1, 6, 5, "P", day(6), day(6), 1, 1, None, None)]


def test_profile_counts_every_kind_of_value(spark):
    df = spark.createDataFrame([(2, "a"), (10, "  "), (10, None), (None, "")], "n int, t string")
    got = {r.column_name: tuple(r)[2:] for r in column_profile(df, "x").collect()}
    assert got == {"n": (4, 1, 2, None, 2, "2", "10"), "t": (4, 1, 3, 2, 1, "", "a")}
    assert [tuple(r)[2:] for r in column_profile(df.limit(0), "x").collect()] == [
        (0, 0, 0, None, 0, None, None),
        (0, 0, 0, 0, 0, None, None),
    ]


def test_jobs_cover_all_tables(spark, small_dir):
    assert jobs.table_profile(spark, small_dir).select("table_name").distinct().count() == 11
    spells = jobs.defect_repair_times(spark, small_dir)
    assert spells.where("closed_at <= opened_at").count() == 0 and spells.count() > 0
