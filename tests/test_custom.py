"""User report queries with named parameters."""

import datetime as dt

from pyspark.sql import functions as F

from thermaudit import jobs
from thermaudit.plans import coverage
from thermaudit.plans.custom import run_report_query
from thermaudit.sources.tables import scan_tables
from support import spark_rows


def test_named_parameters_bind_and_extra_ones_are_ignored(spark, small_dir):
    t = scan_tables(spark, small_dir)
    text = """
        SELECT DISTINCT CAST(i.started_at AS DATE) AS inspection_date
        FROM inspection i JOIN equipment_detailed_view e ON i.equipment_id = e.id
        WHERE i.started_at BETWEEN :period_start AND :period_end AND e.plant_name = :plant_name
    """
    params = {
        "plant_name": jobs.PLANT,
        "period_start": dt.datetime(2024, 1, 1),
        "period_end": dt.datetime(2025, 12, 31),
        "protocol_number": "unused",
    }
    got = run_report_query(t, text, params)
    want = coverage.inspection_dates(t, jobs.PLANT, "2024-01-01", "2025-12-31")
    assert spark_rows(got) == spark_rows(want)


def test_number_formats(spark):
    from thermaudit.functions.formatting import fixed, grouped

    row = spark.range(1).select(
        grouped(F.lit(1234567.891), 2).alias("g"), fixed(F.lit(1234.25), 1).alias("f"), fixed(F.lit(-0.456), 2).alias("n")
    ).first()
    assert (row["g"], row["f"], row["n"]) == ("1,234,567.89", "1234.2", "-0.46")
