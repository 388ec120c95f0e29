"""Keeping a fleet-wide graded register up to date by merging newly synced steps.

Each run takes the step rows updated in (last cutoff, cutoff], keeps the latest of them
per step, grades those whose inspection, equipment, registered defect and type exist, and
merges them by step id into a register kept in one part per inspection month. A second
table, split by step id, tells the months in which a step was ever placed, so only months
holding changed steps are read and rewritten. A run that stops halfway can be repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermaudit.operators.versions import latest_versions
from thermaudit.plans.grades import FLEET_ROWS_SQL, graded_fleet_rows
from thermaudit.plans.params import as_moment, moment_literal
from thermaudit.session import materialize
from thermaudit.sources.parted import NO_PART, PART, PartedTable, key_range
from thermaudit.sources.tables import InspectionTables

MERGED_COLUMNS = (
    "step_id",
    "plant_name",
    "started_at",
    "inspection_month",
    "criticality",
    "criticality_numeric",
    "t_over_max_excess",
    "load_factor_range",
)
_TABLE_SCHEMA = (
    "step_id bigint, plant_name string, started_at timestamp_ntz, criticality string, "
    "criticality_numeric int, t_over_max_excess double, load_factor_range string, updated_at timestamp_ntz, "
    "inspection_month date"
)
_COLUMNS = [c.split()[0] for c in _TABLE_SCHEMA.split(", ")]


def _month() -> Column:
    """The part of a register row."""
    return F.coalesce(F.col("inspection_month").cast("string"), F.lit(NO_PART))


def register_table(spark, target: str) -> DataFrame:
    """The merged register, one row per step."""
    return PartedTable(spark, target, _TABLE_SCHEMA).read()


def merge_run(tables: InspectionTables, target: str, cutoff) -> None:
    """Merges the step rows updated after the last run's cutoff and up to `cutoff`."""
    register = PartedTable(tables.spark, target, _TABLE_SCHEMA)
    new_rows = tables.steps.filter(F.col("updated_at") <= moment_literal(cutoff))
    if register.mark is not None:
        new_rows = new_rows.filter(F.col("updated_at") > moment_literal(register.mark))
    latest_new = materialize(latest_versions(new_rows))
    graded = materialize(
        graded_fleet_rows(tables, latest_new)
        .withColumn("inspection_month", F.trunc(F.to_date("started_at"), "month"))
        .select(*_COLUMNS)
        .withColumn(PART, _month())
    )
    changed = latest_new.select(F.col("id").alias("step_id"))
    # Months to rewrite: where changed steps land, and where their old rows live. A run that
    # stops after this leaves months that a step never reached, which costs a read at most.
    places = PartedTable(tables.spark, os.path.join(target, "places"), "step_id bigint, inspection_month date")
    places.merge(graded.select("step_id", "inspection_month"), key_range("step_id"), DataFrame.distinct)
    touched = places.read_with(changed, key_range("step_id")).join(changed, "step_id", "left_semi")
    months = [r[PART] for r in touched.select(_month().alias(PART)).distinct().collect()]
    # Rows arrive in the order of their versions, so a changed step replaces its old row.
    kept = register.read(months).join(changed, "step_id", "left_anti").select(*_COLUMNS).withColumn(PART, _month())
    register.replace(months, kept.unionByName(graded), as_moment(cutoff).isoformat(sep=" "))


def incremental_register(tables: InspectionTables, target: str, cutoffs) -> DataFrame:
    """Runs `merge_run` for each cutoff in order and returns the merged register."""
    for cutoff in cutoffs:
        merge_run(tables, target, cutoff)
    return register_table(tables.spark, target).select(*MERGED_COLUMNS)


def daily_cutoffs(tables: InspectionTables, runs: int = 4) -> list:
    """`runs` evenly spaced cutoffs from the first to the last delivery (one small
    aggregate row is read)."""
    row = tables.steps.agg(F.min("updated_at").alias("lo"), F.max("updated_at").alias("hi")).first()
    if row is None or row["lo"] is None:
        return []
    lo, hi = row["lo"], row["hi"]
    step = (hi - lo) / runs
    return [lo + step * (i + 1) for i in range(runs - 1)] + [hi]


# DuckDB reference: the register after runs covering the whole step table.
INCREMENTAL_REGISTER_MERGE_SQL = (
    "SELECT id AS step_id, plant_name, started_at, CAST(date_trunc('month', started_at) AS DATE) AS inspection_month, "
    "criticality, criticality_numeric, t_over_max_excess, load_factor_range FROM (" + FLEET_ROWS_SQL + ") f"
)
