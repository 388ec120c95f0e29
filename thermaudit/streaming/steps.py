"""Streaming over delivered inspection steps.

Step rows arrive as files (in `updated_at` order) in a landing folder. Each streaming job
grades every delivered version as it arrives and merges it, in `foreachBatch`, into a
table with one row per step, per defect or per day. A table records the last micro-batch
merged into it together with the rows, and the checkpoint records which files were
consumed, so a stop and restart at any point loses and doubles nothing. Nothing depends on
the clock or on state held in memory, and a micro-batch reads only the parts of the table
that it changes.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermaudit.functions.text import equipment_class
from thermaudit.operators.versions import latest_versions
from thermaudit.plans.grades import (
    FLEET_ROWS_SQL,
    FLEET_SOURCE_SQL,
    GRADED_SQL,
    STEP_GRADE_COLUMNS,
    STEP_GRADES_SQL,
    add_grades,
    visits,
    with_limits,
)
from thermaudit.session import materialize
from thermaudit.sources.parted import PartedTable, key_range
from thermaudit.sources.schemas import INSPECTION_STEP
from thermaudit.sources.tables import InspectionTables


def step_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered step rows as a stream, read with the declared schema."""
    reader = spark.readStream.schema(INSPECTION_STEP)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def graded_versions(stream: DataFrame, tables: InspectionTables) -> DataFrame:
    """Every delivered version graded (stream-static join to the limits lookup)."""
    graded = add_grades(with_limits(stream, tables, "left"))
    return graded.withColumnRenamed("id", "step_id")


def graded_versions_in_context(stream: DataFrame, tables: InspectionTables, keep_all: bool = False) -> DataFrame:
    """Delivered versions with inspection, equipment, registered defect and known type,
    graded; the static sides are joined to each micro-batch.

    With `keep_all`, versions lacking any of these are kept too, flagged by
    `qualified = false`, so that a newer version that drops out of the register
    still supersedes an older one that was in it.
    """
    if not keep_all:
        defects = tables.equipment_defect.select(F.col("id").alias("defect_id"))
        rows = stream.join(defects, "defect_id", "left_semi")
        rows = with_limits(rows, tables, "inner").join(visits(tables), "inspection_id")
    else:
        defects = tables.equipment_defect.select(F.col("id").alias("defect_id"), F.lit(True).alias("_defect_ok")).distinct()
        v = visits(tables).withColumn("_visit_ok", F.lit(True))
        rows = stream.join(defects, "defect_id", "left")
        rows = with_limits(rows, tables, "left").join(v, "inspection_id", "left")
        rows = rows.withColumn(
            "qualified",
            F.coalesce(F.col("_defect_ok"), F.lit(False))
            & F.coalesce(F.col("_visit_ok"), F.lit(False))
            & F.col("defect_type_name").isNotNull(),
        ).drop("_defect_ok", "_visit_ok")
    graded = add_grades(rows).withColumnRenamed("id", "step_id")
    return graded.withColumn("is_panel", equipment_class(F.col("equipment_type_name")))


def run_to_end(rows: DataFrame, folder: str, merge: Callable[[DataFrame, int], None]) -> None:
    """Passes everything available to `merge` in micro-batches, then stops."""
    query = (
        rows.writeStream.foreachBatch(merge)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _merged(table: PartedTable, batch_id: int) -> bool:
    """Whether this micro-batch reached the table before a stop."""
    return table.mark is not None and int(table.mark) >= batch_id


def _newest(rows: DataFrame) -> DataFrame:
    return latest_versions(rows, key="step_id")


def stream_step_grades(spark: SparkSession, source: str, tables: InspectionTables, folder: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Grades delivered steps continuously; returns the current grade per step id.

    `folder` holds the table of grades and the checkpoint; running again with the same
    folder resumes where the last run stopped.
    """
    stream = graded_versions(step_stream(spark, source, max_files_per_trigger), tables)
    stream = stream.select(*STEP_GRADE_COLUMNS, "updated_at")
    target = os.path.join(folder, "grades")

    def merge(batch: DataFrame, batch_id: int) -> None:
        table = PartedTable(batch.sparkSession, target, stream.schema)
        if not _merged(table, batch_id):
            table.merge(_newest(batch), key_range("step_id"), _newest, str(batch_id))

    run_to_end(stream, folder, merge)
    return PartedTable(spark, target, stream.schema).read().select(*STEP_GRADE_COLUMNS)


_COUNT_SCHEMA = "plant_name string, day date, criticality string, steps bigint"
_DAY = ("plant_name", "day", "criticality")


def _add_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_DAY).agg(F.sum("steps").alias("steps")).filter(F.col("steps") != 0)


def stream_daily_severity_counts(spark: SparkSession, source: str, tables: InspectionTables, folder: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Live per-plant daily counts by class, kept in a table with one part per month.

    A second table holds the place (plant, day, class) at which each step is counted, by
    its newest version. A newer version takes one from the old place and adds one to the
    new place, so a correction moves a step and a repeat changes nothing. The counts are
    committed before the places: a micro-batch repeated after a stop between the two finds
    its counts merged and only completes the places. Steps may arrive any time after their
    inspection.
    """
    stream = graded_versions_in_context(step_stream(spark, source, max_files_per_trigger), tables, True)
    stream = stream.select(
        "step_id",
        "updated_at",
        "plant_name",
        F.when(F.col("qualified"), F.to_date("started_at")).alias("day"),
        "criticality",
    )
    places_in, counts_in = os.path.join(folder, "places"), os.path.join(folder, "counts")

    def merge(batch: DataFrame, batch_id: int) -> None:
        places = PartedTable(batch.sparkSession, places_in, stream.schema)
        if _merged(places, batch_id):
            return
        new = materialize(_newest(batch))
        counts = PartedTable(batch.sparkSession, counts_in, _COUNT_SCHEMA)
        if not _merged(counts, batch_id):
            old = places.read_with(new, key_range("step_id")).select("step_id", F.struct("updated_at", *_DAY).alias("old"))
            moved = new.join(old, "step_id", "left").filter(
                F.col("old").isNull() | (F.col("updated_at") > F.col("old.updated_at"))
            )
            sides = F.array(
                F.struct(*_DAY, F.lit(1).cast("long").alias("steps")),
                F.struct(*[F.col(f"old.{c}").alias(c) for c in _DAY], F.lit(-1).cast("long").alias("steps")),
            )
            changes = _add_counts(moved.select(F.inline(sides)).filter(F.col("day").isNotNull()))
            counts.merge(changes, F.date_format("day", "yyyy-MM"), _add_counts, str(batch_id))
        places.merge(new, key_range("step_id"), _newest, str(batch_id))

    run_to_end(stream, folder, merge)
    return PartedTable(spark, counts_in, _COUNT_SCHEMA).read()


ALERT_COLUMNS = ("defect_id", "step_id", "updated_at", "equipment_id", "plant_name", "t_over_max_excess")


def _first_alerts(rows: DataFrame) -> DataFrame:
    """Per defect, its CRITICAL version with the least (updated_at, step_id), and the first
    micro-batch that brought one."""
    order = ("updated_at", "step_id", "equipment_id", "plant_name", "t_over_max_excess")
    first = rows.groupBy("defect_id").agg(F.min(F.struct(*order)).alias("a"), F.min("raised_in").alias("raised_in"))
    return first.select("defect_id", *[F.col(f"a.{c}").alias(c) for c in ALERT_COLUMNS[1:]], "raised_in")


def alerts_table(spark: SparkSession, folder: str) -> PartedTable:
    """The alerts of a stream: one row per defect. Those with `raised_in` equal to a
    micro-batch's id are the ones to send after it."""
    schema = (
        "defect_id bigint, step_id bigint, updated_at timestamp_ntz, equipment_id bigint, "
        "plant_name string, t_over_max_excess double, raised_in bigint"
    )
    return PartedTable(spark, os.path.join(folder, "alerts"), schema)


def stream_critical_alerts(spark: SparkSession, source: str, tables: InspectionTables, folder: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per registered defect, the first time any delivered version grades it
    CRITICAL; an alert is never raised twice, across restarts."""
    stream = graded_versions_in_context(step_stream(spark, source, max_files_per_trigger), tables)
    critical = stream.filter(F.col("criticality") == F.lit("CRITICAL")).select(*ALERT_COLUMNS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table = alerts_table(batch.sparkSession, folder)
        if not _merged(table, batch_id):
            new = _first_alerts(batch.withColumn("raised_in", F.lit(batch_id).cast("long")))
            table.merge(new, key_range("defect_id"), _first_alerts, str(batch_id))

    run_to_end(critical, folder, merge)
    return alerts_table(spark, folder).read().select(*ALERT_COLUMNS)


# DuckDB references: what the streams hold once the whole step table is consumed.

STREAMING_STEP_GRADES_SQL = STEP_GRADES_SQL

STREAMING_DAILY_SEVERITY_COUNTS_SQL = (
    "SELECT plant_name, CAST(started_at AS DATE) AS day, criticality, count(*) AS steps FROM ("
    + FLEET_ROWS_SQL
    + ") f WHERE started_at IS NOT NULL GROUP BY 1, 2, 3"
)

STREAMING_CRITICAL_ALERTS_SQL = (
    "SELECT defect_id, id AS step_id, updated_at, equipment_id, plant_name, t_over_max_excess FROM ("
    + GRADED_SQL.format(
        source=FLEET_SOURCE_SQL.replace(
            "QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1", ""
        ),
        t_excess="t_excess",
    )
    + ") g WHERE criticality = 'CRITICAL' "
    "QUALIFY row_number() OVER (PARTITION BY defect_id ORDER BY updated_at, id) = 1"
)
