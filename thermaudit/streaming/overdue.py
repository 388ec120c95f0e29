"""Alerts for serious findings that nobody measured again in time, from delivered steps."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermaudit.plans.fleet import SERIOUS
from thermaudit.plans.grades import CURRENT_STEPS_SQL, FLEET_SOURCE_SQL, GRADED_SQL
from thermaudit.session import materialize
from thermaudit.sources.parted import PartedTable, key_range
from thermaudit.sources.tables import InspectionTables
from thermaudit.streaming.steps import graded_versions_in_context, run_to_end, step_stream

_VERSION = (
    "updated_at timestamp_ntz, qualified boolean, criticality string, defect_id bigint, "
    "equipment_id bigint, plant_name string, started_at timestamp_ntz"
)
_VERSION_COLUMNS = [field.split()[0] for field in _VERSION.split(", ")]
_HISTORY = f"step_id bigint, versions array<struct<{_VERSION}>>, found_at timestamp_ntz"
OVERDUE_COLUMNS = ("step_id", "defect_id", "equipment_id", "plant_name", "started_at", "criticality", "found_at", "due_at")
_ALERTS = (
    "step_id bigint, defect_id bigint, equipment_id bigint, plant_name string, started_at timestamp_ntz, "
    "criticality string, found_at timestamp_ntz, due_at timestamp_ntz, raised_in bigint"
)


def _serious(version: Column) -> Column:
    return version["qualified"] & version["criticality"].isin(*SERIOUS)


def _histories(rows: DataFrame) -> DataFrame:
    """One row per step: all its versions by time, and when it first became known as serious."""
    versions = F.array_sort(F.array_distinct(F.flatten(F.collect_list("versions"))))
    whole = rows.groupBy("step_id").agg(versions.alias("versions"))
    found = F.array_min(F.transform(F.filter("versions", _serious), lambda v: v["updated_at"]))
    return whole.withColumn("found_at", found)


def _version_at(moment: Column) -> Column:
    """A step's version in force at `moment`, NULL before the first."""
    return F.try_element_at(F.filter("versions", lambda v: v["updated_at"] <= moment), F.lit(-1))


def overdue_findings(histories: DataFrame, days: int, since, until) -> DataFrame:
    """Findings that fell due from `since` on and before `until`, `days` after they became known,
    and were still serious then, their defect not measured again. Only what was delivered up to
    that moment counts. Besides the findings due, only the histories of their defects are joined."""
    due_at = F.col("found_at") + F.expr(f"INTERVAL {int(days)} DAYS")
    due = histories.withColumn("due_at", due_at).where(F.col("due_at") < F.lit(until).cast("timestamp_ntz"))
    if since is not None:
        due = due.where(F.col("due_at") >= F.lit(since).cast("timestamp_ntz"))
    due = due.withColumn("state", _version_at(F.col("due_at"))).where(_serious(F.col("state")) & F.col("state.started_at").isNotNull())
    due = materialize(due.select("step_id", *[f"state.{c}" for c in OVERDUE_COLUMNS[1:6]], "found_at", "due_at"))
    defects = F.array_distinct(F.transform(F.filter("versions", lambda v: v["qualified"]), lambda v: v["defect_id"]))
    others = histories.select("versions", F.explode(defects).alias("defect_id"))
    again = others.join(due.select("step_id", "defect_id", F.col("started_at").alias("seen_at"), "due_at"), "defect_id")
    again = again.withColumn("state", _version_at(F.col("due_at"))).where(
        F.col("state.qualified") & (F.col("state.defect_id") == F.col("defect_id")) & (F.col("state.started_at") > F.col("seen_at"))
    )
    return due.join(again.select("step_id").distinct(), "step_id", "left_anti")


def overdue_alerts_table(spark: SparkSession, folder: str) -> PartedTable:
    """The alerts raised so far: one row per step. Those with `raised_in` equal to a micro-batch's id
    are the ones to send after it."""
    return PartedTable(spark, os.path.join(folder, "alerts"), _ALERTS)


def stream_overdue_alerts(spark: SparkSession, source: str, tables: InspectionTables, folder: str, days: int = 90,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """An alert for every serious finding whose defect isn't measured again within `days` days of
    becoming known, raised as soon as any later row arrives, of whatever defect.

    Steps arrive in the order of `updated_at`, so the greatest one delivered is the stream's clock. A
    table keeps the versions of every step. After a micro-batch, the findings that fell due since the
    last one are judged by what had been delivered when they did. The table of alerts records the
    micro-batch and the clock with the alerts; after a stop at any point, none is lost or raised twice.
    """
    stream = graded_versions_in_context(step_stream(spark, source, max_files_per_trigger), tables, True)
    stream = stream.select("step_id", F.array(F.struct(*_VERSION_COLUMNS)).alias("versions"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        alerts = overdue_alerts_table(batch.sparkSession, folder)
        number, clock = alerts.mark.split(" ", 1) if alerts.mark else (-1, None)
        if int(number) >= batch_id:
            return
        histories = PartedTable(batch.sparkSession, os.path.join(folder, "histories"), _HISTORY)
        new = materialize(_histories(batch))
        now = new.agg(F.max(F.array_max("versions")["updated_at"]).cast("string")).first()[0]
        if histories.mark is None or int(histories.mark) < batch_id:
            histories.merge(new, key_range("step_id"), _histories, str(batch_id))
        if now is None:
            return
        now = max(now, clock or now)
        due = overdue_findings(histories.read(), days, clock, now).withColumn("raised_in", F.lit(batch_id).cast("long"))
        alerts.merge(due, key_range("step_id"), lambda rows: rows.dropDuplicates(["step_id"]), f"{batch_id} {now}")

    run_to_end(stream, folder, merge)
    return overdue_alerts_table(spark, folder).read().select(*OVERDUE_COLUMNS)


# DuckDB reference: every version with the time it was in force.
_ALL_VERSIONS = GRADED_SQL.format(
    source=FLEET_SOURCE_SQL.replace(CURRENT_STEPS_SQL, "SELECT DISTINCT * FROM inspection_step"), t_excess="t_excess"
)
OVERDUE_REINSPECTION_ALERTS_SQL = f"""
WITH times AS (
  SELECT id, updated_at, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS until
  FROM (SELECT DISTINCT id, updated_at FROM inspection_step) t
), v AS (SELECT g.*, t.until FROM ({_ALL_VERSIONS}) g JOIN times t ON g.id = t.id AND g.updated_at = t.updated_at),
found AS (
  SELECT id, min(updated_at) AS found_at, min(updated_at) + to_days(CAST($days AS INTEGER)) AS due_at
  FROM v WHERE criticality IN ('CRITICAL', 'EMERGENCY') GROUP BY id
)
SELECT v.id AS step_id, v.defect_id, v.equipment_id, v.plant_name, v.started_at, v.criticality, found_at, due_at
FROM v JOIN found ON v.id = found.id AND v.updated_at <= due_at AND (v.until IS NULL OR v.until > due_at)
WHERE v.criticality IN ('CRITICAL', 'EMERGENCY') AND v.started_at IS NOT NULL
  AND due_at < (SELECT max(updated_at) FROM inspection_step)
  AND NOT EXISTS (
    SELECT 1 FROM v w WHERE w.defect_id = v.defect_id AND w.started_at > v.started_at
      AND w.updated_at <= found.due_at AND (w.until IS NULL OR w.until > found.due_at)
  )
"""
