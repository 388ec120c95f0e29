"""Following up findings: what protocols leave out, what changed, and what to visit next."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermaudit.functions.grading import GRADE_COLUMNS
from thermaudit.operators.ordering import last_known, running_sum
from thermaudit.plans.fleet import OPEN_DEFECTS_ASOF_SQL, SERIOUS, open_defects_asof
from thermaudit.plans.grades import (
    CURRENT_STEPS_SQL,
    FLEET_COLUMNS,
    FLEET_GRADED_STEPS_SQL,
    FLEET_ROWS_SQL,
    FLEET_SOURCE_SQL,
    GRADED_SQL,
    add_grades,
    current_steps,
    fleet_graded_steps,
    graded_fleet_rows,
)
from thermaudit.plans.params import as_moment, moment_literal
from thermaudit.plans.protocol import restrict_to_sync
from thermaudit.session import materialize
from thermaudit.sources.tables import InspectionTables


def nearest_ambient_reading(tables: InspectionTables) -> DataFrame:
    """Steps without an ambient temperature, graded again with the plant's latest earlier reading.

    A reading of the same visit comes first, then the latest one at the plant up to the visit; of
    several at one moment, that of the greatest step. Readings are reduced to one for each moment at a
    plant and carried forward over one global sort, so a large plant is spread over many tasks.
    `criticality` is the class as it stands, `filled_criticality` that with the reading found.
    """
    rows = graded_fleet_rows(tables).where(F.col("started_at").isNotNull())
    moment = ("plant_name", "started_at")
    reading = F.when(F.col("t_environment").isNotNull(), F.struct("step_id", "started_at", "t_environment"))
    read = rows.select(*moment, "inspection_id", reading.alias("reading"))
    own = read.groupBy("inspection_id").agg(F.max("reading").alias("own"))
    moments = read.where(F.col("plant_name").isNotNull()).groupBy(*moment).agg(F.max("reading").alias("here"))
    latest = last_known(moments, "here", ["started_at"], ["plant_name"], "latest").select(*moment, "latest")
    # An equipment without a plant has no readings to take over, not even from its own visit.
    lacking = rows.where(F.col("t_environment").isNull()).drop("t_environment")
    found = lacking.join(latest, list(moment), "left").join(own, "inspection_id", "left")
    source = F.when(F.col("plant_name").isNotNull(), F.coalesce("own", "latest"))
    found = found.withColumns({"source": source, "as_graded": F.col("criticality")}).drop(*GRADE_COLUMNS, "own", "latest")
    graded = add_grades(found.withColumn("t_environment", F.col("source.t_environment")))
    return graded.select(
        "step_id",
        "plant_name",
        "started_at",
        F.col("source.step_id").alias("source_step_id"),
        F.col("source.started_at").alias("source_started_at"),
        "t_environment",
        F.col("as_graded").alias("criticality"),
        F.col("criticality").alias("filled_criticality"),
    )


def segment_starts(values: np.ndarray, penalty: float) -> list[int]:
    """Where the segments of a series begin that have the least total of squared deviations from
    their means plus `penalty` each. A segment has two values at least; of equal totals the one with
    the fewest segments is taken."""
    n = len(values)
    sums = np.concatenate([[0.0], np.cumsum(values)])
    squares = np.concatenate([[0.0], np.cumsum(values * values)])
    cost, count, start = np.full(n + 1, np.inf), np.zeros(n + 1), np.zeros(n + 1, np.int64)
    cost[0] = 0.0
    for end in range(min(n, 2), n + 1):
        first = np.arange(max(end - 1, 1))  # the segment's first value
        total = sums[end] - sums[first]
        spread = squares[end] - squares[first] - total * total / (end - first)
        costs = cost[first] + np.maximum(spread, 0.0) + penalty
        equal = np.flatnonzero(costs <= costs.min() + 1e-9 * (1.0 + penalty))
        start[end] = equal[np.argmin(count[equal])]
        cost[end], count[end] = costs[start[end]], count[start[end]] + 1
    starts, end = [], n
    while end:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]


def rise_change_points(rows: DataFrame, penalty: float = 400.0) -> DataFrame:
    """Lasting shifts in the temperature rise of each defect, from graded fleet rows.

    The series of a defect, by time, is cut into segments of steady level; `penalty` is the drop in
    squared deviation that a further segment has to bring. There is a row for each segment but the
    first. A series holds the visits to one contact, so it fits one task.
    """

    def shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series = batch.column(1)
            bounds, points = series.offsets.to_numpy(), series.values
            rises = points.field("rise").to_numpy(zero_copy_only=False)
            defects, at, sizes, before, after = [], [], [], [], []
            for defect, a, b in zip(batch.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                if b - a < 4:
                    continue
                # Measured from the first value: a constant added to all changes nothing.
                starts = [*segment_starts(rises[a:b] - rises[a], penalty), b - a]
                means = [float(np.mean(rises[a + i : a + k])) for i, k in zip(starts, starts[1:])]
                for i in range(1, len(means)):
                    defects.append(defect)
                    at.append(a + starts[i])
                    sizes.append(starts[i + 1] - starts[i])
                    before.append(means[i - 1])
                    after.append(means[i])
            places = pa.array(at, pa.int64())
            yield pa.record_batch(
                {
                    "defect_id": pa.array(defects, pa.int64()),
                    "step_id": points.field("step_id").take(places),
                    "changed_at": points.field("started_at").take(places),
                    "observations": pa.array(sizes, pa.int64()),
                    "level_before": pa.array(before, pa.float64()),
                    "level_after": pa.array(after, pa.float64()),
                }
            )

    known = rows.where(F.col("started_at").isNotNull() & F.col("t_observed_excess").isNotNull())
    point = F.struct("started_at", "step_id", F.col("t_observed_excess").cast("double").alias("rise"))
    series = known.groupBy("defect_id").agg(F.array_sort(F.collect_list(point)).alias("series"))
    return series.mapInArrow(
        shifts,
        "defect_id bigint, step_id bigint, changed_at timestamp_ntz, observations bigint, level_before double, level_after double",
    )


def register_changes(tables: InspectionTables, since, until) -> DataFrame:
    """How the fleet-wide graded register of moment `until` differs from that of `since`.

    Each step that differs has a row: 'added', 'removed' or 'changed', its class before, and its
    columns at `until` ('removed': at `since`). Only steps delivered, or whose visit was synced, in
    between can differ, so only those are graded.
    """
    low, high = moment_literal(as_moment(since)), moment_literal(as_moment(until))

    def between(moment: str):
        return (F.col(moment) > low) & (F.col(moment) <= high)

    synced = tables.inspection.where(between("synced_at")).select(F.col("id").alias("inspection_id"))
    touched = tables.steps.where(between("updated_at")).select("id")
    touched = materialize(touched.union(tables.steps.join(synced, "inspection_id", "left_semi").select("id")).distinct())
    touched = tables.replace(inspection_step=tables.steps.join(touched, "id", "left_semi"))
    old, new = (
        fleet_graded_steps(restrict_to_sync(touched, moment)).select("step_id", F.struct(*FLEET_COLUMNS).alias(name))
        for moment, name in ((since, "old"), (until, "new"))
    )
    both = old.join(new, "step_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    row = F.coalesce("new", "old").alias("row")
    return both.select("step_id", change.alias("change"), F.col("old.criticality").alias("previous_criticality"), row).select(
        "step_id", "change", "previous_criticality", *[f"row.{c}" for c in FLEET_COLUMNS[1:]]
    )


def inspection_plan(tables: InspectionTables, as_of, points: int = 200) -> DataFrame:
    """The equipment to revisit at each plant, within `points` control points, to check again as many
    open serious defects as possible.

    Equipment is taken by open defects per point until the points are used up, which falls short of
    the best plan by less than the defects of one equipment. The points left go to the smallest of the
    others, until none fits. Both passes are running sums over one global sort each.
    """
    open_ = open_defects_asof(fleet_graded_steps(tables), as_of).groupBy("equipment_id").agg(F.count("*").alias("open_defects"))
    sizes = tables.equipment.where(F.col("total_point_count").between(0, points))
    sizes = sizes.select(F.col("id").alias("equipment_id"), "plant_name", "total_point_count")
    candidates = sizes.join(open_, "equipment_id")
    worth = F.col("open_defects") / F.nullif(F.col("total_point_count"), F.lit(0))
    order = [worth.desc_nulls_first(), F.col("equipment_id")]
    ranked = materialize(running_sum(candidates, "total_point_count", order, ["plant_name"], "used"))
    taken = ranked.where(F.col("used") <= points)
    left = taken.groupBy("plant_name").agg((F.lit(points) - F.max("used")).alias("left")).withColumnRenamed("plant_name", "plant")
    others = ranked.drop("used").where(ranked["used"] > points).join(left, F.col("plant_name").eqNullSafe(F.col("plant")))
    others = others.where(F.col("total_point_count") <= F.col("left"))
    order = [F.col("total_point_count"), F.col("open_defects").desc(), F.col("equipment_id")]
    fitting = running_sum(others, "total_point_count", order, ["plant_name"], "used").where("used <= left")
    columns = ("equipment_id", "plant_name", "total_point_count", "open_defects")
    return taken.select(*columns).unionByName(fitting.select(*columns))


def skipped_serious_defects(tables: InspectionTables) -> DataFrame:
    """Serious defects that a later visit to their equipment did not measure, a row for each visit.

    A defect's findings and the visits to its equipment are put in one order of time, over which the
    last finding is carried forward to the visits.
    """
    rows = fleet_graded_steps(tables).where(F.col("started_at").isNotNull())
    rows = materialize(rows.select("defect_id", "step_id", "started_at", "criticality"))
    serious = rows.where(F.col("criticality").isin(*SERIOUS)).select("defect_id").distinct()
    visits = tables.inspection.where(F.col("started_at").isNotNull()).select(
        F.col("id").alias("inspection_id"), "equipment_id", "inspector_id", "started_at"
    )
    equipment = tables.equipment.select(F.col("id").alias("equipment_id"), "plant_name")
    defects = tables.equipment_defect.select(F.col("id").alias("defect_id"), "equipment_id").join(serious, "defect_id", "left_semi")
    visited = visits.join(equipment, "equipment_id").join(defects, "equipment_id")
    findings = rows.join(serious, "defect_id", "left_semi").select(
        "defect_id", "started_at", "step_id", F.struct("step_id", "started_at", "criticality").alias("finding")
    )
    # Without a step, a visit sorts before the findings of its own moment.
    events = findings.unionByName(visited, allowMissingColumns=True)
    order = ["started_at", F.col("step_id").asc_nulls_first(), F.col("inspection_id")]
    seen = last_known(events, "finding", order, ["defect_id"], "last").where(
        F.col("inspection_id").isNotNull() & F.col("last.criticality").isin(*SERIOUS)
    )
    measured = current_steps(tables).select("inspection_id", "defect_id")
    return seen.join(measured, ["inspection_id", "defect_id"], "left_anti").select(
        "inspection_id",
        "defect_id",
        "equipment_id",
        "plant_name",
        "inspector_id",
        "started_at",
        F.col("last.step_id").alias("last_step_id"),
        F.col("last.started_at").alias("last_seen_at"),
        F.col("last.criticality").alias("last_criticality"),
    )


# DuckDB references.

_FOUND_AMBIENT = f"""
SELECT q.id, r.id AS source_step_id, r.started_at AS source_started_at, r.t_environment AS found, q.criticality AS as_graded
FROM ({FLEET_ROWS_SQL}) q LEFT JOIN ({FLEET_ROWS_SQL}) r
  ON r.plant_name = q.plant_name AND r.started_at <= q.started_at AND r.t_environment IS NOT NULL
WHERE q.t_environment IS NULL AND q.started_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY q.id ORDER BY r.started_at DESC, r.inspection_id = q.inspection_id DESC, r.id DESC) = 1
"""
NEAREST_AMBIENT_READING_SQL = (
    "SELECT id AS step_id, plant_name, started_at, source_step_id, source_started_at, t_environment, "
    "as_graded AS criticality, criticality AS filled_criticality FROM ("
    + GRADED_SQL.format(
        source="SELECT src0.* REPLACE (a.found AS t_environment), a.source_step_id, a.source_started_at, a.as_graded "
        f"FROM ({FLEET_SOURCE_SQL}) src0 JOIN ({_FOUND_AMBIENT}) a ON src0.id = a.id",
        t_excess="t_excess",
    )
    + ") g"
)


def _state_sql(moment: str) -> str:
    return FLEET_GRADED_STEPS_SQL.replace(
        "SELECT * FROM inspection_step\n", f"SELECT * FROM inspection_step WHERE updated_at <= CAST({moment} AS TIMESTAMP)\n"
    ).replace("JOIN inspection i ON", f"JOIN (SELECT * FROM inspection WHERE synced_at <= CAST({moment} AS TIMESTAMP)) i ON")


REGISTER_CHANGES_SQL = f"""
WITH a AS ({_state_sql("$since")}), b AS ({_state_sql("$until")}),
d AS (SELECT * FROM a EXCEPT SELECT * FROM b), n AS (SELECT * FROM b EXCEPT SELECT * FROM a)
SELECT n.step_id, CASE WHEN d.step_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       d.criticality AS previous_criticality, n.* EXCLUDE (step_id)
FROM n LEFT JOIN d USING (step_id)
UNION ALL
SELECT step_id, 'removed', criticality, d.* EXCLUDE (step_id) FROM d WHERE step_id NOT IN (SELECT step_id FROM b)
"""

SKIPPED_SERIOUS_DEFECTS_SQL = f"""
WITH f AS (SELECT * FROM ({FLEET_GRADED_STEPS_SQL}) g WHERE started_at IS NOT NULL)
SELECT * FROM (
SELECT i.id AS inspection_id, d.id AS defect_id, i.equipment_id, e.plant_name, i.inspector_id, i.started_at,
       f.step_id AS last_step_id, f.started_at AS last_seen_at, f.criticality AS last_criticality
FROM inspection i JOIN equipment_detailed_view e ON i.equipment_id = e.id
JOIN equipment_defect d ON d.equipment_id = e.id
JOIN f ON f.defect_id = d.id AND f.started_at < i.started_at
QUALIFY row_number() OVER (PARTITION BY i.id, d.id ORDER BY f.started_at DESC, f.step_id DESC) = 1
) q WHERE last_criticality IN ('CRITICAL', 'EMERGENCY') AND NOT EXISTS (
  SELECT 1 FROM ({CURRENT_STEPS_SQL}) c WHERE c.inspection_id = q.inspection_id AND c.defect_id = q.defect_id
)
"""

# What an inspection plan chooses from: equipment with open serious defects that fits the points.
PLAN_CANDIDATES_SQL = f"""
SELECT e.id AS equipment_id, e.plant_name, e.total_point_count, count(*) AS open_defects
FROM ({OPEN_DEFECTS_ASOF_SQL}) o JOIN equipment_detailed_view e ON o.equipment_id = e.id
WHERE e.total_point_count BETWEEN 0 AND $points GROUP BY ALL
"""
