"""Comparing contacts and crews fairly: survival without serious findings, and the readings
of inspectors who measured different contacts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermaudit.plans.grades import FLEET_GRADED_STEPS_SQL, current_steps
from thermaudit.session import materialize
from thermaudit.sources.tables import InspectionTables


def defect_free_survival(rows: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per contact type, of the share of defects still without a
    CRITICAL or EMERGENCY finding so many days after a normal first observation.

    Defects never found serious count as at risk up to their last observation. There is one
    row for every day on which a defect of the type was first found serious.
    """
    dated = rows.filter(F.col("started_at").isNotNull())
    serious = F.col("criticality_numeric") <= 2
    defects = dated.groupBy("defect_id").agg(
        F.min(F.struct("started_at", "step_id", "criticality_numeric", "defect_type_id")).alias("first"),
        F.min(F.when(serious, F.col("started_at"))).alias("event_at"),
        F.max("started_at").alias("last_at"),
    )
    days = F.datediff(F.to_date(F.coalesce("event_at", "last_at")), F.to_date("first.started_at"))
    by_day = (
        defects.filter(F.col("first.criticality_numeric") > 2)
        .groupBy(F.col("first.defect_type_id").alias("defect_type_id"), days.alias("day"))
        .agg(F.count(F.lit(1)).alias("leaving"), F.count("event_at").alias("events"))
    )
    # A type has one row per day of history here.
    kind = Window.partitionBy("defect_type_id")
    counted = by_day.withColumn("at_risk", F.sum("leaving").over(kind.orderBy(F.col("day").desc()))).filter("events > 0")
    kept = F.product(1 - F.col("events") / F.col("at_risk")).over(kind.orderBy("day"))
    return counted.select("defect_type_id", "day", "at_risk", "events", kept.alias("survival"))


def _type_effects(types: list[int], steps: np.ndarray, shared: np.ndarray, excess: np.ndarray) -> list[tuple[int, float]]:
    """Least-squares effect of each contact type, averaging 0 over the steps of every group of
    types that inspectors link. `shared` holds the steps of a type weighed by the share of
    another among those of the same inspectors; `excess` the summed rise above their means."""
    linked = (shared > 0) | np.eye(len(types), dtype=bool)
    while not np.array_equal(wider := linked @ linked, linked):
        linked = wider
    # Each group's equations leave one constant open; the added term sets its average to 0.
    average = np.where(linked, np.outer(steps, steps), 0) / (linked @ steps)[:, None]
    return list(zip(types, np.linalg.solve(np.diag(steps) - shared + average, excess).tolist()))


def inspector_reading_bias(tables: InspectionTables) -> DataFrame:
    """Mean temperature rise each inspector would report on the same mix of contacts.

    Every rise is taken as the sum of an effect of the contact type and one of the inspector,
    fitted by least squares over all current steps. Steps are first summed per type and
    inspector; with the inspectors eliminated, one equation per contact type remains, and only
    that small system is solved outside Spark. Inspectors without any type in common, directly
    or through others, can't be compared; each group of them has a mean effect of its types of 0.
    """
    visits = tables.inspection.filter(F.col("inspector_id").isNotNull()).select(F.col("id").alias("inspection_id"), "inspector_id")
    rise = (F.col("t_observed") - F.col("t_environment")).cast("double")
    read = current_steps(tables).select("inspection_id", "defect_type_id", rise.alias("rise")).filter(F.col("rise").isNotNull())
    cells = materialize(
        read.join(visits, "inspection_id")
        .groupBy("inspector_id", "defect_type_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rise").alias("total"))
    )
    inspectors = cells.groupBy("inspector_id").agg(F.sum("n").alias("steps"), (F.sum("total") / F.sum("n")).alias("mean_rise"))
    shares = cells.join(inspectors, "inspector_id")
    # One row per contact type, and one per pair of types: both as small as the catalogue.
    kinds = shares.groupBy("defect_type_id").agg(
        F.sum("n").alias("n"), F.sum(F.col("total") - F.col("n") * F.col("mean_rise")).alias("excess")
    ).orderBy("defect_type_id").collect()
    other = cells.select("inspector_id", F.col("defect_type_id").alias("other"), F.col("n").alias("other_n"))
    pairs = shares.join(other, "inspector_id").groupBy("defect_type_id", "other").agg(
        F.sum(F.col("n") * F.col("other_n") / F.col("steps")).alias("shared")
    ).collect()
    place = {row["defect_type_id"]: i for i, row in enumerate(kinds)}
    shared = np.zeros((len(kinds), len(kinds)))
    for row in pairs:
        shared[place[row["defect_type_id"]], place[row["other"]]] = row["shared"]
    effects = _type_effects(
        list(place), np.array([row["n"] for row in kinds], float), shared, np.array([row["excess"] for row in kinds], float)
    )
    effect = F.broadcast(tables.spark.createDataFrame(effects, "defect_type_id bigint, effect double"))
    mix = cells.join(effect, "defect_type_id").groupBy("inspector_id").agg((F.sum(F.col("n") * F.col("effect")) / F.sum("n")).alias("mix"))
    names = tables.lookup("inspector").select(F.col("id").alias("inspector_id"), "full_name")
    return inspectors.join(mix, "inspector_id").join(names, "inspector_id", "left").select(
        "inspector_id", "full_name", "steps", "mean_rise", (F.col("mean_rise") - F.col("mix")).alias("adjusted_rise")
    )


# DuckDB reference: defect_free_survival.
DEFECT_FREE_SURVIVAL_SQL = f"""
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY defect_id ORDER BY started_at, step_id) AS rn
  FROM ({FLEET_GRADED_STEPS_SQL}) g WHERE started_at IS NOT NULL
), d AS (
  SELECT defect_id, max(defect_type_id) FILTER (WHERE rn = 1) AS defect_type_id, min(CAST(started_at AS DATE)) AS first_day,
         min(CAST(started_at AS DATE)) FILTER (WHERE criticality <> 'DEVELOPING') AS event_day,
         max(CAST(started_at AS DATE)) AS last_day
  FROM f GROUP BY 1 HAVING max(criticality) FILTER (WHERE rn = 1) = 'DEVELOPING'
), t AS (SELECT *, CAST(coalesce(event_day, last_day) - first_day AS INTEGER) AS day FROM d),
e AS (SELECT defect_type_id, day, count(*) AS events FROM t WHERE event_day IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT e.*, (SELECT count(*) FROM t WHERE t.defect_type_id = e.defect_type_id AND t.day >= e.day) AS at_risk FROM e
)
SELECT defect_type_id, day, at_risk, events,
       product(1 - events / at_risk) OVER (PARTITION BY defect_type_id ORDER BY day) AS survival
FROM r
"""
