"""Approximate and statistical summaries of the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermaudit.functions.grading import CRITICAL, DEVELOPING, EMERGENCY
from thermaudit.plans.fleet import severity_transitions
from thermaudit.plans.grades import current_steps, with_limits
from thermaudit.sources.tables import InspectionTables

# Rank accuracy of the approximate quantiles: 1 / accuracy of the count, well inside 1%.
QUANTILE_ACCURACY = 10_000


def sync_lag_quantiles(tables: InspectionTables) -> DataFrame:
    """Approximate median and 95th percentile of upload delay (hours) per inspector."""
    insp = tables.inspection.filter(F.col("inspector_id").isNotNull() & F.col("started_at").isNotNull())
    hours = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("synced_at")).cast("double") / F.lit(3.6e9)
    agg = insp.groupBy("inspector_id").agg(
        F.count(F.lit(1)).alias("inspections"),
        F.percentile_approx(hours, [0.5, 0.95], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select("inspector_id", "inspections", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p95_hours"))


def rise_quantiles_by_type(rows: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of the rise over ambient per contact type."""
    known = rows.filter(F.col("t_observed_excess").isNotNull())
    agg = known.groupBy("defect_type_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.percentile_approx(F.col("t_observed_excess").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "defect_type_id", "steps", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


# Distinct values a group's sketch keeps, as a power of two: up to half as many are
# counted exactly, more with a typical error under 1%.
SKETCH_SIZE = 14


def distinct_units_approx(rows: DataFrame) -> DataFrame:
    """Approximate distinct registered defects per plant and month, from one theta sketch
    per group, merged before the shuffle."""
    dated = rows.filter(F.col("started_at").isNotNull()).withColumn("month", F.trunc(F.to_date("started_at"), "month"))
    sketch = F.theta_sketch_agg("defect_id", SKETCH_SIZE)
    return dated.groupBy("plant_name", "month").agg(
        F.count(F.lit(1)).alias("steps"), F.theta_sketch_estimate(sketch).cast("bigint").alias("defects_approx")
    )


def audit_sample(rows: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """min(n, size) distinct random rows of each (plant, class) stratum, repeatable by seed.

    Rows are ordered by a seeded hash of their step id; the n smallest of a stratum are
    a uniform sample without replacement. The row-number limit is applied per task
    before the shuffle, so large strata are never gathered in one task.
    """
    keyed = rows.dropDuplicates(["step_id"]).withColumn("_r", F.xxhash64(F.col("step_id"), F.lit(seed)))
    w = Window.partitionBy("plant_name", "criticality").orderBy("_r", "step_id")
    picked = keyed.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= n)
    return picked.select("step_id", "plant_name", "criticality", "equipment_id", "t_over_max_excess")


CLASSES = (CRITICAL, EMERGENCY, DEVELOPING)


def steady_state(counts: dict, tolerance: float = 1e-12, max_rounds: int = 10_000) -> list[float]:
    """Stationary shares over CLASSES by power iteration from the uniform start.

    `counts[(a, b)]` is the number of transitions from class a to b; a class without
    outgoing transitions keeps its share.
    """
    k = len(CLASSES)
    p = [[0.0] * k for _ in range(k)]
    for i, a in enumerate(CLASSES):
        out = sum(counts.get((a, b), 0) for b in CLASSES)
        for j, b in enumerate(CLASSES):
            p[i][j] = counts.get((a, b), 0) / out if out else (1.0 if i == j else 0.0)
    pi = [1.0 / k] * k
    for _ in range(max_rounds):
        nxt = [sum(pi[i] * p[i][j] for i in range(k)) for j in range(k)]
        done = max(abs(x - y) for x, y in zip(nxt, pi)) <= tolerance
        pi = nxt
        if done:
            break
    return pi


def severity_markov_steady_state(rows: DataFrame) -> DataFrame:
    """Long-run class shares implied by the observed class-to-class transition rates.

    Spark counts the transitions; only the 3 x 3 count table reaches the driver, where
    the power iteration runs.
    """
    trans = severity_transitions(rows)
    counts = {(r["from_criticality"], r["to_criticality"]): r["transitions"] for r in trans.collect()}
    shares = steady_state(counts)
    out = [
        (c, float(s), int(sum(counts.get((c, b), 0) for b in CLASSES)))
        for c, s in zip(CLASSES, shares)
    ]
    schema = T.StructType(
        [
            T.StructField("criticality", T.StringType()),
            T.StructField("share", T.DoubleType()),
            T.StructField("out_transitions", T.LongType()),
        ]
    )
    return rows.sparkSession.createDataFrame(out, schema)


def rise_load_curve_fit(tables: InspectionTables) -> DataFrame:
    """Least-squares line rise = slope * lf^2 + intercept per contact type."""
    m, n = F.col("measured_current"), F.col("nominal_current")
    rows = with_limits(current_steps(tables), tables, "inner").filter(
        (m != 0) & (n != 0) & (F.col("t_observed") - F.col("t_environment")).isNotNull()
    )
    rows = rows.select(
        "defect_type_id",
        ((m * m).cast("double") / (n * n).cast("double")).alias("x"),
        (F.col("t_observed") - F.col("t_environment")).cast("double").alias("y"),
    )
    agg = rows.groupBy("defect_type_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("_r2"),
        F.min("x").alias("_xmin"),
        F.max("x").alias("_xmax"),
        F.min("y").alias("_ymin"),
        F.max("y").alias("_ymax"),
    )
    fit = agg.filter((F.col("n") >= 3) & (F.col("_xmin") != F.col("_xmax")))
    return fit.select(
        "defect_type_id", "n", "slope", "intercept", F.when(F.col("_ymin") != F.col("_ymax"), F.col("_r2")).alias("r2")
    )


# DuckDB reference for rise_load_curve_fit.
RISE_LOAD_CURVE_FIT_SQL = """
WITH r AS (
  SELECT s.defect_type_id,
         CAST(s.measured_current * s.measured_current AS DOUBLE) / CAST(s.nominal_current * s.nominal_current AS DOUBLE) AS x,
         CAST(s.t_observed - s.t_environment AS DOUBLE) AS y
  FROM (SELECT * FROM inspection_step QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1) s
  JOIN defect_type dt ON s.defect_type_id = dt.id
  WHERE s.measured_current <> 0 AND s.nominal_current <> 0 AND s.t_observed - s.t_environment IS NOT NULL
)
SELECT defect_type_id, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN min(y) <> max(y) THEN regr_r2(y, x) END AS r2
FROM r GROUP BY 1 HAVING count(*) >= 3 AND min(x) <> max(x)
"""
