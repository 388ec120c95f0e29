"""Fleet analytics over the graded register of every plant and date.

All jobs start from `fleet_graded_steps` rows. Per-plant groups can be very large
(one plant may hold a large share of the fleet), so aggregations rely on map-side
partial aggregation, rankings are computed on pre-aggregated or distinct values, and
consecutive observations of a defect are paired by a global numbering instead of a
window per defect.
"""

from __future__ import annotations

import decimal
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermaudit.functions.grading import CRITICAL, DEVELOPING, EMERGENCY, HIGH, LOW, MEDIUM, OVERLOAD
from thermaudit.functions.text import PATH_SEPARATOR
from thermaudit.operators.images import THERMAL, VISUAL, usable_photos
from thermaudit.operators.ordering import running_sum, with_previous
from thermaudit.plans.grades import (
    FLEET_GRADED_STEPS_SQL,
    FLEET_ROWS_SQL,
    FLEET_SOURCE_SQL,
    GRADED_SQL,
    add_grades,
    fleet_graded_steps,
    graded_fleet_rows,
)
from thermaudit.plans.params import register_window
from thermaudit.session import materialize
from thermaudit.sources.tables import InspectionTables

SERIOUS = (CRITICAL, EMERGENCY)


def _month(c="started_at"):
    return F.trunc(F.to_date(F.col(c)), "month")


def _dated(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("started_at").isNotNull())


def monthly_severity_counts(rows: DataFrame) -> DataFrame:
    """Steps, distinct equipment and largest excess per plant, month and class."""
    return (
        _dated(rows)
        .groupBy("plant_name", _month().alias("month"), "criticality")
        .agg(
            F.count(F.lit(1)).alias("steps"),
            F.count_distinct("equipment_id").alias("equipment"),
            F.max("t_over_max_excess").alias("max_excess"),
        )
    )


def defect_type_profile(rows: DataFrame, tables: InspectionTables) -> DataFrame:
    """Per contact type: counts by class and load band, and the mean rise."""
    crit, band = F.col("criticality"), F.col("load_factor_range")
    agg = rows.groupBy("defect_type_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if(crit == CRITICAL).alias("critical"),
        F.count_if(crit == EMERGENCY).alias("emergency"),
        F.count_if(crit == DEVELOPING).alias("developing"),
        F.count_if(band == LOW).alias("low"),
        F.count_if(band == MEDIUM).alias("medium"),
        F.count_if(band == HIGH).alias("high"),
        F.count_if(band == OVERLOAD).alias("overload"),
        (F.sum("t_observed_excess").cast("double") / F.count("t_observed_excess")).alias("mean_rise"),
    )
    names = tables.lookup("defect_type").select(F.col("id").alias("defect_type_id"), F.col("name").alias("defect_type_name"))
    cols = ["steps", "critical", "emergency", "developing", "low", "medium", "high", "overload", "mean_rise"]
    return agg.join(names, "defect_type_id", "left").select("defect_type_id", "defect_type_name", *cols)


def repeat_defects(rows: DataFrame, tables: InspectionTables) -> DataFrame:
    """Registered defects found CRITICAL or EMERGENCY in two or more inspections."""
    serious = rows.filter(F.col("criticality").isin(*SERIOUS))
    agg = serious.groupBy("defect_id").agg(
        F.count_distinct("inspection_id").alias("inspections"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
        F.min("criticality_numeric").alias("worst"),
    ).filter(F.col("inspections") >= 2)
    owners = tables.equipment_defect.select(F.col("id").alias("defect_id"), "equipment_id")
    return agg.join(owners, "defect_id", "left").select(
        "defect_id", "equipment_id", "inspections", "first_seen", "last_seen", "worst"
    )


def consecutive_observations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of dated observations with `prev_<c>` from the defect's previous observation
    (ordered by started_at, then step_id); the first observation has NULLs."""
    return with_previous(
        _dated(rows).select("defect_id", "step_id", "started_at", *[c for c in columns if c not in ("step_id", "started_at")]),
        ["defect_id"],
        [F.col("started_at").asc(), F.col("step_id").asc()],
        columns,
    )


def defect_repair_times(rows: DataFrame) -> DataFrame:
    """Every unbroken run of CRITICAL or EMERGENCY observations of a defect, with the time it
    was next found normal (NULL while open).

    The number of normal observations so far tells the runs of a defect apart: a normal one
    closes the run counted before it.
    """
    dated = _dated(rows).select("defect_id", "step_id", "equipment_id", "plant_name", "started_at", "criticality_numeric")
    normal = (F.col("criticality_numeric") > 2).cast("int")
    order = [F.col("started_at").asc(), F.col("step_id").asc()]
    counted = running_sum(dated.withColumn("_normal", normal), "_normal", order, ["defect_id"], "_spell")
    serious = F.col("_normal") == 0
    first = F.min(F.when(serious, F.struct("started_at", "step_id", "equipment_id", "plant_name")))
    spells = counted.withColumn("_spell", F.col("_spell") - F.col("_normal")).groupBy("defect_id", "_spell").agg(
        first.alias("_first"),
        F.max(F.when(serious, F.col("started_at"))).alias("last_seen_at"),
        F.count(F.when(serious, 1)).alias("observations"),
        F.min(F.when(serious, F.col("criticality_numeric"))).alias("worst"),
        F.min(F.when(~serious, F.col("started_at"))).alias("closed_at"),
    )
    return spells.where("observations > 0").select(
        "defect_id",
        F.col("_first.step_id").alias("first_step_id"),
        "_first.equipment_id",
        "_first.plant_name",
        F.col("_first.started_at").alias("opened_at"),
        "last_seen_at",
        "observations",
        F.col("worst").cast("int").alias("worst"),
        "closed_at",
        F.datediff(F.to_date("closed_at"), F.to_date("_first.started_at")).alias("days_open"),
    )


def severity_transitions(rows: DataFrame) -> DataFrame:
    """Counts of each from-to class pair between consecutive observations of a defect."""
    pairs = consecutive_observations(rows, ["criticality", "step_id"]).filter(F.col("prev_step_id").isNotNull())
    return pairs.groupBy(
        F.col("prev_criticality").alias("from_criticality"), F.col("criticality").alias("to_criticality")
    ).agg(F.count(F.lit(1)).alias("transitions"))


def worsening_defects(rows: DataFrame) -> DataFrame:
    """Observations where a defect got worse than at its previous observation."""
    pairs = consecutive_observations(rows, ["criticality", "criticality_numeric", "step_id", "started_at"])
    worse = pairs.filter(F.col("prev_step_id").isNotNull() & (F.col("criticality_numeric") < F.col("prev_criticality_numeric")))
    return worse.select(
        "defect_id",
        "prev_step_id",
        "step_id",
        "prev_criticality",
        "criticality",
        F.datediff(F.to_date("started_at"), F.to_date("prev_started_at")).alias("days_between"),
    )


def latest_equipment_status(rows: DataFrame) -> DataFrame:
    """Each equipment's latest graded inspection and the worst class found in it."""
    per_visit = _dated(rows).groupBy("equipment_id", "inspection_id").agg(
        F.max("started_at").alias("started_at"),
        F.first("plant_name").alias("plant_name"),
        F.count(F.lit(1)).alias("steps"),
        F.min("criticality_numeric").alias("worst"),
        F.count_if(F.col("criticality") == CRITICAL).alias("critical"),
    )
    latest = per_visit.groupBy("equipment_id").agg(
        F.max_by(
            F.struct("inspection_id", "started_at", "plant_name", "steps", "worst", "critical"),
            F.struct("started_at", "inspection_id"),
        ).alias("v")
    )
    worst = F.col("v.worst")
    return latest.select(
        "equipment_id",
        F.col("v.plant_name").alias("plant_name"),
        F.col("v.inspection_id").alias("last_inspection_id"),
        F.col("v.started_at").alias("last_inspected_at"),
        F.col("v.steps").alias("steps"),
        worst.alias("worst"),
        F.when(worst == 1, F.lit(CRITICAL)).when(worst == 2, F.lit(EMERGENCY)).otherwise(F.lit(DEVELOPING)).alias(
            "worst_criticality"
        ),
        F.col("v.critical").alias("critical"),
    )


def open_defects_asof(rows: DataFrame, as_of) -> DataFrame:
    """Defects whose latest observation up to `as_of` is CRITICAL or EMERGENCY.

    `open_since` is the start of the final unbroken run of serious observations: the
    first serious row after the defect's last non-serious row. Both are found with
    per-defect aggregates, so no defect's history is held in one window.
    """
    from thermaudit.plans.params import day_start

    kept = _dated(rows).filter(F.col("started_at") < day_start(as_of, 1))
    order = F.struct("started_at", "step_id")
    serious = F.col("criticality").isin(*SERIOUS)
    last = kept.groupBy("defect_id").agg(
        F.max_by(F.struct("equipment_id", "plant_name", "step_id", "started_at", "criticality"), order).alias("last"),
        F.max(F.when(~serious, order)).alias("_calm"),
    ).filter(F.col("last.criticality").isin(*SERIOUS))
    run = (
        kept.join(last.select("defect_id", "_calm"), "defect_id")
        .filter(F.col("_calm").isNull() | (order > F.col("_calm")))
        .groupBy("defect_id")
        .agg(F.min("started_at").alias("open_since"))
    )
    return last.join(run, "defect_id").select(
        "defect_id",
        F.col("last.equipment_id").alias("equipment_id"),
        F.col("last.plant_name").alias("plant_name"),
        F.col("last.step_id").alias("last_step_id"),
        F.col("last.started_at").alias("last_seen"),
        F.col("last.criticality").alias("criticality"),
        "open_since",
    )


DEFAULT_FACTORS = (0.8, 0.9, 1.0, 1.1, 1.2)


def threshold_what_if(tables: InspectionTables, factors: Sequence[float] = DEFAULT_FACTORS) -> DataFrame:
    """Class split of the fleet rows if every allowed-rise limit were scaled by each factor.

    Each row is regraded once per factor inside the same task (an exploded literal list),
    then counted with map-side aggregation.
    """
    base = graded_fleet_rows(tables).select(
        "step_id", "t_sticker", "t_max", "t_excess", "t_observed", "t_environment", "t_similar_unit",
        "measured_current", "nominal_current",
    )
    exact = [decimal.Decimal(str(f)) for f in factors]
    places = max(3, *(-d.as_tuple().exponent for d in exact))
    lits = [F.lit(d).cast(f"decimal({places + 3},{places})") for d in exact]
    scaled = base.withColumn("_factor", F.explode(F.array(*lits)))
    graded = add_grades(scaled, F.col("_factor"))
    return graded.groupBy(F.col("_factor").cast("double").alias("factor"), "criticality").agg(
        F.count(F.lit(1)).alias("steps")
    )


def sticker_thermal_agreement(rows: DataFrame) -> DataFrame:
    """Sticker rank against thermal rank per plant."""
    return rows.groupBy(
        "plant_name",
        F.col("criticality_sticker_numeric").alias("sticker_rank"),
        F.col("criticality_load_numeric").alias("thermal_rank"),
    ).agg(F.count(F.lit(1)).alias("steps"))


def top_hotspots(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k steps with the largest excess per plant and month.

    A row-number filter lets Spark keep only each task's own top k per group before the
    shuffle, so a large plant never sends all its rows to one task.
    """
    hot = _dated(rows).filter(F.col("t_over_max_excess") != 0).withColumn("month", _month())
    w = Window.partitionBy("plant_name", "month").orderBy(F.col("t_over_max_excess").desc(), F.col("step_id").asc())
    ranked = hot.withColumn("hot_rank", F.row_number().over(w)).filter(F.col("hot_rank") <= k)
    return ranked.select(
        "plant_name", "month", F.col("hot_rank").cast("int"), "step_id", "equipment_id", "criticality", "t_over_max_excess"
    )


def equipment_risk_ranking(rows: DataFrame, start, end) -> DataFrame:
    """Equipment of each plant ranked by serious findings in a period (dense rank).

    Ranks are assigned to the distinct (critical, emergency) pairs of a plant, a small
    set, and joined back, so the ranking never orders all equipment of a plant in one task.
    """
    in_period = rows.filter(register_window(F.col("started_at"), start, end))
    counts = in_period.groupBy("plant_name", "equipment_id").agg(
        F.count_if(F.col("criticality") == CRITICAL).alias("critical"),
        F.count_if(F.col("criticality") == EMERGENCY).alias("emergency"),
    ).filter((F.col("critical") + F.col("emergency")) > 0)
    pairs = counts.select(
        F.col("plant_name").alias("_plant"), F.col("critical").alias("_c"), F.col("emergency").alias("_e")
    ).distinct()
    w = Window.partitionBy("_plant").orderBy(F.col("_c").desc(), F.col("_e").desc())
    ranks = pairs.withColumn("risk_rank", F.dense_rank().over(w).cast("int"))
    cond = (
        F.col("plant_name").eqNullSafe(F.col("_plant"))
        & (F.col("critical") == F.col("_c"))
        & (F.col("emergency") == F.col("_e"))
    )
    return counts.join(ranks, cond).select("plant_name", "equipment_id", "critical", "emergency", "risk_rank")


def period_comparison(rows: DataFrame, period_a, period_b) -> DataFrame:
    """Counts per plant and class in two protocol periods, and their difference."""
    in_a = register_window(F.col("started_at"), *period_a)
    in_b = register_window(F.col("started_at"), *period_b)
    agg = rows.filter(in_a | in_b).groupBy("plant_name", "criticality").agg(
        F.count_if(in_a).alias("in_a"), F.count_if(in_b).alias("in_b")
    )
    return agg.select("plant_name", "criticality", "in_a", "in_b", (F.col("in_b") - F.col("in_a")).alias("delta"))


def equipment_hierarchy_rollup(tables: InspectionTables) -> DataFrame:
    """Serious findings counted at every level of the equipment hierarchy.

    Findings are first counted per full path, then each path contributes its counts to
    each of its prefixes, so the exploded rows are per distinct path, not per finding.
    """
    rows = graded_fleet_rows(tables).filter(
        F.col("equipment_path").isNotNull() & F.col("criticality").isin(*SERIOUS)
    )
    per_path = rows.groupBy("plant_name", "facility_name", "equipment_path").agg(
        F.count_if(F.col("criticality") == CRITICAL).alias("critical"),
        F.count_if(F.col("criticality") == EMERGENCY).alias("emergency"),
    )
    parts = F.split(F.col("equipment_path"), F.lit(PATH_SEPARATOR), -1)
    levels = per_path.select(
        "plant_name",
        "facility_name",
        "critical",
        "emergency",
        F.posexplode(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), PATH_SEPARATOR))).alias(
            "_i", "prefix"
        ),
    )
    return levels.groupBy("plant_name", "facility_name", "prefix").agg(
        (F.max("_i") + 1).cast("int").alias("depth"),
        F.sum("critical").alias("critical"),
        F.sum("emergency").alias("emergency"),
    )


def photo_coverage(rows: DataFrame, tables: InspectionTables) -> DataFrame:
    """Per plant: serious findings without a usable photo, or with one type only."""
    # Read twice below: graded once.
    serious = materialize(rows.filter(F.col("criticality").isin(*SERIOUS)).select("plant_name", "step_id"))
    photos = usable_photos(tables.links, tables.image.filter(F.col("image_type").isin(VISUAL, THERMAL)))
    photos = photos.join(serious.select(F.col("step_id").alias("inspection_step_id")).distinct(), "inspection_step_id", "left_semi")
    kinds = photos.groupBy(F.col("inspection_step_id").alias("step_id")).agg(
        F.max(F.col("image_type") == VISUAL).alias("_visual"), F.max(F.col("image_type") == THERMAL).alias("_thermal")
    )
    joined = serious.join(kinds, "step_id", "left")
    v = F.coalesce(F.col("_visual"), F.lit(False))
    t = F.coalesce(F.col("_thermal"), F.lit(False))
    return joined.groupBy("plant_name").agg(
        F.count(F.lit(1)).alias("serious"),
        F.count_if(~v & ~t).alias("without_photo"),
        F.count_if(t & ~v).alias("thermal_only"),
        F.count_if(v & ~t).alias("visual_only"),
    )


__all__ = ["fleet_graded_steps"]


# DuckDB references over the fleet_graded_steps rows.

_F = "(" + FLEET_GRADED_STEPS_SQL + ") f"
_MONTH = "CAST(date_trunc('month', started_at) AS DATE)"

MONTHLY_SEVERITY_COUNTS_SQL = f"""
SELECT plant_name, {_MONTH} AS month, criticality, count(*) AS steps,
       count(DISTINCT equipment_id) AS equipment, max(t_over_max_excess) AS max_excess
FROM {_F} WHERE started_at IS NOT NULL GROUP BY 1, 2, 3
"""

DEFECT_TYPE_PROFILE_SQL = f"""
SELECT f.defect_type_id, dt.name AS defect_type_name, count(*) AS steps,
  count(*) FILTER (WHERE criticality = 'CRITICAL') AS critical,
  count(*) FILTER (WHERE criticality = 'EMERGENCY') AS emergency,
  count(*) FILTER (WHERE criticality = 'DEVELOPING') AS developing,
  count(*) FILTER (WHERE load_factor_range = 'LOW') AS low,
  count(*) FILTER (WHERE load_factor_range = 'MEDIUM') AS medium,
  count(*) FILTER (WHERE load_factor_range = 'HIGH') AS high,
  count(*) FILTER (WHERE load_factor_range = 'OVERLOAD') AS overload,
  CAST(sum(t_observed_excess) AS DOUBLE) / count(t_observed_excess) AS mean_rise
FROM {_F} LEFT JOIN defect_type dt ON f.defect_type_id = dt.id GROUP BY 1, 2
"""

REPEAT_DEFECTS_SQL = f"""
SELECT f.defect_id, ed.equipment_id, count(DISTINCT f.inspection_id) AS inspections,
       min(f.started_at) AS first_seen, max(f.started_at) AS last_seen, min(f.criticality_numeric) AS worst
FROM {_F} LEFT JOIN equipment_defect ed ON f.defect_id = ed.id
WHERE f.criticality IN ('CRITICAL', 'EMERGENCY')
GROUP BY f.defect_id, ed.equipment_id HAVING count(DISTINCT f.inspection_id) >= 2
"""

_PAIRS = f"""
SELECT *, lag(criticality) OVER w AS prev_criticality, lag(criticality_numeric) OVER w AS prev_numeric,
       lag(step_id) OVER w AS prev_step_id, lag(started_at) OVER w AS prev_started_at
FROM {_F} WHERE started_at IS NOT NULL
WINDOW w AS (PARTITION BY defect_id ORDER BY started_at, step_id)
"""

SEVERITY_TRANSITIONS_SQL = f"""
SELECT prev_criticality AS from_criticality, criticality AS to_criticality, count(*) AS transitions
FROM ({_PAIRS}) p WHERE prev_step_id IS NOT NULL GROUP BY 1, 2
"""

WORSENING_DEFECTS_SQL = f"""
SELECT defect_id, prev_step_id, step_id, prev_criticality, criticality,
       CAST(date_diff('day', CAST(prev_started_at AS DATE), CAST(started_at AS DATE)) AS INTEGER) AS days_between
FROM ({_PAIRS}) p WHERE prev_step_id IS NOT NULL AND criticality_numeric < prev_numeric
"""

LATEST_EQUIPMENT_STATUS_SQL = f"""
WITH per AS (
  SELECT equipment_id, inspection_id, max(started_at) AS started_at, any_value(plant_name) AS plant_name,
         count(*) AS steps, min(criticality_numeric) AS worst,
         count(*) FILTER (WHERE criticality = 'CRITICAL') AS critical
  FROM {_F} WHERE started_at IS NOT NULL GROUP BY 1, 2
)
SELECT equipment_id, plant_name, inspection_id AS last_inspection_id, started_at AS last_inspected_at, steps, worst,
       CASE worst WHEN 1 THEN 'CRITICAL' WHEN 2 THEN 'EMERGENCY' ELSE 'DEVELOPING' END AS worst_criticality, critical
FROM per QUALIFY row_number() OVER (PARTITION BY equipment_id ORDER BY started_at DESC, inspection_id DESC) = 1
"""

OPEN_DEFECTS_ASOF_SQL = f"""
WITH k AS (
  SELECT * FROM {_F}
  WHERE started_at IS NOT NULL AND started_at < CAST($as_of AS TIMESTAMP) + INTERVAL 1 DAY
), o AS (
  SELECT *, row_number() OVER w AS rn_desc,
         sum(CASE WHEN criticality IN ('CRITICAL', 'EMERGENCY') THEN 0 ELSE 1 END) OVER (w ROWS UNBOUNDED PRECEDING) AS calm
  FROM k WINDOW w AS (PARTITION BY defect_id ORDER BY started_at DESC, step_id DESC)
)
SELECT l.defect_id, l.equipment_id, l.plant_name, l.step_id AS last_step_id, l.started_at AS last_seen,
       l.criticality, (SELECT min(r.started_at) FROM o r WHERE r.defect_id = l.defect_id AND r.calm = 0) AS open_since
FROM o l WHERE l.rn_desc = 1 AND l.criticality IN ('CRITICAL', 'EMERGENCY')
"""

THRESHOLD_WHAT_IF_SQL = (
    "SELECT CAST(factor AS DOUBLE) AS factor, criticality, count(*) AS steps FROM ("
    + GRADED_SQL.format(
        source="SELECT src0.*, fa.factor FROM (" + FLEET_SOURCE_SQL + ") src0 CROSS JOIN "
        "(SELECT unnest([0.8, 0.9, 1.0, 1.1, 1.2]::DECIMAL(6,3)[]) AS factor) fa",
        t_excess="(t_excess * factor)",
    )
    + ") q GROUP BY 1, 2"
)

STICKER_THERMAL_AGREEMENT_SQL = f"""
SELECT plant_name, criticality_sticker_numeric AS sticker_rank, criticality_load_numeric AS thermal_rank,
       count(*) AS steps
FROM {_F} GROUP BY 1, 2, 3
"""

TOP_HOTSPOTS_SQL = f"""
SELECT plant_name, {_MONTH} AS month,
       CAST(row_number() OVER (PARTITION BY plant_name, {_MONTH} ORDER BY t_over_max_excess DESC, step_id) AS INTEGER) AS hot_rank,
       step_id, equipment_id, criticality, t_over_max_excess
FROM {_F} WHERE started_at IS NOT NULL AND t_over_max_excess <> 0
QUALIFY hot_rank <= 10
"""

EQUIPMENT_RISK_RANKING_SQL = f"""
WITH c AS (
  SELECT plant_name, equipment_id,
         count(*) FILTER (WHERE criticality = 'CRITICAL') AS critical,
         count(*) FILTER (WHERE criticality = 'EMERGENCY') AS emergency
  FROM {_F}
  WHERE started_at BETWEEN CAST($start AS TIMESTAMP) AND CAST($end AS TIMESTAMP) + INTERVAL 1 DAY
  GROUP BY 1, 2
)
SELECT plant_name, equipment_id, critical, emergency,
       CAST(dense_rank() OVER (PARTITION BY plant_name ORDER BY critical DESC, emergency DESC) AS INTEGER) AS risk_rank
FROM c WHERE critical + emergency > 0
"""

PERIOD_COMPARISON_SQL = f"""
SELECT plant_name, criticality, in_a, in_b, in_b - in_a AS delta FROM (
  SELECT plant_name, criticality,
    count(*) FILTER (WHERE started_at BETWEEN CAST($a_start AS TIMESTAMP) AND CAST($a_end AS TIMESTAMP) + INTERVAL 1 DAY) AS in_a,
    count(*) FILTER (WHERE started_at BETWEEN CAST($b_start AS TIMESTAMP) AND CAST($b_end AS TIMESTAMP) + INTERVAL 1 DAY) AS in_b
  FROM {_F} GROUP BY 1, 2
) q WHERE in_a + in_b > 0
"""

EQUIPMENT_HIERARCHY_ROLLUP_SQL = (
    """
WITH r AS (
  SELECT plant_name, facility_name, equipment_path, criticality FROM ("""
    + FLEET_ROWS_SQL
    + """) g WHERE equipment_path IS NOT NULL AND criticality IN ('CRITICAL', 'EMERGENCY')
), lv AS (
  SELECT plant_name, facility_name, criticality, string_split(equipment_path, ' > ') AS parts FROM r
)
SELECT plant_name, facility_name, array_to_string(parts[1:i], ' > ') AS prefix, CAST(max(i) AS INTEGER) AS depth,
       count(*) FILTER (WHERE criticality = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE criticality = 'EMERGENCY') AS emergency
FROM lv, generate_series(1, len(parts)) AS t(i)
GROUP BY 1, 2, 3
"""
)

PHOTO_COVERAGE_SQL = f"""
WITH s AS (SELECT plant_name, step_id FROM {_F} WHERE criticality IN ('CRITICAL', 'EMERGENCY')),
p AS (
  SELECT l.inspection_step_id AS step_id, bool_or(im.image_type = 'VISUAL') AS v, bool_or(im.image_type = 'THERMAL') AS t
  FROM inspection_image_link l JOIN image im ON l.image_id = im.id
  WHERE im.original_file_name NOT LIKE '%CCD%' AND im.image_type IN ('VISUAL', 'THERMAL')
  GROUP BY 1
)
SELECT plant_name, count(*) AS serious,
       count(*) FILTER (WHERE NOT coalesce(v, false) AND NOT coalesce(t, false)) AS without_photo,
       count(*) FILTER (WHERE coalesce(t, false) AND NOT coalesce(v, false)) AS thermal_only,
       count(*) FILTER (WHERE coalesce(v, false) AND NOT coalesce(t, false)) AS visual_only
FROM s LEFT JOIN p USING (step_id) GROUP BY 1
"""
