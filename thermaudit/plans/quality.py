"""Data quality and field activity: references, readings, names, visits and uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermaudit.functions.grading import CRITICAL, load_known
from thermaudit.functions.text import WHITE_SPACE_RUN, first_digit_run, normalized_name
from thermaudit.operators.ordering import running_sum, with_previous
from thermaudit.plans.grades import (
    CURRENT_STEPS_SQL,
    FLEET_GRADED_STEPS_SQL,
    GRADED_SQL,
    add_grades,
    current_steps,
    steps_in_context,
    visits,
    with_limits,
)
from thermaudit.sources.tables import InspectionTables

# (reference, source table, column, target table): every reference column the tables hold.
REFERENCES = (
    ("inspection.equipment_id", "inspection", "equipment_id", "equipment_detailed_view"),
    ("inspection.inspector_id", "inspection", "inspector_id", "inspector"),
    ("inspection_step.inspection_id", "inspection_step", "inspection_id", "inspection"),
    ("inspection_step.defect_id", "inspection_step", "defect_id", "equipment_defect"),
    ("inspection_step.defect_type_id", "inspection_step", "defect_type_id", "defect_type"),
    ("inspection_step.sticker_type_id", "inspection_step", "sticker_type_id", "sticker_type"),
    ("inspection_image_link.inspection_step_id", "inspection_image_link", "inspection_step_id", "inspection_step"),
    ("inspection_image_link.image_id", "inspection_image_link", "image_id", "image"),
    ("equipment_defect.equipment_id", "equipment_defect", "equipment_id", "equipment_detailed_view"),
)


def orphan_references(tables: InspectionTables) -> DataFrame:
    """Per reference column: rows pointing to no target row, and rows left empty."""
    parts = []
    for name, source, column, target in REFERENCES:
        ids = tables.table(target).select(F.col("id").alias("_target")).distinct()
        refs = tables.table(source).select(F.col(column).alias("_ref"))
        joined = refs.join(ids, refs["_ref"] == ids["_target"], "left")
        parts.append(
            joined.agg(
                F.count_if(F.col("_ref").isNotNull() & F.col("_target").isNull()).alias("orphan_rows"),
                F.count_if(F.col("_ref").isNull()).alias("null_rows"),
            ).select(F.lit(name).alias("reference"), "orphan_rows", "null_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sticker_reading_audit(tables: InspectionTables) -> DataFrame:
    """Every distinct raw sticker text, how it is read, and whether other text surrounds it."""
    counts = current_steps(tables).groupBy("t_sticker").agg(F.count(F.lit(1)).alias("steps"))
    digits = first_digit_run(F.col("t_sticker"))
    return counts.select(
        "t_sticker",
        "steps",
        digits.try_cast("decimal(38,0)").alias("parsed"),
        (F.length(F.trim(F.col("t_sticker"))) > F.coalesce(F.length(digits), F.lit(0))).alias("has_other_text"),
    )


def unit_name_variants(tables: InspectionTables) -> DataFrame:
    """Unit names written in several ways (case, blanks) that denote the same contact."""
    steps = current_steps(tables).filter(F.col("unit_name").isNotNull())
    agg = steps.groupBy(normalized_name(F.col("unit_name")).alias("normalized")).agg(
        F.sort_array(F.collect_set("unit_name")).alias("variants"), F.count(F.lit(1)).alias("steps")
    )
    return agg.filter(F.size("variants") >= 2)


def _plant_key(c):
    return F.lower(F.regexp_replace(c, f"^{WHITE_SPACE_RUN}|{WHITE_SPACE_RUN}$", ""))


def plant_name_mismatches(tables: InspectionTables) -> DataFrame:
    """Equipment plant names matching no plant exactly, with the plant they probably mean."""
    plants = tables.lookup("plant").select(F.col("name").alias("_plant"))
    equipment = tables.equipment.filter(F.col("plant_name").isNotNull()).join(
        plants, F.col("plant_name") == F.col("_plant"), "left_anti"
    )
    per_name = equipment.groupBy(F.col("plant_name").alias("raw_plant_name")).agg(
        F.count(F.lit(1)).alias("equipment")
    )
    visits_per_name = (
        tables.inspection.select("equipment_id")
        .join(equipment.select(F.col("id").alias("equipment_id"), "plant_name"), "equipment_id")
        .groupBy(F.col("plant_name").alias("raw_plant_name"))
        .agg(F.count(F.lit(1)).alias("inspections"))
    )
    keyed = plants.groupBy(_plant_key(F.col("_plant")).alias("_key")).agg(F.min("_plant").alias("matched_plant"))
    out = per_name.withColumn("_key", _plant_key(F.col("raw_plant_name"))).join(F.broadcast(keyed), "_key", "left")
    out = out.join(visits_per_name, "raw_plant_name", "left")
    return out.select(
        "raw_plant_name", "matched_plant", "equipment", F.coalesce(F.col("inspections"), F.lit(0)).alias("inspections")
    )


def step_corrections(tables: InspectionTables) -> DataFrame:
    """Steps delivered in two or more versions: first and last grade and reading change."""
    versions = tables.steps.dropDuplicates(["id", "updated_at"])
    multi = versions.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2)
    graded = add_grades(with_limits(versions.join(multi.select("id"), "id", "left_semi"), tables, "left"))
    snap = F.struct("criticality", "t_observed")
    agg = graded.groupBy("id").agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
        F.min_by(snap, F.col("updated_at")).alias("_first"),
        F.max_by(snap, F.col("updated_at")).alias("_last"),
    )
    return agg.select(
        F.col("id").alias("step_id"),
        "versions",
        "first_updated_at",
        "last_updated_at",
        F.col("_first.criticality").alias("first_criticality"),
        F.col("_last.criticality").alias("last_criticality"),
        (F.col("_first.criticality") != F.col("_last.criticality")).alias("grade_changed"),
        (F.col("_last.t_observed") - F.col("_first.t_observed")).alias("observed_delta"),
    )


def missing_limits_impact(tables: InspectionTables) -> DataFrame:
    """Contact types lacking a limit and how many current measurements they affect."""
    types = tables.lookup("defect_type").filter(F.col("t_max").isNull() | F.col("t_excess").isNull())
    counts = (
        current_steps(tables)
        .join(types.select(F.col("id").alias("defect_type_id")), "defect_type_id", "left_semi")
        .groupBy("defect_type_id")
        .agg(
            F.count(F.lit(1)).alias("steps"),
            F.count_if(F.col("t_observed").isNotNull() & F.col("t_environment").isNotNull()).alias("with_reading"),
        )
    )
    out = types.select(
        F.col("id").alias("defect_type_id"),
        "name",
        F.col("t_max").isNull().alias("missing_t_max"),
        F.col("t_excess").isNull().alias("missing_t_excess"),
    ).join(counts, "defect_type_id", "left")
    return out.select(
        "defect_type_id",
        "name",
        "missing_t_max",
        "missing_t_excess",
        F.coalesce(F.col("steps"), F.lit(0)).alias("steps"),
        F.coalesce(F.col("with_reading"), F.lit(0)).alias("with_reading"),
    )


def _dated_steps(tables: InspectionTables) -> DataFrame:
    rows = steps_in_context(tables).filter(F.col("started_at").isNotNull())
    return rows.withColumn("month", F.trunc(F.to_date("started_at"), "month"))


def measurement_completeness(tables: InspectionTables) -> DataFrame:
    """Per plant and month: measured units lacking each reading needed for grading."""
    c = F.col
    return _dated_steps(tables).groupBy("plant_name", "month").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if(c("t_observed").isNull()).alias("no_observed"),
        F.count_if(c("t_environment").isNull()).alias("no_ambient"),
        F.count_if(c("t_similar_unit").isNull()).alias("no_twin"),
        F.count_if(~F.coalesce(load_known(c("measured_current"), c("nominal_current")), F.lit(False))).alias("no_load"),
        F.count_if(first_digit_run(c("t_sticker")).isNull()).alias("no_sticker_value"),
    )


def overload_contacts(tables: InspectionTables) -> DataFrame:
    """Per plant and month: contacts with a known load, those above nominal, the largest ratio."""
    m, n = F.col("measured_current"), F.col("nominal_current")
    loaded = _dated_steps(tables).filter(load_known(m, n))
    pm = F.when(n < 0, -m).otherwise(m)
    return loaded.groupBy("plant_name", "month").agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(pm > F.abs(n)).alias("overloaded"),
        F.max(m.cast("double") / n.cast("double")).alias("max_ratio"),
    )


def phase_imbalance(tables: InspectionTables, min_difference: float = 10) -> DataFrame:
    """Steps hotter than the same contact on another phase by at least `min_difference` °C."""
    import decimal

    diff = F.col("t_observed") - F.col("t_similar_unit")
    limit = F.lit(decimal.Decimal(str(min_difference)))
    rows = _dated_steps(tables).filter(diff >= limit)
    return rows.select(
        F.col("id").alias("step_id"), "equipment_id", "plant_name", "started_at", "unit_name", diff.alias("imbalance")
    )


def duplicate_inspections(tables: InspectionTables) -> DataFrame:
    """Equipment inspected more than once on the same day."""
    rows = tables.inspection.filter(F.col("started_at").isNotNull())
    agg = rows.groupBy("equipment_id", F.to_date("started_at").alias("inspection_date")).agg(
        F.count(F.lit(1)).alias("inspections"),
        F.sort_array(F.collect_list("id")).alias("inspection_ids"),
        F.count_distinct("inspector_id").alias("inspectors"),
    )
    return agg.filter(F.col("inspections") >= 2)


def _steps_per_inspection(tables: InspectionTables) -> DataFrame:
    return current_steps(tables).groupBy("inspection_id").agg(F.count(F.lit(1)).alias("_steps"))


def daily_activity(tables: InspectionTables) -> DataFrame:
    """Per plant and day: visits, equipment covered, inspectors at work, units measured."""
    v = visits(tables).filter(F.col("started_at").isNotNull())
    v = v.join(_steps_per_inspection(tables), "inspection_id", "left")
    return v.groupBy("plant_name", F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("inspections"),
        F.count_distinct("equipment_id").alias("equipment"),
        F.count_distinct("inspector_id").alias("inspectors"),
        F.coalesce(F.sum("_steps"), F.lit(0)).alias("steps"),
    )


_MICROS_PER_DAY = 86_400_000_000


def late_arrival_report(tables: InspectionTables, late_after_days: int = 7) -> DataFrame:
    """Per plant and month: inspections synced late and the largest delay in days."""
    insp = tables.inspection.filter(F.col("started_at").isNotNull())
    equip = tables.equipment.select(F.col("id").alias("equipment_id"), "plant_name")
    rows = insp.join(equip, "equipment_id", "left")
    lag = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("synced_at"))
    return rows.groupBy("plant_name", F.trunc(F.to_date("started_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("inspections"),
        F.count_if(lag > F.lit(late_after_days * _MICROS_PER_DAY)).alias("late"),
        (F.max(lag).cast("double") / F.lit(float(_MICROS_PER_DAY))).alias("max_lag_days"),
    )


def inspector_workload(tables: InspectionTables, fleet_rows: DataFrame) -> DataFrame:
    """Per inspector and month: visits, measured units and critical findings."""
    insp = tables.inspection.filter(F.col("inspector_id").isNotNull() & F.col("started_at").isNotNull())
    insp = insp.select(F.col("id").alias("inspection_id"), "inspector_id", F.trunc(F.to_date("started_at"), "month").alias("month"))
    critical = fleet_rows.filter(F.col("criticality") == CRITICAL).groupBy("inspection_id").agg(
        F.count(F.lit(1)).alias("_critical")
    )
    rows = insp.join(_steps_per_inspection(tables), "inspection_id", "left").join(critical, "inspection_id", "left")
    agg = rows.groupBy("inspector_id", "month").agg(
        F.count(F.lit(1)).alias("inspections"),
        F.coalesce(F.sum("_steps"), F.lit(0)).alias("steps"),
        F.coalesce(F.sum("_critical"), F.lit(0)).alias("critical"),
    )
    names = tables.lookup("inspector").select(F.col("id").alias("inspector_id"), "full_name")
    return agg.join(names, "inspector_id", "left").select(
        "inspector_id", "month", "full_name", "inspections", "steps", "critical"
    )


def inspector_roster_by_plant(tables: InspectionTables) -> DataFrame:
    """Who inspected each plant each month, as a signatory line lists them."""
    v = visits(tables).filter(F.col("started_at").isNotNull())
    names = tables.lookup("inspector").select(F.col("id").alias("inspector_id"), "full_name")
    v = v.join(names, "inspector_id").filter(F.col("full_name").isNotNull() & (F.col("full_name") != F.lit("")))
    order = F.struct("started_at", "inspection_id")
    firsts = v.groupBy("plant_name", F.trunc(F.to_date("started_at"), "month").alias("month"), F.lower("full_name")).agg(
        F.min(order).alias("_first"), F.min_by(F.col("full_name"), order).alias("_name")
    )
    return firsts.groupBy("plant_name", "month").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_first", "_name"))), lambda x: x["_name"]), ", ").alias(
            "inspectors"
        ),
        F.count(F.lit(1)).cast("int").alias("names"),
    )


def inspection_rounds(tables: InspectionTables, max_gap_minutes: int = 60) -> DataFrame:
    """Each inspector's visits grouped into rounds: same day, gaps of at most the limit.

    Visits are ordered globally and round numbers are a running count of round starts;
    both spread any inspector's visits over many tasks.
    """
    insp = tables.inspection.filter(F.col("inspector_id").isNotNull() & F.col("started_at").isNotNull()).select(
        "id", "inspector_id", "equipment_id", "started_at"
    )
    order = [F.col("started_at").asc(), F.col("id").asc()]
    paired = with_previous(insp, ["inspector_id"], order, ["started_at"])
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_started_at"), F.col("started_at"))
    starts = paired.withColumn(
        "_new",
        F.when(
            F.col("prev_started_at").isNull()
            | (F.to_date("prev_started_at") != F.to_date("started_at"))
            | (gap > F.lit(max_gap_minutes * 60_000_000)),
            1,
        ).otherwise(0),
    ).drop("prev_started_at")
    numbered = running_sum(starts, "_new", order, ["inspector_id"], "round_no")
    return numbered.groupBy("inspector_id", F.col("round_no").cast("int").alias("round_no")).agg(
        F.min("started_at").alias("round_start"),
        F.max("started_at").alias("round_end"),
        F.count(F.lit(1)).alias("inspections"),
        F.count_distinct("equipment_id").alias("equipment"),
    )


# DuckDB references.
_CURRENT = "(" + CURRENT_STEPS_SQL + ") s"

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS reference, "
    f"count(*) FILTER (WHERE x.{column} IS NOT NULL AND x.{column} NOT IN (SELECT id FROM {target} WHERE id IS NOT NULL)) AS orphan_rows, "
    f"count(*) FILTER (WHERE x.{column} IS NULL) AS null_rows FROM {source} x"
    for name, source, column, target in REFERENCES
)

STICKER_READING_AUDIT_SQL = f"""
SELECT t_sticker, count(*) AS steps,
       TRY_CAST(regexp_extract(t_sticker, '[0-9]+') AS DECIMAL(38,0)) AS parsed,
       length(trim(t_sticker)) > length(regexp_extract(t_sticker, '[0-9]+')) AS has_other_text
FROM {_CURRENT} GROUP BY t_sticker
"""

UNIT_NAME_VARIANTS_SQL = f"""
SELECT normalized, list_sort(list(DISTINCT unit_name)) AS variants, count(*) AS steps FROM (
  SELECT unit_name, lower(trim(regexp_replace(unit_name, '[\\s\\p{{Z}}]+', ' ', 'g'))) AS normalized
  FROM {_CURRENT} WHERE unit_name IS NOT NULL
) q GROUP BY normalized HAVING count(DISTINCT unit_name) >= 2
"""

PLANT_NAME_MISMATCHES_SQL = """
WITH odd AS (
  SELECT * FROM equipment_detailed_view
  WHERE plant_name IS NOT NULL AND plant_name NOT IN (SELECT name FROM plant)
), keyed AS (
  SELECT lower(regexp_replace(name, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS k, min(name) AS matched_plant
  FROM plant GROUP BY 1
)
SELECT o.plant_name AS raw_plant_name, any_value(k.matched_plant) AS matched_plant, count(*) AS equipment,
       coalesce(sum((SELECT count(*) FROM inspection i WHERE i.equipment_id = o.id)), 0)::BIGINT AS inspections
FROM odd o LEFT JOIN keyed k ON k.k = lower(regexp_replace(o.plant_name, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))
GROUP BY o.plant_name
"""

STEP_CORRECTIONS_SQL = """
WITH v AS (
  SELECT DISTINCT ON (id, updated_at) * FROM inspection_step
), multi AS (
  SELECT id FROM v GROUP BY id HAVING count(*) >= 2
), g AS ({graded})
SELECT id AS step_id, CAST(count(*) AS INTEGER) AS versions, min(updated_at) AS first_updated_at,
       max(updated_at) AS last_updated_at, arg_min(criticality, updated_at) AS first_criticality,
       arg_max(criticality, updated_at) AS last_criticality,
       arg_min(criticality, updated_at) <> arg_max(criticality, updated_at) AS grade_changed,
       arg_max_null(t_observed, updated_at) - arg_min_null(t_observed, updated_at) AS observed_delta
FROM g GROUP BY id
""".replace(
    "{graded}",
    GRADED_SQL.format(
        source="SELECT v.*, dt.t_max, dt.t_excess FROM v JOIN multi USING (id) LEFT JOIN defect_type dt ON v.defect_type_id = dt.id",
        t_excess="t_excess",
    ),
)

MISSING_LIMITS_IMPACT_SQL = f"""
SELECT dt.id AS defect_type_id, dt.name, dt.t_max IS NULL AS missing_t_max, dt.t_excess IS NULL AS missing_t_excess,
       count(s.id) AS steps,
       count(s.id) FILTER (WHERE s.t_observed IS NOT NULL AND s.t_environment IS NOT NULL) AS with_reading
FROM defect_type dt LEFT JOIN {_CURRENT} ON s.defect_type_id = dt.id
WHERE dt.t_max IS NULL OR dt.t_excess IS NULL
GROUP BY 1, 2, 3, 4
"""

_DATED = f"""
(SELECT s.*, e.plant_name, i.equipment_id, i.started_at, CAST(date_trunc('month', i.started_at) AS DATE) AS month
 FROM {_CURRENT} JOIN inspection i ON s.inspection_id = i.id JOIN equipment_detailed_view e ON i.equipment_id = e.id
 WHERE i.started_at IS NOT NULL) d
"""

MEASUREMENT_COMPLETENESS_SQL = f"""
SELECT plant_name, month, count(*) AS steps,
  count(*) FILTER (WHERE t_observed IS NULL) AS no_observed,
  count(*) FILTER (WHERE t_environment IS NULL) AS no_ambient,
  count(*) FILTER (WHERE t_similar_unit IS NULL) AS no_twin,
  count(*) FILTER (WHERE NOT coalesce(measured_current <> 0 AND nominal_current <> 0, false)) AS no_load,
  count(*) FILTER (WHERE t_sticker IS NULL OR NOT regexp_matches(t_sticker, '[0-9]')) AS no_sticker_value
FROM {_DATED} GROUP BY 1, 2
"""

OVERLOAD_CONTACTS_SQL = f"""
SELECT plant_name, month, count(*) AS loaded,
  count(*) FILTER (WHERE (CASE WHEN nominal_current < 0 THEN -measured_current ELSE measured_current END) > abs(nominal_current)) AS overloaded,
  max(CAST(measured_current AS DOUBLE) / CAST(nominal_current AS DOUBLE)) AS max_ratio
FROM {_DATED} WHERE measured_current <> 0 AND nominal_current <> 0 GROUP BY 1, 2
"""

PHASE_IMBALANCE_SQL = f"""
SELECT id AS step_id, equipment_id, plant_name, started_at, unit_name, t_observed - t_similar_unit AS imbalance
FROM {_DATED} WHERE t_observed - t_similar_unit >= 10
"""

DUPLICATE_INSPECTIONS_SQL = """
SELECT equipment_id, CAST(started_at AS DATE) AS inspection_date, count(*) AS inspections,
       list_sort(list(id)) AS inspection_ids, count(DISTINCT inspector_id) AS inspectors
FROM inspection WHERE started_at IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""

_STEPS_PER_INSPECTION = f"(SELECT inspection_id, count(*) AS n FROM {_CURRENT} GROUP BY 1) sp"

DAILY_ACTIVITY_SQL = f"""
SELECT e.plant_name, CAST(i.started_at AS DATE) AS day, count(*) AS inspections,
       count(DISTINCT i.equipment_id) AS equipment, count(DISTINCT i.inspector_id) AS inspectors,
       coalesce(sum(sp.n), 0)::BIGINT AS steps
FROM inspection i JOIN equipment_detailed_view e ON i.equipment_id = e.id
LEFT JOIN {_STEPS_PER_INSPECTION} ON sp.inspection_id = i.id
WHERE i.started_at IS NOT NULL GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT e.plant_name, CAST(date_trunc('month', i.started_at) AS DATE) AS month, count(*) AS inspections,
       count(*) FILTER (WHERE date_diff('microsecond', i.started_at, i.synced_at) > 7 * 86400000000) AS late,
       CAST(max(date_diff('microsecond', i.started_at, i.synced_at)) AS DOUBLE) / 86400000000.0 AS max_lag_days
FROM inspection i LEFT JOIN equipment_detailed_view e ON i.equipment_id = e.id
WHERE i.started_at IS NOT NULL GROUP BY 1, 2
"""

INSPECTOR_WORKLOAD_SQL = f"""
WITH crit AS (
  SELECT inspection_id, count(*) AS n FROM ({{fleet}}) f WHERE criticality = 'CRITICAL' GROUP BY 1
)
SELECT i.inspector_id, CAST(date_trunc('month', i.started_at) AS DATE) AS month, any_value(ins.full_name) AS full_name,
       count(*) AS inspections, coalesce(sum(sp.n), 0)::BIGINT AS steps, coalesce(sum(c.n), 0)::BIGINT AS critical
FROM inspection i LEFT JOIN inspector ins ON i.inspector_id = ins.id
LEFT JOIN {_STEPS_PER_INSPECTION} ON sp.inspection_id = i.id
LEFT JOIN crit c ON c.inspection_id = i.id
WHERE i.inspector_id IS NOT NULL AND i.started_at IS NOT NULL GROUP BY 1, 2
""".replace("{fleet}", FLEET_GRADED_STEPS_SQL)

INSPECTOR_ROSTER_BY_PLANT_SQL = """
WITH v AS (
  SELECT e.plant_name, CAST(date_trunc('month', i.started_at) AS DATE) AS month, ins.full_name, i.started_at, i.id
  FROM inspection i JOIN equipment_detailed_view e ON i.equipment_id = e.id
  JOIN inspector ins ON i.inspector_id = ins.id
  WHERE i.started_at IS NOT NULL AND ins.full_name IS NOT NULL AND ins.full_name <> ''
), firsts AS (
  SELECT plant_name, month, lower(full_name) AS k, min((started_at, id)) AS first_key,
         arg_min(full_name, (started_at, id)) AS name
  FROM v GROUP BY 1, 2, 3
)
SELECT plant_name, month, string_agg(name, ', ' ORDER BY first_key) AS inspectors, CAST(count(*) AS INTEGER) AS names
FROM firsts GROUP BY 1, 2
"""

INSPECTION_ROUNDS_SQL = """
WITH o AS (
  SELECT *, lag(started_at) OVER (PARTITION BY inspector_id ORDER BY started_at, id) AS prev
  FROM inspection WHERE inspector_id IS NOT NULL AND started_at IS NOT NULL
), s AS (
  SELECT *, CASE WHEN prev IS NULL OR CAST(prev AS DATE) <> CAST(started_at AS DATE)
                   OR started_at - prev > INTERVAL 60 MINUTE THEN 1 ELSE 0 END AS new_round FROM o
), r AS (
  SELECT *, sum(new_round) OVER (PARTITION BY inspector_id ORDER BY started_at, id ROWS UNBOUNDED PRECEDING) AS round_no FROM s
)
SELECT inspector_id, CAST(round_no AS INTEGER) AS round_no, min(started_at) AS round_start, max(started_at) AS round_end,
       count(*) AS inspections, count(DISTINCT equipment_id) AS equipment
FROM r GROUP BY 1, 2
"""
