"""Graded steps: the base of the defect register and of all fleet analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermaudit.functions.grading import GRADE_COLUMNS, WORK_COLUMNS, grade_stages
from thermaudit.functions.text import equipment_class
from thermaudit.operators.versions import combine_versions, latest_versions, versions_by_key
from thermaudit.sources.parted import PartedTable, key_range
from thermaudit.sources.tables import InspectionTables

# Reading columns of a step, in the order the tables declare them.
STEP_COLUMNS = (
    "id",
    "inspection_id",
    "defect_id",
    "defect_type_id",
    "sticker_type_id",
    "unit_name",
    "is_sticker_present",
    "t_sticker",
    "is_test_ready",
    "is_attention_required",
    "t_environment",
    "t_similar_unit",
    "t_observed",
    "measured_current",
    "nominal_current",
    "updated_at",
)


def current_steps(tables: InspectionTables) -> DataFrame:
    """The current version of every inspection step (greatest `updated_at` per id)."""
    return latest_versions(tables.steps)


def merge_steps(steps: DataFrame, target: str) -> DataFrame:
    """Merges delivered step rows into the current-state table in `target` and returns the
    table: the latest version of every step, and how many versions were delivered.

    Rows may come in any order and any number of deliveries: an older version never replaces
    a newer one, and delivering rows again changes nothing.
    """
    new = versions_by_key(steps.select(*STEP_COLUMNS))
    table = PartedTable(steps.sparkSession, target, new.schema)
    table.merge(new, key_range("id"), combine_versions)
    return table.read().select(*STEP_COLUMNS, F.size("versions").alias("version_count"))


def with_limits(steps: DataFrame, tables: InspectionTables, how: str = "inner") -> DataFrame:
    """Adds t_max, t_excess, defect_type_name and defect_type_short_name by defect type."""
    limits = tables.lookup("defect_type").select(
        F.col("id").alias("defect_type_id"),
        F.col("name").alias("defect_type_name"),
        F.col("short_name").alias("defect_type_short_name"),
        "t_max",
        "t_excess",
    )
    return steps.join(limits, "defect_type_id", how)


def add_grades(df: DataFrame, t_excess_scale: Column | None = None) -> DataFrame:
    """Adds the grade columns to a frame of step readings with t_max and t_excess."""
    for stage in grade_stages(t_excess_scale):
        df = df.withColumns(stage)
    return df.drop(*WORK_COLUMNS)


STEP_GRADE_COLUMNS = ("step_id", "t_max", "t_excess", *GRADE_COLUMNS)


def step_grades(tables: InspectionTables) -> DataFrame:
    """Grade of every current step; limits are NULL when its defect type is unknown."""
    graded = add_grades(with_limits(current_steps(tables), tables, "left"))
    return graded.withColumnRenamed("id", "step_id").select(*STEP_GRADE_COLUMNS)


def visits(tables: InspectionTables, inspections: DataFrame | None = None,
           equipment: DataFrame | None = None) -> DataFrame:
    """Inspections joined to their equipment (inspections of unknown equipment drop)."""
    insp = tables.inspection if inspections is None else inspections
    equip = tables.equipment if equipment is None else equipment
    return insp.select(
        F.col("id").alias("inspection_id"), "equipment_id", "inspector_id", "started_at", "synced_at"
    ).join(
        equip.select(
            F.col("id").alias("equipment_id"),
            F.col("name").alias("equipment_name"),
            "plant_name",
            "facility_name",
            "equipment_path",
            "equipment_type_name",
            "is_container",
        ),
        "equipment_id",
    )


def registered(steps: DataFrame, tables: InspectionTables) -> DataFrame:
    """Steps whose defect is registered in equipment_defect (an existence test)."""
    return steps.join(
        tables.equipment_defect.select(F.col("id").alias("defect_id")), "defect_id", "left_semi"
    )


def registered_defects(tables: InspectionTables) -> DataFrame:
    """The registered defects, each once. Steps joined to them meet them at that point of a plan,
    whereas the planner moves an existence test before earlier joins, where there are more rows."""
    return tables.equipment_defect.select(F.col("id").alias("defect_id")).distinct()


def steps_in_context(tables: InspectionTables, steps: DataFrame | None = None,
                     visit_rows: DataFrame | None = None) -> DataFrame:
    """Current steps with their inspection and equipment (both must exist)."""
    steps = current_steps(tables) if steps is None else steps
    v = visits(tables) if visit_rows is None else visit_rows
    return steps.join(v, "inspection_id")


def graded_fleet_rows(tables: InspectionTables, steps: DataFrame | None = None,
                      visit_rows: DataFrame | None = None,
                      t_excess_scale: Column | None = None, all_registered: bool = False) -> DataFrame:
    """Graded current steps with inspection, equipment, registered defect and known type.

    All step, inspection, equipment and limit columns are kept, with `step_id` for the
    step id and `is_panel` for the motor/panel class. `all_registered` says that the given
    steps were already reduced to those of registered defects.
    """
    steps = current_steps(tables) if steps is None else steps
    # Inspections first: for one plant and period they are few, and the planner can
    # then broadcast them instead of shuffling every step.
    base = steps_in_context(tables, steps, visit_rows)
    base = with_limits(base if all_registered else registered(base, tables), tables, "inner")
    return add_grades(base, t_excess_scale).withColumnRenamed("id", "step_id").withColumn(
        "is_panel", equipment_class(F.col("equipment_type_name"))
    )


FLEET_COLUMNS = (
    "step_id",
    "inspection_id",
    "equipment_id",
    "defect_id",
    "defect_type_id",
    "inspector_id",
    "plant_name",
    "facility_name",
    "equipment_type_name",
    "is_panel",
    "started_at",
    "unit_name",
    "load_factor_range",
    "t_observed_excess",
    "criticality_sticker_numeric",
    "criticality_load_numeric",
    "criticality_numeric",
    "criticality",
    "t_over_max_excess",
)


def fleet_graded_steps(tables: InspectionTables) -> DataFrame:
    """Fleet-wide graded register: every current, fully referenced step with its grade."""
    return graded_fleet_rows(tables).select(*FLEET_COLUMNS)


# DuckDB reference: the current version of every step.
CURRENT_STEPS_SQL = """
SELECT * FROM inspection_step
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
"""

# DuckDB reference: grade columns over {source}, rows holding step readings with
# t_max and t_excess. Helper columns (_pm, _m2, ...) are left in and dropped by callers.
GRADED_SQL = """
SELECT g.*,
  greatest(t_sticker_excess, t_thermal_excess, 0.0) AS t_over_max_excess,
  least(criticality_sticker_numeric, criticality_load_numeric) AS criticality_numeric,
  CASE least(criticality_sticker_numeric, criticality_load_numeric)
    WHEN 1 THEN 'CRITICAL' WHEN 2 THEN 'EMERGENCY' ELSE 'DEVELOPING' END AS criticality
FROM (
  SELECT b.*,
    CASE WHEN _sticker_hit THEN 2 ELSE 3 END AS criticality_sticker_numeric,
    CASE
      WHEN load_factor_range = 'LOW' AND t_observed_excess > 10 THEN 1
      WHEN load_factor_range = 'MEDIUM' AND t_similar_unit IS NOT NULL AND _half_num >= 0 THEN 2
      WHEN load_factor_range = 'MEDIUM' AND t_similar_unit IS NULL AND _fallback_num > 0 THEN 1
      WHEN load_factor_range = 'HIGH' AND _high_num > _m2 * 30 THEN 1
      WHEN load_factor_range = 'HIGH' AND _high_num >= 0 THEN 2
      WHEN load_factor_range = 'OVERLOAD' AND _over_x > 30 THEN 1
      WHEN load_factor_range = 'OVERLOAD' AND _over_x >= 0 THEN 2
      ELSE 3 END AS criticality_load_numeric,
    CASE WHEN _sticker_hit THEN
      CASE WHEN t_sticker_min < CAST(1000000000000000 AS DECIMAL(38,0))
        THEN CAST(CAST(t_sticker_min AS DECIMAL(17,0)) - t_max AS DOUBLE)
        ELSE CAST(t_sticker_min AS DOUBLE) - CAST(t_max AS DOUBLE) END
      ELSE 0.0 END AS t_sticker_excess,
    CASE
      WHEN load_factor_range = 'LOW' AND t_observed_excess > 10 THEN CAST(t_observed_excess - 10 AS DOUBLE)
      WHEN load_factor_range = 'MEDIUM' AND t_similar_unit IS NOT NULL AND _half_num >= 0
        THEN CAST(_half_num AS DOUBLE) / CAST(_m2 * 4 AS DOUBLE)
      WHEN load_factor_range = 'MEDIUM' AND t_similar_unit IS NULL AND _fallback_num > 0
        THEN CAST(_fallback_num AS DOUBLE) / 36.0
      WHEN load_factor_range = 'HIGH' AND _high_num > 0 THEN CAST(_high_num AS DOUBLE) / CAST(_m2 AS DOUBLE)
      WHEN load_factor_range = 'OVERLOAD' AND _over_x > 0 THEN CAST(_over_x AS DOUBLE)
      ELSE 0.0 END AS t_thermal_excess
  FROM (
    SELECT a.*,
      CASE WHEN _lk THEN CAST(measured_current AS DOUBLE) / CAST(nominal_current AS DOUBLE) END AS load_factor,
      CASE WHEN NOT coalesce(_lk, false) THEN 'OVERLOAD'
           WHEN _pm * 10 < _pn * 3 THEN 'LOW'
           WHEN _pm * 10 < _pn * 6 THEN 'MEDIUM'
           WHEN _pm <= _pn THEN 'HIGH'
           ELSE 'OVERLOAD' END AS load_factor_range,
      CASE WHEN _lk THEN CAST(t_observed_excess * nominal_current * nominal_current AS DOUBLE)
                         / CAST(_m2 AS DOUBLE) END AS t_observed_excess_100,
      CASE WHEN _lk THEN CAST((t_observed - t_similar_unit) * nominal_current * nominal_current AS DOUBLE)
                         / CAST(_m2 * 4 AS DOUBLE) END AS t_observed_excess_50,
      CAST(t_observed_excess * 100 AS DOUBLE) / 36.0 AS t_observed_excess_medium_fallback,
      (t_observed - t_similar_unit) * nominal_current * nominal_current - _m2 * 120 AS _half_num,
      t_observed_excess * 100 - {t_excess} * 36 AS _fallback_num,
      t_observed_excess * nominal_current * nominal_current - {t_excess} * _m2 AS _high_num,
      t_observed_excess - {t_excess} AS _over_x,
      t_sticker_min >= CAST(ceil(t_max) AS DECIMAL(38,0)) AS _sticker_hit
    FROM (
      SELECT src.*,
        t_observed - t_environment AS t_observed_excess,
        TRY_CAST(regexp_extract(t_sticker, '[0-9]+') AS DECIMAL(38,0)) AS t_sticker_min,
        (measured_current <> 0 AND nominal_current <> 0) AS _lk,
        CASE WHEN nominal_current < 0 THEN -measured_current ELSE measured_current END AS _pm,
        abs(nominal_current) AS _pn,
        measured_current * measured_current AS _m2
      FROM ({source}) src
    ) a
  ) b
) g
"""

# DuckDB reference for step_grades.
STEP_GRADES_SQL = (
    "SELECT id AS step_id, t_max, t_excess, load_factor, load_factor_range, t_observed_excess, "
    "t_sticker_min, t_observed_excess_100, t_observed_excess_50, t_observed_excess_medium_fallback, "
    "criticality_sticker_numeric, criticality_load_numeric, t_sticker_excess, t_thermal_excess, "
    "t_over_max_excess, criticality_numeric, criticality FROM ("
    + GRADED_SQL.format(
        source="SELECT s.*, dt.t_max, dt.t_excess FROM (" + CURRENT_STEPS_SQL + ") s "
        "LEFT JOIN defect_type dt ON s.defect_type_id = dt.id",
        t_excess="t_excess",
    )
    + ") q"
)

# DuckDB reference: current steps with inspection, equipment, registered defect and
# known type (step id as id), before grading.
FLEET_SOURCE_SQL = """
SELECT s.*, dt.name AS defect_type_name, dt.short_name AS defect_type_short_name, dt.t_max, dt.t_excess,
       i.equipment_id, i.inspector_id, i.started_at, i.synced_at,
       e.name AS equipment_name, e.plant_name, e.facility_name, e.equipment_path, e.equipment_type_name,
       e.is_container,
       CASE WHEN e.equipment_type_name LIKE '%двигатель%' THEN 'MOTOR' ELSE 'PANEL' END AS is_panel
FROM ({current}) s
JOIN inspection i ON s.inspection_id = i.id
JOIN equipment_detailed_view e ON i.equipment_id = e.id
JOIN defect_type dt ON s.defect_type_id = dt.id
WHERE s.defect_id IN (SELECT id FROM equipment_defect)
""".replace("{current}", CURRENT_STEPS_SQL)

# DuckDB reference: graded fleet rows, all columns kept (step id as id).
FLEET_ROWS_SQL = GRADED_SQL.format(source=FLEET_SOURCE_SQL, t_excess="t_excess")

# DuckDB reference for fleet_graded_steps.
FLEET_GRADED_STEPS_SQL = (
    "SELECT id AS step_id, inspection_id, equipment_id, defect_id, defect_type_id, inspector_id, "
    "plant_name, facility_name, equipment_type_name, is_panel, started_at, unit_name, load_factor_range, "
    "t_observed_excess, criticality_sticker_numeric, criticality_load_numeric, criticality_numeric, "
    "criticality, t_over_max_excess FROM (" + FLEET_ROWS_SQL + ") q"
)

# DuckDB reference for step_current_state.
STEP_CURRENT_STATE_SQL = (
    "SELECT c.*, CAST(n.version_count AS INTEGER) AS version_count FROM (" + CURRENT_STEPS_SQL + ") c "
    "JOIN (SELECT id, count(DISTINCT updated_at) AS version_count FROM inspection_step GROUP BY id) n "
    "USING (id)"
)
