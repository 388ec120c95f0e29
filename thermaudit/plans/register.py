"""Defect register of a thermal-inspection protocol, in its two layouts.

For one plant and period: every current step of an inspection in the period, on
equipment of the plant, with a registered defect and a known contact type, graded,
joined to its sticker model, inspector and photos, and listed worst first. The pdf
layout keeps steps without a sticker model and sorts motors before panels within a
class; the docx layout requires a known sticker model, adds the type's short name and
the attention flag, and does not sort by motor/panel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermaudit.functions.text import full_equipment_name
from thermaudit.operators.images import step_photo_arrays
from thermaudit.operators.ordering import number_rows
from thermaudit.operators.versions import latest_versions
from thermaudit.plans.grades import (
    CURRENT_STEPS_SQL,
    GRADED_SQL,
    graded_fleet_rows,
    visits,
)
from thermaudit.plans.params import register_window
from thermaudit.sources.tables import InspectionTables, counted_side

PDF, DOCX = "pdf", "docx"

REGISTER_COLUMNS = (
    "step_id",
    "row_no",
    "full_equipment_name",
    "defect_type_name",
    "unit_name",
    "visual_image_ids",
    "thermal_image_ids",
    "is_sticker_present",
    "sticker_name",
    "t_sticker",
    "is_test_ready",
    "t_environment",
    "t_similar_unit",
    "t_observed",
    "t_max",
    "t_excess",
    "measured_current",
    "nominal_current",
    "equipment_type_name",
    "is_panel",
    "full_name",
    "load_factor",
    "load_factor_range",
    "t_observed_excess",
    "t_sticker_min",
    "t_observed_excess_100",
    "t_observed_excess_50",
    "t_observed_excess_medium_fallback",
    "criticality_sticker_numeric",
    "criticality_load_numeric",
    "t_sticker_excess",
    "t_thermal_excess",
    "t_over_max_excess",
    "criticality_numeric",
    "criticality",
    "criticality_sort",
)
DOCX_EXTRA_COLUMNS = ("defect_type_short_name", "is_attention_required")


def register_columns(variant: str = PDF) -> tuple[str, ...]:
    return REGISTER_COLUMNS + (DOCX_EXTRA_COLUMNS if variant == DOCX else ())


def sort_columns(variant: str = PDF) -> tuple[str, ...]:
    """Order of register rows: worst class first, then motor/panel (pdf only), equipment,
    contact type and unit name, then step id."""
    kind = ("is_panel",) if variant == PDF else ()
    return ("criticality_sort", *kind, "full_equipment_name", "defect_type_name", "unit_name", "step_id")


def sort_keys(variant: str = PDF) -> list[Column]:
    """The sort columns in code-point order with NULLs last."""
    return [F.col(c).asc_nulls_last() for c in sort_columns(variant)]


def with_photos(steps: DataFrame, tables: InspectionTables, wanted: DataFrame) -> DataFrame:
    """Adds the photos of current steps, found among those of the `wanted` ones.

    Current versions lie by step id already, as photos do: joined here, neither side moves again.
    """
    photos = step_photo_arrays(tables.links, tables.image, wanted).withColumnRenamed("step_id", "id")
    return steps.join(photos, "id", "left")


def with_names(rows: DataFrame, tables: InspectionTables, variant: str = PDF) -> DataFrame:
    """Adds the names of sticker model and inspector."""
    stickers = tables.lookup("sticker_type").select(
        F.col("id").alias("sticker_type_id"), F.col("name").alias("sticker_name")
    )
    inspectors = tables.lookup("inspector").select(F.col("id").alias("inspector_id"), "full_name")
    rows = rows.join(stickers, "sticker_type_id", "inner" if variant == DOCX else "left")
    return rows.join(inspectors, "inspector_id", "left")


def with_derived_keys(graded: DataFrame) -> DataFrame:
    """Adds the sort columns that are derived from others."""
    return graded.withColumns(
        {
            "full_equipment_name": full_equipment_name(F.col("facility_name"), F.col("equipment_path")),
            "criticality_sort": F.col("criticality_numeric"),
        }
    )


def enrich_register_rows(graded: DataFrame, tables: InspectionTables, variant: str = PDF) -> DataFrame:
    """Adds sticker name, inspector and the register's derived columns to graded rows."""
    return with_derived_keys(with_names(graded, tables, variant))


def severity_filter(include_developing) -> Column:
    """CRITICAL and EMERGENCY always; DEVELOPING when the flag is true (NULL is false)."""
    flag = include_developing if isinstance(include_developing, Column) else F.lit(bool(include_developing))
    return (F.col("criticality_numeric") <= 2) | F.coalesce(flag, F.lit(False))


def selected_visits(tables: InspectionTables, plant: str, start, end) -> DataFrame:
    """Inspections of the plant's equipment in the register period."""
    inspections = tables.inspection.filter(register_window(F.col("started_at"), start, end))
    return visits(tables, inspections, tables.equipment.filter(F.col("plant_name") == F.lit(plant)))


def register_rows(tables: InspectionTables, plant: str, start, end, include_developing=False,
                  variant: str = PDF, steps: DataFrame | None = None, photos: bool = True) -> DataFrame:
    """Unnumbered register rows of one plant and period (all columns kept)."""
    v = counted_side(selected_visits(tables, plant, start, end))
    wanted = candidate_steps(tables, v)
    steps = latest_versions(steps_of(tables, wanted)) if steps is None else steps
    if photos:
        steps = with_photos(steps, tables, wanted)
    graded = graded_fleet_rows(tables, steps, v)
    graded = graded.filter(severity_filter(include_developing))
    return enrich_register_rows(graded, tables, variant)


def candidate_steps(tables: InspectionTables, visit_rows: DataFrame) -> DataFrame:
    """Ids of the steps with any delivered version in the given visits, found from two
    columns of the step table, so that only they are graded and joined to photos."""
    found = tables.steps.select(F.col("id").alias("step_id"), "inspection_id").join(
        visit_rows.select("inspection_id"), "inspection_id", "left_semi"
    )
    return counted_side(found.select("step_id").distinct())


def steps_of(tables: InspectionTables, wanted: DataFrame) -> DataFrame:
    """All delivered versions of the wanted steps: a correction may have moved a step to
    another inspection, so the latest version has to be chosen among all of them."""
    return tables.steps.join(wanted.select(F.col("step_id").alias("id")), "id", "left_semi")


def defect_register(tables: InspectionTables, plant: str, start, end, include_developing=False,
                    variant: str = PDF, columns: Sequence[str] | None = None) -> DataFrame:
    """The numbered defect register of one plant and period (pdf or docx layout).

    With `columns`, only those are produced: photos are looked up and rows are sorted and
    numbered only if they are asked for.
    """
    columns = columns or register_columns(variant)
    photos = not {"visual_image_ids", "thermal_image_ids"}.isdisjoint(columns)
    rows = register_rows(tables, plant, start, end, include_developing, variant, photos=photos)
    if "row_no" not in columns:
        return rows.select(*columns)
    needed = dict.fromkeys([*columns, *sort_columns(variant)])
    return number_rows(rows.select(*[c for c in needed if c != "row_no"]), sort_keys(variant)).select(*columns)


def defect_register_docx(tables: InspectionTables, plant: str, start, end,
                         include_developing=False) -> DataFrame:
    """The docx layout of the defect register."""
    return defect_register(tables, plant, start, end, include_developing, DOCX)


# DuckDB reference: register rows (unnumbered, all columns) for $plant, $start, $end,
# $include_developing, with the sticker join given by {sticker_join}.
_REGISTER_ROWS_SQL = """
WITH src AS (
  SELECT s.*, dt.name AS defect_type_name, dt.short_name AS defect_type_short_name, dt.t_max, dt.t_excess,
         i.inspector_id, e.facility_name, e.equipment_path, e.equipment_type_name,
         CASE WHEN e.equipment_type_name LIKE '%двигатель%' THEN 'MOTOR' ELSE 'PANEL' END AS is_panel
  FROM (CURRENT_STEPS) s
  JOIN inspection i ON s.inspection_id = i.id
  JOIN equipment_detailed_view e ON i.equipment_id = e.id
  JOIN defect_type dt ON s.defect_type_id = dt.id
  WHERE s.defect_id IN (SELECT id FROM equipment_defect)
    AND i.started_at BETWEEN CAST($start AS TIMESTAMP) AND CAST($end AS TIMESTAMP) + INTERVAL 1 DAY
    AND e.plant_name = $plant
),
graded AS (GRADED),
photos AS (
  SELECT l.inspection_step_id AS step_id,
         list_sort(list(CAST(l.image_id AS VARCHAR) || '.jpg') FILTER (WHERE im.image_type = 'VISUAL')) AS visual_image_ids,
         list_sort(list(CAST(l.image_id AS VARCHAR) || '.jpg') FILTER (WHERE im.image_type = 'THERMAL')) AS thermal_image_ids
  FROM inspection_image_link l JOIN image im ON l.image_id = im.id
  WHERE im.original_file_name NOT LIKE '%CCD%' AND im.image_type IN ('VISUAL', 'THERMAL')
  GROUP BY l.inspection_step_id
)
SELECT g.id AS step_id, g.facility_name || ' > ' || g.equipment_path AS full_equipment_name,
       g.*, st.name AS sticker_name, ins.full_name, p.visual_image_ids, p.thermal_image_ids,
       g.criticality_numeric AS criticality_sort
FROM graded g
{sticker_join} sticker_type st ON g.sticker_type_id = st.id
LEFT JOIN inspector ins ON g.inspector_id = ins.id
LEFT JOIN photos p ON p.step_id = g.id
WHERE g.criticality_numeric <= 2 OR coalesce($include_developing, false)
""".replace("CURRENT_STEPS", CURRENT_STEPS_SQL).replace(
    "GRADED", GRADED_SQL.format(source="SELECT * FROM src", t_excess="t_excess")
)

_PDF_COLUMNS = ", ".join(c for c in REGISTER_COLUMNS if c != "row_no")

# DuckDB reference for defect_register (pdf layout).
DEFECT_REGISTER_SQL = (
    "SELECT step_id, row_number() OVER (ORDER BY criticality_sort, is_panel NULLS LAST, "
    "full_equipment_name NULLS LAST, defect_type_name NULLS LAST, unit_name NULLS LAST, step_id) AS row_no, "
    + ", ".join(c for c in REGISTER_COLUMNS if c not in ("step_id", "row_no"))
    + " FROM ("
    + _REGISTER_ROWS_SQL.replace("{sticker_join}", "LEFT JOIN")
    + ") r"
)

# DuckDB reference for defect_register_docx.
DEFECT_REGISTER_DOCX_SQL = (
    "SELECT step_id, row_number() OVER (ORDER BY criticality_sort, "
    "full_equipment_name NULLS LAST, defect_type_name NULLS LAST, unit_name NULLS LAST, step_id) AS row_no, "
    + ", ".join(c for c in REGISTER_COLUMNS + DOCX_EXTRA_COLUMNS if c not in ("step_id", "row_no"))
    + " FROM ("
    + _REGISTER_ROWS_SQL.replace("{sticker_join}", "JOIN")
    + ") r"
)
