"""Coverage: what was inspected, where and when.

The protocol's coverage summary adds the control points and stickers of every
inspected non-container node once per inspection (two visits count twice) and lists
them per facility and folder. Its period ends at 00:00 of the last day, unlike the
register's, which runs to the next midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermaudit.functions.text import folder_name
from thermaudit.operators.ordering import number_rows
from thermaudit.plans.params import day_start, register_window, summary_window
from thermaudit.sources.tables import InspectionTables


def plant_list(tables: InspectionTables) -> DataFrame:
    """Plants a protocol may be requested for: not deleted (NULL counts as deleted)."""
    plants = tables.plant.filter(F.col("is_deleted") == F.lit(False))
    # The plant table is a fixed-size lookup, so one ordered window over it is cheap.
    w = Window.orderBy(F.col("name").asc_nulls_last(), F.col("id").asc_nulls_last())
    return plants.select("name", F.row_number().over(w).cast("long").alias("row_no"))


def _leaf_visits(tables: InspectionTables, window, plant: str | None = None) -> DataFrame:
    insp = tables.inspection.filter(window(F.col("started_at"))).select("equipment_id")
    equip = tables.equipment.filter(F.col("is_container") == F.lit(False))
    if plant is not None:
        equip = equip.filter(F.col("plant_name") == F.lit(plant))
    equip = equip.select(
        F.col("id").alias("equipment_id"),
        "plant_name",
        "facility_name",
        folder_name(F.col("equipment_path"), F.col("name")).alias("full_folder_name"),
        "total_point_count",
        "total_sticker_count",
    )
    return insp.join(equip, "equipment_id")


def summary_rows(tables: InspectionTables, plant: str, start, end) -> DataFrame:
    """Unnumbered coverage summary of one plant and period."""
    rows = _leaf_visits(tables, lambda c: summary_window(c, start, end), plant)
    return rows.groupBy("facility_name", "full_folder_name").agg(
        F.sum("total_point_count").alias("total_point_count"),
        F.sum("total_sticker_count").alias("total_sticker_count"),
    )


def inspection_summary(tables: InspectionTables, plant: str, start, end) -> DataFrame:
    """Control points and stickers per facility and folder, numbered for listing."""
    return number_rows(summary_rows(tables, plant, start, end), ["facility_name", "full_folder_name"])


def summary_listing(tables: InspectionTables, plant: str, start, end) -> DataFrame:
    """The summary with `facility_header` marking rows where the facility changes.

    The row before the first counts as facility '', so a leading '' facility gets no
    header while a leading NULL one does.
    """
    summary = inspection_summary(tables, plant, start, end)
    prev = summary.select((F.col("row_no") + 1).alias("row_no"), F.col("facility_name").alias("_prev"))
    out = summary.join(prev, "row_no", "left")
    previous = F.when(F.col("row_no") == 1, F.lit("")).otherwise(F.col("_prev"))
    return out.select(
        "facility_name",
        "full_folder_name",
        "total_point_count",
        "total_sticker_count",
        "row_no",
        (~F.col("facility_name").eqNullSafe(previous)).alias("facility_header"),
    )


def inspection_dates(tables: InspectionTables, plant: str, start, end) -> DataFrame:
    """Distinct days with an inspection of the plant in [start 00:00, end 00:00]."""
    insp = tables.inspection.filter(summary_window(F.col("started_at"), start, end))
    equip = tables.equipment.filter(F.col("plant_name") == F.lit(plant)).select(F.col("id").alias("equipment_id"))
    return insp.join(equip, "equipment_id", "left_semi").select(
        F.to_date("started_at").alias("inspection_date")
    ).distinct()


def coverage_rollup(tables: InspectionTables, start, end) -> DataFrame:
    """Summary counts of every plant at folder, facility, plant and total level."""
    rows = _leaf_visits(tables, lambda c: summary_window(c, start, end))
    agg = rows.rollup("plant_name", "facility_name", "full_folder_name").agg(
        F.sum("total_point_count").alias("total_point_count"),
        F.sum("total_sticker_count").alias("total_sticker_count"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("folder"))
        .when(F.col("_gid") == 1, F.lit("facility"))
        .when(F.col("_gid") == 3, F.lit("plant"))
        .otherwise(F.lit("total"))
    )
    # A period without inspections still has its total: no counts in any row.
    nothing = tables.spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in agg.schema if f.name != "_gid"], F.lit(7).cast(agg.schema["_gid"].dataType).alias("_gid"))
    agg = agg.unionByName(nothing).groupBy("plant_name", "facility_name", "full_folder_name", "_gid").agg(
        F.max("total_point_count").alias("total_point_count"), F.max("total_sticker_count").alias("total_sticker_count")
    )
    return agg.select(
        level.alias("level"),
        "plant_name",
        "facility_name",
        "full_folder_name",
        "total_point_count",
        "total_sticker_count",
    )


def uninspected_equipment(tables: InspectionTables, plant: str, start, end) -> DataFrame:
    """Leaf equipment of the plant with no inspection in the register period."""
    candidates = tables.equipment.filter(
        (F.col("plant_name") == F.lit(plant)) & (F.col("is_container") == F.lit(False))
    ).select(
        F.col("id").alias("equipment_id"), "name", "facility_name", "equipment_path", "total_point_count"
    )
    visited = tables.inspection.filter(register_window(F.col("started_at"), start, end)).select("equipment_id")
    gaps = candidates.join(visited, "equipment_id", "left_anti")
    earlier = (
        tables.inspection.filter(F.col("started_at") < day_start(start))
        .join(gaps.select("equipment_id"), "equipment_id", "left_semi")
        .groupBy("equipment_id")
        .agg(F.max("started_at").alias("last_inspected_at"))
    )
    return gaps.join(earlier, "equipment_id", "left").select(
        "equipment_id", "name", "facility_name", "equipment_path", "total_point_count", "last_inspected_at"
    )


def coverage_by_facility(tables: InspectionTables) -> DataFrame:
    """Share of leaf equipment inspected per plant, facility and calendar quarter."""
    leaf = tables.equipment.filter(
        (F.col("is_container") == F.lit(False)) & F.col("plant_name").isNotNull()
    ).select(F.col("id").alias("equipment_id"), "plant_name", "facility_name")
    totals = leaf.groupBy("plant_name", "facility_name").agg(F.count(F.lit(1)).alias("total"))
    quarters = (
        tables.inspection.filter(F.col("started_at").isNotNull())
        .select("equipment_id", F.trunc(F.to_date("started_at"), "quarter").alias("quarter"))
        .join(leaf, "equipment_id")
        .groupBy("plant_name", "facility_name", "quarter")
        .agg(F.count_distinct("equipment_id").alias("inspected"))
    )
    joined = quarters.join(
        totals,
        quarters["plant_name"].eqNullSafe(totals["plant_name"])
        & quarters["facility_name"].eqNullSafe(totals["facility_name"]),
    )
    return joined.select(
        quarters["plant_name"],
        quarters["facility_name"],
        "quarter",
        "total",
        "inspected",
        (F.col("inspected") / F.col("total")).alias("share"),
    )


_FOLDER_SQL = "replace(replace(e.equipment_path, ' > ' || e.name, ''), ' >', ' -')"

# DuckDB reference: plant_list.
PLANT_LIST_SQL = """
SELECT name, row_number() OVER (ORDER BY name NULLS LAST, id NULLS LAST) AS row_no
FROM plant WHERE is_deleted = false
"""

# DuckDB reference: unnumbered summary rows for $plant, $start, $end.
_SUMMARY_ROWS_SQL = f"""
SELECT e.facility_name, {_FOLDER_SQL} AS full_folder_name,
       sum(e.total_point_count)::BIGINT AS total_point_count,
       sum(e.total_sticker_count)::BIGINT AS total_sticker_count
FROM inspection i JOIN equipment_detailed_view e ON i.equipment_id = e.id
WHERE e.is_container = false
  AND i.started_at BETWEEN CAST($start AS TIMESTAMP) AND CAST($end AS TIMESTAMP)
  AND e.plant_name = $plant
GROUP BY 1, 2
"""

# DuckDB reference: inspection_summary.
INSPECTION_SUMMARY_SQL = f"""
SELECT *, row_number() OVER (ORDER BY facility_name NULLS LAST, full_folder_name NULLS LAST) AS row_no
FROM ({_SUMMARY_ROWS_SQL}) s
"""

# DuckDB reference: summary_listing.
SUMMARY_LISTING_SQL = f"""
SELECT facility_name, full_folder_name, total_point_count, total_sticker_count, row_no,
       facility_name IS DISTINCT FROM coalesce(lag(facility_name) OVER (ORDER BY row_no),
                                               CASE WHEN row_no = 1 THEN '' END) AS facility_header
FROM ({INSPECTION_SUMMARY_SQL}) s
"""

# DuckDB reference: inspection_dates.
INSPECTION_DATES_SQL = """
SELECT DISTINCT CAST(i.started_at AS DATE) AS inspection_date
FROM inspection i JOIN equipment_detailed_view e ON i.equipment_id = e.id
WHERE i.started_at BETWEEN CAST($start AS TIMESTAMP) AND CAST($end AS TIMESTAMP)
  AND e.plant_name = $plant
"""

# DuckDB reference: coverage_rollup.
COVERAGE_ROLLUP_SQL = f"""
SELECT CASE grouping(plant_name, facility_name, full_folder_name)
         WHEN 0 THEN 'folder' WHEN 1 THEN 'facility' WHEN 3 THEN 'plant' ELSE 'total' END AS level,
       plant_name, facility_name, full_folder_name,
       sum(total_point_count)::BIGINT AS total_point_count, sum(total_sticker_count)::BIGINT AS total_sticker_count
FROM (
  SELECT e.plant_name, e.facility_name, {_FOLDER_SQL} AS full_folder_name, e.total_point_count, e.total_sticker_count
  FROM inspection i JOIN equipment_detailed_view e ON i.equipment_id = e.id
  WHERE e.is_container = false
    AND i.started_at BETWEEN CAST($start AS TIMESTAMP) AND CAST($end AS TIMESTAMP)
) r
GROUP BY ROLLUP (plant_name, facility_name, full_folder_name)
"""

# DuckDB reference: uninspected_equipment.
UNINSPECTED_EQUIPMENT_SQL = """
SELECT e.id AS equipment_id, e.name, e.facility_name, e.equipment_path, e.total_point_count,
       (SELECT max(i.started_at) FROM inspection i
         WHERE i.equipment_id = e.id AND i.started_at < CAST($start AS TIMESTAMP)) AS last_inspected_at
FROM equipment_detailed_view e
WHERE e.plant_name = $plant AND e.is_container = false
  AND NOT EXISTS (SELECT 1 FROM inspection i WHERE i.equipment_id = e.id
                  AND i.started_at BETWEEN CAST($start AS TIMESTAMP) AND CAST($end AS TIMESTAMP) + INTERVAL 1 DAY)
"""

# DuckDB reference: coverage_by_facility.
COVERAGE_BY_FACILITY_SQL = """
WITH leaf AS (
  SELECT id, plant_name, facility_name FROM equipment_detailed_view
  WHERE is_container = false AND plant_name IS NOT NULL
), totals AS (
  SELECT plant_name, facility_name, count(*) AS total FROM leaf GROUP BY 1, 2
), q AS (
  SELECT l.plant_name, l.facility_name, CAST(date_trunc('quarter', i.started_at) AS DATE) AS quarter,
         count(DISTINCT l.id) AS inspected
  FROM inspection i JOIN leaf l ON i.equipment_id = l.id
  WHERE i.started_at IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT q.plant_name, q.facility_name, q.quarter, t.total, q.inspected, q.inspected / t.total AS share
FROM q JOIN totals t ON q.plant_name IS NOT DISTINCT FROM t.plant_name
                    AND q.facility_name IS NOT DISTINCT FROM t.facility_name
"""
