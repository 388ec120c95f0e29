"""Protocols: request validation, many protocols in one job, headers and late data.

A report request names a plant, a period, a protocol number and optional flags and
camera details. All valid requests are produced together: steps are graded once and
then joined to the (small, counted) request table on plant and period, so a step in
overlapping requests appears once per request, and every key carries `report_id`.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermaudit.functions.text import folder_name
from thermaudit.operators.ordering import number_rows
from thermaudit.operators.versions import latest_versions, version_spans
from thermaudit.plans.coverage import (
    INSPECTION_DATES_SQL,
    INSPECTION_SUMMARY_SQL,
    inspection_dates,
    inspection_summary,
    plant_list,
)
from thermaudit.plans.grades import CURRENT_STEPS_SQL, GRADED_SQL, add_grades, graded_fleet_rows, registered_defects, visits, with_limits
from thermaudit.plans.params import as_date, as_moment, moment_literal
from thermaudit.plans.register import (
    DEFECT_REGISTER_SQL,
    REGISTER_COLUMNS,
    defect_register,
    enrich_register_rows,
    severity_filter,
    sort_columns,
    sort_keys,
    with_photos,
)
from thermaudit.sources.schemas import REPORT_REQUEST
from thermaudit.sources.tables import InspectionTables, counted_side

DEVICE_FIELDS = (
    "thermal_device_type",
    "thermal_device_serial",
    "thermal_device_certificate",
    "thermal_device_certificate_valid_until",
)

# Reasons a request cannot be produced, in the order they are listed.
REJECT_REASONS = (
    "missing_plant",
    "missing_period_start",
    "missing_period_end",
    "missing_protocol_number",
    "unknown_plant",
)


def checked_requests(tables: InspectionTables) -> DataFrame:
    """Distinct requests with `reasons`, the checks each one fails (empty when valid)."""
    req = tables.lookup("report_request").distinct()
    known = F.broadcast(plant_list(tables).select(F.col("name").alias("_known")).distinct())
    req = req.join(known, req["plant_name"] == known["_known"], "left")
    plant, number = F.col("plant_name"), F.col("protocol_number")
    checks = [
        F.when(plant.isNull(), F.lit("missing_plant")),
        F.when(F.col("period_start").isNull(), F.lit("missing_period_start")),
        F.when(F.col("period_end").isNull(), F.lit("missing_period_end")),
        F.when(number.isNull() | (number == F.lit("")), F.lit("missing_protocol_number")),
        F.when(plant.isNotNull() & F.col("_known").isNull(), F.lit("unknown_plant")),
    ]
    return req.withColumn("reasons", F.array_compact(F.array(*checks))).drop("_known")


def request_rejects(tables: InspectionTables) -> DataFrame:
    """Requests that cannot be produced, with the reasons in a fixed order."""
    return checked_requests(tables).filter(F.size("reasons") > 0).select("report_id", "reasons")


def valid_requests(tables: InspectionTables, device_defaults: Mapping | None = None) -> DataFrame:
    """Requests passing every check; NULL flags become false and NULL camera fields
    take the configured defaults."""
    defaults = dict(device_defaults or {})
    req = checked_requests(tables).filter(F.size("reasons") == 0).drop("reasons")
    filled = {
        "include_developing": F.coalesce(F.col("include_developing"), F.lit(False)),
        "debug": F.coalesce(F.col("debug"), F.lit(False)),
    }
    for name in DEVICE_FIELDS:
        value = defaults.get(name)
        if value is not None:
            dtype = REPORT_REQUEST[name].dataType
            filled[name] = F.coalesce(F.col(name), F.lit(value).cast(dtype))
    return req.withColumns(filled)


def _register_period(started_at: Column) -> Column:
    return started_at.between(
        F.col("period_start").cast("timestamp_ntz"), F.date_add(F.col("period_end"), 1).cast("timestamp_ntz")
    )


def _summary_period(started_at: Column) -> Column:
    return started_at.between(F.col("period_start").cast("timestamp_ntz"), F.col("period_end").cast("timestamp_ntz"))


def _bounds(requests: DataFrame):
    """Earliest start and latest end over the requests (one small aggregate row)."""
    row = requests.agg(F.min("period_start").alias("lo"), F.max("period_end").alias("hi")).first()
    return (row["lo"], row["hi"]) if row is not None and row["lo"] is not None else (None, None)


def _request_keys(requests: DataFrame, extra=()) -> DataFrame:
    return F.broadcast(
        requests.select(
            "report_id",
            F.col("plant_name").alias("_plant"),
            "period_start",
            "period_end",
            "include_developing",
            *extra,
        )
    )


def _selected_visits(tables: InspectionTables, requests: DataFrame, lo, hi, summary=False) -> DataFrame:
    """Visits of the requested plants within the requests' overall period."""
    upper = moment_literal(as_date(hi) + _dt.timedelta(days=0 if summary else 1))
    insp = tables.inspection.filter(F.col("started_at").between(moment_literal(as_date(lo)), upper))
    plants = F.broadcast(requests.select(F.col("plant_name").alias("_plant")).distinct())
    equip = tables.equipment.join(plants, F.col("plant_name") == F.col("_plant"), "left_semi")
    return visits(tables, insp, equip)


def _requested_visits(tables: InspectionTables, requests: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Visits that a register of `requests` may need, computed once, with `columns` or all."""
    lo, hi = _bounds(requests)
    v = visits(tables).limit(0) if lo is None else _selected_visits(tables, requests, lo, hi)
    return counted_side(v.select(*columns) if columns else v)


def _in_register_of(v: DataFrame, req: DataFrame) -> Column:
    return (v["plant_name"] == req["_plant"]) & _register_period(v["started_at"])


def _entry_versions(tables: InspectionTables, visit_rows: DataFrame) -> DataFrame:
    """Steps with a version that would be a register entry if it were the current one; `_entry`
    has the latest such version and its class. Found from a few columns of the step table, so that
    only steps of registers, not of all visits, are moved with their readings and photos."""
    shown = visit_rows.groupBy("inspection_id").agg(F.max("include_developing").alias("include_developing"))
    versions = add_grades(with_limits(tables.steps, tables)).select(
        F.col("id").alias("step_id"), "inspection_id", "defect_id", "updated_at", "criticality_numeric"
    )
    found = versions.join(shown, "inspection_id").filter(severity_filter(F.col("include_developing")))
    found = found.select("step_id", "defect_id", "updated_at", "criticality_numeric").join(registered_defects(tables), "defect_id")
    return counted_side(found.groupBy("step_id").agg(F.max(F.struct("updated_at", "criticality_numeric")).alias("_entry")))


def batch_register_rows(tables: InspectionTables, requests: DataFrame, with_details: bool = True, photos: bool = True) -> DataFrame:
    """Unnumbered register rows of every request, keyed by (report_id, step_id).

    `with_details=False` skips the names of stickers and inspectors, `photos=False` the photos.
    """
    req = _request_keys(requests)
    v = _requested_visits(tables, requests)
    vr = v.join(req, _in_register_of(v, req))
    wanted = _entry_versions(tables, vr)
    steps = latest_versions(tables.steps.join(wanted.withColumnRenamed("step_id", "id"), "id"))
    steps = steps.filter(F.col("updated_at").eqNullSafe(F.col("_entry.updated_at")))
    steps = steps.withColumn("_class", F.col("_entry.criticality_numeric")).drop("_entry")
    if photos:
        steps = with_photos(steps, tables, wanted)
    # The class is known already: the other grade columns are computed only if they are used.
    graded = graded_fleet_rows(tables, steps, vr, all_registered=True)
    graded = graded.withColumn("criticality_numeric", F.col("_class")).drop("_class")
    graded = graded.filter(severity_filter(F.col("include_developing")))
    return enrich_register_rows(graded, tables, "pdf") if with_details else graded


def batch_register(tables: InspectionTables, requests: DataFrame, columns: Sequence[str] = REGISTER_COLUMNS) -> DataFrame:
    """Numbered registers of all requests; row numbers restart at 1 per report. Photos are looked
    up only if `columns` has them."""
    photos = not {"visual_image_ids", "thermal_image_ids"}.isdisjoint(columns)
    rows = batch_register_rows(tables, requests, photos=photos)
    needed = [c for c in dict.fromkeys([*columns, *sort_columns("pdf")]) if c != "row_no"]
    numbered = number_rows(rows.select("report_id", *needed), sort_keys("pdf"), partition_by=["report_id"])
    return numbered.select("report_id", *columns)


def protocol_batch(tables: InspectionTables, device_defaults: Mapping | None = None) -> DataFrame:
    """Registers of every valid report request, produced in one job."""
    return batch_register(tables, valid_requests(tables, device_defaults))


def batch_summary(tables: InspectionTables, requests: DataFrame) -> DataFrame:
    """Coverage summary of every request, numbered per report."""
    lo, hi = _bounds(requests)
    req = _request_keys(requests)
    if lo is None:
        rows = tables.inspection.limit(0).select(
            F.lit(None).cast("string").alias("report_id"),
            F.lit(None).cast("string").alias("facility_name"),
            F.lit(None).cast("string").alias("full_folder_name"),
            F.lit(None).cast("long").alias("total_point_count"),
            F.lit(None).cast("long").alias("total_sticker_count"),
        )
    else:
        insp = tables.inspection.filter(
            F.col("started_at").between(moment_literal(as_date(lo)), moment_literal(as_date(hi)))
        ).select("equipment_id", "started_at")
        equip = tables.equipment.filter(F.col("is_container") == F.lit(False)).select(
            F.col("id").alias("equipment_id"),
            "plant_name",
            "facility_name",
            folder_name(F.col("equipment_path"), F.col("name")).alias("full_folder_name"),
            "total_point_count",
            "total_sticker_count",
        )
        leaf = insp.join(equip, "equipment_id")
        rows = (
            leaf.join(req, (leaf["plant_name"] == req["_plant"]) & _summary_period(leaf["started_at"]))
            .groupBy("report_id", "facility_name", "full_folder_name")
            .agg(
                F.sum("total_point_count").alias("total_point_count"),
                F.sum("total_sticker_count").alias("total_sticker_count"),
            )
        )
    return number_rows(rows, ["facility_name", "full_folder_name"], partition_by=["report_id"])


def batch_dates(tables: InspectionTables, requests: DataFrame) -> DataFrame:
    """Distinct inspection days of every request."""
    lo, hi = _bounds(requests)
    req = _request_keys(requests)
    if lo is None:
        return requests.limit(0).select("report_id", F.lit(None).cast("date").alias("inspection_date"))
    insp = tables.inspection.filter(
        F.col("started_at").between(moment_literal(as_date(lo)), moment_literal(as_date(hi)))
    ).select("equipment_id", "started_at")
    equip = tables.equipment.select(F.col("id").alias("equipment_id"), "plant_name")
    v = insp.join(equip, "equipment_id")
    return (
        v.join(req, (v["plant_name"] == req["_plant"]) & _summary_period(v["started_at"]))
        .select("report_id", F.to_date("started_at").alias("inspection_date"))
        .distinct()
    )


def _first_seen(df: DataFrame, value: str) -> DataFrame:
    """Per report: distinct values of `value` ignoring case, first spelling, in row order."""
    firsts = df.groupBy("report_id", F.lower(F.col(value)).alias("_k")).agg(
        F.min("row_no").alias("_first"), F.min_by(F.col(value), F.col("row_no")).alias("_v")
    )
    return firsts.groupBy("report_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_first", "_v"))), lambda x: x["_v"]).alias(value)
    )


HEADER_COLUMNS = (
    "protocol_number",
    "plant_name",
    "period_start",
    "period_end",
    "has_data",
    "equipment_types",
    "total_point_count",
    "total_sticker_count",
    "inspectors",
    "dates_label",
    *DEVICE_FIELDS,
)


# Register columns that a header is made from.
HEADER_SOURCES = ("row_no", "is_sticker_present", "equipment_type_name", "full_name")


def protocol_headers(requests: DataFrame, register: DataFrame, summary: DataFrame, dates: DataFrame) -> DataFrame:
    """One header row per request from its register, summary and dates."""
    stats = register.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("is_sticker_present")).alias("_stickers")
    )
    types = _first_seen(register.select("report_id", "row_no", "equipment_type_name"), "equipment_type_name")
    names = _first_seen(
        register.filter(F.col("full_name").isNotNull() & (F.col("full_name") != F.lit(""))).select(
            "report_id", "row_no", "full_name"
        ),
        "full_name",
    ).select("report_id", F.array_join("full_name", ", ").alias("_inspectors"))
    sums = summary.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("_summary_rows"),
        F.sum("total_point_count").alias("_points"),
        F.sum("total_sticker_count").alias("_sticker_sum"),
    )
    labels = dates.groupBy("report_id").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list("inspection_date")), lambda d: F.date_format(d, "yyyy-MM-dd")),
            ", ",
        ).alias("_dates")
    )
    h = requests
    for part in (stats, types, names, sums, labels):
        h = h.join(part, "report_id", "left")
    has_data = F.coalesce(F.col("_rows"), F.lit(0)) > 0
    from_summary = F.coalesce(F.col("_summary_rows"), F.lit(0)) > 0
    fallback = F.concat(
        F.date_format("period_start", "yyyy-MM-dd"), F.lit(" — "), F.date_format("period_end", "yyyy-MM-dd")
    )
    return h.select(
        "report_id",
        "protocol_number",
        "plant_name",
        "period_start",
        "period_end",
        has_data.alias("has_data"),
        F.when(has_data, F.col("equipment_type_name")).alias("equipment_types"),
        F.when(has_data, F.when(from_summary, F.col("_points")).otherwise(F.col("_rows")))
        .cast("long")
        .alias("total_point_count"),
        F.when(has_data, F.when(from_summary, F.col("_sticker_sum")).otherwise(F.col("_stickers")))
        .cast("long")
        .alias("total_sticker_count"),
        F.when(has_data, F.col("_inspectors")).alias("inspectors"),
        F.coalesce(F.col("_dates"), fallback).alias("dates_label"),
        *DEVICE_FIELDS,
    )


def request_frame(tables: InspectionTables, report_id: str, plant: str, start, end, protocol_number=None,
                  include_developing=False, debug=False, devices: Mapping | None = None) -> DataFrame:
    """The parameters of one protocol as a one-row request frame."""
    devices = dict(devices or {})
    row = (
        report_id,
        plant,
        as_date(start),
        as_date(end),
        protocol_number,
        bool(include_developing),
        bool(debug),
        devices.get("thermal_device_type"),
        devices.get("thermal_device_serial"),
        devices.get("thermal_device_certificate"),
        as_date(devices["thermal_device_certificate_valid_until"])
        if devices.get("thermal_device_certificate_valid_until") is not None
        else None,
    )
    return tables.spark.createDataFrame([row], REPORT_REQUEST)


def protocol_header(tables: InspectionTables, plant: str, start, end, include_developing=False,
                    protocol_number=None, devices: Mapping | None = None) -> DataFrame:
    """Header row of one protocol."""
    rid = F.lit("protocol")
    req = request_frame(tables, "protocol", plant, start, end, protocol_number, include_developing, False, devices)
    register = defect_register(tables, plant, start, end, include_developing, columns=HEADER_SOURCES).withColumn("report_id", rid)
    summary = inspection_summary(tables, plant, start, end).withColumn("report_id", rid)
    dates = inspection_dates(tables, plant, start, end).withColumn("report_id", rid)
    return protocol_headers(req, register, summary, dates).select(*HEADER_COLUMNS)


def batch_headers(tables: InspectionTables, device_defaults: Mapping | None = None) -> DataFrame:
    """Header row of every valid request, without the columns that only its register shows."""
    requests = valid_requests(tables, device_defaults)
    register = batch_register(tables, requests, HEADER_SOURCES)
    return protocol_headers(requests, register, batch_summary(tables, requests), batch_dates(tables, requests))


def protocol_outputs(tables: InspectionTables, device_defaults: Mapping | None = None) -> dict[str, DataFrame]:
    """Every result set of every valid request, plus the rejects, keyed by dataset name."""
    requests = valid_requests(tables, device_defaults)
    register = batch_register(tables, requests)
    summary = batch_summary(tables, requests)
    dates = batch_dates(tables, requests)
    header = protocol_headers(requests, register, summary, dates)
    return {
        "register": register,
        "summary": summary,
        "dates": dates,
        "header": header,
        "rejects": request_rejects(tables),
    }


def restrict_to_sync(tables: InspectionTables, moment) -> InspectionTables:
    """The tables as they stood at `moment`: inspections synced and step rows updated by then."""
    t = moment_literal(as_moment(moment))
    return tables.replace(
        inspection=tables.inspection.filter(F.col("synced_at") <= t),
        inspection_step=tables.steps.filter(F.col("updated_at") <= t),
    )


def register_as_of_sync(tables: InspectionTables, plant: str, start, end, include_developing, moment) -> DataFrame:
    """The defect register exactly as it could have been issued at `moment`."""
    return defect_register(restrict_to_sync(tables, moment), plant, start, end, include_developing)


def _then_and_now(tables: InspectionTables, requests: DataFrame, as_of: str) -> DataFrame:
    """Every request's register entries at its moment `as_of` and now: a row per (report_id,
    step_id) with the class at either time as `_then` and `_now`, NULL where it has no entry.

    At a moment only inspections synced and versions updated by then count. Every version is
    graded where it is read and moves as a class with its dates, once for all requests.
    """
    types = tables.lookup("defect_type").select(F.col("id").alias("defect_type_id"), F.lit(True).alias("_typed"))
    defects = registered_defects(tables).withColumn("_registered", F.lit(True))
    v = _requested_visits(tables, requests, ("inspection_id", "plant_name", "started_at", "synced_at"))
    # Versions that are no entries stay: they replace earlier ones.
    versions = add_grades(with_limits(tables.steps, tables, "left")).join(types, "defect_type_id", "left")
    versions = versions.select(
        "id", "inspection_id", "defect_id", "updated_at", F.when(F.col("_typed"), F.col("criticality_numeric")).alias("_class")
    ).join(defects, "defect_id", "left")
    versions = versions.select(
        "id", "inspection_id", "updated_at", F.when(F.col("_registered"), F.col("_class")).alias("criticality_numeric")
    ).join(v, "inspection_id", "left")
    spans = version_spans(versions.drop("inspection_id")).filter(F.col("criticality_numeric").isNotNull())
    req = _request_keys(requests, (as_of,))
    rows = spans.join(req, _in_register_of(spans, req)).filter(severity_filter(F.col("include_developing")))
    moment = F.col(as_of)
    current_then = (F.col("updated_at") <= moment) & (F.col("is_latest") | (F.col("replaced_at") > moment))
    return (
        rows.groupBy("report_id", F.col("id").alias("step_id"))
        .agg(
            F.max(F.when(current_then & (F.col("synced_at") <= moment), F.col("criticality_numeric"))).alias("_then"),
            F.max(F.when(F.col("is_latest"), F.col("criticality_numeric"))).alias("_now"),
        )
        .filter(F.col("_then").isNotNull() | F.col("_now").isNotNull())
    )


def late_data_impact(tables: InspectionTables, issue_delay_days: int = 2) -> DataFrame:
    """Per valid request: how its register changed through data synced after issue.

    A request is taken as issued at period_end + `issue_delay_days` days, 00:00.
    """
    requests = valid_requests(tables).withColumn(
        "_issued_at", F.date_add("period_end", issue_delay_days).cast("timestamp_ntz")
    )
    rows = _then_and_now(tables, requests, "_issued_at")
    then, now = F.col("_then"), F.col("_now")
    stats = rows.groupBy("report_id").agg(
        F.count(then).alias("rows_at_issue"),
        F.count(now).alias("rows_now"),
        F.count_if(then.isNull()).alias("added"),
        F.count_if(now.isNull()).alias("removed"),
        F.count_if(then != now).alias("reclassified"),
    )
    counts = ("rows_at_issue", "rows_now", "added", "removed", "reclassified")
    out = requests.select("report_id").join(stats, "report_id", "left")
    return out.select("report_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


__all__ = [
    "batch_dates",
    "batch_headers",
    "batch_register",
    "batch_summary",
    "checked_requests",
    "late_data_impact",
    "protocol_batch",
    "protocol_header",
    "protocol_headers",
    "protocol_outputs",
    "register_as_of_sync",
    "request_rejects",
    "valid_requests",
]


# DuckDB references.

_CHECKS_SQL = """
SELECT *, list_filter([
    CASE WHEN plant_name IS NULL THEN 'missing_plant' END,
    CASE WHEN period_start IS NULL THEN 'missing_period_start' END,
    CASE WHEN period_end IS NULL THEN 'missing_period_end' END,
    CASE WHEN protocol_number IS NULL OR protocol_number = '' THEN 'missing_protocol_number' END,
    CASE WHEN plant_name IS NOT NULL AND plant_name NOT IN (SELECT name FROM plant WHERE is_deleted = false)
         THEN 'unknown_plant' END], lambda x: x IS NOT NULL) AS reasons
FROM (SELECT DISTINCT * FROM report_request) r
"""

REQUEST_REJECTS_SQL = "SELECT report_id, reasons FROM (" + _CHECKS_SQL + ") q WHERE len(reasons) > 0"

_VALID_SQL = (
    "SELECT report_id, plant_name, period_start, period_end, coalesce(include_developing, false) AS include_developing "
    "FROM (" + _CHECKS_SQL + ") q WHERE len(reasons) = 0"
)

# Graded current steps of every plant with their visit, before any request is applied.
_BATCH_GRADED_SQL = GRADED_SQL.format(
    source="""
SELECT s.*, dt.name AS defect_type_name, dt.t_max, dt.t_excess, i.inspector_id, i.started_at, i.synced_at,
       e.plant_name, e.facility_name, e.equipment_path, e.equipment_type_name,
       CASE WHEN e.equipment_type_name LIKE '%двигатель%' THEN 'MOTOR' ELSE 'PANEL' END AS is_panel
FROM ({current}) s
JOIN {inspection} i ON s.inspection_id = i.id
JOIN equipment_detailed_view e ON i.equipment_id = e.id
JOIN defect_type dt ON s.defect_type_id = dt.id
WHERE s.defect_id IN (SELECT id FROM equipment_defect)
""",
    t_excess="t_excess",
)

_PHOTOS_SQL = """
SELECT l.inspection_step_id AS step_id,
       list_sort(list(CAST(l.image_id AS VARCHAR) || '.jpg') FILTER (WHERE im.image_type = 'VISUAL')) AS visual_image_ids,
       list_sort(list(CAST(l.image_id AS VARCHAR) || '.jpg') FILTER (WHERE im.image_type = 'THERMAL')) AS thermal_image_ids
FROM inspection_image_link l JOIN image im ON l.image_id = im.id
WHERE im.original_file_name NOT LIKE '%CCD%' AND im.image_type IN ('VISUAL', 'THERMAL')
GROUP BY l.inspection_step_id
"""

PROTOCOL_BATCH_SQL = (
    """
WITH req AS ("""
    + _VALID_SQL
    + """),
g AS ("""
    + _BATCH_GRADED_SQL.replace("{current}", CURRENT_STEPS_SQL).replace("{inspection}", "inspection")
    + """),
rows AS (
  SELECT req.report_id, g.id AS step_id, g.facility_name || ' > ' || g.equipment_path AS full_equipment_name,
         g.*, st.name AS sticker_name, ins.full_name, p.visual_image_ids, p.thermal_image_ids,
         g.criticality_numeric AS criticality_sort
  FROM g JOIN req ON g.plant_name = req.plant_name
    AND g.started_at BETWEEN CAST(req.period_start AS TIMESTAMP) AND CAST(req.period_end AS TIMESTAMP) + INTERVAL 1 DAY
  LEFT JOIN sticker_type st ON g.sticker_type_id = st.id
  LEFT JOIN inspector ins ON g.inspector_id = ins.id
  LEFT JOIN ("""
    + _PHOTOS_SQL
    + """) p ON p.step_id = g.id
  WHERE g.criticality_numeric <= 2 OR req.include_developing
)
SELECT report_id, step_id, row_number() OVER (PARTITION BY report_id ORDER BY criticality_sort, is_panel NULLS LAST,
         full_equipment_name NULLS LAST, defect_type_name NULLS LAST, unit_name NULLS LAST, step_id) AS row_no,
       """
    + ", ".join(c for c in REGISTER_COLUMNS if c not in ("step_id", "row_no"))
    + " FROM rows"
)

REGISTER_AS_OF_SYNC_SQL = DEFECT_REGISTER_SQL.replace(
    "SELECT * FROM inspection_step\n", "SELECT * FROM inspection_step WHERE updated_at <= CAST($moment AS TIMESTAMP)\n"
).replace("JOIN inspection i ON", "JOIN (SELECT * FROM inspection WHERE synced_at <= CAST($moment AS TIMESTAMP)) i ON")

PROTOCOL_HEADER_SQL = (
    "WITH reg AS (" + DEFECT_REGISTER_SQL + "), sm AS (" + INSPECTION_SUMMARY_SQL + "), dts AS (" + INSPECTION_DATES_SQL + "),"
    + """
types AS (
  SELECT list(t ORDER BY f) AS equipment_types FROM (
    SELECT lower(equipment_type_name) AS k, min(row_no) AS f, arg_min(equipment_type_name, row_no) AS t FROM reg GROUP BY 1
  ) q
), names AS (
  SELECT string_agg(t, ', ' ORDER BY f) AS inspectors FROM (
    SELECT lower(full_name) AS k, min(row_no) AS f, arg_min(full_name, row_no) AS t FROM reg
    WHERE full_name IS NOT NULL AND full_name <> '' GROUP BY 1
  ) q
), stats AS (
  SELECT (SELECT count(*) FROM reg) AS n, (SELECT count(*) FROM reg WHERE is_sticker_present) AS stickers,
         (SELECT count(*) FROM sm) AS sn, (SELECT sum(total_point_count) FROM sm) AS sp,
         (SELECT sum(total_sticker_count) FROM sm) AS ss,
         (SELECT string_agg(strftime(inspection_date, '%Y-%m-%d'), ', ' ORDER BY inspection_date) FROM dts) AS dl
)
SELECT $protocol_number AS protocol_number, $plant AS plant_name, CAST($start AS DATE) AS period_start,
       CAST($end AS DATE) AS period_end, n > 0 AS has_data,
       CASE WHEN n > 0 THEN (SELECT equipment_types FROM types) END AS equipment_types,
       CASE WHEN n > 0 THEN CAST(CASE WHEN sn > 0 THEN sp ELSE n END AS BIGINT) END AS total_point_count,
       CASE WHEN n > 0 THEN CAST(CASE WHEN sn > 0 THEN ss ELSE stickers END AS BIGINT) END AS total_sticker_count,
       CASE WHEN n > 0 THEN (SELECT inspectors FROM names) END AS inspectors,
       coalesce(dl, strftime(CAST($start AS DATE), '%Y-%m-%d') || ' — ' || strftime(CAST($end AS DATE), '%Y-%m-%d')) AS dates_label,
       CAST(NULL AS VARCHAR) AS thermal_device_type, CAST(NULL AS VARCHAR) AS thermal_device_serial,
       CAST(NULL AS VARCHAR) AS thermal_device_certificate, CAST(NULL AS DATE) AS thermal_device_certificate_valid_until
FROM stats
"""
)

LATE_DATA_IMPACT_SQL = (
    """
WITH req AS (SELECT *, CAST(period_end + INTERVAL 2 DAY AS TIMESTAMP) AS t FROM ("""
    + _VALID_SQL
    + """) v),
now_rows AS (
  SELECT req.report_id, g.id AS step_id, g.criticality FROM ("""
    + _BATCH_GRADED_SQL.replace("{current}", CURRENT_STEPS_SQL).replace("{inspection}", "inspection")
    + """) g JOIN req ON g.plant_name = req.plant_name
    AND g.started_at BETWEEN CAST(req.period_start AS TIMESTAMP) AND CAST(req.period_end AS TIMESTAMP) + INTERVAL 1 DAY
  WHERE g.criticality_numeric <= 2 OR req.include_developing
),
vers AS (
  SELECT req.report_id, req.t, s.* FROM req JOIN inspection_step s ON s.updated_at <= req.t
  QUALIFY row_number() OVER (PARTITION BY req.report_id, s.id ORDER BY s.updated_at DESC) = 1
),
then_rows AS (
  SELECT g.report_id, g.id AS step_id, g.criticality FROM ("""
    + GRADED_SQL.format(
        source="""
SELECT s.*, dt.t_max, dt.t_excess, i.started_at, e.plant_name
FROM vers s
JOIN inspection i ON s.inspection_id = i.id AND i.synced_at <= s.t
JOIN equipment_detailed_view e ON i.equipment_id = e.id
JOIN defect_type dt ON s.defect_type_id = dt.id
WHERE s.defect_id IN (SELECT id FROM equipment_defect)
""",
        t_excess="t_excess",
    )
    + """) g JOIN req ON g.report_id = req.report_id AND g.plant_name = req.plant_name
    AND g.started_at BETWEEN CAST(req.period_start AS TIMESTAMP) AND CAST(req.period_end AS TIMESTAMP) + INTERVAL 1 DAY
  WHERE g.criticality_numeric <= 2 OR req.include_developing
),
both_rows AS (
  SELECT coalesce(a.report_id, b.report_id) AS report_id, a.criticality AS c_then, b.criticality AS c_now
  FROM then_rows a FULL JOIN now_rows b ON a.report_id = b.report_id AND a.step_id = b.step_id
)
SELECT req.report_id, count(c_then) AS rows_at_issue, count(c_now) AS rows_now,
       count(*) FILTER (WHERE c_then IS NULL AND c_now IS NOT NULL) AS added,
       count(*) FILTER (WHERE c_now IS NULL AND c_then IS NOT NULL) AS removed,
       count(*) FILTER (WHERE c_then <> c_now) AS reclassified
FROM req LEFT JOIN both_rows USING (report_id) GROUP BY req.report_id
"""
)


# DuckDB reference: rows per published dataset and report.
PUBLISH_PROTOCOL_TABLES_SQL = (
    "WITH req AS (" + _VALID_SQL + """),
reg AS (""" + PROTOCOL_BATCH_SQL + """),
leaf AS (
  SELECT i.started_at, e.plant_name, e.facility_name,
         replace(replace(e.equipment_path, ' > ' || e.name, ''), ' >', ' -') AS full_folder_name
  FROM inspection i JOIN equipment_detailed_view e ON i.equipment_id = e.id WHERE e.is_container = false
),
sm AS (
  SELECT DISTINCT req.report_id, leaf.facility_name, leaf.full_folder_name FROM leaf JOIN req
    ON leaf.plant_name = req.plant_name
   AND leaf.started_at BETWEEN CAST(req.period_start AS TIMESTAMP) AND CAST(req.period_end AS TIMESTAMP)
),
dts AS (
  SELECT DISTINCT req.report_id, CAST(i.started_at AS DATE) AS d
  FROM inspection i JOIN equipment_detailed_view e ON i.equipment_id = e.id
  JOIN req ON e.plant_name = req.plant_name
   AND i.started_at BETWEEN CAST(req.period_start AS TIMESTAMP) AND CAST(req.period_end AS TIMESTAMP)
)
SELECT 'register' AS dataset, report_id, count(*) AS rows FROM reg GROUP BY 2
UNION ALL SELECT 'summary', report_id, count(*) FROM sm GROUP BY 2
UNION ALL SELECT 'dates', report_id, count(*) FROM dts GROUP BY 2
UNION ALL SELECT 'header', report_id, count(*) FROM req GROUP BY 2
"""
)
