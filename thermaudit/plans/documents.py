"""Self-contained protocol documents: all that a renderer needs, one folder per document.

A document is a folder of rows, since a register may be far larger than what one row can
hold. Its `section` says what a row carries: the one `parameters` row, or an entry of the
`register`, `summary` or `dates`, in the order given by `position`.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermaudit.functions.formatting import iso_moment
from thermaudit.functions.grading import GRADE_COLUMNS
from thermaudit.functions.text import MOTOR, PANEL
from thermaudit.operators.ordering import number_sorted, sorted_rows
from thermaudit.plans.grades import add_grades, with_limits
from thermaudit.plans.protocol import (
    DEVICE_FIELDS,
    batch_dates,
    batch_register_rows,
    batch_summary,
    request_rejects,
    valid_requests,
)
from thermaudit.plans.register import DOCX, DOCX_EXTRA_COLUMNS, PDF, register_columns, sort_columns, with_derived_keys, with_names
from thermaudit.session import materialize
from thermaudit.sources.sinks import keep_schema, published_table, write_report_tables
from thermaudit.sources.tables import InspectionTables, counted_side

REPORT_NAMES = {PDF: "Протокол теплового контроля", DOCX: "Протокол теплового контроля (DOCX)"}
VERSION = "1.0"
REQUEST_FIELDS = ("plant_name", "period_start", "period_end", "protocol_number", "include_developing", "debug", *DEVICE_FIELDS)
PARAMETERS = ("report_name", "version", "generated_at", *REQUEST_FIELDS)
SUMMARY_FIELDS = ("facility_name", "full_folder_name", "total_point_count", "total_sticker_count")

# What the sorted rows of a register hold: the rest is looked up or computed from it.
LOOKED_UP = ("defect_type_name", "defect_type_short_name", "t_max", "t_excess", "sticker_name", "full_name")
SORTED_COLUMNS = (
    *[c for c in register_columns(DOCX) if c not in ("row_no", *LOOKED_UP, *GRADE_COLUMNS)],
    "defect_type_id",
    "sticker_type_id",
    "inspector_id",
    "_type_order",
    "_in_docx",
)


def _section(rows: DataFrame, name: str, position: Column, content: Column) -> DataFrame:
    return rows.select("report_id", "layout", F.lit(name).alias("section"), position.cast("long").alias("position"), content.alias(name))


def numbered_registers(tables: InspectionTables, requests: DataFrame) -> DataFrame:
    """The registers of all requests in both layouts, with `layout` and `row_no`.

    Entries are sorted once, in the order of the docx layout. The pdf layout lists the motors of a
    class before its panels and keeps the same order among either, so these are numbered apart.
    What follows from a reading or an id is left out of the sorted rows and added afterwards.
    """
    names = Window.orderBy(F.col("name").asc_nulls_last())  # contact types are a fixed-size lookup
    types = tables.lookup("defect_type").select(F.col("id").alias("defect_type_id"), F.dense_rank().over(names).alias("_type_order"))
    stickers = tables.lookup("sticker_type").select("id").distinct().select(F.col("id").alias("sticker_type_id"), F.lit(True).alias("_in_docx"))
    rows = with_derived_keys(batch_register_rows(tables, requests, with_details=False))
    rows = rows.join(types, "defect_type_id").join(stickers, "sticker_type_id", "left").select("report_id", *SORTED_COLUMNS)
    order = [F.col("_type_order") if c == "defect_type_name" else F.col(c).asc_nulls_last() for c in sort_columns(DOCX)]
    rows = sorted_rows(rows, order, ["report_id"])

    group = ["report_id", "criticality_sort"]
    earlier = Window.partitionBy("report_id").orderBy("criticality_sort", "is_panel").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*group, "is_panel").agg(F.count(F.lit(1)).alias("_rows"))
    starts = counted_side(starts.select(*group, "is_panel", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")))
    registers = number_sorted(rows.filter("_in_docx"), ["report_id"]).withColumn("layout", F.lit(DOCX))
    for kind in (MOTOR, PANEL):
        part = number_sorted(rows.filter(F.col("is_panel") == kind), group).join(starts, [*group, "is_panel"])
        part = part.withColumn("row_no", F.col("row_no") + F.col("_start")).drop("_start")
        registers = registers.unionByName(part.withColumn("layout", F.lit(PDF)))
    return with_names(add_grades(with_limits(registers, tables)), tables)


def document_rows(tables: InspectionTables, device_defaults: Mapping | None = None) -> DataFrame:
    """The rows of every valid request's documents, in both layouts. Steps are graded once."""
    requests = materialize(valid_requests(tables, device_defaults))
    layouts = F.explode(F.array(F.lit(PDF), F.lit(DOCX))).alias("layout")
    headed = requests.select("*", layouts).withColumns(
        {
            "report_name": F.when(F.col("layout") == PDF, REPORT_NAMES[PDF]).otherwise(REPORT_NAMES[DOCX]),
            "version": F.lit(VERSION),
            "generated_at": iso_moment(F.current_timestamp()),
        }
    )
    small = _section(headed, "parameters", F.lit(0), F.struct(*PARAMETERS))
    # Columns that only the docx layout shows are NULL in the other.
    shown = [F.when(F.col("layout") == DOCX, F.col(c)).alias(c) if c in DOCX_EXTRA_COLUMNS else F.col(c) for c in register_columns(DOCX)]
    register = _section(numbered_registers(tables, requests), "register", F.col("row_no"), F.struct(*shown))
    summary = batch_summary(tables, requests).select("*", layouts)
    small = small.unionByName(_section(summary, "summary", F.col("row_no"), F.struct(*SUMMARY_FIELDS)), allowMissingColumns=True)
    dates = batch_dates(tables, requests).select("*", layouts)
    small = small.unionByName(_section(dates, "dates", F.unix_date("inspection_date"), F.col("inspection_date")), allowMissingColumns=True)
    # Registers lie in the order of the reports already; the other sections are gathered.
    return small.hint("rebalance", "report_id", "layout").unionByName(register, allowMissingColumns=True)


def write_documents(tables: InspectionTables, target: str, device_defaults: Mapping | None = None) -> None:
    """Writes a folder per report and layout to `<target>/documents`, replacing those of the same
    reports, and the rejected requests with their reasons to `<target>/rejects`."""
    rows = document_rows(tables, device_defaults)
    keep_schema(rows, target, "documents")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "report_id", "layout"
    ).option("compression", "zstd").parquet(os.path.join(target, "documents"))
    write_report_tables({"rejects": request_rejects(tables)}, target)


def written_documents(tables: InspectionTables, target: str) -> DataFrame:
    """One row per written document: its parameters, the steps of its register in order, its
    summary and its dates."""
    rows = published_table(tables.spark, target, "documents")

    def entries(section: str, value: Column) -> Column:
        held = F.when(F.col("section") == section, F.struct("position", value.alias("value")))
        return F.transform(F.array_sort(F.collect_list(held)), lambda e: e["value"])

    documents = rows.groupBy("report_id", "layout").agg(
        F.any_value("parameters", ignoreNulls=True).alias("p"),
        entries("register", F.col("register.step_id")).alias("register_step_ids"),
        entries("summary", F.col("summary")).alias("summary"),
        entries("dates", F.col("dates")).alias("dates"),
    )
    return documents.select(
        "report_id", "layout", *[F.col(f"p.{c}").alias(c) for c in PARAMETERS], "register_step_ids", "summary", "dates"
    )
