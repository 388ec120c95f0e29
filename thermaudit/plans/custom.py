"""User report queries: SQL text with `:name` parameters over the inspection tables.

A new report is a SQL text; its `:name` markers are bound to values by Spark itself
(parameters it does not use are ignored), and the inspection tables are visible under
their own names, read with their declared schemas.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from thermaudit.sources.schemas import TABLE_SCHEMAS
from thermaudit.sources.tables import InspectionTables


def register_views(tables: InspectionTables) -> None:
    """Makes every inspection table visible to SQL under its own name (session-local)."""
    for name in TABLE_SCHEMAS:
        tables.table(name).createOrReplaceTempView(name)


def run_report_query(tables: InspectionTables, text: str, params: Mapping | None = None) -> DataFrame:
    """Runs a report query with its named parameters bound as literals."""
    register_views(tables)
    return tables.spark.sql(text, args=dict(params or {}))
