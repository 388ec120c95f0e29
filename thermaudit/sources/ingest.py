"""Ingesting raw inspection files: declared schemas, reference checks, quarantine.

A row is quarantined when its first column is empty or when a non-empty reference
names no row of the table it points to (inspection -> equipment, step -> inspection,
photo link -> step and -> image). Everything else loads unchanged, repeats included.
Loaded rows are written per table, quarantined rows with their table and reason.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermaudit.sources.schemas import TABLE_SCHEMAS
from thermaudit.sources.tables import InspectionTables

# Reference checks applied on load: (table, column, target table).
CHECKED_REFERENCES = (
    ("inspection", "equipment_id", "equipment_detailed_view"),
    ("inspection_step", "inspection_id", "inspection"),
    ("inspection_image_link", "inspection_step_id", "inspection_step"),
    ("inspection_image_link", "image_id", "image"),
)


def _first_column(name: str) -> str:
    return TABLE_SCHEMAS[name].fields[0].name


def validated(tables: InspectionTables, name: str) -> DataFrame:
    """Rows of table `name` with `_reason`: NULL for rows that load, else why not."""
    df = tables.table(name)
    reason = F.when(F.col(_first_column(name)).isNull(), F.lit(f"null_{_first_column(name)}"))
    for table, column, target in CHECKED_REFERENCES:
        if table != name:
            continue
        ids = tables.table(target).select(F.col("id").alias(f"_ok_{column}")).filter(F.col(f"_ok_{column}").isNotNull()).distinct()
        df = df.join(ids, df[column] == ids[f"_ok_{column}"], "left")
        orphan = F.col(column).isNotNull() & F.col(f"_ok_{column}").isNull()
        reason = F.coalesce(reason, F.when(orphan, F.lit(f"orphan_{column}")))
    cols = [f.name for f in TABLE_SCHEMAS[name].fields]
    return df.select(*cols, reason.alias("_reason"))


def load_inspection_tables(tables: InspectionTables, target: str) -> DataFrame:
    """Loads every table into `<target>/loaded/<table>.parquet` and quarantines bad rows
    into `<target>/quarantine/<table>.parquet`; returns read, loaded and quarantined counts per table."""
    spark = tables.spark
    counts = []
    for name in TABLE_SCHEMAS:
        rows = validated(tables, name)
        loaded_path = os.path.join(target, "loaded", f"{name}.parquet")
        quarantine_path = os.path.join(target, "quarantine", f"{name}.parquet")
        rows.filter(F.col("_reason").isNull()).drop("_reason").write.mode("overwrite").parquet(loaded_path)
        rows.filter(F.col("_reason").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("_reason").alias("reason"), F.to_json(F.struct(*[c for c in rows.columns if c != "_reason"])).alias("row")
        ).write.mode("overwrite").parquet(quarantine_path)
        loaded = spark.read.parquet(loaded_path).count()
        quarantined = spark.read.parquet(quarantine_path).count()
        counts.append((name, tables.table(name).count(), loaded, quarantined))
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint"
    )


def loaded_tables(tables: InspectionTables, target: str) -> InspectionTables:
    """The tables as loaded into `target` by `load_inspection_tables`."""
    return InspectionTables(tables.spark, os.path.join(target, "loaded"))


def _load_counts_sql() -> str:
    parts = []
    for name, schema in TABLE_SCHEMAS.items():
        first = schema.fields[0].name
        bad = [f"x.{first} IS NULL"]
        for table, column, target in CHECKED_REFERENCES:
            if table == name:
                bad.append(f"(x.{column} IS NOT NULL AND x.{column} NOT IN (SELECT id FROM {target} WHERE id IS NOT NULL))")
        cond = " OR ".join(bad)
        parts.append(
            f"SELECT '{name}' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT ({cond})) AS rows_loaded, "
            f"count(*) FILTER (WHERE {cond}) AS rows_quarantined FROM {name} x"
        )
    return "\nUNION ALL\n".join(parts)


# DuckDB reference for the load counts.
LOAD_INSPECTION_TABLES_SQL = _load_counts_sql()
