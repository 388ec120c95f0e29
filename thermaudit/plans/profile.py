"""Column profiles of the inspection tables, to check a delivery before using it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermaudit.sources.schemas import TABLE_SCHEMAS
from thermaudit.sources.tables import InspectionTables


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column of `df`: rows, NULLs, different values, blank texts (NULL for columns of
    other types), rows with the most frequent value, and the least and greatest value as text.

    Values are counted first, with partial counts before the shuffle, so a value that most
    rows share costs one row per task. An empty table still has a row per column.
    """
    columns = [f.name for f in df.schema]
    texts = [f.name for f in df.schema if f.dataType.simpleString() == "string"]
    cells = df.select(F.explode(F.create_map(*[x for c in columns for x in (F.lit(c), F.col(c).cast("string"))])).alias("column_name", "value"))
    values = cells.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    known = F.col("value").isNotNull()
    blank = known & F.col("column_name").isin(texts) & (F.trim("value") == "")
    counts = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(~known, F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blank_count"),
        F.max(F.when(known, F.col("n")).otherwise(0)).alias("top_count"),
    )
    ends = df.agg(*[f(c).cast("string").alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max)])
    ends = ends.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"min_{c}").alias("min_value"), F.col(f"max_{c}").alias("max_value")) for c in columns])))
    out = ends.join(counts, "column_name", "left").na.fill(0)
    out = out.withColumn("blank_count", F.when(F.col("column_name").isin(texts), F.col("blank_count")))
    return out.select(F.lit(name).alias("table_name"), *counts.columns, "min_value", "max_value")


def table_profile(tables: InspectionTables) -> DataFrame:
    """The profile of every column of every inspection table."""
    return reduce(DataFrame.unionByName, [column_profile(tables.table(name), name) for name in TABLE_SCHEMAS])
