"""Publishing result sets as datasets partitioned by report."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermaudit.session import path_exists

REPORT_KEY = "report_id"


def write_report_tables(results: Mapping[str, DataFrame], target: str, reports: Iterable[str] = (), fmt: str = "parquet",
                        sorted_sets: Iterable[str] = ()) -> None:
    """Writes each result set to `<target>/<name>`, partitioned by report id.

    Only the partitions of the reports present in a result set are replaced (dynamic
    partition overwrite), so republishing one report leaves the others untouched and
    writing the same results twice gives the same data. `reports` names those being
    republished: one without rows in a result set any more is replaced by no rows. A
    report's rows are gathered before writing, which gives it one file unless it is large.
    Result sets named in `sorted_sets` already lie in the order of the reports and are written
    as they lie.
    """
    for name, df in results.items():
        path = os.path.join(target, name)
        keep_schema(df, target, name)
        gathered = df if name in sorted_sets else df.hint("rebalance", REPORT_KEY)
        gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            REPORT_KEY
        ).format(fmt).save(path)
        rows = df.drop(REPORT_KEY).limit(0)
        present = {r[0] for r in df.select(REPORT_KEY).distinct().collect()} if reports else set()
        for report in sorted(set(reports) - present):
            folder = os.path.join(path, f"{REPORT_KEY}={quote(report, safe=' ')}")
            if path_exists(df.sparkSession, folder):
                rows.write.mode("overwrite").format(fmt).save(folder)


def _schema_path(target: str, name: str) -> str:
    return os.path.join(target, "schemas", name)


def keep_schema(df: DataFrame, target: str, name: str) -> None:
    """Stores the columns of a dataset beside it, as a table without rows: a dataset in which no
    report has rows has no files to tell them."""
    path = _schema_path(target, name)
    if not path_exists(df.sparkSession, path) or df.sparkSession.read.parquet(path).schema != _nullable(df.schema):
        df.sparkSession.createDataFrame([], df.schema).coalesce(1).write.mode("overwrite").parquet(path)


def _nullable(schema: StructType) -> StructType:
    """The schema as Parquet gives it back: every value may be NULL."""
    return StructType.fromJson(json.loads(schema.json().replace('"nullable":false', '"nullable":true').replace('"containsNull":false', '"containsNull":true')))


def published_table(spark: SparkSession, target: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One published dataset with the columns it was written with, also if it has no rows."""
    schema = spark.read.parquet(_schema_path(target, name)).schema
    path = os.path.join(target, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load(path).select(*schema.names)


def published_counts(spark: SparkSession, target: str, names, fmt: str = "parquet") -> DataFrame:
    """Rows per (dataset, report id) read back from what was published."""
    out = spark.createDataFrame([], "dataset string, report_id string, rows bigint")
    for name in names:
        if path_exists(spark, _schema_path(target, name)):
            counts = published_table(spark, target, name, fmt).groupBy(REPORT_KEY).agg(F.count(F.lit(1)).alias("rows"))
            out = out.unionByName(counts.select(F.lit(name).alias("dataset"), REPORT_KEY, "rows"))
    return out
