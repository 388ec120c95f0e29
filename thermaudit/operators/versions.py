"""Current state of re-delivered rows.

Field tablets may deliver a step more than once: exact repeats, and later versions
with corrected readings (a greater `updated_at`). The current state of a step is its
row with the greatest `updated_at`; rows sharing id and `updated_at` are identical, so
which of them is kept does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(rows: DataFrame, key="id", version: str = "updated_at") -> DataFrame:
    """One row per `key` (a column name or a list of them): the row with the greatest `version`.

    A rank-1 filter over a window lets Spark insert a partial group limit before the
    shuffle, so only each task's own latest row per key is exchanged.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return rows.withColumn("_version_rank", F.row_number().over(w)).filter(
        F.col("_version_rank") == 1
    ).drop("_version_rank")


def version_spans(rows: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """All `rows` with the time for which each was current: `replaced_at`, the `version` of the
    next row of its key, and `is_latest`, true when there is none.

    Of identical repeats only the last was current at any time: the others were replaced at once.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).asc_nulls_first())
    return rows.withColumns({"replaced_at": F.lead(version).over(w), "is_latest": F.lead(F.lit(True)).over(w).isNull()})


def versions_by_key(rows: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """Latest row per key plus `versions`, the sorted distinct versions delivered.

    One aggregation over one shuffle on `key`: the latest row is taken with `max_by` on
    the version and the key's set of versions is collected alongside it (a distinct count
    would add a second shuffle of whole rows).
    """
    return _latest(rows, key, version, F.array_sort(F.collect_set(F.col(version))))


def combine_versions(rows: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """Results of `versions_by_key` over several deliveries, reduced to that over all of them."""
    return _latest(rows, key, version, F.array_sort(F.array_distinct(F.flatten(F.collect_list("versions")))))


def _latest(rows: DataFrame, key: str, version: str, versions: Column) -> DataFrame:
    others = [c for c in rows.columns if c not in (key, "versions")]
    agg = rows.groupBy(key).agg(
        F.max_by(F.struct(*others), F.col(version)).alias("_latest"), versions.alias("versions")
    )
    return agg.select(key, *[F.col(f"_latest.{c}").alias(c) for c in others], "versions")
