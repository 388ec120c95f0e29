"""Tables updated in place by merging rows, safe to stop and repeat at any point.

A table is kept in parts: months, or ranges of a numeric key. A merge reads and rewrites
only the parts it changes, into new folders; nothing in use is overwritten. A commit, one
small file written last, names the folder of every part and how far the input has been
merged (`mark`). Readers and the next merge follow the latest whole commit, so a merge
that stops anywhere before it has no effect. A table has one writer at a time. Folders no
longer in use stay on disk for a retention job.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermaudit.session import child_names, materialize, path_exists

PART = "part"
NO_PART = "none"
# Keys in one part of a table split by key. Steps are numbered as they are taken, so a
# delivery touches few ranges.
KEYS_PER_PART = 10_000_000
_COMMIT_SCHEMA = "mark string, part string, folder string"


def key_range(key: str) -> Column:
    """The part a numeric key belongs to."""
    return F.expr(f"CAST(`{key}` DIV {KEYS_PER_PART} AS STRING)")


class PartedTable:
    """The table in `target` as of its latest commit."""

    def __init__(self, spark: SparkSession, target: str, schema: StructType | str):
        self.spark, self.target, self.schema = spark, target, schema
        self.number, self.mark, self.folders = self._last_commit()

    def _last_commit(self) -> tuple[int, str | None, dict[str, str]]:
        commits = os.path.join(self.target, "commits")
        for number in sorted(map(int, child_names(self.spark, commits)), reverse=True):
            path = os.path.join(commits, str(number))
            if any(name.startswith("part-") for name in child_names(self.spark, path)):
                # One row per part of the table, and one for the commit itself.
                rows = self.spark.read.schema(_COMMIT_SCHEMA).parquet(path).collect()
                return number, rows[0]["mark"], {r["part"]: r["folder"] for r in rows if r["part"] is not None}
        return 0, None, {}

    def read(self, parts=None) -> DataFrame:
        """The rows of the given parts, or of all."""
        chosen = self.folders if parts is None else [p for p in parts if p in self.folders]
        paths = [os.path.join(self.target, self.folders[p]) for p in chosen]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_with(self, rows: DataFrame, part: Column) -> DataFrame:
        """The stored rows of the parts to which `rows` belong."""
        return self.read([r[0] for r in rows.select(part).distinct().collect()])

    def replace(self, parts, rows: DataFrame, mark: str | None = None) -> None:
        """Replaces `parts` by `rows`, whose column `part` names the part of each row."""
        folders = {p: f for p, f in self.folders.items() if p not in parts}
        if parts:
            run = os.path.join("rows", uuid.uuid4().hex)
            rows.hint("rebalance", PART).write.partitionBy(PART).parquet(os.path.join(self.target, run))
            written = {p: os.path.join(run, f"{PART}={p}") for p in parts}
            folders |= {p: f for p, f in written.items() if path_exists(self.spark, os.path.join(self.target, f))}
        self._commit(folders, mark)

    def _commit(self, folders: dict[str, str], mark: str | None) -> None:
        # A single file appears as a whole or not at all.
        rows = [(mark, None, None), *[(mark, part, folder) for part, folder in folders.items()]]
        path = os.path.join(self.target, "commits", str(self.number + 1))
        self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(path)
        self.number, self.mark, self.folders = self.number + 1, mark, folders

    def merge(self, rows: DataFrame, part: Column, combine: Callable[[DataFrame], DataFrame], mark: str | None = None) -> None:
        """Merges `rows`: `combine` reduces stored and new rows together to one row a key.
        `part` is the part of a row, the same for all rows of a key."""
        columns = rows.columns
        new = materialize(rows.withColumn(PART, F.coalesce(part, F.lit(NO_PART))))
        parts = [r[PART] for r in new.select(PART).distinct().collect()]
        merged = combine(self.read(parts).select(*columns).unionByName(new.select(*columns)))
        self.replace(parts, merged.withColumn(PART, F.coalesce(part, F.lit(NO_PART))), mark)
