"""Reading the inspection tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermaudit.session import materialize
from thermaudit.sources.schemas import LOOKUP_TABLES, TABLE_SCHEMAS

# A lookup side is broadcast only when its counted rows stay under this bound;
# above it the join is left to the planner (sort-merge or AQE's own choice).
MAX_BROADCAST_ROWS = 200_000


def conform(df: DataFrame, name: str) -> DataFrame:
    """Projects a raw frame onto the declared schema of table `name`.

    Declared columns are cast to their declared types (a no-op when the file already
    has them, so filters still reach the Parquet scan); missing columns become NULL and
    undeclared columns are dropped.
    """
    schema = TABLE_SCHEMAS[name]
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


# File schemas and lookup row counts already read in this process, keyed by the
# file's identity (path, modification time, length): a rewritten file is read afresh.
_FILE_SCHEMAS: dict = {}
_ROW_COUNTS: dict = {}


def file_identity(spark: SparkSession, path: str):
    """(path, modification time, length) of a file or folder, or None if unknown."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
        return (path, int(status.getModificationTime()), int(status.getLen()))
    except Exception:
        return None


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Reads `<location>/<name>.<fmt>` and conforms it to the declared schema."""
    path = os.path.join(location, f"{name}.{fmt}")
    identity = file_identity(spark, path)
    reader = spark.read.format(fmt)
    if identity is not None and identity in _FILE_SCHEMAS:
        reader = reader.schema(_FILE_SCHEMAS[identity])
    raw = reader.load(path)
    if identity is not None:
        _FILE_SCHEMAS[identity] = raw.schema
    return conform(raw, name)


def counted_side(df: DataFrame) -> DataFrame:
    """`df` computed once, and hinted for broadcast when its counted rows are few enough."""
    pinned = materialize(df)
    return F.broadcast(pinned) if pinned.count() <= MAX_BROADCAST_ROWS else pinned


class InspectionTables:
    """The eleven inspection relations of one location, read lazily with declared schemas.

    Frames can be replaced (`replace`) to run the same jobs over restricted or
    validated inputs, e.g. only rows synced by a given moment.
    """

    def __init__(self, spark: SparkSession, location: str | None, frames: dict | None = None,
                 fmt: str = "parquet"):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._given = set(self._frames)
        self._lookup_ok: dict[str, bool] = {}

    def _path(self, name: str) -> str | None:
        if name in self._given or self.location is None:
            return None
        return os.path.join(self.location, f"{name}.{self.fmt}")

    def table(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise KeyError(f"unknown table {name!r}")
        if name not in self._frames:
            if self.location is None:
                raise KeyError(f"table {name!r} was not given")
            self._frames[name] = read_table(self.spark, self.location, name, self.fmt)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "InspectionTables":
        merged = {**self._frames, **{k: conform(v, k) for k, v in frames.items()}}
        return InspectionTables(self.spark, self.location, merged, self.fmt)

    def lookup(self, name: str) -> DataFrame:
        """A fixed-size lookup table, hinted for broadcast once its row count is checked."""
        df = self.table(name)
        if name not in LOOKUP_TABLES:
            return df
        if name not in self._lookup_ok:
            path = self._path(name)
            identity = file_identity(self.spark, path) if path else None
            if identity is not None and identity in _ROW_COUNTS:
                rows = _ROW_COUNTS[identity]
            else:
                rows = df.count()
                if identity is not None:
                    _ROW_COUNTS[identity] = rows
            self._lookup_ok[name] = rows <= MAX_BROADCAST_ROWS
        return F.broadcast(df) if self._lookup_ok[name] else df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    @property
    def equipment(self) -> DataFrame:
        return self.table("equipment_detailed_view")

    @property
    def steps(self) -> DataFrame:
        return self.table("inspection_step")

    @property
    def links(self) -> DataFrame:
        return self.table("inspection_image_link")


def scan_tables(spark: SparkSession, location: str, fmt: str = "parquet") -> InspectionTables:
    """Opens the inspection tables stored at `location` (one `<table>.<fmt>` each)."""
    return InspectionTables(spark, location, fmt=fmt)
