"""Documents of flat token files: ids one after the other, each document ended by a separator id.

Such files have no index. They are read in blocks by parallel tasks, each of which finds all
separators of its block at once. A document may cross any number of blocks; a prefix scan over one
small row per block (how many separators came before, and where the last one was) gives every
document its number and its start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermaudit.llm.tables import pinned

BLOCK_BYTES = 16 << 20


def _scan(end_id: int, dtype: str, block_ids: int):
    kind = np.dtype(dtype)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", row["file"]))
                begin = row["block"] * block_ids
                count = min(block_ids, row["n_ids"] - begin)
                with store.open_input_file(path) as file:
                    ids = np.frombuffer(file.read_at(count * kind.itemsize, begin * kind.itemsize), kind)
                ends = begin + np.flatnonzero(ids == end_id)
                if begin + count == row["n_ids"] and ids[-1] != end_id:  # the last document is left open
                    ends = np.append(ends, row["n_ids"])
                yield pa.record_batch(
                    {
                        "file": pa.array([row["file"]]),
                        "n_ids": pa.array([row["n_ids"]]),
                        "block": pa.array([row["block"]]),
                        "ends": pa.array([ends], pa.list_(pa.int64())),
                    }
                )

    return run


def token_file_documents(spark: SparkSession, path: str, end_id: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, document, start, n_tokens, complete) of every document in the files under `path`.

    `document` counts from 0 in its file, `start` is the position of its first id, `n_tokens`
    leaves out the separator. Two separators in a row enclose an empty document. Ids after a
    file's last separator are a document that isn't complete. An empty file has none; bytes at the
    end that don't fill an id are ignored.
    """
    width = np.dtype(dtype).itemsize
    block_ids = max(1, block_bytes // width)
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), F.floor(F.col("length") / width).alias("n_ids"))
    blocks = files.where("n_ids > 0").select(
        "file", "n_ids", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("n_ids") - 1) / block_ids))).alias("block")
    )
    found = pinned(
        blocks.repartition("file", "block").mapInArrow(
            _scan(end_id, dtype, block_ids), "file string, n_ids bigint, block bigint, ends array<bigint>"
        )
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    before = summary.select(
        "file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("number"), F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("last")
    )
    rows = found.join(before, ["file", "block"]).select("file", "n_ids", "number", "last", "ends", F.posexplode("ends").alias("k", "end"))
    start = F.when(F.col("k") == 0, F.col("last")).otherwise(F.get("ends", F.col("k") - 1)) + 1
    return rows.select(
        "file",
        (F.col("number") + F.col("k")).alias("document"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (F.col("end") < F.col("n_ids")).alias("complete"),
    )
