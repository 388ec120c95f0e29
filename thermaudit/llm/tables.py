"""Reading the corpus tables and cutting lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermaudit.session import ensure_checkpoint_dir


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pinned(frame: DataFrame) -> DataFrame:
    """`frame` computed once and kept in the shared checkpoint folder, so that later steps
    neither repeat the work nor depend on executors that may be lost."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()
