"""Preparing a text corpus for training: cleaning, filtering, deduplication and packing.

Each stage takes (spark, docs, folder), where `folder` holds the corpus tables, and returns the
documents it keeps, with their columns; the last one returns the packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from thermaudit.llm import toxicity
from thermaudit.llm.benchmark_overlap import without_benchmark_text
from thermaudit.llm.line_rules import clean_documents
from thermaudit.llm.near_duplicates import without_near_duplicates
from thermaudit.llm.packing import pack_documents
from thermaudit.llm.tables import corpus_table
from thermaudit.session import ensure_checkpoint_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes failing lines, and documents that fail or lose too much."""
    return clean_documents(docs)


def toxic_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents scored as toxic; examples are the labelled ones among `docs`."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, corpus_table(spark, folder, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs, size=5, percent=80)


def benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents that hold passages of the benchmark."""
    return without_benchmark_text(docs, corpus_table(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxic_text),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_text),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in `sf_dir`. Every stage's result is written to the
    shared checkpoint folder and read again, so a lost executor repeats one stage at most."""
    base = f"{ensure_checkpoint_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    docs = corpus_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{k}")
        docs = spark.read.parquet(f"{base}/{k}")
    return docs
