"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it keeps. ``run`` writes every
stage's result as Parquet under the shared output folder and hands the stored rows to the next one, so
a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.llm import decontamination, line_dedup, piece_transducer, quality_rules, simhash_dedup
from dealcast.sources import store
from dealcast.sources.tables import table_path


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the strict quality policy rejects."""
    return quality_rules.keep_good(docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes lines that many documents share from all but one."""
    rows = line_dedup.dedup_lines(docs)
    text = F.col("kept").cast("string")
    return rows.select(F.col("row").withField("text", text).withField("n_chars", F.char_length(text).cast("long")).alias("row")).select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash_dedup.keep_one(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that hold a passage of the benchmark."""
    return decontamination.without_leaks(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the piece ids of each text and the text that they decode to."""
    return piece_transducer.with_pieces(docs, piece_transducer.read_model())


STAGES = [
    ("quality_rules", good_quality),
    ("line_dedup", without_shared_lines),
    ("near_copies", without_near_copies),
    ("benchmark_passages", without_benchmark_passages),
    ("piece_ids", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the stored result of the last."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = store.output_path(spark, "corpus", uuid.uuid4().hex)
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
