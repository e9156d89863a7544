"""Cleaning pipeline from raw documents to token ids.

``run(spark, data_dir)`` takes ``documents`` through the stages in order.  Every stage's
result is written as Parquet to the shared checkpoint folder and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quire.llm import bpe, common, decontaminate, line_dedup, simhash, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with significant toxic passages go."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines whose template recurs across documents go; all documents stay."""
    return line_dedup.drop_recurring_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return simhash.keep_one(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of the benchmark go, and documents that mostly consist of them."""
    return decontaminate.remove_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in place of the text."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = common.staged(stage(spark, docs, data_dir))
    return docs
