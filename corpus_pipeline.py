"""Prepare a document corpus for language-model training, stage by stage.

Every stage takes (spark, docs, tables_dir) and returns a frame that is written as Parquet and read
again as the next stage's documents. ``tables_dir`` also holds the ``benchmark`` table. All stages
but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latetrack.llm import decontamination, language, mixing, near_copies, sharding
from latetrack.llm.tables import staged


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that no language model recognises, null and letterless texts among them."""
    return language.keep_identified(docs, language.train(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every class of near copies."""
    return near_copies.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.drop_leaked(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and sample documents so that the sources reach their target weights."""
    return mixing.repeat_documents(docs, mixing.mixing_plan(mixing.measure(docs)))


def shard_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the mix into shards along a Hilbert curve, adding ``shard``, ``slot`` and ``curve``."""
    return sharding.shard_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", shard_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
