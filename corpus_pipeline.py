"""Training corpus from raw documents, stage by stage.

STAGES lists (name, function). A function takes the session, the documents that the
stage before kept, and the folder of the stored tables; run() applies all of them. Each
stage's result is written and read again before the next, so a lost executor costs one
stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from busgrid.llm import decontaminate, mixing, quality, simhash, token_files
from busgrid.plans.storage import new_run_id, stage, table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark text."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source's documents as often as its target weight asks."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files and returns their index."""
    path = table_path(spark, "tokens", new_run_id())
    token_files.write_tokens(docs, path, token_files.tokenizer_json())
    return token_files.token_index(spark, path)


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in sf_dir and returns the token files' index."""
    docs, run_id = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_id()
    for i, (_, apply) in enumerate(STAGES):
        docs = stage(apply(spark, docs, sf_dir), f"corpus_{i}", run_id)
    return docs
