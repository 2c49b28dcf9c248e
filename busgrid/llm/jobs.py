"""The operators of this package, applied to a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from busgrid.llm import decontaminate, hosts, infill, mixing, neighbours, phrases, pieces, quality, sharding, simhash, token_files, toxicity
from busgrid.plans.storage import new_run_id, table_path

#: What is known of some sites: their verdicts hold, and teach those of others.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each web page, by rule or by its host's reputation."""
    return hosts.judge_pages(_table(spark, folder, "pages"), RULES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix of sources at target weights."""
    return mixing.mix_copies(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document."""
    return sharding.assign_shards(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes token files of all documents and returns the index read back from them."""
    path = table_path(spark, "tokens", new_run_id())
    token_files.write_tokens(_table(spark, folder, "documents"), path, token_files.tokenizer_json())
    return token_files.token_index(spark, path)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest(_table(spark, folder, "embeddings"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark text that a document holds."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, and the group of near copies it belongs to."""
    return simhash.near_copies(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: how it was cut, and checksums of it and of the text restored from it."""
    return infill.infill_digests(infill.to_infill(_table(spark, folder, "documents")))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words keep together most."""
    return phrases.collocations(_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded in SentencePiece ids and decoded again, as counts and checksums."""
    return pieces.piece_digests(pieces.encode_pieces(_table(spark, folder, "documents"), pieces.piece_model(), decoded=True))
