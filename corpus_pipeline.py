"""From raw documents to training shards: five stages, each stored before the next begins.

Good documents are kept, one of each group of near-duplicates stays, documents with
benchmark passages go, sources are mixed into one order of training, and the result
is cut into shards of near equal size that follow each other in that order. A stage takes ``(spark, docs, folder)``,
where the folder holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import decontamination, mixing, quality, resharding, simhash
from chainlens.llm.jobs import SHARDS, quality_model, table
from chainlens.llm.text import word_count
from chainlens.session import work_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    score = quality.quality(quality_model(docs, table(spark, folder, "labels")), F.col("text"), F.col("n_chars"))
    return docs.where(score >= quality.GOOD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the order of training, as often as the weight of their source asks for."""
    mixed = mixing.curriculum(docs, word_count(F.col("text")))
    return mixing.in_training_order(mixed).select(*docs.columns)


def deal_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All rows moved from their files to shards by the cheapest flow of bytes that keeps the order of training, with ``shard`` and ``slot``."""
    return resharding.shard_in_order(docs, SHARDS)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written to the shared work folder and read again."""
    docs, work = table(spark, folder, "documents"), work_folder(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{n}")
        docs = spark.read.parquet(f"{work}/{n}")
    return docs
