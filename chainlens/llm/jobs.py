"""The operators over a folder of tables, each ``(spark, folder) -> DataFrame``.

``documents(doc_id, text, source, ...)``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``
are read as ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import boilerplate, decontamination, embedding, extraction, language_model, mixing, quality, resharding, rules, simhash
from chainlens.llm.spread import sized_broadcast
from chainlens.llm.text import word_count
from chainlens.session import checkpoint_root, use_utc, work_folder

SHARDS = 24


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, in a session that can checkpoint and run this package's functions."""
    checkpoint_root(use_utc(spark))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from 0: a checksum of its id, the same in every run."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents moved from their files into 24 shards of near equal bytes, as read back from the shards."""
    docs = resharding.file_numbers(table(spark, folder, "documents").select("doc_id", "text"))
    written = work_folder(spark, "shards")
    resharding.reshard(docs, F.col("held"), SHARDS).drop("held").write.partitionBy("shard").parquet(written)
    shards = spark.read.schema("doc_id long, text string, slot long, shard int").parquet(written)
    return shards.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + resharding.ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often and when each document is trained on, in the order of training; unused documents last."""
    docs = table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mixing.curriculum(docs, F.col("size"))
    out = mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"), "positions")
    return out.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def drop_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text of each page without the lines that many pages of its host share."""
    pages = table(spark, folder, "pages")
    return boilerplate.drop_site_lines(pages, boilerplate.host_of(F.col("url")), boilerplate.html_lines(F.col("html"))).drop("html")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near-duplicates of each vector and the smallest id among those reachable."""
    found = embedding.near_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return found.select("vec_id", "n_links", "component_id", "kept")


#: Of four folds of documents, the one whose labels no quality model sees.
HELD_OUT_FOLD = 2


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Machine:
    """A quality model that leaves one fold of the labels for measuring it."""
    return quality.train(docs, labels.where(fold(F.col("doc_id"), 4) != HELD_OUT_FOLD))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; labels of held-out documents were not used."""
    docs = table(spark, folder, "documents")
    score = quality.quality(quality_model(docs, table(spark, folder, "labels")), F.col("text"), F.col("n_chars"))
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == HELD_OUT_FOLD, F.lit(False))
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= quality.GOOD).cast("int"))


#: Of seven folds of documents, the one that the language model does not learn from.
UNREAD_FOLD = 2


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a neural and a unigram model, learned from the other folds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 7) == UNREAD_FOLD, F.lit(False))
    read = docs.where(~held_out).select("text")
    counts = language_model.count_tokens(read).checkpoint()
    lexicon = language_model.lexicon(counts)
    scored = language_model.score(docs, counts, lexicon, language_model.train(read, lexicon))
    return scored.withColumnRenamed("id", "doc_id").withColumn("held_out", held_out)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page."""
    pages = table(spark, folder, "pages")
    text = extraction.extract(F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and share of its words."""
    found = decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id").drop("text_hash")


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, n-gram ratio and verdict of each document; documents labelled as good are the trusted ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    good = table(spark, folder, "labels").where("quality = 1").select(F.col("doc_id").alias("good")).distinct()
    marked = docs.join(sized_broadcast(good, good.count()), F.col("doc_id") == F.col("good"), "left")
    return rules.judge(docs, rules.log_ratios(marked, F.col("good").isNotNull())).drop("text")
