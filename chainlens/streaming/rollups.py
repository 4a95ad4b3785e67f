"""Rollups kept current while fact rows arrive as a stream.

Each micro-batch of a fact stream (blocks, transactions or logs) is aggregated
into every rollup that reads that table, and each result is written as a *delta*
partition keyed by the batch id. The write overwrites that one partition, so a
batch replayed after a restart replaces its own delta instead of adding it twice,
and the streaming checkpoint makes sure no batch is skipped.

A rollup is read as its compacted base plus the deltas of later batches,
aggregated again (sums add, maxima take the larger). Every ``compact_every``
batches the deltas are folded into a new base version, so a reader never
re-aggregates more than that many deltas.

There is no watermark: a rollup row is never final, and late or backfilled rows
(old blocks, late ``-1`` cancellations) always land in their own day or month.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainlens.operators import rollups as R
from chainlens.sources import sinks
from chainlens.sources.tables import stored_or_none

DELTAS = "deltas"
BASE = "base"
BATCH = "batch_id"


def rollups_of(source: str, names=None) -> list[R.RollupSpec]:
    """The rollups that read one fact table (``blocks``, ``transactions`` or ``logs``)."""
    specs = [s for s in R.ROLLUPS.values() if s.source == source]
    if names is not None:
        specs = [s for s in specs if s.name in set(names)]
    return specs


def _delta_path(root: str, name: str) -> str:
    return os.path.join(root, name, DELTAS)


def _base_path(root: str, name: str) -> str:
    return os.path.join(root, name, BASE)


def _read_deltas(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    return stored_or_none(spark, _delta_path(root, name))


def _parts(spark: SparkSession, root: str, name: str, upto: int | None = None) -> list[DataFrame]:
    """The base and the deltas after it (up to batch ``upto``), as rollup rows."""
    parts = []
    through = -1
    current = sinks.current_version(spark, _base_path(root, name))
    if current is not None:
        version, folded = current
        through = -1 if folded is None else folded
        parts.append(spark.read.parquet(os.path.join(_base_path(root, name), version)))
    deltas = _read_deltas(spark, root, name)
    if deltas is not None:
        later = deltas.where(F.col(BATCH) > F.lit(through))
        if upto is not None:
            later = later.where(F.col(BATCH) <= F.lit(upto))
        parts.append(later.drop(BATCH))
    return parts


def read_rollup(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current rows of a streamed rollup: base plus later deltas, aggregated again."""
    parts = _parts(spark, root, name)
    if not parts:
        raise FileNotFoundError(f"no batch of {name} stored under {root}")
    return R.combine_rollups(name, *parts)


def compact_rollup(spark: SparkSession, root: str, name: str, through: int) -> None:
    """Fold every delta up to batch ``through`` into a new base version."""
    parts = _parts(spark, root, name, upto=through)
    if parts:
        sinks.replace_table(R.combine_rollups(name, *parts), _base_path(root, name), through=through)


def apply_batch(
    batch: DataFrame, batch_id: int, specs: list[R.RollupSpec], root: str, compact_every: int = 50
) -> None:
    """Aggregate one micro-batch of a fact table into each of its rollups as the delta of ``batch_id``."""
    if not specs:
        return
    spark = batch.sparkSession
    rows = R.rollup_facts(specs[0].source, batch).persist()
    try:
        for spec in specs:
            delta, path = R.build_rollup(spec, rows), _delta_path(root, spec.name)
            (
                delta.withColumn(BATCH, F.lit(batch_id).cast("long"))
                .write.partitionBy(BATCH)
                .option("partitionOverwriteMode", "dynamic")
                .mode("overwrite")
                .parquet(path)
            )
            if stored_or_none(spark, os.path.join(path, f"{BATCH}={batch_id}")) is None:
                if sinks.current_version(spark, _base_path(root, spec.name)) is None:
                    # An empty base keeps the columns for readers until the rollup has rows.
                    sinks.replace_table(delta.limit(0), _base_path(root, spec.name), through=-1)
    finally:
        rows.unpersist()
    if compact_every and (batch_id + 1) % compact_every == 0:
        for spec in specs:
            compact_rollup(spark, root, spec.name, batch_id)


def stream_rollups(
    fact_stream: DataFrame,
    source: str,
    root: str,
    checkpoint: str,
    names=None,
    compact_every: int = 50,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start keeping the rollups of one fact stream current under ``root``.

    ``checkpoint`` is the query's checkpoint folder; restarting with the same one
    resumes after the last completed batch.
    """
    specs = rollups_of(source, names)

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, specs, root, compact_every)

    writer = fact_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file, on any file system Spark can read."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_fact_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A stored fact table read as a stream of its files.

    ``path`` is a folder of Parquet files, or a single Parquet file (then its folder
    is watched for that file name only).
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
