"""Tables that grow by committed batches, are stored by month and can be packed while they are read.

Every write goes to a folder of its own, ``<table>/attempt=.../batch_id=.../block_month=...``. A log
names the folders that each commit adds and, for a packing, those it replaces; its entry is written
last. Readers take the folders that the log holds at that moment, so they see whole
commits only, and a filter on ``block_month`` opens that month's folders alone. Nothing is ever
deleted here: readers that started earlier keep their files, and ``retired_folders``
lists what may go once they are done.
"""

from __future__ import annotations

import os
import re
import time
import uuid
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.sources.sinks import CHAIN_SORT_KEYS, EMPTY, lookup_filters, with_block_month

COMMITS = "_commits"
PACKED = "packed"
_LOG = "at long, attempt string, batch_id string, folders array<string>, replaces array<string>"
_FOLDER = re.compile(r"attempt=[^/]+/batch_id=([^/]+)(?:/block_month=[^/]+)?")


@dataclass
class State:
    """What the log holds: batch ids, and folders in use and replaced (with the time), relative to the root."""

    batches: set[str] = field(default_factory=set)
    live: dict[str, None] = field(default_factory=dict)
    retired: dict[str, int] = field(default_factory=dict)


def read_state(spark: SparkSession, root: str) -> State:
    """Follow the log. Of two commits of one batch the first counts, and a packing only if all that it replaces was still in use."""
    state = State()
    try:
        entries = spark.read.schema(_LOG).json(os.path.join(root, COMMITS)).collect()
    except AnalysisException as err:  # nothing committed yet
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return state
    for e in sorted(entries, key=lambda e: (e["at"], e["attempt"], e["batch_id"])):
        if e["replaces"]:
            if not all(f in state.live for f in e["replaces"]):
                continue
            for folder in e["replaces"]:
                del state.live[folder]
                state.retired[folder] = e["at"]
        elif e["batch_id"] in state.batches:
            continue
        else:
            state.batches.add(e["batch_id"])
        state.live.update(dict.fromkeys(e["folders"]))
    return state


def _write(df: DataFrame, root: str, name: str, attempt: str, batch: Column) -> list[tuple[str, str]]:
    """Write rows under a new attempt; ``(batch id, folder)`` of everything written."""
    path = os.path.join(root, name)
    rows = with_block_month(df) if "block_time" in df.columns else df
    months = ["block_month"] if "block_month" in rows.columns else []
    # Keeps the columns for readers while the table has no rows.
    rows.limit(0).write.mode("ignore").parquet(os.path.join(path, EMPTY))
    keys = [k for k in CHAIN_SORT_KEYS.get(name, []) if k in rows.columns]
    rows = rows.withColumn("attempt", F.lit(attempt)).withColumn("batch_id", batch)
    order = ["attempt", "batch_id", *months, *keys]
    sorted_ = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_.write.mode("append").options(**lookup_filters(rows)).partitionBy("attempt", "batch_id", *months).parquet(path)
    try:
        files = spark_files(df.sparkSession, os.path.join(path, f"attempt={attempt}"))
    except AnalysisException as err:  # no rows, no folder
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        files = []
    found = {m[0]: unquote(unquote(m[1])) for m in map(_FOLDER.search, files) if m}
    return [(batch_id, f"{name}/{unquote(folder)}") for folder, batch_id in found.items()]


def spark_files(spark: SparkSession, path: str) -> list[str]:
    return spark.read.schema("attempt string").parquet(path).inputFiles()


def _log(spark: SparkSession, root: str, entries: list[tuple]) -> None:
    spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").json(os.path.join(root, COMMITS))


def commit_batches(spark: SparkSession, tables: dict[str, DataFrame], root: str, batch: Column) -> list[str]:
    """Load several batches at once, each all or nothing; returns the ids of the new ones.

    ``batch`` gives the batch id of every row. Rows of batches committed before are left out.
    """
    done, attempt = read_state(spark, root).batches, uuid.uuid4().hex
    written: dict[str, list[str]] = {}
    for name, df in tables.items():
        new = df.where(~batch.isin(sorted(done))) if done else df
        for batch_id, folder in _write(new, root, name, attempt, batch):
            written.setdefault(batch_id, []).append(folder)
    if written:
        _log(spark, root, [(time.time_ns(), attempt, b, folders, []) for b, folders in written.items()])
    return sorted(written)


def commit_block_batch(spark: SparkSession, tables: dict[str, DataFrame], root: str, batch_id: str, fail_before_commit: bool = False) -> bool:
    """Load a batch of tables all or nothing under ``batch_id``; returns False on a replay.

    ``fail_before_commit`` stops before the log entry, as a crash would.
    """
    batch_id = str(batch_id)
    if batch_id in read_state(spark, root).batches:
        return False
    attempt = uuid.uuid4().hex
    folders = [folder for name, df in tables.items() for _, folder in _write(df, root, name, attempt, F.lit(batch_id))]
    if fail_before_commit:
        return False
    _log(spark, root, [(time.time_ns(), attempt, batch_id, folders, [])])
    return True


def _read_folders(spark: SparkSession, root: str, name: str, folders: list[str]) -> DataFrame:
    path = os.path.join(root, name)
    stored = spark.read.parquet(os.path.join(path, EMPTY))
    if not folders:
        return stored
    # A file has no partition columns; the reader takes them from the names of its folders.
    rows = spark.read.option("basePath", path).schema(stored.schema).parquet(*[os.path.join(root, f) for f in folders])
    return rows.select(*stored.columns)


def read_committed(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """All committed rows of a table as of now; None if no batch ever had it."""
    folders = [f for f in read_state(spark, root).live if f.startswith(f"{name}/")]
    try:
        return _read_folders(spark, root, name, folders)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def pack(spark: SparkSession, root: str, names: list[str]) -> int:
    """Rewrite every month that lies in several folders as few sorted files; returns how many folders were replaced.

    Each month is sorted by the keys of its table. All tables switch to the new files with one log
    entry. Batches committed meanwhile stay as they are, and if another packing was first, this one
    has no effect.
    """
    live, attempt = read_state(spark, root).live, uuid.uuid4().hex
    new: list[str] = []
    old: list[str] = []
    for name in names:
        months: dict[str, list[str]] = {}
        for folder in (f for f in live if f.startswith(f"{name}/")):
            months.setdefault(folder.partition("block_month=")[2], []).append(folder)
        split = [f for folders in months.values() if len(folders) > 1 for f in folders]
        if split:
            new += [folder for _, folder in _write(_read_folders(spark, root, name, split), root, name, attempt, F.lit(PACKED))]
            old += split
    if old:
        _log(spark, root, [(time.time_ns(), attempt, PACKED, new, old)])
    return len(old)


def retired_folders(spark: SparkSession, root: str) -> dict[str, int]:
    """Folders that no new reader opens, with the time in nanoseconds since when."""
    return {os.path.join(root, f): at for f, at in read_state(spark, root).retired.items()}
