"""Writers of the stored tables.

Two write patterns, both safe when a task or an executor is lost and retried:

- ``write_chain_tables`` appends fact tables partitioned by ``block_month`` and
  sorted by their keys, so Parquet statistics skip whole row groups on key and time
  filters. Range partitioning on (month, keys) splits a hot contract over several
  files instead of one.
- ``replace_table`` writes a new version folder and then appends a marker naming
  it; readers take the newest marked version. Nothing is deleted, and a failed
  replacement leaves the previous version current.

``write_rollup_months`` stores a rollup partitioned by month; a backfill
overwrites only the months it rebuilt (dynamic partition overwrite).

``export_staging_csv`` and ``load_staging_csv`` move a wide table through
headerless CSV for bulk loaders: quotes are doubled, bytes are written as hex and
null has its own marker, so the round trip is lossless.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens.functions.columns import month_start
from chainlens.sources.tables import stored_or_none

# Sort keys of the stored fact tables within each month partition.
CHAIN_SORT_KEYS = {
    "blocks": ["number", "hash"],
    "transactions": ["to_address", "block_time", "hash"],
    "logs": ["address", "block_time", "block_number", "log_index"],
}

# Columns that single rows are looked up by, whatever the files are sorted by.
LOOKUP_COLUMNS = ("hash", "txn_hash", "address", "to_address")

VERSIONS = "_versions"
EMPTY = "_empty"
NULL_MARKER = "\\N"


# ---------------------------------------------------------------- chain tables


def with_block_month(df: DataFrame) -> DataFrame:
    """Adds ``block_month`` (first day of the UTC month of ``block_time``) when missing."""
    if "block_month" in df.columns:
        return df
    return df.withColumn("block_month", month_start("block_time"))


def lookup_filters(df: DataFrame) -> dict[str, str]:
    """Writer options that add a Bloom filter on each lookup column, so that a search for a few keys skips most row groups."""
    return {f"parquet.bloom.filter.enabled#{c}": "true" for c in LOOKUP_COLUMNS if c in df.columns}


def append_facts(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append one fact table partitioned by month and sorted by its keys."""
    rows = with_block_month(df)
    # Keeps the columns for readers while the table has no rows.
    rows.limit(0).write.mode("ignore").parquet(os.path.join(path, EMPTY))
    (
        rows.repartitionByRange("block_month", *keys)
        .sortWithinPartitions("block_month", *keys)
        .write.mode("append")
        .options(**lookup_filters(rows))
        .partitionBy("block_month")
        .parquet(path)
    )


def write_chain_tables(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Append ``blocks``, ``transactions`` and ``logs`` to their folders under ``root``."""
    paths = {}
    for name, df in tables.items():
        path = os.path.join(root, name)
        append_facts(df, path, CHAIN_SORT_KEYS[name])
        paths[name] = path
    return paths


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """A month-partitioned fact folder; ``block_month`` comes back as a date."""
    rows = stored_or_none(spark, path)
    if rows is None:
        rows = spark.read.parquet(os.path.join(path, EMPTY))
    return rows.withColumn("block_month", F.col("block_month").cast("date"))


# ---------------------------------------------------------------- replaced tables


def replace_table(df: DataFrame, path: str, through: int | None = None) -> str:
    """Write ``df`` as the new current version of the table at ``path``.

    The version folder is written first and the marker naming it last, so readers
    never see a partial version. ``df`` may read the current version: the new one
    goes to its own folder. ``through`` is kept in the marker for tables that fold
    numbered batches (the last batch folded in).
    """
    spark = df.sparkSession
    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.options(**lookup_filters(df)).parquet(os.path.join(path, version))
    marker = spark.createDataFrame([(version, through)], "version string, through long")
    marker.coalesce(1).write.mode("append").json(os.path.join(path, VERSIONS))
    return version


def current_version(spark: SparkSession, path: str) -> tuple[str, int | None] | None:
    """(version, through) of the newest marked version at ``path``, or None when there is none."""
    try:
        markers = spark.read.schema("version string, through long").json(os.path.join(path, VERSIONS))
        row = markers.agg(F.max_by(F.struct("version", "through"), "version").alias("m")).first()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    if row is None or row["m"] is None:
        return None
    return row["m"]["version"], row["m"]["through"]


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest marked version of a table written with ``replace_table``."""
    current = current_version(spark, path)
    if current is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(os.path.join(path, current[0]))


# ---------------------------------------------------------------- staging CSV

_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _csv_options() -> dict[str, str]:
    return {
        "header": "false",
        "quote": '"',
        "escape": '"',
        "nullValue": NULL_MARKER,
        "emptyValue": '""',
        "quoteAll": "false",
        "escapeQuotes": "true",
        "timestampFormat": _TS_FORMAT,
        "timestampNTZFormat": _TS_FORMAT,
        "dateFormat": "yyyy-MM-dd",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "multiLine": "true",
        "encoding": "UTF-8",
    }


def _csv_column(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, T.BinaryType):
        return F.lower(F.hex(c)).alias(field.name)
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c).alias(field.name)
    if isinstance(field.dataType, T.StringType):
        # A text that looks like the null marker gets one more backslash.
        return F.regexp_replace(c, r"^(\\+N)$", r"\\$1").alias(field.name)
    if isinstance(field.dataType, T.DoubleType):
        # Shortest text that reads back as the same double.
        return c.cast("string").alias(field.name)
    return c


def export_staging_csv(wide: DataFrame, path: str) -> str:
    """Write a wide table as headerless CSV under ``path`` (a new folder)."""
    wide.select(*[_csv_column(f) for f in wide.schema.fields]).write.options(**_csv_options()).csv(path)
    return path


def load_staging_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read staging CSV back into ``schema``; invalid UTF-8 becomes replacement characters."""
    as_text = T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.BinaryType, T.DoubleType, T.ArrayType, T.MapType, T.StructType)) else f.dataType, True)
            for f in schema.fields
        ]
    )
    # An empty text is written as "" and must read back as the empty string.
    options = {**_csv_options(), "emptyValue": ""}
    raw = spark.read.options(**options).option("mode", "PERMISSIVE").schema(as_text).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BinaryType):
            cols.append(F.unhex(c).alias(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(c.cast("double").alias(f.name))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.from_json(c, f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.regexp_replace(F.make_valid_utf8(c), r"^\\(\\+N)$", "$1").alias(f.name))
        else:
            cols.append(c)
    return raw.select(*cols)


# ---------------------------------------------------------------- rollup tables

ROLLUP_MONTH = "rollup_month"


def write_rollup_months(
    rollup: DataFrame, path: str, month: Column, replace: bool, months: list[dt.date] | None = None
) -> None:
    """Store rollup rows partitioned by month.

    With ``replace`` the write overwrites only the month partitions present in
    ``rollup`` and those listed in ``months`` (dynamic partition overwrite) and leaves every
    other month as it was; a rerun with the same rows therefore changes nothing. Otherwise
    the rows are appended. Each listed month gets a row of nulls, which readers skip, so a
    month without rows replaces what it held. Large months are split over several tasks.
    """
    rows = rollup.withColumn(ROLLUP_MONTH, month)
    if months:
        blank = rollup.sparkSession.createDataFrame([(m,) for m in months], f"{ROLLUP_MONTH} date")
        rows = rows.unionByName(blank, allowMissingColumns=True)
    writer = rows.hint("rebalance", ROLLUP_MONTH).write.partitionBy(ROLLUP_MONTH)
    if replace:
        writer = writer.option("partitionOverwriteMode", "dynamic").mode("overwrite")
    else:
        writer = writer.mode("append")
    writer.parquet(path)


def read_rollup_months(spark: SparkSession, path: str) -> DataFrame:
    """A rollup stored with ``write_rollup_months``; ``rollup_month`` comes back as a date."""
    rows = spark.read.option("basePath", path).parquet(path)
    return rows.dropna("all", subset=[c for c in rows.columns if c != ROLLUP_MONTH]).withColumn(
        ROLLUP_MONTH, F.col(ROLLUP_MONTH).cast("date")
    )
