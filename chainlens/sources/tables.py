"""Reading the stored and raw tables of a table folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Tables a folder holds: raw node output, ABI and metadata responses, and the stored chain.
RAW_TABLES = ("raw_blocks", "raw_receipts", "raw_logs", "abi_responses", "call_results")
CHAIN_TABLES = (
    "chain_blocks",
    "chain_txs",
    "chain_logs",
    "tx_rejections",
    "contract_versions",
    "saved_progress",
)


def table_path(root: str, name: str) -> str:
    """``root/name.parquet`` (one file or folder per table)."""
    return os.path.join(root, f"{name}.parquet")


def stored_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """A folder of Parquet files, or None while nothing is stored there.

    A partitioned write of no rows leaves a folder without files, which counts as nothing.
    """
    try:
        return spark.read.option("basePath", path).parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
