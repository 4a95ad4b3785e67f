"""Fetching blocks, receipts and logs of a block range from a node transport.

A transport answers three questions: the chain head (``head_function``), the
lowest block it serves (``lowest``) and the raw rows of a closed block range
(``fetch``). Two transports are provided:

- ``TableTransport`` replays stored node output (the ``raw_blocks``,
  ``raw_receipts`` and ``raw_logs`` tables). Fetching a range is a filter on the
  parsed block number and a semi-join of receipts to the fetched blocks: plain
  Spark jobs, no per-row Python.
- ``NodeTransport`` calls a live node through a client that each task builds
  from ``client_factory``. The range is split into partitions of ``batch``
  blocks and each partition calls the node from ``mapInArrow``, so as many
  requests run at once as there are task slots.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chainlens.functions.columns import hex_digits, hex_to_long
from chainlens.session import ship_package

_TX = T.StructType(
    [
        T.StructField(n, T.StringType())
        for n in (
            "hash", "block_number", "transaction_index", "from_address", "to_address", "input", "gas_price",
            "gas", "value", "nonce",
        )
    ]
)
RAW_BLOCK_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("hash", "number", "parent_hash", "miner", "difficulty")]
    + [T.StructField(n, T.StringType()) for n in ("gas_limit", "gas_used", "timestamp")]
    + [T.StructField("transactions", T.ArrayType(_TX))]
)
RAW_RECEIPT_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("transaction_hash", "block_hash", "status", "gas_used")]
)
RAW_LOG_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("block_hash", "block_number", "log_index", "transaction_index")]
    + [
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("removed", T.BooleanType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("data", T.StringType()),
    ]
)

# Blocks per node request batch.
DEFAULT_BATCH = 40


@dataclass
class RawFetch:
    """Raw rows of one fetched range, shaped like the raw tables."""

    blocks: DataFrame
    receipts: DataFrame
    logs: DataFrame


def _fixed(value: int):
    def head() -> int:
        return value

    return head


class TableTransport:
    """Stored node output replayed as a node."""

    def __init__(self, raw_blocks: DataFrame, raw_receipts: DataFrame, raw_logs: DataFrame):
        self.raw_blocks = raw_blocks
        self.raw_receipts = raw_receipts
        self.raw_logs = raw_logs
        self._bounds = None

    def bounds(self) -> tuple[int | None, int | None]:
        """(lowest, highest) delivered block number, from one distributed aggregate."""
        if self._bounds is None:
            n = hex_to_long("number")
            row = self.raw_blocks.agg(F.min(n), F.max(n)).first()
            self._bounds = (row[0], row[1])
        return self._bounds

    def lowest(self) -> int:
        return self.bounds()[0] or 0

    def head_function(self):
        return _fixed(self.bounds()[1] or 0)

    def count(self, low: int, high: int) -> int:
        """Delivered blocks in the closed range, which may lack most of its numbers."""
        return self._numbers(low, high).count()

    def split(self, low: int, high: int, parts: int) -> list[int]:
        """Last numbers of about ``parts`` neighbouring ranges with nearly as many delivered blocks each; the last is ``high``."""
        shares = [i / parts for i in range(1, parts)]
        found = self._numbers(low, high).approxQuantile("n", shares, 0.1 / parts) if shares else []
        return sorted({int(n) for n in found} - {high}) + [high]

    def _numbers(self, low: int, high: int) -> DataFrame:
        return self.raw_blocks.select(hex_to_long("number").alias("n")).where(F.col("n").between(low, high))

    def fetch(self, spark: SparkSession, low: int, high: int, batch: int = DEFAULT_BATCH) -> RawFetch:
        n = hex_to_long("number")
        blocks = self.raw_blocks.where((n >= F.lit(low)) & (n <= F.lit(high)))
        ln = hex_to_long("block_number")
        logs = self.raw_logs.where((ln >= F.lit(low)) & (ln <= F.lit(high)))
        hashes = blocks.select(hex_digits("hash").alias("__bh"))
        receipts = self.raw_receipts.join(
            hashes, hex_digits(self.raw_receipts["block_hash"]) == F.col("__bh"), "left_semi"
        )
        return RawFetch(blocks, receipts, logs)


class NodeTransport:
    """A live node reached through a client built on each executor.

    ``client_factory()`` returns an object with ``head() -> int``,
    ``blocks(numbers) -> list[dict]`` (raw blocks with their transactions),
    ``receipts(numbers) -> list[dict]`` and ``logs(low, high) -> list[dict]``, all
    shaped like the raw tables. The factory must be picklable.
    """

    def __init__(self, client_factory, lowest: int = 1):
        self.client_factory = client_factory
        self._lowest = lowest

    def lowest(self) -> int:
        return self._lowest

    def head_function(self):
        factory = self.client_factory

        def head() -> int:
            return int(factory().head())

        return head

    def _call(self, numbers: DataFrame, schema: T.StructType, method: str) -> DataFrame:
        ship_package(numbers.sparkSession)
        factory = self.client_factory
        arrow_schema = to_arrow_schema(schema)

        def fetch(batches):
            client = factory()
            for b in batches:
                nums = [int(x) for x in b.column("id").to_pylist()]
                if not nums:
                    continue
                if method == "logs":
                    rows = client.logs(min(nums), max(nums))
                else:
                    rows = getattr(client, method)(nums)
                yield pa.RecordBatch.from_pylist(list(rows), schema=arrow_schema)

        return numbers.mapInArrow(fetch, schema)

    def fetch(self, spark: SparkSession, low: int, high: int, batch: int = DEFAULT_BATCH) -> RawFetch:
        size = max(high - low + 1, 0)
        parts = max(1, -(-size // max(batch, 1)))
        numbers = spark.range(low, high + 1, numPartitions=parts) if size else spark.range(0)
        return RawFetch(
            self._call(numbers, RAW_BLOCK_SCHEMA, "blocks"),
            self._call(numbers, RAW_RECEIPT_SCHEMA, "receipts"),
            self._call(numbers, RAW_LOG_SCHEMA, "logs"),
        )


def fetch_block_range(spark: SparkSession, low: int, high: int, transport, batch: int = DEFAULT_BATCH) -> RawFetch:
    """Raw blocks, receipts and logs of the closed range ``[low, high]``.

    A zero bound or a reversed range fetches nothing.
    """
    if not low or not high or low > high:
        low, high = 1, 0
    return transport.fetch(spark, low, high, batch)
