"""The chain as a stream: confirmed block numbers with block-number offsets.

The source is a Python streaming data source. Its offset is the highest block
number already handed out; each trigger asks the transport for the chain head
and hands out the numbers up to ``head - delay`` (the confirmation lag is the
only watermark), split into partitions of at least ``batch`` numbers. Spark records the
offsets in the query's checkpoint, so a restarted query resumes after the last
completed batch without repeats or losses.

The stream carries numbers only. Each micro-batch fetches its blocks, receipts
and logs through the transport (``sources.raw.fetch_block_range``) as Spark jobs,
so the source itself stays a tiny, restartable cursor.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from chainlens.session import ship_package

# Confirmation lag in blocks, used when a delay of 0 or less is given.
DEFAULT_DELAY = 12
# Confirmed blocks a first run without a start block goes back.
FIRST_RUN_BLOCKS = 200
# Least block numbers per partition of a micro-batch, and its most partitions: a long range gets larger ones.
DEFAULT_BATCH = 40
MOST_PARTITIONS = 64
# Block numbers that a task hands over at once.
ARROW_ROWS = 1 << 16


class _ConfirmedReader(DataSourceStreamReader):
    def __init__(self, head, low: int, delay: int, start: int | None, batch: int):
        self.head = head
        self.low = low
        self.delay = delay if delay > 0 else DEFAULT_DELAY
        self.start = start
        self.batch = max(1, batch)

    def _confirmed(self) -> int:
        return int(self.head()) - self.delay

    def initialOffset(self) -> dict:
        if self.start is None:
            first = max(self._confirmed() - FIRST_RUN_BLOCKS + 1, self.low)
        else:
            first = max(self.start, self.low)
        return {"block": first - 1}

    def latestOffset(self) -> dict:
        return {"block": max(self._confirmed(), self.low - 1)}

    def partitions(self, start: dict, end: dict):
        lo, hi = start["block"] + 1, end["block"]
        size = max(self.batch, -(-(hi - lo + 1) // MOST_PARTITIONS))
        return [InputPartition((a, min(a + size - 1, hi))) for a in range(lo, hi + 1, size)]

    def read(self, partition):
        lo, hi = partition.value
        for a in range(lo, hi + 1, ARROW_ROWS):
            numbers = pa.array(np.arange(a, min(a + ARROW_ROWS - 1, hi) + 1, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([numbers], names=["number"])

    def commit(self, end: dict) -> None:
        pass


def confirmed_block_source(head, low: int = 0, delay: int = DEFAULT_DELAY, start=None, batch=DEFAULT_BATCH):
    """A data source class emitting confirmed block numbers.

    ``head`` is a picklable callable returning the current chain head; ``low`` is
    the lowest block the transport can serve.
    """

    class ConfirmedBlocks(DataSource):
        @classmethod
        def name(cls) -> str:
            return "confirmed_blocks"

        def schema(self) -> str:
            return "number long"

        def streamReader(self, schema):
            return _ConfirmedReader(head, low, delay, start, batch)

    return ConfirmedBlocks


def stream_confirmed_blocks(
    spark: SparkSession, transport, delay: int = DEFAULT_DELAY, start: int | None = None, batch: int = DEFAULT_BATCH
) -> DataFrame:
    """Streaming DataFrame of confirmed block numbers (``number``), one row each.

    ``transport.head_function()`` gives the picklable head callable and
    ``transport.lowest()`` the lowest servable block. A first run without
    ``start`` begins at the last 200 confirmed blocks; ``start=0`` emits every
    confirmed block the transport holds.
    """
    ship_package(spark)
    # The process that plans the source's batches does not see the package's
    # shipped files, so the source classes travel by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    source = confirmed_block_source(transport.head_function(), transport.lowest(), delay, start, batch)
    spark.dataSource.register(source)
    return spark.readStream.format(source.name()).load()
