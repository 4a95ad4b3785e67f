"""Looking up a few keys in stored tables opens few row groups."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from chainlens.sources import sinks


def rows_read(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().get("numOutputRows").get().value()


def test_a_few_hashes_skip_most_row_groups(spark, monkeypatch):
    small = {"parquet.block.size": "65536", "parquet.page.size": "8192"}
    n, read = 60_000, {}
    txs = spark.range(n, numPartitions=1).select(
        F.sha2(F.col("id").cast("string"), 256).alias("hash"), F.format_string("%040x", F.col("id") % 7).alias("to_address"), F.lit(dt.datetime(2022, 1, 5)).alias("block_time")
    )
    wanted = [r["hash"] for r in txs.limit(2).collect()]
    filters = sinks.lookup_filters
    for name, options in (("with", lambda df: filters(df) | small), ("without", lambda df: small)):
        monkeypatch.setattr(sinks, "lookup_filters", options)
        path = tempfile.mkdtemp(prefix="run-") + "/transactions"
        sinks.append_facts(txs, path, ["to_address", "block_time"])
        found = sinks.read_facts(spark, path).where(F.col("hash").isin(wanted))
        assert found.count() == 2
        read[name] = rows_read(found)
    assert read["with"] < n / 2 and read["without"] == n
