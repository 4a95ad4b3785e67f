"""Reports over the fact tables or over their rollups.

Most reports accept either the facts or the matching rollup as ``src``; the rollup
form re-aggregates far fewer rows. Month and day parameters become predicates on
both the time column and the ``block_month`` partition column, so a partitioned
table is pruned to the months asked for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.columns import (
    as_date,
    as_timestamp,
    month_range,
    month_start,
    param_addr,
    param_num,
    time_range,
    utc_date,
)
from chainlens.operators.contracts import latest_contracts


def _is_rollup(df: DataFrame, column: str) -> bool:
    return column in df.columns


def _rollup_month(df: DataFrame, period_col: str, month) -> DataFrame:
    first = as_date(month).replace(day=1)
    return df.where(month_start(period_col) == F.lit(first))


def _live(df: DataFrame) -> DataFrame:
    return df.where(F.col("removed") != 1)


def _transfer_logs(df: DataFrame) -> DataFrame:
    return df.where((F.col("removed") != 1) & (F.col("event") == "Transfer"))


def block_count(blocks: DataFrame, day=None) -> DataFrame:
    """Number of block rows on one UTC day, or in total; signs are ignored."""
    rows = blocks
    if day is not None:
        d = as_date(day)
        rows = rows.where(time_range("block_time", d, d + dt.timedelta(days=1)))
    return rows.agg(F.count(F.lit(1)).alias("blocks"))


def monthly_block_stats(src: DataFrame) -> DataFrame:
    """Blocks, difficulty and gas used per month.

    Over the facts the difficulty is the average; over the daily miner rollup it is
    the largest of the daily maxima.
    """
    if _is_rollup(src, "block_count"):
        return src.groupBy(month_start("block_date").alias("block_month")).agg(
            F.sum("block_count").cast("long").alias("blocks"),
            F.max("max_difficulty").alias("difficulty"),
            F.sum("total_gas_used").cast("long").alias("gas_used"),
        )
    return src.groupBy(month_start("block_time").alias("block_month")).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.avg("difficulty").alias("difficulty"),
        F.sum("gas_used").cast("long").alias("gas_used"),
    )


def daily_miner_blocks(src: DataFrame) -> DataFrame:
    """Blocks per miner (case-insensitive) and UTC day, with the month."""
    if _is_rollup(src, "block_count"):
        grouped = src.groupBy("miner", "block_date").agg(
            F.sum("block_count").cast("long").alias("blocks")
        )
    else:
        grouped = src.groupBy(
            F.lower("miner").alias("miner"), utc_date("block_time").alias("block_date")
        ).agg(F.count(F.lit(1)).alias("blocks"))
    return grouped.select("miner", "block_date", month_start("block_date").alias("block_month"), "blocks")


def monthly_transactions(src: DataFrame) -> DataFrame:
    """Signed transaction count and signed gas (the gas limit) per month."""
    if _is_rollup(src, "total_gas"):
        return src.groupBy(month_start("tx_date").alias("tx_month")).agg(
            F.sum("tx_count").cast("long").alias("tx_count"),
            F.sum("total_gas").cast("long").alias("total_gas"),
        )
    return src.groupBy(month_start("block_time").alias("tx_month")).agg(
        F.sum("status").cast("long").alias("tx_count"),
        F.sum(F.col("status").cast("long") * F.col("gas")).alias("total_gas"),
    )


def daily_contract_transactions(src: DataFrame, month) -> DataFrame:
    """Signed transaction count by recipient and day within one month."""
    if _is_rollup(src, "total_gas"):
        return (
            _rollup_month(src, "tx_date", month)
            .groupBy("contract", "tx_date")
            .agg(F.sum("tx_count").cast("long").alias("tx_count"))
        )
    return (
        src.where(month_range("block_time", month))
        .groupBy(F.col("to_address").alias("contract"), utc_date("block_time").alias("tx_date"))
        .agg(F.sum("status").cast("long").alias("tx_count"))
    )


def _call_measures():
    return (
        F.sum("status").cast("long").alias("tx_count"),
        F.sum(F.col("status") * param_num("params", 1)).alias("tx_amount"),
    )


def _rollup_token_measures(prefix: str):
    return (
        F.sum(f"{prefix}_count").cast("long").alias(f"{prefix}_count"),
        F.sum(f"{prefix}_amount").alias(f"{prefix}_amount"),
    )


def daily_token_transfers(src: DataFrame, month) -> DataFrame:
    """Signed count and raw amount of transfer calls by non-empty contract and day."""
    if _is_rollup(src, "tx_amount"):
        return (
            _rollup_month(src, "tx_date", month)
            .groupBy("contract", "tx_date")
            .agg(*_rollup_token_measures("tx"))
        )
    return (
        src.where(month_range("block_time", month))
        .where((F.col("method") == "transfer") & (F.col("to_address") != ""))
        .groupBy(F.col("to_address").alias("contract"), utc_date("block_time").alias("tx_date"))
        .agg(*_call_measures())
    )


def monthly_token_senders(src: DataFrame, month) -> DataFrame:
    """Signed count and raw amount of transfer calls by contract and sender in one month.

    The rollup form has no empty contracts, because the rollup never holds them.
    """
    if _is_rollup(src, "tx_amount"):
        return (
            src.where(F.col("tx_month") == F.lit(as_date(month).replace(day=1)))
            .groupBy("contract", "sender")
            .agg(*_rollup_token_measures("tx"))
        )
    return (
        src.where(month_range("block_time", month))
        .where(F.col("method") == "transfer")
        .groupBy(F.col("to_address").alias("contract"), F.col("from_address").alias("sender"))
        .agg(*_call_measures())
    )


def monthly_token_recipients(src: DataFrame, month) -> DataFrame:
    """As ``monthly_token_senders``, by the recipient argument."""
    if _is_rollup(src, "tx_amount"):
        return (
            src.where(F.col("tx_month") == F.lit(as_date(month).replace(day=1)))
            .groupBy("contract", "recipient")
            .agg(*_rollup_token_measures("tx"))
        )
    return (
        src.where(month_range("block_time", month))
        .where(F.col("method") == "transfer")
        .groupBy(F.col("to_address").alias("contract"), param_addr("params", 0).alias("recipient"))
        .agg(*_call_measures())
    )


def monthly_events(src: DataFrame) -> DataFrame:
    """Live logs per month."""
    if _is_rollup(src, "evt_count"):
        return src.groupBy(month_start("evt_date").alias("evt_month")).agg(
            F.sum("evt_count").cast("long").alias("evt_count")
        )
    return _live(src).groupBy(month_start("block_time").alias("evt_month")).agg(
        F.count(F.lit(1)).alias("evt_count")
    )


def daily_event_counts(src: DataFrame, month) -> DataFrame:
    """Live logs by contract, event and day within one month."""
    if _is_rollup(src, "evt_count"):
        return (
            _rollup_month(src, "evt_date", month)
            .groupBy("contract", "event", "evt_date")
            .agg(F.sum("evt_count").cast("long").alias("evt_count"))
        )
    return (
        _live(src.where(month_range("block_time", month)))
        .groupBy(
            F.col("address").alias("contract"), "event", utc_date("block_time").alias("evt_date")
        )
        .agg(F.count(F.lit(1)).alias("evt_count"))
    )


def _log_measures():
    return (
        F.count(F.lit(1)).alias("evt_count"),
        F.sum(param_num("params", 2)).alias("evt_amount"),
    )


def daily_transfer_events(src: DataFrame, month) -> DataFrame:
    """Count and raw amount of Transfer logs by non-empty contract and day in one month."""
    if _is_rollup(src, "evt_amount"):
        return (
            _rollup_month(src, "evt_date", month)
            .groupBy("contract", "evt_date")
            .agg(*_rollup_token_measures("evt"))
        )
    return (
        _transfer_logs(src.where(month_range("block_time", month)))
        .where(F.col("address") != "")
        .groupBy(F.col("address").alias("contract"), utc_date("block_time").alias("evt_date"))
        .agg(*_log_measures())
    )


def monthly_event_senders(src: DataFrame, month) -> DataFrame:
    """Count and raw amount of Transfer logs by contract and sending account in one month."""
    if _is_rollup(src, "evt_amount"):
        return (
            src.where(F.col("evt_month") == F.lit(as_date(month).replace(day=1)))
            .groupBy("contract", "sender")
            .agg(*_rollup_token_measures("evt"))
        )
    return (
        _transfer_logs(src.where(month_range("block_time", month)))
        .groupBy(F.col("address").alias("contract"), param_addr("params", 0).alias("sender"))
        .agg(*_log_measures())
    )


def monthly_event_recipients(src: DataFrame, month) -> DataFrame:
    """As ``monthly_event_senders``, by the receiving account."""
    if _is_rollup(src, "evt_amount"):
        return (
            src.where(F.col("evt_month") == F.lit(as_date(month).replace(day=1)))
            .groupBy("contract", "recipient")
            .agg(*_rollup_token_measures("evt"))
        )
    return (
        _transfer_logs(src.where(month_range("block_time", month)))
        .groupBy(F.col("address").alias("contract"), param_addr("params", 1).alias("recipient"))
        .agg(*_log_measures())
    )


def truncate(c):
    """Truncate a double toward zero without leaving the double range (``floor`` saturates)."""
    return c - c % 1


def busiest_transfer_token(logs: DataFrame) -> DataFrame:
    """The address with the most live Transfer logs (ties: the smallest address), one row."""
    return (
        _transfer_logs(logs)
        .groupBy("address")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("address"))
        .limit(1)
        .select(F.col("address").alias("token"))
    )


def token_daily_volume(src: DataFrame, token, decimals: int = 6) -> DataFrame:
    """One token's daily Transfer-log count and amount in whole units.

    Over the facts every row is scaled, the day is summed and then truncated; over
    the daily token rollup the raw sum is scaled and not truncated. ``token`` is an
    address or a one-row DataFrame with a ``token`` column.
    """
    scale = F.pow(F.lit(10.0), F.lit(decimals))
    if _is_rollup(src, "evt_amount"):
        rows = _for_token(src, "contract", token)
        return rows.groupBy("evt_date").agg(
            F.sum("evt_count").cast("long").alias("evt_count"),
            (F.sum("evt_amount") / scale).alias("amount"),
        )
    rows = _for_token(_transfer_logs(src), "address", token)
    return rows.groupBy(utc_date("block_time").alias("evt_date")).agg(
        F.count(F.lit(1)).alias("evt_count"),
        truncate(F.sum(param_num("params", 2) / scale)).alias("amount"),
    )


def _for_token(df: DataFrame, column: str, token) -> DataFrame:
    if isinstance(token, DataFrame):
        one = F.broadcast(token.select(F.col("token").alias(column)))
        return df.join(one, column, "left_semi")
    return df.where(F.col(column) == F.lit(token))


def rejected_transactions_by_day(txs: DataFrame) -> DataFrame:
    """Cancellations with nothing to cancel, counted by UTC day, oldest day first."""
    net = txs.groupBy("to_address", "block_time", "hash").agg(F.sum("status").alias("net"))
    return (
        net.where(F.col("net") < 0)
        .groupBy(utc_date("block_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("rejected"))
        .orderBy("day")
    )


def contracts_by_last_event(contracts: DataFrame) -> DataFrame:
    """Number of current contracts per last event date, newest first."""
    return (
        latest_contracts(contracts)
        .groupBy("last_event_date")
        .agg(F.count(F.lit(1)).alias("contracts"))
        .orderBy(F.col("last_event_date").desc())
    )


def method_call_counts(txs: DataFrame, since) -> DataFrame:
    """Signed call counts by contract, method and day since a time, largest first."""
    start = as_timestamp(since)
    first_month = as_date(since).replace(day=1)
    return (
        txs.where((F.col("block_time") >= start) & (F.col("block_month") >= F.lit(first_month)))
        .where((F.col("to_address") != "") & ~F.col("method").isin("", "UNKNOWN"))
        .groupBy(
            F.col("to_address").alias("contract"), "method", utc_date("block_time").alias("tx_date")
        )
        .agg(F.sum("status").cast("long").alias("calls"))
        .orderBy(F.col("calls").desc(), "contract", "method", "tx_date")
    )


def miner_block_series(src: DataFrame, start, end) -> DataFrame:
    """Daily block counts per miner over an inclusive date range, for a chart.

    Over the miner rollup the partial rows of a day are summed first.
    """
    lo, hi = as_date(start), as_date(end)
    if _is_rollup(src, "block_count"):
        rows = src.where(F.col("block_date").between(F.lit(lo), F.lit(hi)))
        grouped = rows.groupBy("block_date", "miner").agg(
            F.sum("block_count").cast("long").alias("blocks")
        )
    else:
        rows = src.where(time_range("block_time", lo, hi + dt.timedelta(days=1)))
        grouped = rows.groupBy(
            utc_date("block_time").alias("block_date"), F.lower("miner").alias("miner")
        ).agg(F.count(F.lit(1)).alias("blocks"))
    return grouped.orderBy("block_date", F.col("blocks").desc(), "miner")
