"""Token reports: transfers joined to token metadata, and top-k accounts.

Joins to the contract dimension are left to Spark's planner: the dimension is
broadcast when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
and shuffled otherwise, and AQE re-plans (or splits a skewed hot contract) at run
time. Only top-k results, whose size is bounded by k, are broadcast explicitly.
Daily and per-account totals are aggregated before any join, so the dimension meets
one row per (contract, day) instead of one row per transfer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.columns import (
    ZERO_ADDRESS,
    as_date,
    hex_byte_length,
    hex_digits,
    month_range,
    param,
    param_num,
    param_str,
    utc_date,
)
from chainlens.operators.contracts import enrich_token_metadata, latest_contracts, token_contracts
from chainlens.operators.reports import (
    _for_token,
    daily_token_transfers,
    daily_transfer_events,
    truncate,
)
from chainlens.sources.raw import block_stamps


def _scale(decimals_col: str = "decimals"):
    return F.pow(F.lit(10.0), F.col(decimals_col))


def token_transfer_details(txs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each transfer call to a contract with a symbol, with recipient and scaled amount.

    The sign is ignored: every stored row appears.
    """
    tokens = token_contracts(contracts).withColumnRenamed("address", "to_address")
    calls = txs.where(F.col("method") == "transfer").select(
        "hash",
        "from_address",
        "to_address",
        param_str("params", 0).alias("recipient"),
        param_num("params", 1).alias("raw_amount"),
        "block_time",
    )
    return calls.join(tokens, "to_address", "inner").select(
        "hash",
        "from_address",
        "to_address",
        "recipient",
        (F.col("raw_amount") / _scale()).alias("amount"),
        "block_time",
        "symbol",
        "decimals",
    )


def top_daily_token_transfers(txs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Transfer calls per symbol and day: count and total amount, largest count first.

    Contracts sharing a symbol merge; each contract's amount is scaled by its own
    decimals. Calls are first totalled per (contract, day), so the join sees one row
    per group, not one per call.
    """
    daily = (
        txs.where(F.col("method") == "transfer")
        .groupBy(F.col("to_address").alias("address"), utc_date("block_time").alias("tx_date"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(param_num("params", 1)).alias("raw"))
    )
    return symbol_day_totals(daily, contracts)


def symbol_day_totals(daily: DataFrame, contracts: DataFrame) -> DataFrame:
    """(address, tx_date, n, raw) groups labelled with symbols and merged per symbol and day."""
    tokens = token_contracts(contracts)
    return (
        daily.join(tokens, "address", "inner")
        .groupBy("symbol", "tx_date")
        .agg(
            F.sum("n").cast("long").alias("transfers"),
            F.sum(F.col("raw") / _scale()).alias("amount"),
        )
        .orderBy(F.col("transfers").desc(), "symbol", "tx_date")
    )


def _label_top(groups: DataFrame, contracts: DataFrame, count: str, amount: str, date: str, k: int):
    top = groups.orderBy(F.col(count).desc(), "contract", date).limit(k)
    tokens = token_contracts(contracts).withColumnRenamed("address", "contract")
    return (
        tokens.join(F.broadcast(top), "contract", "inner")
        .select(
            "contract",
            date,
            count,
            (F.col(amount) / _scale()).alias("amount"),
            "symbol",
        )
        .orderBy(F.col(count).desc(), "contract", date)
    )


def token_transfers_by_symbol(src: DataFrame, contracts: DataFrame, month, k: int = 2000) -> DataFrame:
    """The top k (contract, day) groups of transfer calls by count, then labelled and scaled.

    The limit applies before the symbol match, so fewer than k rows may remain.
    """
    groups = daily_token_transfers(src, month)
    return _label_top(groups, contracts, "tx_count", "tx_amount", "tx_date", k)


def transfer_events_by_symbol(src: DataFrame, contracts: DataFrame, month, k: int = 2000) -> DataFrame:
    """As ``token_transfers_by_symbol`` over Transfer logs."""
    groups = daily_transfer_events(src, month)
    return _label_top(groups, contracts, "evt_count", "evt_amount", "evt_date", k)


def _account(c):
    """Account text compared lower-cased and without ``0x``."""
    c = F.lower(c)
    return F.when(c.startswith("0x"), F.substring(c, 3, 1 << 30)).otherwise(c)


def _side_by_side(sent: DataFrame, received: DataFrame, measures: list[str]) -> DataFrame:
    joined = F.broadcast(sent).join(F.broadcast(received), "account", "full_outer")
    return joined.select(
        "account", *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in measures]
    ).orderBy("account")


def _top(df: DataFrame, by: str, k: int) -> DataFrame:
    return df.orderBy(F.col(by).desc(), "account").limit(k)


def top_transfer_accounts(src: DataFrame, month, k: int = 500) -> DataFrame:
    """The top k senders and top k recipients of transfer calls by signed count.

    Over the monthly sender and recipient rollups pass ``src`` as a pair
    ``(sent_rollup, received_rollup)``.
    """
    if isinstance(src, tuple):
        sent_src, recv_src = src
        m = F.lit(as_date(month).replace(day=1))
        sent = sent_src.where(F.col("tx_month") == m).groupBy(_account(F.col("sender")).alias("account"))
        recv = recv_src.where(F.col("tx_month") == m).groupBy(
            _account(F.col("recipient")).alias("account")
        )
        sent = sent.agg(F.sum("tx_count").cast("long").alias("sent"))
        recv = recv.agg(F.sum("tx_count").cast("long").alias("received"))
    else:
        rows = src.where(month_range("block_time", month)).where(F.col("method") == "transfer")
        sent = rows.groupBy(_account(F.col("from_address")).alias("account")).agg(
            F.sum("status").cast("long").alias("sent")
        )
        recv = rows.groupBy(
            _account(F.substring(param_str("params", 0), 3, 1 << 30)).alias("account")
        ).agg(F.sum("status").cast("long").alias("received"))
    return _side_by_side(_top(sent, "sent", k), _top(recv, "received", k), ["sent", "received"])


def top_event_accounts(src: DataFrame, month, k: int = 1000) -> DataFrame:
    """The top k sending and receiving accounts of Transfer logs by count, side by side.

    Over the facts the zero address is removed after the limit, so a list may hold
    fewer than k accounts; over the monthly event rollups (a pair, as in
    ``top_transfer_accounts``) it is removed before the limit.
    """
    zero = F.col("account") == ZERO_ADDRESS
    if isinstance(src, tuple):
        sent_src, recv_src = src
        m = F.lit(as_date(month).replace(day=1))
        sent = (
            sent_src.where(F.col("evt_month") == m)
            .groupBy(_account(F.col("sender")).alias("account"))
            .agg(F.sum("evt_count").cast("long").alias("sent"))
            .where(~zero)
        )
        recv = (
            recv_src.where(F.col("evt_month") == m)
            .groupBy(_account(F.col("recipient")).alias("account"))
            .agg(F.sum("evt_count").cast("long").alias("received"))
            .where(~zero)
        )
        return _side_by_side(_top(sent, "sent", k), _top(recv, "received", k), ["sent", "received"])
    rows = src.where(month_range("block_time", month)).where(
        (F.col("removed") != 1) & (F.col("event") == "Transfer")
    )
    sent = rows.groupBy(_account(param_str("params", 0)).alias("account")).agg(
        F.count(F.lit(1)).alias("sent")
    )
    recv = rows.groupBy(_account(param_str("params", 1)).alias("account")).agg(
        F.count(F.lit(1)).alias("received")
    )
    top_sent = _top(sent, "sent", k).where(~zero)
    top_recv = _top(recv, "received", k).where(~zero)
    return _side_by_side(top_sent, top_recv, ["sent", "received"])


def token_top_accounts(src: DataFrame, token, month, decimals: int = 6, k: int = 500) -> DataFrame:
    """One token's top k senders and recipients by amount in Transfer logs.

    Accounts are ranked by their total in raw units; only then are amounts scaled and
    truncated toward zero. The zero address is kept. ``token`` is an address or a one-row DataFrame with a ``token`` column.
    """
    scale = F.pow(F.lit(10.0), F.lit(decimals))
    rows = src.where(month_range("block_time", month)).where(
        (F.col("removed") != 1) & (F.col("event") == "Transfer")
    )
    rows = _for_token(rows, "address", token).select(
        _account(param_str("params", 0)).alias("sender"),
        _account(param_str("params", 1)).alias("recipient"),
        param_num("params", 2).alias("units"),
    )

    def side(col: str, prefix: str) -> DataFrame:
        agg = rows.groupBy(F.col(col).alias("account")).agg(
            F.count(F.lit(1)).alias(f"{prefix}_count"), F.coalesce(F.sum("units"), F.lit(0.0)).alias("total")
        )
        amount = truncate(F.col("total") / scale).alias(f"{prefix}_amount")
        return _top(agg, "total", k).select("account", f"{prefix}_count", amount)

    sent, recv = side("sender", "sent"), side("recipient", "received")
    joined = F.broadcast(sent).join(F.broadcast(recv), "account", "full_outer")
    return joined.select(
        "account",
        F.coalesce("sent_count", F.lit(0)).cast("long").alias("sent_count"),
        F.coalesce("sent_amount", F.lit(0.0)).alias("sent_amount"),
        F.coalesce("received_count", F.lit(0)).cast("long").alias("received_count"),
        F.coalesce("received_amount", F.lit(0.0)).alias("received_amount"),
    ).orderBy("account")


def token_balances(logs: DataFrame) -> DataFrame:
    """What every account received and sent of each token, and the balance, in raw units.

    A log counts once if it is stored live more often than removed. Only ``Transfer`` events
    whose third argument is a ``value`` carry an amount. Accounts are lower-case hex
    digits. The zero address stays, so each token's received and sent have equal totals.
    """
    third = param("params", 2)
    transfers = logs.where((F.col("event") == "Transfer") & (third["name"] == "value")).select(
        "block_number", "log_index", (-F.col("removed")).alias("live"),
        F.struct(
            F.col("address").alias("contract"), hex_digits(param_str("params", 0)).alias("sender"),
            hex_digits(param_str("params", 1)).alias("recipient"), param_num("params", 2).alias("amount"),
        ).alias("t"),
    )
    once = transfers.groupBy("block_number", "log_index").agg(F.sum("live").alias("live"), F.min("t").alias("t")).where(F.col("live") > 0)
    none = F.lit(0.0)
    sides = F.array(
        F.struct(F.col("t.recipient").alias("account"), F.col("t.amount").alias("received"), none.alias("sent")),
        F.struct(F.col("t.sender").alias("account"), none.alias("received"), F.col("t.amount").alias("sent")),
    )
    moved = once.select(F.col("t.contract").alias("contract"), F.inline(sides))
    sums = moved.groupBy("contract", "account").agg(F.sum("received").alias("received"), F.sum("sent").alias("sent"))
    return sums.withColumn("balance", F.col("received") - F.col("sent"))


def met_contracts(raw_blocks: DataFrame, raw_logs: DataFrame) -> DataFrame:
    """``(address, last_seen)``: every address called with a method, or heard from, in the delivered blocks."""
    stamps = block_stamps(raw_blocks)
    sent = raw_blocks.select(hex_digits("hash").alias("block_hash"), F.explode("transactions").alias("tx"))
    called = sent.where(hex_byte_length("tx.input") >= 4).select("block_hash", hex_digits("tx.to_address").alias("address"))
    heard = raw_logs.where(F.size("topics") > 0).select(hex_digits("block_hash").alias("block_hash"), hex_digits("address").alias("address"))
    met = called.unionByName(heard).where(F.col("address").isNotNull()).distinct()
    return met.join(stamps, "block_hash").groupBy("address").agg(F.max(utc_date("block_time")).alias("last_seen"))


def token_registry(raw_blocks: DataFrame, raw_logs: DataFrame, call_results: DataFrame, contracts: DataFrame) -> DataFrame:
    """All tokens with a symbol: the stored ones, and new ones met in the delivered blocks (``is_new``).

    New tokens come with the metadata of their call results, whether or not standard
    signatures serve all their calls. ``last_seen`` is null for stored tokens.
    """
    columns = ["address", "name", "symbol", "decimals", "total_supply"]
    contracts = contracts.withColumn("address", hex_digits("address"))
    stored = latest_contracts(contracts).select(*columns, F.lit(False).alias("is_new"), F.lit(None).cast("date").alias("last_seen"))
    unknown = met_contracts(raw_blocks, raw_logs).join(contracts.select("address"), "address", "left_anti")
    new = enrich_token_metadata(call_results).join(unknown, "address").select(*columns, F.lit(True).alias("is_new"), "last_seen")
    return stored.unionByName(new).where(F.col("symbol") != "")


def transfers_by_symbol(logs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Transfer events and scaled amounts per symbol and day, removed logs left out.

    Summed per token and day before the tokens are joined.
    """
    live = logs.where((F.col("event") == "Transfer") & ~F.col("removed").eqNullSafe(1))
    days = live.groupBy("address", utc_date("block_time").alias("evt_date")).agg(
        F.count(F.lit(1)).alias("transfers"), F.sum(param_num("params", 2)).alias("units")
    )
    joined = days.join(tokens.select("address", "symbol", "decimals"), "address")
    return joined.groupBy("symbol", "evt_date").agg(
        F.sum("transfers").alias("transfers"), F.sum(F.col("units") / _scale()).alias("amount")
    )
