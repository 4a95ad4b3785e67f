"""What accounts hold and where their tokens went: ether totals, token owners, traced funds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.columns import ZERO_ADDRESS, hex_digits, hex_to_decimal, param_str
from chainlens.functions.keccak import topic
from chainlens.session import checkpoint_root
from chainlens.sources.raw import live_logs, read_logs

TRANSFER_TOPIC = topic("Transfer(address,address,uint256)")


def ether_ledger(raw_blocks: DataFrame, raw_receipts: DataFrame) -> DataFrame:
    """Exact wei that every account received, sent and paid in fees: ``(account, received, sent, fees, net)``.

    Value moves only if the receipt's status is ``0x1``; the fee, gas used times gas price, is also paid for
    a failed transaction. Each transaction hash counts once. Every sender and recipient has a row.
    """
    t = F.col("t")
    sent = raw_blocks.select(F.explode("transactions").alias("t")).select(
        hex_digits(t["hash"]).alias("hash"), hex_digits(t["from_address"]).alias("sender"), hex_digits(t["to_address"]).alias("recipient"),
        hex_to_decimal(t["value"]).alias("value"), hex_to_decimal(t["gas_price"]).alias("gas_price"),
    ).dropDuplicates(["hash"])
    receipts = raw_receipts.groupBy(hex_digits("transaction_hash").alias("receipt")).agg(
        F.max(F.col("status").eqNullSafe("0x1")).alias("ok"), F.max(hex_to_decimal("gas_used")).alias("gas_used")
    )
    done = sent.join(receipts, F.col("hash") == F.col("receipt"), "left")
    none = F.lit(0).cast("decimal(38,0)")
    value = F.when(F.col("ok"), F.col("value")).otherwise(none)
    fee = F.coalesce((F.col("gas_used") * F.col("gas_price")).cast("decimal(38,0)"), none)
    sides = F.array(
        F.struct(F.col("recipient").alias("account"), value.alias("received"), none.alias("sent"), none.alias("fees")),
        F.struct(F.col("sender").alias("account"), none.alias("received"), value.alias("sent"), fee.alias("fees")),
    )
    moved = done.select(F.inline(sides)).where("account is not null and account != ''")
    sums = moved.groupBy("account").agg(*[F.sum(c).cast("decimal(38,0)").alias(c) for c in ("received", "sent", "fees")])
    return sums.withColumn("net", (F.col("received") - F.col("sent") - F.col("fees")).cast("decimal(38,0)"))


def nft_owners(raw_blocks: DataFrame, raw_logs: DataFrame) -> DataFrame:
    """``(contract, token_id, owner, since, transfers)``: who holds each non-fungible token after its last transfer.

    Such a transfer has its token id as fourth topic, so no ABI is needed. Burnt tokens belong to the zero address.
    """
    topics = F.col("topics")
    moved = raw_logs.where((F.size(topics) == 4) & (hex_digits(F.get(topics, F.lit(0))) == TRANSFER_TOPIC))
    logs = live_logs(read_logs(moved, raw_blocks)).select(
        F.col("address").alias("contract"), F.lpad(F.get(topics, F.lit(3)), 64, "0").alias("token_id"), F.struct("block_number", "log_index").alias("at"),
        F.struct(F.right(F.get(topics, F.lit(2)), F.lit(40)).alias("owner"), F.col("block_time").alias("since")).alias("last"),
    )
    held = logs.groupBy("contract", "token_id").agg(F.max_by("last", "at").alias("last"), F.count(F.lit(1)).alias("transfers"))
    return held.select("contract", "token_id", "last.owner", "last.since", "transfers")


def token_moves(logs: DataFrame) -> DataFrame:
    """``(at, sender, recipient)`` of every live Transfer event of any token, each once; ``at`` is its place in the chain."""
    sides = F.struct(hex_digits(param_str("params", 0)).alias("sender"), hex_digits(param_str("params", 1)).alias("recipient"))
    rows = logs.where((F.col("event") == "Transfer") & (F.size("params") > 0)).select("block_number", "log_index", "removed", sides.alias("sides"))
    once = rows.groupBy("block_number", "log_index").agg(F.sum(-F.signum("removed")).alias("live"), F.min("sides").alias("sides")).where("live > 0")
    return once.select(F.struct("block_number", "log_index").alias("at"), "sides.*")


def busiest_sender(moves: DataFrame) -> str | None:
    """The account, other than the zero address, that sends most transfers; of equal ones the smallest."""
    row = moves.where(F.col("sender") != ZERO_ADDRESS).groupBy("sender").count().orderBy(F.desc("count"), "sender").first()
    return row["sender"] if row else None


def trace_funds(moves: DataFrame, suspect: str) -> DataFrame:
    """Every account that tokens of ``suspect`` may have reached: ``(account, block_number, log_index, source, hops)``.

    An account is reached by the first transfer whose sender was reached before it, so money never flows
    back in time. Each round follows only accounts that were reached, or reached earlier, in the round
    before; it joins them to their later transfers and keeps the first one for each recipient. ``hops`` are then counted
    along the sources, in rounds that double the distance.
    """
    checkpoint_root(moves.sparkSession)
    moves = moves.where((F.col("recipient") != suspect) & (F.col("recipient") != ZERO_ADDRESS)).checkpoint()

    def first(rows: DataFrame) -> DataFrame:
        return rows.groupBy("account").agg(F.min(F.struct("at", "source")).alias("m")).select("account", "m.at", "m.source")

    reached = first(moves.where(F.col("sender") == suspect).select(F.col("recipient").alias("account"), "at", F.col("sender").alias("source"))).checkpoint()
    new = reached
    while not new.isEmpty():
        known = new.select(F.col("account").alias("sender"), F.col("at").alias("since"))
        later = first(moves.join(known, "sender").where(F.col("at") > F.col("since")).select(F.col("recipient").alias("account"), "at", F.col("sender").alias("source")))
        before = reached.select(F.col("account").alias("old"), F.col("at").alias("old_at"))
        new = later.join(before, F.col("account") == F.col("old"), "left").where(F.col("old_at").isNull() | (F.col("at") < F.col("old_at"))).drop("old", "old_at").checkpoint()
        reached = first(reached.union(new)).checkpoint()
    steps = reached.select("account", F.col("source").alias("up"), F.lit(1).alias("hops")).checkpoint()
    while not steps.where(F.col("up") != suspect).isEmpty():
        above = steps.select(F.col("account").alias("a"), F.col("up").alias("next"), F.col("hops").alias("more"))
        steps = steps.join(above, F.col("up") == F.col("a"), "left").select("account", F.coalesce("next", "up").alias("up"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops")).checkpoint()
    return reached.join(steps.select("account", "hops"), "account").select("account", "at.block_number", "at.log_index", "source", "hops")
