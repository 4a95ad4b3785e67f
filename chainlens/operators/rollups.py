"""Maintained rollups of the fact tables.

Each rollup is described once, as data: the fact table it reads, a row filter, its
period and keys, and its measures (sums and maxima). Building a rollup, folding new
rows into one, rebuilding months of one and slicing one all read that description.

Sums and maxima are both decomposable, so every rollup is a plain ``groupBy().agg()``
that Spark runs as a partial (map-side) aggregate followed by one shuffle on the
group keys. A hot contract or account is collapsed by the partial aggregate before
the shuffle, so key skew does not reach the reducers.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.columns import month_floor, month_start, param_addr, param_num, utc_date


@dataclass(frozen=True)
class Measure:
    name: str
    kind: str  # "sum" or "max"
    expr: Callable[[], Column]
    dtype: str


@dataclass(frozen=True)
class RollupSpec:
    name: str
    source: str  # "blocks", "transactions" or "logs"
    period: str  # output period column
    grain: str  # "day" or "month"
    keys: tuple[tuple[str, Callable[[], Column]], ...]
    measures: tuple[Measure, ...]
    where: Callable[[], Column] | None = None

    @property
    def key_names(self) -> list[str]:
        return [self.period] + [k for k, _ in self.keys]

    @property
    def columns(self) -> list[str]:
        return self.key_names + [m.name for m in self.measures]

    def period_expr(self) -> Column:
        return utc_date("block_time") if self.grain == "day" else month_start("block_time")


def _one() -> Column:
    return F.lit(1).cast("long")


def _status() -> Column:
    return F.col("status").cast("long")


def _live_logs() -> Column:
    return F.col("removed") != 1


def _transfer_calls() -> Column:
    return (F.col("method") == "transfer") & (F.col("to_address") != "")


def _transfer_logs() -> Column:
    return _live_logs() & (F.col("event") == "Transfer") & (F.col("address") != "")


def _call_amount() -> Column:
    return _status() * param_num("params", 1)


def _log_amount() -> Column:
    return param_num("params", 2)


_TX_TOKEN_MEASURES = (
    Measure("tx_count", "sum", _status, "long"),
    Measure("tx_amount", "sum", _call_amount, "double"),
)
_LOG_TOKEN_MEASURES = (
    Measure("evt_count", "sum", _one, "long"),
    Measure("evt_amount", "sum", _log_amount, "double"),
)

ROLLUPS: dict[str, RollupSpec] = {
    spec.name: spec
    for spec in (
        RollupSpec(
            "daily_blocks_by_miner",
            "blocks",
            "block_date",
            "day",
            (("miner", lambda: F.lower(F.col("miner"))),),
            (
                Measure("block_count", "sum", _one, "long"),
                Measure("max_difficulty", "max", lambda: F.col("difficulty"), "double"),
                Measure("total_gas_used", "sum", lambda: F.col("gas_used").cast("long"), "long"),
            ),
        ),
        RollupSpec(
            "daily_transactions_by_contract",
            "transactions",
            "tx_date",
            "day",
            (("contract", lambda: F.col("to_address")),),
            (
                Measure("tx_count", "sum", _status, "long"),
                Measure("max_block_number", "max", lambda: F.col("block_number"), "long"),
                Measure("max_gas_price", "max", lambda: F.col("gas_price"), "long"),
                Measure("total_gas", "sum", lambda: _status() * F.col("gas"), "long"),
            ),
        ),
        RollupSpec(
            "daily_token_transfers_by_contract",
            "transactions",
            "tx_date",
            "day",
            (("contract", lambda: F.col("to_address")),),
            _TX_TOKEN_MEASURES,
            _transfer_calls,
        ),
        RollupSpec(
            "monthly_tokens_sent_by_account",
            "transactions",
            "tx_month",
            "month",
            (("contract", lambda: F.col("to_address")), ("sender", lambda: F.col("from_address"))),
            _TX_TOKEN_MEASURES,
            _transfer_calls,
        ),
        RollupSpec(
            "monthly_tokens_received_by_account",
            "transactions",
            "tx_month",
            "month",
            (
                ("contract", lambda: F.col("to_address")),
                ("recipient", lambda: param_addr("params", 0)),
            ),
            _TX_TOKEN_MEASURES,
            _transfer_calls,
        ),
        RollupSpec(
            "daily_events_by_contract",
            "logs",
            "evt_date",
            "day",
            (("contract", lambda: F.col("address")), ("event", lambda: F.col("event"))),
            (Measure("evt_count", "sum", _one, "long"),),
            _live_logs,
        ),
        RollupSpec(
            "daily_token_events_by_contract",
            "logs",
            "evt_date",
            "day",
            (("contract", lambda: F.col("address")),),
            _LOG_TOKEN_MEASURES,
            _transfer_logs,
        ),
        RollupSpec(
            "monthly_tokens_sent_event_by_account",
            "logs",
            "evt_month",
            "month",
            (("contract", lambda: F.col("address")), ("sender", lambda: param_addr("params", 0))),
            _LOG_TOKEN_MEASURES,
            _transfer_logs,
        ),
        RollupSpec(
            "monthly_tokens_received_event_by_account",
            "logs",
            "evt_month",
            "month",
            (
                ("contract", lambda: F.col("address")),
                ("recipient", lambda: param_addr("params", 1)),
            ),
            _LOG_TOKEN_MEASURES,
            _transfer_logs,
        ),
    )
}


def spec_of(name: str | RollupSpec) -> RollupSpec:
    return name if isinstance(name, RollupSpec) else ROLLUPS[name]


#: What the rollups of each fact table read: columns of every row, and columns of only those rows that meet the condition.
_READ: dict[str, tuple[list[str], list[str], Callable[[], Column]]] = {
    "blocks": (["block_time", "miner", "difficulty", "gas_used"], [], lambda: F.lit(True)),
    "transactions": (
        ["block_time", "to_address", "method", "status", "block_number", "gas_price", "gas"],
        ["from_address", "params"],
        _transfer_calls,
    ),
    "logs": (["block_time", "address", "event", "removed"], ["params"], _transfer_logs),
}


def rollup_facts(source: str, facts: DataFrame, *keep: str) -> DataFrame:
    """Rows of a fact table with only the values that its rollups read, and the columns ``keep``.

    For callers that shuffle or store the rows before they build several rollups of them:
    senders and arguments, the widest values, are null except in transfers.
    """
    always, sometimes, when = _READ[source]
    return facts.select(*keep, *always, *[F.when(when(), F.col(c)).alias(c) for c in sometimes])


def _agg_exprs(spec: RollupSpec, from_rows: bool) -> list[Column]:
    out = []
    for m in spec.measures:
        src = m.expr() if from_rows else F.col(m.name)
        agg = F.sum(src) if m.kind == "sum" else F.max(src)
        out.append(agg.cast(m.dtype).alias(m.name))
    return out


def build_rollup(name: str | RollupSpec, facts: DataFrame) -> DataFrame:
    """The rollup of a fact table: one row per period and keys, zero-sum groups kept."""
    spec = spec_of(name)
    rows = facts.where(spec.where()) if spec.where else facts
    keyed = rows.select(
        spec.period_expr().alias(spec.period),
        *[expr().alias(k) for k, expr in spec.keys],
        *[m.expr().alias(f"__m_{m.name}") for m in spec.measures],
    )
    aggs = []
    for m in spec.measures:
        src = F.col(f"__m_{m.name}")
        agg = F.sum(src) if m.kind == "sum" else F.max(src)
        aggs.append(agg.cast(m.dtype).alias(m.name))
    return keyed.groupBy(*spec.key_names).agg(*aggs).select(*spec.columns)


def combine_rollups(name: str | RollupSpec, *parts: DataFrame) -> DataFrame:
    """Re-aggregate rollup rows: sums add and maxima take the larger."""
    spec = spec_of(name)
    union = parts[0].select(*spec.columns)
    for p in parts[1:]:
        union = union.unionByName(p.select(*spec.columns))
    return union.groupBy(*spec.key_names).agg(*_agg_exprs(spec, False)).select(*spec.columns)


def merge_rollup(name: str | RollupSpec, current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Fold new fact rows into a rollup. Equals the rollup of all rows together.

    The new rows are aggregated first (partial and final), so only one row per group
    of the new batch meets the current rollup in the second aggregation.
    """
    spec = spec_of(name)
    return combine_rollups(spec, current, build_rollup(spec, new_rows))


def rollup_slice(name: str | RollupSpec, rollup: DataFrame, period) -> DataFrame:
    """One day or month of a rollup, aggregated again over its other keys."""
    spec = spec_of(name)
    rows = rollup.where(F.col(spec.period) == F.lit(period))
    return rows.groupBy(*[k for k, _ in spec.keys]).agg(*_agg_exprs(spec, False))


def rollup_month(name: str | RollupSpec) -> Column:
    """The storage partition of a rollup row: the first day of its period's month."""
    spec = spec_of(name)
    return F.trunc(F.col(spec.period), "month")


def months_of(facts: DataFrame, start, end) -> DataFrame:
    """Fact rows of the months from ``start``'s up to, not including, ``end``'s.

    The filter is on the ``block_month`` partition column, so a partitioned fact
    table is pruned to those months before any file is opened.
    """
    lo, hi = month_floor(start), month_floor(end)
    return facts.where((F.col("block_month") >= F.lit(lo)) & (F.col("block_month") < F.lit(hi)))


def backfill_rollup(name: str | RollupSpec, facts: DataFrame, start, end) -> DataFrame:
    """The rollup rows of the whole months from ``start``'s up to, not including, ``end``'s.

    Written with ``sinks.overwrite_rollup_months`` they replace exactly those months,
    so running a backfill twice leaves the same rows.
    """
    spec = spec_of(name)
    return build_rollup(spec, months_of(facts, start, end))
