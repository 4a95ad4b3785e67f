"""The contract dimension: latest versions, lookups, ABI registration, metadata and activity.

The stored dimension keeps several versions per address (``version`` is unique and
larger is newer). Readers take the latest version per address with a max-then-semi-join,
which stays two hash-based passes (partial max, then a semi join on the unique
version) instead of a window sort over every version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.columns import as_date, hex_digits, hex_to_double, hex_to_long, utc_date

CONTRACT_COLUMNS = (
    "address",
    "name",
    "symbol",
    "decimals",
    "total_supply",
    "last_event_date",
    "last_error_date",
    "abi",
    "version",
)

# Date that stands for "never failed".
NEVER = dt.date(1970, 1, 1)


def latest_contracts(contracts: DataFrame) -> DataFrame:
    """One row per address: the row with the largest ``version``, columns unchanged."""
    newest = contracts.groupBy("address").agg(F.max("version").alias("version"))
    return contracts.join(newest, ["address", "version"], "left_semi")


def upsert_contracts(
    current: DataFrame, updates: DataFrame | None = None, version: int | None = None
) -> DataFrame:
    """The current dimension after applying ``updates``: the latest row per address wins.

    Update rows without a ``version`` get one batch version above every stored one
    (``version``, or the stored maximum plus one), so a later write always wins even
    when its dates are older. Such a batch holds one row per address.
    """
    if updates is None:
        return latest_contracts(current).select(*CONTRACT_COLUMNS)
    if "version" not in updates.columns:
        if version is None:
            top = current.agg(F.max("version")).first()[0]
            version = (top or 0) + 1
        updates = updates.dropDuplicates(["address"]).withColumn("version", F.lit(version).cast("long"))
    merged = current.select(*CONTRACT_COLUMNS).unionByName(updates.select(*CONTRACT_COLUMNS))
    return latest_contracts(merged).select(*CONTRACT_COLUMNS)


def recent_contracts(contracts: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Current contracts whose last event date is strictly after ``as_of - days``."""
    cutoff = as_date(as_of) - dt.timedelta(days=days)
    return latest_contracts(contracts).where(F.col("last_event_date") > F.lit(cutoff))


def lookup_contracts(contracts: DataFrame, addresses=None, symbol: str | None = None) -> DataFrame:
    """Current contracts by exact symbol, or by ``0x`` addresses in any case."""
    current = latest_contracts(contracts)
    if symbol is not None:
        current = current.where(F.col("symbol") == F.lit(symbol))
    if addresses is not None:
        if isinstance(addresses, DataFrame):
            wanted = addresses.select(hex_digits(F.col(addresses.columns[0])).alias("address"))
            current = current.join(wanted.distinct(), "address", "left_semi")
        else:
            keys = sorted({a.lower()[2:] if a.lower().startswith("0x") else a.lower() for a in addresses})
            current = current.where(F.col("address").isin(keys))
    return current


def token_contracts(contracts: DataFrame) -> DataFrame:
    """Current contracts with a usable symbol: address, symbol, decimals."""
    return (
        latest_contracts(contracts)
        .where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
        .select("address", "symbol", "decimals")
    )


# ---------------------------------------------------------------- ABI registration


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _alone(text: Column) -> Column:
    """JSON text as the only item of a variant array; null, or more items, if anything follows the value."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def _verified_abi(body: Column) -> Column:
    """The ABI text of a response body, or null when the body is unusable."""

    def result(v: Column) -> Column:
        texts = [F.schema_of_variant(F.try_variant_get(v, f"$[0].{name}", "variant")) == "STRING" for name in ("status", "result")]
        ok = F.try_variant_get(v, "$[1]", "variant").isNull() & texts[0] & texts[1] & (F.try_variant_get(v, "$[0].status", "string") == "1")
        return F.when(ok, F.try_variant_get(v, "$[0].result", "string"))

    def is_array(v: Column) -> Column:
        return F.try_variant_get(v, "$[1]", "variant").isNull() & F.try_variant_get(v, "$[0]", "array<variant>").isNotNull()

    return _with(_with(_alone(body), result), lambda abi: F.when(_with(_alone(abi), is_array), abi))


def register_contracts(abi_responses: DataFrame, new: DataFrame | None = None, first: bool = False) -> DataFrame:
    """The ABI of each address from the lookup service's responses.

    The latest response per address wins, and on equal times a verified one. A
    response is verified when its body is JSON with the text ``"1"`` as status and, as
    result, a text that parses as a JSON array; the ABI is then that text exactly,
    otherwise ``''``. Anything after the body or the array makes it unusable.
    With ``new`` (addresses met in a batch), only those addresses are returned. With
    ``first``, the earliest response wins instead: what was known at the start.
    """
    rows = abi_responses.select(hex_digits("address").alias("address"), "fetched_at", "body")
    if new is not None:
        rows = rows.join(new.select("address").distinct(), "address", "left_semi")
    rows = rows.select("address", "fetched_at", _verified_abi(F.col("body")).alias("abi"))
    rows = rows.select("address", "fetched_at", F.coalesce("abi", F.lit("")).alias("abi"), F.col("abi").isNotNull().alias("verified"))
    best = F.max_by(F.struct("abi", "verified"), F.struct("fetched_at", "verified"))
    if first:
        best = F.min_by(F.struct("abi", "verified"), F.struct("fetched_at", ~F.col("verified")))
    return rows.groupBy("address").agg(best.alias("r")).select(
        "address", F.col("r.abi").alias("abi"), F.col("r.verified").alias("verified")
    )


# ---------------------------------------------------------------- token metadata


def _abi_string_stages(df: DataFrame, hex_col: str, out: str) -> DataFrame:
    """Adds ``out``: the ABI-encoded ``string`` in ``hex_col`` (hex digits), null when it does not decode.

    Each step is its own projection over plain columns, so no hex parsing is
    repeated inside another and every step stays in generated code.
    """
    h = F.col(hex_col)
    most = F.length(h) / 2  # no offset or length beyond the text can be right
    staged = df.withColumn("__off", hex_to_long(F.substring(h, 1, 64)))
    staged = staged.withColumn(
        "__start", F.when(F.col("__off") < most, F.col("__off") * 2 + 1)
    )
    staged = staged.withColumn("__n", hex_to_long(F.substring(h, F.col("__start"), 64)))
    body_start = F.col("__start") + 64
    n = F.when(F.col("__n") < most, F.col("__n"))
    fits = (body_start - 1 + n * 2) <= F.length(h)
    text = F.try_validate_utf8(F.unhex(F.substring(h, body_start, n * 2)).cast("string"))
    return staged.withColumn(out, F.when(h.rlike("^[0-9a-f]*$") & fits, text)).drop("__off", "__start", "__n")


def enrich_token_metadata(call_results: DataFrame, contracts: DataFrame | None = None) -> DataFrame:
    """Name, symbol, decimals and total supply per address from metadata call results.

    Each failed call (null result, undecodable result or no row) blanks only its own
    field, to ``''`` or 0. With ``contracts``, the fields are filled into those rows.
    """
    fn = F.col("function")
    typed = call_results.select(
        hex_digits("address").alias("address"), "function", hex_digits("result").alias("h")
    )
    typed = _abi_string_stages(typed, "h", "text")
    rows = typed.select(
        "address",
        F.when(fn == "name", F.col("text")).alias("name"),
        F.when(fn == "symbol", F.col("text")).alias("symbol"),
        F.when(fn == "decimals", hex_to_long("h").try_cast("int")).alias("decimals"),
        F.when(fn == "totalSupply", hex_to_double("h")).alias("total_supply"),
    )
    meta = rows.groupBy("address").agg(
        F.coalesce(F.max("name"), F.lit("")).alias("name"),
        F.coalesce(F.max("symbol"), F.lit("")).alias("symbol"),
        F.coalesce(F.max("decimals"), F.lit(0)).cast("int").alias("decimals"),
        F.coalesce(F.max("total_supply"), F.lit(0.0)).alias("total_supply"),
    )
    if contracts is None:
        return meta
    keep = [c for c in contracts.columns if c not in ("name", "symbol", "decimals", "total_supply")]
    joined = contracts.select(*keep).join(meta, "address", "left")
    return joined.select(
        *keep,
        F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("symbol", F.lit("")).alias("symbol"),
        F.coalesce("decimals", F.lit(0)).alias("decimals"),
        F.coalesce("total_supply", F.lit(0.0)).alias("total_supply"),
    )


# ---------------------------------------------------------------- activity


def decoding_outcomes(txs: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per decoded call or log: (address, outcome, day).

    ``UNKNOWN`` is an error; any other non-empty name is an event; ``''`` is no outcome.
    """

    def outcomes(df: DataFrame, address: str, name: str) -> DataFrame:
        n = F.col(name)
        return df.where(n != "").select(
            F.col(address).alias("address"),
            F.when(n == "UNKNOWN", F.lit("error")).otherwise(F.lit("event")).alias("outcome"),
            utc_date("block_time").alias("day"),
        )

    return outcomes(txs, "to_address", "method").unionByName(outcomes(logs, "address", "event"))


def update_contract_activity(contracts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Move last event and last error dates forward, never back.

    An error also counts as activity, so it moves the event date too. Outcomes are
    pre-aggregated to one row per address before they meet the dimension.
    """
    latest = outcomes.groupBy("address").agg(
        F.max("day").alias("event_day"),
        F.max(F.when(F.col("outcome") == "error", F.col("day"))).alias("error_day"),
    )
    current = latest_contracts(contracts)
    joined = current.join(latest, "address", "left")
    return joined.select(
        *[c for c in current.columns if c not in ("last_event_date", "last_error_date")],
        F.greatest("last_event_date", "event_day").alias("last_event_date"),
        F.greatest("last_error_date", "error_day").alias("last_error_date"),
    )


def discover_contracts(
    txs: DataFrame, logs: DataFrame, contracts: DataFrame, include_standard: bool = False
) -> DataFrame:
    """Addresses met in a batch that need their own ABI and are not in the dimension yet.

    ``txs`` and ``logs`` carry ``needs_abi`` flags from the decoder's signature match:
    calls and logs fully served by the standard signatures need no ABI of their own,
    so their contracts are left out unless ``include_standard`` asks for every contract
    with a decoded call or log, as token reports by symbol need.
    The first UTC day each address was seen comes along.
    """
    tx_wanted, log_wanted = F.col("needs_abi"), F.col("needs_abi")
    if include_standard:
        tx_wanted = tx_wanted | ((F.col("method") != "") & (F.col("to_address") != ""))
        log_wanted = log_wanted | (F.col("event") != "")
    seen = (
        txs.where(tx_wanted).select(F.col("to_address").alias("address"), "block_time")
        .unionByName(logs.where(log_wanted).select("address", "block_time"))
    )
    first = seen.groupBy("address").agg(F.min(utc_date("block_time")).alias("first_seen"))
    known = contracts.select("address").distinct()
    return first.join(known, "address", "left_anti")
