"""Decoding calls and logs against contract ABIs.

The lookups are joins that run before any Python:

1. ``signature_catalog`` explodes every current ABI into entries, hashes each
   *distinct* (kind, name, inputs) entry once, and adds the 42 standard token
   signatures under address ``''``.
2. ``decode_transactions`` and ``decode_logs`` broadcast-join the standard
   signatures (a fixed 42 rows) on the selector or topic, and join the per-contract
   catalog on (address, selector); Spark picks broadcast or shuffle for that one
   by its measured size, and AQE splits a hot contract's partition.
3. One Arrow UDF then applies the decoding rules to the joined rows; it is given the
   payload only when there is an entry to decode it with. Rows of one entry whose
   arguments take a word each are read as columns, others one by one.

The rules (standard signatures first, then the called contract's ABI):

calls: input under 4 bytes or no recipient -> ``''``; selector unknown ->
``UNKNOWN`` (error); exactly 4 bytes -> the name, no arguments; payload does not
decode -> ``UNKNOWN`` (error, unless standard); decodes -> name and arguments
(an event for the contract's activity, unless standard).

logs: no topics -> ``''``; a standard topic whose layout fits -> its name and
arguments; otherwise the emitter's ABI: topic unknown -> ``UNKNOWN`` (error);
known but does not decode -> the name without arguments (error); decodes -> name
and arguments (event).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from chainlens.functions import abi
from chainlens.functions.abi_columns import read_words, word_places
from chainlens.functions.keccak import keccak256
from chainlens.functions.standard import standard_entries
from chainlens.operators.contracts import latest_contracts
from chainlens.session import ship_package

_ENTRY_DDL = "array<struct<type:string,name:string,anonymous:boolean,inputs:string>>"
# Result types of the Arrow UDFs, as type objects so that Python workers can
# rebuild the functions without a session.
_HASHED = T.StructType(
    [T.StructField("signature", T.StringType()), T.StructField("selector", T.StringType())]
)
PARAM_TYPE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("value_string", T.StringType()),
        T.StructField("value_double", T.DoubleType()),
    ]
)
_DECODED = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("params", T.ArrayType(PARAM_TYPE)),
        T.StructField("outcome", T.StringType()),
    ]
)
CATALOG_COLUMNS = ["address", "kind", "selector", "name", "signature", "inputs", "anonymous"]


def _hash_entry(kind: str, name: str, inputs: str):
    try:
        sig = abi.signature(name, inputs)
    except (abi.DecodeError, ValueError, TypeError, AttributeError):
        return None, None
    digest = keccak256(sig).hex()
    return sig, digest[:8] if kind == "function" else digest


@F.pandas_udf(_HASHED)
def _hash_entries(kind: pd.Series, name: pd.Series, inputs: pd.Series) -> pd.DataFrame:
    rows = [_hash_entry(k, n, i) for k, n, i in zip(kind, name, inputs)]
    return pd.DataFrame(rows, columns=["signature", "selector"])


def standard_catalog(spark: SparkSession) -> DataFrame:
    """The 31 standard methods and 11 standard events, under address ``''``."""
    rows = []
    for e in standard_entries():
        sig, sel = _hash_entry(e["type"], e["name"], e["inputs"])
        rows.append(("", e["type"], sel, e["name"], sig, e["inputs"], False))
    schema = "address string, kind string, selector string, name string, signature string, inputs string, anonymous boolean"
    return spark.createDataFrame(rows, schema)


def abi_entries(contracts: DataFrame) -> DataFrame:
    """Function and event entries of each contract's ABI: (address, kind, name, inputs, anonymous)."""
    entries = contracts.where(F.col("abi") != "").select(
        "address", F.explode(F.from_json("abi", _ENTRY_DDL)).alias("e")
    )
    return entries.where(F.col("e.type").isin("function", "event") & F.col("e.name").isNotNull()).select(
        "address",
        F.col("e.type").alias("kind"),
        F.col("e.name").alias("name"),
        F.coalesce(F.col("e.inputs"), F.lit("[]")).alias("inputs"),
        F.coalesce(F.col("e.anonymous"), F.lit(False)).alias("anonymous"),
    )


def signature_catalog(contracts: DataFrame, latest: bool = True, standard: bool = True) -> DataFrame:
    """One row per method or event of every current ABI, with its selector or topic.

    Only distinct entries are hashed; entries repeated with one selector in an ABI
    give one row; blank or unparsable ABIs give none. Standard signatures come under
    address ``''``.
    """
    ship_package(contracts.sparkSession)
    current = latest_contracts(contracts) if latest else contracts
    entries = abi_entries(current)
    distinct = entries.select("kind", "name", "inputs").distinct()
    hashed = distinct.withColumn("h", _hash_entries("kind", "name", "inputs")).where(
        F.col("h.selector").isNotNull()
    )
    catalog = (
        entries.join(hashed, ["kind", "name", "inputs"], "inner")
        .select(
            "address",
            "kind",
            F.col("h.selector").alias("selector"),
            "name",
            F.col("h.signature").alias("signature"),
            "inputs",
            "anonymous",
        )
        .dropDuplicates(["address", "kind", "selector"])
    )
    if standard:
        catalog = catalog.unionByName(standard_catalog(contracts.sparkSession))
    return catalog.select(*CATALOG_COLUMNS)


def touched_contracts(contracts: DataFrame, txs: DataFrame | None = None, logs: DataFrame | None = None) -> DataFrame:
    """Only those contracts that the calls or logs reach."""
    parts = []
    if txs is not None:
        parts.append(txs.select(F.col("to_address").alias("address")))
    if logs is not None:
        parts.append(logs.select("address"))
    touched = parts[0]
    for p in parts[1:]:
        touched = touched.unionByName(p)
    return contracts.join(touched.distinct(), "address", "left_semi")


def touched_catalog(contracts: DataFrame, txs: DataFrame | None = None, logs: DataFrame | None = None) -> DataFrame:
    """The signature catalog of only those contracts the calls or logs reach.

    ``contracts`` holds current rows (one per address). Narrowing them to the
    recipients and emitters first means only the ABIs in use are exploded and
    hashed, however large the contract dimension grows.
    """
    return signature_catalog(touched_contracts(contracts, txs, logs), latest=False)


def _split(catalog: DataFrame, kind: str):
    mine = catalog.where(F.col("kind") == kind)
    std = mine.where(F.col("address") == "").select(
        "selector", F.col("name").alias("std_name"), F.col("inputs").alias("std_inputs")
    )
    own = mine.where((F.col("address") != "") & ~F.col("anonymous")).select(
        "address", "selector", F.col("name").alias("own_name"), F.col("inputs").alias("own_inputs")
    )
    return std, own


# ---------------------------------------------------------------- calls


def decode_call_row(input_len, no_recipient, payload, std_name, std_inputs, own_name, own_inputs):
    """(method, params, outcome) of one call by the rules above."""
    if input_len is None or input_len < 4 or no_recipient:
        return "", [], None
    if std_name is not None:
        name, inputs, standard = std_name, std_inputs, True
    elif own_name is not None:
        name, inputs, standard = own_name, own_inputs, False
    else:
        return "UNKNOWN", [], "error"
    if input_len == 4:
        return name, [], None
    try:
        params = abi.decode_call(inputs, bytes.fromhex(payload or ""))
    except (abi.DecodeError, ValueError, TypeError, OverflowError, RecursionError):
        return "UNKNOWN", [], None if standard else "error"
    return name, params, None if standard else "event"


def _decode_batch(names: pa.Array, inputs: pa.Array, outcomes: pa.Array, text: pa.Array, usable: pa.Array, topics: np.ndarray | None, row) -> pa.Array:
    """Decoded calls or logs of one Arrow batch.

    Usable rows are grouped by their ABI entry; those whose arguments take one word each are read as columns.
    ``row(i)`` decodes any other row by itself. ``topics`` counts the topics of logs that hold arguments.
    """
    kind, pieces, done = to_arrow_type(_DECODED), [], np.zeros(len(names), bool)
    usable, length = usable.fill_null(False).to_numpy(zero_copy_only=False), pc.utf8_length(text).fill_null(-1).to_numpy(zero_copy_only=False)
    entries = inputs.dictionary_encode()
    codes = entries.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    for code, declared in enumerate(entries.dictionary.to_pylist()):
        try:
            own = abi.parse_inputs(declared)
        except (abi.DecodeError, ValueError, TypeError, AttributeError, RecursionError):
            continue
        places = word_places(own, topics is not None)
        if not places:
            continue
        fits = usable & (codes == code) & (length == 2 * abi.WORD * len(places))
        if topics is not None:
            fits &= topics == sum(i.indexed for i in own)
        at = np.flatnonzero(fits)
        if not len(at):
            continue
        params, good = read_words(own, places, text.take(pa.array(at)))
        at, params = at[good], params.filter(pa.array(good))
        done[at] = True
        taken = pa.array(at)
        pieces.append((at, pa.StructArray.from_arrays([names.take(taken), params, outcomes.take(taken)], names=["name", "params", "outcome"]).cast(kind)))
    rest = np.flatnonzero(~done)
    single = [dict(zip(("name", "params", "outcome"), row(i))) for i in rest.tolist()]
    pieces.append((rest, pa.array(single, kind)))
    order = np.argsort(np.concatenate([at for at, _ in pieces]), kind="stable")
    return pa.concat_arrays([p for _, p in pieces]).take(pa.array(order))


def _entry(std_name: pa.Array, std_inputs: pa.Array, own_name: pa.Array, own_inputs: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Name, inputs and outcome if it decodes: the standard signature's where there is one, else the contract's."""
    standard = std_name.is_valid()
    events = pc.if_else(standard, pa.scalar(None, pa.string()), "event")
    return pc.if_else(standard, std_name, own_name), pc.if_else(standard, std_inputs, own_inputs), events


@F.arrow_udf(_DECODED)
def _decode_calls(
    input_len: pa.Array,
    no_recipient: pa.Array,
    payload: pa.Array,
    std_name: pa.Array,
    std_inputs: pa.Array,
    own_name: pa.Array,
    own_inputs: pa.Array,
) -> pa.Array:
    columns = (input_len, no_recipient, payload, std_name, std_inputs, own_name, own_inputs)
    names, inputs, outcomes = _entry(*columns[3:])
    usable = pc.and_(pc.and_(pc.greater(input_len, 4), pc.invert(no_recipient)), names.is_valid())
    return _decode_batch(names, inputs, outcomes, payload, usable, None, lambda i: decode_call_row(*[c[i].as_py() for c in columns]))


def decode_transactions(txs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Adds ``method``, ``params``, ``outcome`` (event, error or null) and ``needs_abi``.

    ``txs`` is the output of ``read_transactions`` (with ``input`` and ``selector``).
    """
    ship_package(txs.sparkSession)
    std, own = _split(catalog, "function")
    joined = txs.join(F.broadcast(std), "selector", "left").join(
        own.withColumnRenamed("address", "to_address"), ["to_address", "selector"], "left"
    )
    no_recipient = F.col("to_address") == ""
    has_entry = F.col("std_name").isNotNull() | F.col("own_name").isNotNull()
    payload = F.when(has_entry & (F.col("input_len") > 4), F.substring("input", 9, 1 << 30))
    decoded = _decode_calls(
        F.col("input_len"), no_recipient, payload, "std_name", "std_inputs", "own_name", "own_inputs"
    )
    needs_abi = (F.col("input_len") >= 4) & ~no_recipient & F.col("std_name").isNull()
    out = joined.withColumn("__d", decoded).withColumn("needs_abi", needs_abi)
    return out.select(
        *txs.columns,
        F.col("__d.name").alias("method"),
        F.col("__d.params").alias("params"),
        F.col("__d.outcome").alias("outcome"),
        "needs_abi",
    )


# ---------------------------------------------------------------- logs


def decode_log_row(topic_count, topics, data, std_name, std_inputs, own_name, own_inputs):
    """(event, params, outcome) of one log by the rules above."""
    if not topic_count:
        return "", [], None
    if std_name is None and own_name is None:
        return "UNKNOWN", [], "error"
    try:
        words = [bytes.fromhex(t) for t in topics]
        payload = bytes.fromhex(data or "")
    except (ValueError, TypeError):
        words, payload = None, None
    if std_name is not None and words is not None:
        try:
            return std_name, abi.decode_log(std_inputs, words, payload), None
        except (abi.DecodeError, ValueError, TypeError, OverflowError, RecursionError):
            pass
    if own_name is None:
        return "UNKNOWN", [], "error"
    if words is None:
        return own_name, [], "error"
    try:
        return own_name, abi.decode_log(own_inputs, words, payload), "event"
    except (abi.DecodeError, ValueError, TypeError, OverflowError, RecursionError):
        return own_name, [], "error"


@F.arrow_udf(_DECODED)
def _decode_logs(
    topic_count: pa.Array,
    topics: pa.Array,
    data: pa.Array,
    std_name: pa.Array,
    std_inputs: pa.Array,
    own_name: pa.Array,
    own_inputs: pa.Array,
) -> pa.Array:
    columns = (topic_count, topics, data, std_name, std_inputs, own_name, own_inputs)
    names, inputs, outcomes = _entry(*columns[3:])
    whole = pc.all(pc.equal(pc.utf8_length(topics.flatten()), 2 * abi.WORD)).as_py() is not False
    usable = pc.and_(pc.and_(pc.greater(topic_count, 0), names.is_valid()), whole)
    words = pc.utf8_slice_codeunits(pc.binary_join(topics, ""), 2 * abi.WORD, 1 << 30)
    indexed = topic_count.fill_null(0).to_numpy(zero_copy_only=False) - 1
    text = pc.binary_join_element_wise(words, data.fill_null(""), "")
    return _decode_batch(names, inputs, outcomes, text, usable, indexed, lambda i: decode_log_row(*[c[i].as_py() for c in columns]))


def decode_logs(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Adds ``event``, ``params``, ``outcome`` and ``needs_abi`` to logs from ``read_logs``."""
    ship_package(logs.sparkSession)
    std, own = _split(catalog, "event")
    joined = logs.join(F.broadcast(std.withColumnRenamed("selector", "topic0")), "topic0", "left").join(
        own.withColumnRenamed("selector", "topic0"), ["address", "topic0"], "left"
    )
    has_entry = F.col("std_name").isNotNull() | F.col("own_name").isNotNull()
    decoded = _decode_logs(
        "topic_count",
        F.when(has_entry, F.col("topics")),
        F.when(has_entry, F.col("data")),
        "std_name",
        "std_inputs",
        "own_name",
        "own_inputs",
    )
    out = joined.withColumn("__d", decoded)
    # A log needs its emitter's ABI unless no topic or a standard definition decoded it.
    return out.select(
        *logs.columns,
        F.col("__d.name").alias("event"),
        F.col("__d.params").alias("params"),
        F.col("__d.outcome").alias("outcome"),
        F.col("__d.outcome").isNotNull().alias("needs_abi"),
    )
