"""Column expressions shared by the jobs. All of them stay JVM-side.

Raw node output carries ``0x`` hex strings; stored tables carry decoded values and an
argument list ``params: array<struct<name, seq, value_string, value_double>>``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Typed shape of one decoded argument.
PARAM_DDL = "struct<name:string,seq:int,value_string:string,value_double:double>"
PARAMS_DDL = f"array<{PARAM_DDL}>"

ZERO_ADDRESS = "0" * 40


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- hex text


def hex_digits(c: Column | str) -> Column:
    """Hex text without its ``0x`` prefix, lower-cased; text without the prefix stays as is."""
    c = F.lower(_col(c))
    return F.when(c.startswith("0x"), F.substring(c, 3, 1 << 30)).otherwise(c)


def strip_0x(c: Column | str) -> Column:
    """Lower-case hex without ``0x``: the stored form of hashes and addresses."""
    return hex_digits(c)


def hex_to_long(c: Column | str) -> Column:
    """A hex quantity as a long; null when empty, malformed or wider than 63 bits."""
    d = F.ltrim(hex_digits(c), F.lit("0"))
    ok = _col(c).isNotNull() & d.rlike("^[0-9a-f]{0,16}$")
    as_long = F.when(F.length(d) == 0, F.lit(0).cast("long")).otherwise(
        F.conv(d, 16, 10).try_cast("long")
    )
    return F.when(ok, as_long)


def hex_to_double(c: Column | str) -> Column:
    """A hex quantity of any width (up to 256 bits and beyond) as the nearest double.

    The top 15 hex digits (60 bits) are exact in a long. Any non-zero digit below
    them is folded into the lowest bit as a sticky bit, so the long-to-double cast
    rounds exactly as rounding the whole number would. Scaling by a power of two is
    exact.
    """
    d = F.ltrim(hex_digits(c), F.lit("0"))
    n = F.length(d)
    head = F.conv(F.substring(d, 1, 15), 16, 10).cast("long")
    sticky = (F.length(F.rtrim(F.substring(d, 16, 1 << 30), F.lit("0"))) > 0).cast("long")
    wide = (head.bitwiseOR(sticky)).cast("double") * F.pow(F.lit(2.0), (n - 15) * 4)
    value = F.when(n == 0, F.lit(0.0)).when(n <= 15, head.cast("double")).otherwise(wide)
    return F.when(_col(c).isNotNull() & d.rlike("^[0-9a-f]*$"), value)


def hex_to_decimal(c: Column | str) -> Column:
    """A hex quantity of up to 126 bits as an exact whole number; null when empty of digits to read or wider."""
    d = F.lpad(F.ltrim(hex_digits(c), F.lit("0")), 32, "0")
    high, low = (F.conv(F.substring(d, start, 16), 16, 10).cast("decimal(20,0)") for start in (1, 17))
    ok = F.ltrim(hex_digits(c), F.lit("0")).rlike("^[0-9a-f]{0,31}$") | F.ltrim(hex_digits(c), F.lit("0")).rlike("^[1-3][0-9a-f]{31}$")
    return F.when(ok, (high * F.lit(str(1 << 64)).cast("decimal(20,0)") + low).cast("decimal(38,0)"))


def hex_byte_length(c: Column | str) -> Column:
    """Number of bytes in a ``0x`` hex payload (``0x`` itself is 0)."""
    return F.floor(F.length(hex_digits(c)) / 2).cast("int")


def word_to_double(c: Column | str, word: int) -> Column:
    """The ``word``-th 32-byte word (0-based) of lower-case hex digits as the nearest double."""
    return hex_to_double(F.substring(_col(c), 1 + 64 * word, 64))


# ---------------------------------------------------------------- arguments


def param(params: Column | str, seq: int) -> Column:
    """The argument with the given ``seq`` (0-based), or null when there is none."""
    return F.try_element_at(F.filter(_col(params), lambda p: p["seq"] == seq), F.lit(1))


def param_str(params: Column | str, seq: int) -> Column:
    """String value of argument ``seq``; ``''`` when absent."""
    return F.coalesce(param(params, seq)["value_string"], F.lit(""))


def param_num(params: Column | str, seq: int) -> Column:
    """Number value of argument ``seq``; 0 when absent."""
    return F.coalesce(param(params, seq)["value_double"], F.lit(0.0))


def param_addr(params: Column | str, seq: int) -> Column:
    """String value of argument ``seq`` without its first two characters, case kept."""
    return F.substring(param_str(params, seq), 3, 1 << 30)


def params_by_seq(params: Column | str) -> Column:
    """The argument list sorted by ``seq``."""
    return F.array_sort(
        _col(params),
        lambda a, b: F.when(a["seq"] < b["seq"], -1).when(a["seq"] > b["seq"], 1).otherwise(0),
    )


# ---------------------------------------------------------------- calendar


def utc_date(c: Column | str) -> Column:
    """UTC calendar day of a timestamp (the session time zone is UTC)."""
    return F.to_date(_col(c))


def month_start(c: Column | str) -> Column:
    """First day of the UTC month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def month_floor(value: dt.date | str) -> dt.date:
    """First day of the month of a date, datetime or ISO text."""
    return as_date(value).replace(day=1)


def as_timestamp(value: dt.datetime | dt.date | str) -> Column:
    """A UTC timestamp literal."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.to_timestamp(F.lit(text))


def time_range(time_col: str, start, end, month_col: str | None = "block_month") -> Column:
    """``start <= time < end`` plus the matching predicate on the month partition column.

    The month predicate lets Parquet partition pruning skip whole months; the time
    predicate alone prunes nothing.
    """
    start, end = (dt.datetime.fromisoformat(v) if isinstance(v, str) else v for v in (start, end))
    cond = (F.col(time_col) >= as_timestamp(start)) & (F.col(time_col) < as_timestamp(end))
    if month_col:
        first = as_date(start).replace(day=1)
        end_d = as_date(end)
        at_month_start = end_d.day == 1 and (
            not isinstance(end, dt.datetime) or end.time() == dt.time(0)
        )
        stop = end_d if at_month_start else next_month(end_d)
        cond = cond & (F.col(month_col) >= F.lit(first)) & (F.col(month_col) < F.lit(stop))
    return cond


def month_range(time_col: str, month, month_col: str | None = "block_month") -> Column:
    """Rows whose time falls in the UTC month that starts on ``month``."""
    first = as_date(month).replace(day=1)
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return time_range(time_col, first, nxt, month_col)


def next_month(month) -> dt.date:
    first = as_date(month).replace(day=1)
    return (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


# ---------------------------------------------------------------- byte-width text


def cut_utf8(c: Column | str, max_bytes: int) -> Column:
    """Text cut to at most ``max_bytes`` bytes of UTF-8, never inside a character.

    Cutting the encoded bytes can split a character; ``try_validate_utf8`` on the cut
    then fails, and the cut moves back one byte at a time (at most three steps, since
    a UTF-8 character has at most four bytes).
    """
    c = _col(c)
    raw = F.encode(c, "UTF-8")
    fits = F.octet_length(c) <= max_bytes
    candidates = [
        F.try_validate_utf8(F.substring(raw, 1, max_bytes - k).cast("string"))
        for k in range(4)
    ]
    return F.when(c.isNull(), c).when(fits, c).otherwise(F.coalesce(*candidates))
