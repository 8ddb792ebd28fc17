"""Parsing of comma-separated feed lines, as column expressions.

Feed lines have no quoting, so they are split with ``split(value, ',', -1)``, which keeps
empty leading and trailing fields. Fields are read by position with ``get`` (null when
absent, never an error under ANSI mode). Numbers are checked with a pattern before
``try_cast``, because ``try_cast`` alone would accept blanks around an integer and ``NaN``.

A line either parses completely or not at all: when any field fails, every parsed column is
null and ``ok`` is false, so the raw line can go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"

# An integer: optional sign and ASCII digits only, no blanks or line ends.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A finite decimal: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def fields(value: Column) -> Column:
    """All comma-separated fields, empty ones included."""
    return F.split(value, ",", -1)


def field(value: Column, i: int) -> Column:
    """Field ``i`` (0-based), null when the line has fewer fields."""
    return F.get(fields(value), i)


def strict_long(text: Column) -> Column:
    """``text`` as BIGINT when it is a signed run of ASCII digits that fits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """``text`` as INT when it is a signed run of ASCII digits that fits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def strip_blanks(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def strict_money(text: Column) -> Column:
    """A finite decimal (surrounding blanks allowed) rounded half up to 4 places.

    Null for NaN, Infinity, empty text or a value beyond DECIMAL(18,4).
    """
    t = strip_blanks(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(MONEY))


def parse_bid_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``symbol, quantity, price, ok`` parsed from ``symbol,quantity,price`` lines.

    Fields after the third are ignored; the symbol is kept exactly as written.
    """
    v = F.col(value)
    symbol, qty, price = field(v, 0), strict_long(field(v, 1)), strict_money(field(v, 2))
    ok = (F.size(fields(v)) >= 3) & qty.isNotNull() & price.isNotNull()
    return _finish(lines, ok, symbol=symbol, quantity=qty, price=price)


def parse_position_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``symbol, quantity, price, delay_ms, ok`` from ``symbol,quantity,price,delay_ms``."""
    v = F.col(value)
    symbol, qty = field(v, 0), strict_long(field(v, 1))
    price, delay = strict_money(field(v, 2)), strict_long(field(v, 3))
    ok = (F.size(fields(v)) >= 4) & qty.isNotNull() & price.isNotNull() & delay.isNotNull()
    return _finish(lines, ok, symbol=symbol, quantity=qty, price=price, delay_ms=delay)


def _finish(lines: DataFrame, ok: Column, **parsed: Column) -> DataFrame:
    out = lines.withColumn("ok", F.coalesce(ok, F.lit(False)))
    for name, expr in parsed.items():
        out = out.withColumn(name, F.when(F.col("ok"), expr))
    return out.select(*lines.columns, *parsed.keys(), "ok")
