"""Strict conversions between text and numbers, and IPv4 literal checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.parsing import strict_int, strict_long

__all__ = ["strict_int", "strict_long", "long_to_text", "ipv4_valid", "ipv4_normalized"]

# Four dot-separated parts of 1 to 3 ASCII digits; each part's value is checked separately.
IPV4_SHAPE = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def long_to_text(value: Column) -> Column:
    """A BIGINT written in base 10 without '+' or leading zeros."""
    return value.cast("string")


def _octets(ip: Column) -> Column:
    return F.transform(F.split(ip, r"\.", -1), lambda p: p.cast("int"))


def ipv4_valid(ip: Column) -> Column:
    """True when ``ip`` is exactly an IPv4 literal with parts 0 to 255 (leading zeros allowed)."""
    shaped = F.coalesce(ip.rlike(IPV4_SHAPE), F.lit(False))
    in_range = F.forall(_octets(ip), lambda o: o <= 255)
    return shaped & F.when(shaped, in_range).otherwise(F.lit(False))


def ipv4_normalized(ip: Column) -> Column:
    """The four parts in base 10 without leading zeros, or null when not valid."""
    return F.when(ipv4_valid(ip), F.array_join(F.transform(_octets(ip), lambda o: o.cast("string")), "."))
