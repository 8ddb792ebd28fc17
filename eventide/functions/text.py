"""Text functions: word tokens and line splitting, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of ASCII letters, ASCII digits and '_'; anything else separates tokens,
# so non-ASCII letters split words ('café' gives 'caf').
NON_WORD = r"[^A-Za-z0-9_]+"
# Line breaks: CRLF, CR or LF.
LINE_BREAK = r"\r\n|\r|\n"


def tokens(text: Column, separator: str = NON_WORD, keep_leading_empty: bool = False) -> Column:
    """Lower-case ``text`` and split it at runs of non-word characters.

    Empty tokens are dropped. ``keep_leading_empty`` keeps the empty token before a leading
    separator, as a JVM ``split`` would.
    """
    parts = F.split(F.lower(text), separator, -1)
    if keep_leading_empty:
        return F.filter(parts, lambda t, i: (t != "") | ((i == 0) & (F.size(parts) > 1)))
    return F.filter(parts, lambda t: t != "")


def lines(text: Column) -> Column:
    """The lines of a text: a break at the very end starts no new line; empty text has none."""
    parts = F.split(text, LINE_BREAK, -1)
    n = F.size(parts)
    trailing_empty = F.element_at(parts, -1) == ""
    return F.when(text.isNull() | (text == ""), F.array().cast("array<string>")).when(
        trailing_empty, F.slice(parts, 1, n - 1)).otherwise(parts)
