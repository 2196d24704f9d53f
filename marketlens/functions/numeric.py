"""Tolerant parsing of numbers that arrive as text.

Exchanges and queue messages send prices and sizes as strings that may be
empty, ``NaN`` or junk.  ANSI mode makes a plain ``cast`` throw on such
values, and ``try_cast`` accepts spellings such as ``'1d'``, ``'NaN'`` and
``'Infinity'``.  These helpers accept only decimal-number text and stay
inside whole-stage code generation (no Python UDFs).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  NaN and infinities are deliberately excluded.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _read_once(value: Column, above: float = -math.inf) -> Column:
    """``value`` if it lies between ``above`` and infinity, else NULL.

    Text such as 1e999 has the form of a number but reads as infinity.  With
    a plain condition, Spark would parse the text for the test and again for
    the result; a filtered array of one element holds the parsed number.
    """
    return F.get(F.filter(F.array(value), lambda v: (v > above) & (v < math.inf)), F.lit(0))


def parse_decimal(c: Column | str) -> Column:
    """Text read as a finite decimal number, else NULL."""
    t = F.trim(_col(c))
    return _read_once(F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")))


def parse_decimal_or_zero(c: Column | str) -> Column:
    """Like :func:`parse_decimal`, with 0 for anything unreadable."""
    return F.coalesce(parse_decimal(c), F.lit(0.0))


def parse_positive_decimal(c: Column | str) -> Column:
    """A finite decimal strictly above zero, else NULL."""
    t = F.trim(_col(c))
    return _read_once(F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")), above=0.0)


def parse_whole_number(c: Column | str) -> Column:
    """Text read as a whole number (BIGINT), else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("bigint"))


def decimal_text_or_zero(c: Column | str) -> Column:
    """The text itself when it reads as a decimal number, else ``'0'``.

    Used by the text encoders, which keep values exactly as they arrived.
    """
    t = _col(c)
    return F.when(parse_decimal(t).isNotNull(), t).otherwise(F.lit("0"))
