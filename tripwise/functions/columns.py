"""Scalar column expressions used across the jobs.

Everything except :func:`normalize_series` is a built-in Spark expression and
stays inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """The Unix epoch as a zone-less timestamp literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A floating NaN becomes SQL NULL; null stays null, other values unchanged."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def cast_epoch(c: str | Column) -> Column:
    """Text or number to epoch milliseconds; decimals truncate, anything else is null.

    A direct cast of the text ``'12.0'`` to a long fails, so the value goes
    through a wide decimal first; ``try_cast`` keeps bad input null under ANSI mode.
    """
    return F.trim(col_of(c).cast("string")).try_cast("decimal(38,6)").try_cast("long")


def epoch_to_timestamp(c: str | Column) -> Column:
    """Epoch milliseconds to a zone-less UTC timestamp, whatever the session zone."""
    return F.timestamp_add("MILLISECOND", col_of(c), epoch_ntz())


def format_epoch(c: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch milliseconds as UTC wall-clock text, milliseconds truncated."""
    return F.date_format(epoch_to_timestamp(c), pattern)


def epoch_day(c: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.to_date(epoch_to_timestamp(c))


def clamp_non_negative(c: str | Column) -> Column:
    """Negative becomes 0.0; null stays null (``greatest`` would turn null into 0)."""
    c = col_of(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Scale, round to the nearest integer with halves to even, scale back.

    This rounds the binary value, so 1.015 (stored just below 1.015) gives
    1.01, where Spark's ``round`` and ``bround`` give 1.02.
    """
    factor = float(10**digits)
    return F.rint(col_of(c) * F.lit(factor)) / F.lit(factor)


def normalize_series(c: str | Column) -> Column:
    """Product-line name folded for grouping: NFKC, every dash to '-', no white space, lower case.

    Spark has no Unicode normalization built in, so this is a vectorized pandas
    UDF. It is meant for the small vehicle register, not for telemetry rows.
    """
    # Extra characters folded to '-' besides the Unicode dash punctuation class.
    extra_dashes = "\u2212\u2043\ufe63\uff0d"

    def fold_one(v):
        if v is None:
            return None
        out = []
        for ch in unicodedata.normalize("NFKC", v):
            if ch.isspace() or unicodedata.category(ch) in ("Zs", "Zl", "Zp"):
                continue
            if unicodedata.category(ch) == "Pd" or ch in extra_dashes:
                ch = "-"
            out.append(ch)
        return "".join(out).lower()

    def fold(values: pd.Series) -> pd.Series:
        return values.map(fold_one)

    return F.pandas_udf(fold, "string")(col_of(c))
