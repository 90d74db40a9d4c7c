"""Cleaning: drop identity and transport columns and empty columns, then fill gaps per vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tripwise.functions.columns import nan_to_null
from tripwise.operators.series import SeriesOrder, fill_backward_forward
from tripwise.schema import CLEAN_DROPPED, COLLECT, EXTRA_DOUBLES, EXTRA_TEXT, IDENTITY_TRANSPORT, RECEIVE, SIGNALS, VIN

# Arrival order: what the cleaning run fills in.
ARRIVAL = SeriesOrder(keys=(VIN,), clock=RECEIVE, tiebreak=(COLLECT,))
# Collection order: what trips and windows use.
COLLECTION = SeriesOrder(keys=(VIN,), clock=COLLECT, tiebreak=(RECEIVE,))


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job needs; the job stops before any write."""


def require_columns(df: DataFrame, names: list[str], what: str = "input") -> None:
    """Stops with an error naming every missing column (names compare exactly, case included)."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def empty_columns(df: DataFrame) -> list[str]:
    """Names of the columns that are null (or NaN) in every row, found with one aggregate."""
    if not df.columns:
        return []
    counts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(~F.isnan(c), c)
        counts.append(F.count(c).alias(f.name))
    row = df.agg(*counts).collect()[0]
    return [name for name in df.columns if row[name] == 0]


def drop_empty_columns(df: DataFrame) -> DataFrame:
    return df.drop(*empty_columns(df))


def distinct_reports(df: DataFrame) -> DataFrame:
    """One row per report: of copies with equal vehicle, sample time and values, the one that arrived first.

    NaN counts as null. Transport columns, which differ between a report and its resent copy, are not
    compared. Reports of one sample time with different values all stay.
    """
    compared = [VIN, COLLECT, *SIGNALS, *EXTRA_DOUBLES, *EXTRA_TEXT]
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    keys = [(nan_to_null(c) if c in floating else F.col(c)).alias(f"_k{i}") for i, c in enumerate(compared)]
    rows = df.select(*keys, F.col(RECEIVE).alias("_arrival"), F.struct(*df.columns).alias("_row"))
    return rows.groupBy(*[f"_k{i}" for i in range(len(keys))]).agg(F.min_by("_row", "_arrival").alias("_row")).select("_row.*")


def fill_gaps(df: DataFrame, columns: list[str], order: SeriesOrder = COLLECTION) -> DataFrame:
    """Each null of ``columns`` takes the next known value within the vehicle, else the previous one."""
    return fill_backward_forward(df, order, columns)


def clean_telemetry(df: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """The cleaning run on a DataFrame of telemetry rows (NaN already read as null).

    Checks that the 24 dropped columns exist, drops them (keeping ``vin``),
    drops every column that is empty over the whole table, then fills each
    remaining column backward then forward within each vehicle in arrival
    order. Every input row is kept. With ``keep_arrival`` the arrival clock
    stays as the last column, so later steps can break ties in collection
    time by arrival as the stored rows did.
    """
    require_columns(df, CLEAN_DROPPED + [VIN], "telemetry")
    narrowed = df.drop(*IDENTITY_TRANSPORT)
    empty = [c for c in empty_columns(narrowed) if c not in (VIN, RECEIVE, COLLECT)]
    narrowed = narrowed.drop(*empty)
    fill_cols = [c for c in narrowed.columns if c not in (VIN, RECEIVE)]
    filled = fill_backward_forward(narrowed, ARRIVAL, fill_cols)
    out_cols = [c for c in narrowed.columns if c != RECEIVE]
    if keep_arrival:
        out_cols.append(RECEIVE)
    return filled.select(*out_cols)


def fill_signals(df: DataFrame) -> DataFrame:
    """The 19 signals filled per vehicle in collection order, with both clocks."""
    narrowed = df.select(VIN, COLLECT, RECEIVE, *SIGNALS)
    return fill_backward_forward(narrowed, COLLECTION, SIGNALS)
