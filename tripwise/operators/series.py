"""Rows of many entities in clock order, without putting a whole entity in one task.

Row numbers and gap filling need each vehicle's rows in order. A window over
a vehicle, or over a vehicle and hour, puts as many rows into one task as
the busiest of them holds. Here Spark sorts all rows by entity and clock and
cuts that order into ranges of like size, wherever the rows lie: a burst of
reports or a flood on one clock value is cut like any other stretch. The
sorted rows are stored with their range (``_piece``) and position (``_at``),
so that later steps agree on both and restart from files.

What crosses a border between ranges (rows so far, the next known value of a
signal) is reduced to one small row per entity and range and joined back.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.plans.workspace import run_folder, write_table

PIECE = "_piece"
AT = "_at"


def idiv(a: Column, b: int) -> Column:
    """Floor division of a long column by a positive integer constant, exactly."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


@dataclass(frozen=True)
class SeriesOrder:
    """How one entity's rows are ordered.

    ``keys`` identify the entity (``["vin"]`` for a fleet, ``[]`` for one
    series), ``clock`` is the epoch-millisecond order column and ``tiebreak``
    orders rows with equal clocks.
    """

    keys: tuple[str, ...] = ("vin",)
    clock: str = "collectTime"
    tiebreak: tuple[str, ...] = ("receiveTime",)

    @property
    def columns(self) -> list[str]:
        return [*self.keys, self.clock, *self.tiebreak]

    def swapped(self) -> "SeriesOrder":
        """The same order keyed on the tie-breaking clock (arrival instead of collection)."""
        if len(self.tiebreak) != 1:
            raise ValueError("swapping needs exactly one tie-breaking clock")
        return replace(self, clock=self.tiebreak[0], tiebreak=(self.clock,))


def in_order(df: DataFrame, order: SeriesOrder) -> DataFrame:
    """Stores ``df`` sorted by entity and clock, with ``_piece`` (a range of the order) and ``_at`` (rising along it)."""
    dealt = df.repartitionByRange(*order.columns).sortWithinPartitions(*order.columns)
    placed = dealt.select("*", F.spark_partition_id().alias(PIECE), F.monotonically_increasing_id().alias(AT))
    return write_table(placed, f"{run_folder(df.sparkSession, 'in-order')}/rows")


def _along(order: SeriesOrder, descending: bool = False):
    """An entity's ranges in order; at most one small row for each."""
    spec = Window.partitionBy(*order.keys) if order.keys else Window
    return spec.orderBy(F.col(PIECE).desc() if descending else F.col(PIECE).asc())


def row_numbers(df: DataFrame, order: SeriesOrder, name: str = "row_no") -> DataFrame:
    """0-based position of each row within its entity, in series order."""
    rows = in_order(df, order)
    part = [*order.keys, PIECE]
    counts = rows.groupBy(*part).agg(F.min(AT).alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(_along(order).rowsBetween(Window.unboundedPreceding, -1))
    shifts = counts.select(*part, (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.join(shifts, part).select(*df.columns, (F.col(AT) + F.col("_shift")).alias(name))


def next_known(df: DataFrame, order: SeriesOrder, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``df`` with each null of ``columns`` filled from a later row of its range, and what is known in each range.

    The second table has the first and last known value of every column per entity and range
    (``_piece``). With it, :func:`beyond_ranges` fills what no later row of the range could.
    """
    rows = in_order(df, order)
    part = [*order.keys, PIECE]
    known = [F.when(F.col(c).isNotNull(), F.col(AT)) for c in columns]
    ends = rows.groupBy(*part).agg(
        *[F.min_by(c, k).alias(f"_first_{i}") for i, (c, k) in enumerate(zip(columns, known))],
        *[F.max_by(c, k).alias(f"_last_{i}") for i, (c, k) in enumerate(zip(columns, known))],
    )
    onward = Window.partitionBy(*part).orderBy(F.col(AT).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = {c: F.last(c, ignorenulls=True).over(onward).alias(c) for c in columns}
    return rows.select(*[near.get(c, F.col(c)) for c in df.columns], PIECE), ends


def beyond_ranges(rows: DataFrame, ends: DataFrame, order: SeriesOrder, columns: list[str]) -> DataFrame:
    """Fills what :func:`next_known` left open: with the next range's first known value, else the last one of all."""
    part = [*order.keys, PIECE]
    later = _along(order, descending=True).rowsBetween(Window.unboundedPreceding, -1)
    every = _along(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    beyond = ends.select(
        *part,
        *[
            F.coalesce(F.last(f"_first_{i}", ignorenulls=True).over(later), F.last(f"_last_{i}", ignorenulls=True).over(every)).alias(f"_beyond_{i}")
            for i in range(len(columns))
        ],
    )
    filled = {c: F.coalesce(c, f"_beyond_{i}").alias(c) for i, c in enumerate(columns)}
    # The rows can be partitioned and sorted for the merge already; a broadcast of them would leave few tasks.
    return rows.hint("merge").join(beyond, part).select(*[filled.get(c, F.col(c)) for c in rows.columns if c != PIECE])


def fill_backward_forward(df: DataFrame, order: SeriesOrder, columns: list[str]) -> DataFrame:
    """Each null of ``columns`` takes the next known value of its column within the entity, else the last known one.

    A row with no known value after it follows the entity's last known value,
    so that one value serves all of them.
    """
    if not columns:
        return df
    return beyond_ranges(*next_known(df, order, columns), order, columns)
