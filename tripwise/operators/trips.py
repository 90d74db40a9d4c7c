"""Trips: maximal runs of a vehicle's samples with no gap over a threshold.

Two samples of one vehicle in the same time slot, if a slot is no longer
than the gap, always belong to the same trip. So rows are first reduced to
one interval per vehicle and slot (first and last sample, count, top speed)
by a plain aggregate, which combines rows before they are moved: any number
of rows on one clock value become one. Neighbouring intervals are merged
into trips, and each row finds its trip by its slot.

The intervals are stored, so that Spark knows their size: it broadcasts them
to the rows only below its own limit and merges (and splits busy slots)
beyond it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions.columns import clamp_non_negative
from tripwise.operators.series import SeriesOrder, idiv
from tripwise.plans.workspace import run_folder, write_table

TRIP_GAP_MS = 600_000

# Row-level trip columns added by split_trips.
TRIP_START = "_t0"
TRIP_END = "_t1"
TRIP_MOVING = "_moving"
SLOT = "_slot"

COPIES_AT_ONCE = 10_000

# Rows dealt to a task that makes windows; it holds all their panes and windows in memory.
ROWS_A_TASK = 100_000


@dataclass
class Trips:
    """Result of :func:`split_trips`: the rows with their trip, one row per trip, and the trip of each time slot."""

    rows: DataFrame
    trips: DataFrame
    samples: DataFrame
    of_slot: DataFrame
    order: SeriesOrder
    gap_ms: int

    def rows_by_slot(self, length_ms: int) -> DataFrame:
        """``rows`` dealt out by entity and time slot (``_slot``), each slot with the next ``length_ms`` of its trip.

        A trip has samples in each slot it passes, so every stretch of that length lies whole in the slot
        in which it starts, and can be worked on there without moving rows again. Rows near the start of a
        slot are therefore repeated in the slot before.

        The number of tasks follows the number of rows. Spark would size them by the bytes moved, which are
        few, so that a task's windows would not fit its memory.
        """
        keys, clock = list(self.order.keys), F.col(self.order.clock).cast("long")
        slots = F.sequence(idiv(clock - (length_ms - 1), max(self.gap_ms, 1)), idiv(clock, max(self.gap_ms, 1)))
        total = self.trips.agg(F.sum("samples")).first()[0] or 0
        tasks = max(self.samples.sparkSession.sparkContext.defaultParallelism, -(-total // ROWS_A_TASK))
        dealt = self.samples.select("*", F.explode(slots).alias(SLOT)).repartition(tasks, *keys, SLOT)
        # A slot's own rows all belong to one trip; of those after it, rows beyond the trip's end do not.
        held = dealt.join(self.of_slot, [*keys, SLOT]).filter(clock <= F.col(TRIP_END))
        return held.select(*self.rows.columns, SLOT)


def _slot(order: SeriesOrder, gap_ms: int):
    return idiv(F.col(order.clock).cast("long"), max(gap_ms, 1)).alias(SLOT)


def trip_intervals(df: DataFrame, order: SeriesOrder, gap_ms: int = TRIP_GAP_MS, speed: str | None = "vehicleSpeed") -> DataFrame:
    """Stores one row per entity and time slot that holds samples, with its trip.

    Columns: the keys, ``_slot``, ``before_ms`` (the last sample before the slot), ``trip_id``, whether
    the slot ``opens`` the trip, and the trip's ``start_ms``, ``end_ms``, ``samples`` and ``max_speed``.
    """
    keys = list(order.keys)
    top = F.max(speed) if speed else F.lit(None).cast("double")
    slots = df.groupBy(*keys, _slot(order, gap_ms)).agg(
        F.min(order.clock).alias("_first"), F.max(order.clock).alias("_last"), top.alias("_top"), F.count(F.lit(1)).alias("_rows")
    )
    chain = (Window.partitionBy(*keys) if keys else Window).orderBy(SLOT)
    slots = slots.withColumn("before_ms", F.lag("_last").over(chain))
    gap = F.coalesce((F.col("_first") - F.col("before_ms") > gap_ms).cast("long"), F.lit(0))
    numbered = slots.withColumn("trip_id", F.sum(gap).over(chain.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    trip = Window.partitionBy(*keys, "trip_id")
    merged = numbered.select(
        *keys,
        SLOT,
        "before_ms",
        "trip_id",
        (F.col("_first") == F.min("_first").over(trip)).alias("opens"),
        F.min("_first").over(trip).alias("start_ms"),
        F.max("_last").over(trip).alias("end_ms"),
        F.sum("_rows").over(trip).alias("samples"),
        F.max("_top").over(trip).alias("max_speed"),
    )
    return write_table(merged, f"{run_folder(df.sparkSession, 'trips')}/intervals")


def split_trips(
    df: DataFrame,
    order: SeriesOrder,
    gap_ms: int = TRIP_GAP_MS,
    speed: str = "vehicleSpeed",
) -> Trips:
    """Numbers each entity's trips from 0; a gap strictly over ``gap_ms`` starts a new trip.

    ``rows`` keeps every input column and adds ``trip_id``, the trip bounds
    ``_t0``/``_t1`` and ``_moving``. ``trips`` has one row per trip with its
    start, end, duration, sample count, top speed (nulls skipped) and whether
    it moved: a trip is parked only when its top speed is exactly 0.
    """
    keys = list(order.keys)
    intervals = trip_intervals(df, order, gap_ms, speed)
    moving = ~F.col("max_speed").eqNullSafe(F.lit(0.0))
    trips = intervals.filter("opens").select(
        *keys,
        "trip_id",
        "start_ms",
        "end_ms",
        ((F.col("end_ms") - F.col("start_ms")) / F.lit(1000.0)).alias("duration_s"),
        "samples",
        "max_speed",
        moving.alias("moving"),
    )
    of_slot = intervals.select(
        *keys, SLOT, "trip_id", F.col("start_ms").alias(TRIP_START), F.col("end_ms").alias(TRIP_END), moving.alias(TRIP_MOVING)
    )
    rows = df.select("*", _slot(order, gap_ms)).join(of_slot, [*keys, SLOT])
    rows = rows.select(*df.columns, "trip_id", TRIP_START, TRIP_END, TRIP_MOVING)
    return Trips(rows, trips, df, of_slot, order, gap_ms)


def trip_energy(split: Trips, order: SeriesOrder, charge: str = "battSocAct", odometer: str = "totalMileage") -> DataFrame:
    """Per trip: charge used (``soc_used``, in points), distance, duration, and charge per km and per hour.

    First and last known readings count. Distance is floored at 0; a quotient is null if it would divide by 0.
    """
    keys, at = [*order.keys, "trip_id"], F.struct(order.clock, *order.tiebreak)
    ends = []
    for name, signal in (("charge", charge), ("km", odometer)):
        known = F.when(F.col(signal).isNotNull(), at)
        ends += [F.min_by(signal, known).alias(f"first_{name}"), F.max_by(signal, known).alias(f"last_{name}")]
    used = (F.col("first_charge") - F.col("last_charge")).alias("soc_used")
    distance = clamp_non_negative(F.col("last_km") - F.col("first_km")).alias("distance_km")
    totals = split.rows.groupBy(*keys).agg(*ends).select(*keys, used, distance)
    return split.trips.select(*keys, "duration_s").join(totals, keys).select(
        *keys,
        "soc_used",
        "distance_km",
        "duration_s",
        F.try_divide("soc_used", "distance_km").alias("soc_per_km"),
        F.try_divide(F.col("soc_used"), F.col("duration_s") / 3600).alias("soc_per_hour"),
    )


def time_gaps(df: DataFrame, order: SeriesOrder, gap_ms: int = TRIP_GAP_MS) -> DataFrame:
    """Per row of ``df``: the order columns, ``gap_minutes`` since the entity's previous row, and ``trip_id``.

    ``gap_minutes`` is null on an entity's first row. Of rows that share a clock value only the first
    can have a gap, so gaps are found between distinct clock values (at most ``gap_ms`` of them in a
    slot), and equal rows are counted, then written out again.
    """
    keys, clock = list(order.keys), order.clock
    intervals = trip_intervals(df, order, gap_ms, speed=None)
    tie = F.struct(*order.tiebreak, F.lit(0))
    times = df.groupBy(*keys, clock).agg(F.min(tie).alias("_first_tie")).select("*", _slot(order, gap_ms))
    earlier = F.lag(clock).over(Window.partitionBy(*keys, SLOT).orderBy(clock))
    times = times.withColumn("_earlier", earlier).join(intervals.select(*keys, SLOT, "before_ms", "trip_id"), [*keys, SLOT])
    since = (F.col(clock) - F.coalesce("_earlier", "before_ms")) / F.lit(60000.0)
    times = times.select(*keys, clock, "_first_tie", since.alias("_since"), "trip_id")
    equal = df.groupBy(*order.columns).agg(F.count(F.lit(1)).alias("_copies"))
    runs = F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(COPIES_AT_ONCE).cast("long"))
    copies = F.sequence("_run", F.least(F.col("_run") + COPIES_AT_ONCE, "_copies") - 1)
    joined = equal.join(times, [*keys, clock]).withColumn("_run", F.explode(runs)).withColumn("_copy", F.explode(copies))
    opens = (F.col("_copy") == 0) & tie.eqNullSafe(F.col("_first_tie"))
    return joined.select(*order.columns, F.when(opens, F.col("_since")).otherwise(F.lit(0.0)).alias("gap_minutes"), "trip_id")
