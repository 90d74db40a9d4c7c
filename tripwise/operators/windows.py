"""Sliding windows anchored at each trip's first sample, and their features.

Window ``i`` of a trip with first and last sample times ``t0`` and ``t1``
covers ``[t0 + i*S, t0 + i*S + L)`` for ``i = 0 .. (t1 - t0 - L) div S``
(none when ``t1 - t0 < L``). ``F.window`` cannot be used: it aligns windows
to the epoch, not to each trip.

Neighbouring windows share most of their rows. So rows are first reduced to
panes, the longest stretches that every window holds whole or not at all
(10 s for windows of 60 s every 10 s), with statistics that can be merged:
counts, sums, extremes, squared deviations and the first and last reading.
Only the panes are copied into the windows that hold them, and merged there.
Rows themselves are copied once per window only by :func:`membership`, for
jobs that need each pair.

Rows are moved once: ``Trips.rows_by_slot`` deals them out by vehicle and
time slot, so that each window lies whole in the slot in which it starts.
Panes and windows are then made where the rows are.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.functions.columns import clamp_non_negative
from tripwise.operators.series import SeriesOrder, idiv
from tripwise.operators.trips import SLOT, TRIP_END, TRIP_MOVING, TRIP_START, split_trips
from tripwise.schema import FEATURE_NAMES, FEATURES, Feature


@dataclass(frozen=True)
class WindowParams:
    """Trip gap, window length, step and the fewest rows a kept window needs (all times in ms)."""

    gap_ms: int = 600_000
    length_ms: int = 60_000
    step_ms: int = 10_000
    min_rows: int = 6

    def __post_init__(self):
        if self.length_ms <= 0 or self.step_ms <= 0:
            raise ValueError("window length and step must be positive")


def last_window_index(t0: Column, t1: Column, p: WindowParams) -> Column:
    """Index of a trip's last complete window, or null when the trip is shorter than one window."""
    span = t1 - t0
    return F.when(span >= p.length_ms, idiv(span - p.length_ms, p.step_ms))


def grid(trips: DataFrame, keys: list[str], p: WindowParams) -> DataFrame:
    """One row per window of each moving trip: window_idx, window_start, window_end (exclusive)."""
    last = last_window_index(F.col("start_ms"), F.col("end_ms"), p)
    laid = trips.filter(F.col("moving")).withColumn("_last", last).filter(F.col("_last").isNotNull())
    return laid.select(
        *keys,
        "trip_id",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_last"))).alias("window_idx"),
        "start_ms",
    ).select(
        *keys,
        "trip_id",
        "window_idx",
        (F.col("start_ms") + F.col("window_idx") * p.step_ms).alias("window_start"),
        (F.col("start_ms") + F.col("window_idx") * p.step_ms + p.length_ms).alias("window_end"),
    )


def membership(rows: DataFrame, clock: str, p: WindowParams) -> DataFrame:
    """Copies each row of a moving trip once per window containing it, adding ``window_idx``.

    The guard ``lo <= hi`` runs before ``sequence``: ``sequence(1, 0)`` would
    count down and invent windows.
    """
    t0, t1, t = F.col(TRIP_START), F.col(TRIP_END), F.col(clock)
    d = t - t0
    last = last_window_index(t0, t1, p)
    lo = F.when(d < p.length_ms, F.lit(0).cast("long")).otherwise(
        idiv(d - p.length_ms, p.step_ms) + 1
    )
    # least() skips nulls, so a trip without a complete window must be excluded explicitly.
    hi = F.when(last.isNotNull(), F.least(idiv(d, p.step_ms), last))
    bounded = (
        rows.filter(F.col(TRIP_MOVING))
        .withColumn("_lo", lo)
        .withColumn("_hi", hi)
        .filter(F.col("_hi").isNotNull() & (F.col("_lo") <= F.col("_hi")))
    )
    return bounded.withColumn("window_idx", F.explode(F.sequence("_lo", "_hi"))).drop("_lo", "_hi")


def position(order: SeriesOrder, since: Column, span_ms: int) -> Column:
    """A long that sorts rows of one stretch of ``span_ms`` by clock, then by tie-breaking clock.

    It packs the time ``since`` the stretch began with the difference of the two clocks, so that first
    and last rows are found in a hash aggregate. Differences beyond some thousand years count as equal.
    """
    if not order.tiebreak:
        return since
    (tie,) = order.tiebreak
    bits = 62 - span_ms.bit_length()
    most = F.lit(1 << (bits - 1))
    delay = F.greatest(F.least(F.col(tie) - F.col(order.clock), most - 1), -most)
    return since * F.lit(1 << bits) + delay


def _kinds(features: list[Feature]) -> dict[str, set[str]]:
    """What is asked of each signal."""
    kinds: dict[str, set[str]] = {}
    for f in features:
        if f.kind not in ("avg", "max", "min", "std", "distance"):
            raise ValueError(f"unknown feature kind {f.kind!r}")
        kinds.setdefault(f.signal, set()).add(f.kind)
    return kinds


def pane_statistics(rows: DataFrame, order: SeriesOrder, p: WindowParams, features: list[Feature]) -> DataFrame:
    """One row per slot and pane of a moving trip that holds ``rows``, with mergeable statistics of each signal."""
    width = gcd(p.length_ms, p.step_ms)
    since = F.col(order.clock) - F.col(TRIP_START)
    last = last_window_index(F.col(TRIP_START), F.col(TRIP_END), p)
    placed = rows.filter(F.col(TRIP_MOVING)).select(
        *order.keys,
        SLOT,
        "trip_id",
        TRIP_START,
        last.alias("_last"),
        idiv(since, width).alias("_pane"),
        order.clock,
        position(order, F.pmod(since, F.lit(width)), width).alias("_at"),
        *[F.col(s).alias(f"_x_{s}") for s in _kinds(features)],
    )
    statistics = []
    for signal, kinds in _kinds(features).items():
        x = F.col(f"_x_{signal}")
        if kinds & {"avg", "std"}:
            statistics += [F.count(x).alias(f"_n_{signal}"), F.sum(x).alias(f"_sum_{signal}")]
        if kinds & {"max", "std"}:
            statistics.append(F.max(x).alias(f"_max_{signal}"))
        if kinds & {"min", "std"}:
            statistics.append(F.min(x).alias(f"_min_{signal}"))
        if "std" in kinds:
            statistics.append(F.var_pop(x).alias(f"_var_{signal}"))
        if "distance" in kinds:
            # By position: a null at either end gives null rather than skipping to another row.
            statistics += [F.min_by(x, "_at").alias(f"_first_{signal}"), F.max_by(x, "_at").alias(f"_end_{signal}")]
    return placed.filter("_last is not null").groupBy(*order.keys, SLOT, "trip_id", TRIP_START, "_last", "_pane").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(order.clock).alias("_first_ms"), *statistics
    )


def _merged(feature: Feature) -> Column:
    """A feature of a window from the statistics of its panes."""
    def of(name: str) -> Column:
        return F.col(f"_{name}_{feature.signal}")

    if feature.kind == "max":
        return F.max(of("max"))
    if feature.kind == "min":
        return F.min(of("min"))
    if feature.kind == "distance":
        return clamp_non_negative(F.max_by(of("end"), "_pane") - F.min_by(of("first"), "_pane"))
    count, total = F.sum(of("n")), F.sum(of("sum"))
    if feature.kind == "avg":
        return F.when(count > 0, total / count)
    # Squared deviations within panes, and those of the panes' means from the window's mean.
    within_and_means = F.sum(F.when(of("n") > 0, of("n") * of("var") + of("sum") * of("sum") / of("n")))
    squares = F.greatest(within_and_means - total * total / count, F.lit(0.0))
    equal = F.max(of("max")) == F.min(of("min"))
    return F.when(count > 1, F.when(equal, F.lit(0.0)).otherwise(F.sqrt(squares / (count - 1))))


def trip_windows(
    rows: DataFrame,
    order: SeriesOrder,
    p: WindowParams = WindowParams(),
    features: list[Feature] = FEATURES,
) -> DataFrame:
    """One row per window that holds at least one of ``rows`` (from ``Trips.rows_by_slot``): rows, first_ms, window_start and the features."""
    width = gcd(p.length_ms, p.step_ms)
    step, length = p.step_ms // width, p.length_ms // width
    panes = pane_statistics(rows, order, p, features)
    first = F.greatest(idiv(F.col("_pane") - length, step) + 1, F.lit(0).cast("long"))
    final = F.least(idiv(F.col("_pane"), step), F.col("_last"))
    # sequence(1, 0) would count down and invent windows.
    held = panes.filter(first <= final).withColumn("window_idx", F.explode(F.sequence(first, final)))
    start = F.col(TRIP_START) + F.col("window_idx") * p.step_ms
    own = held.filter(idiv(start, max(p.gap_ms, 1)) == F.col(SLOT))
    merged = own.groupBy(*order.keys, SLOT, "trip_id", "window_idx", TRIP_START).agg(
        F.sum("_rows").alias("rows"),
        F.min("_first_ms").alias("first_ms"),
        *[_merged(f).cast("double").alias(f.name) for f in features],
    )
    return merged.drop(SLOT).withColumn("window_start", start).withColumnRenamed(TRIP_START, "t0")


def kept_windows(windows: DataFrame, p: WindowParams = WindowParams(), features: list[Feature] = FEATURES) -> DataFrame:
    """Dense windows (at least ``min_rows`` rows) with no null feature."""
    complete = F.lit(True)
    for f in features:
        complete = complete & F.col(f.name).isNotNull()
    return windows.filter((F.col("rows") >= p.min_rows) & complete)


def window_features(
    df: DataFrame,
    order: SeriesOrder = SeriesOrder(),
    p: WindowParams = WindowParams(),
    features: list[Feature] = FEATURES,
    with_start_time: bool = True,
) -> DataFrame:
    """The feature table: one row per kept window with keys, trip_id, window_idx, window_start, rows.

    ``df`` must hold the keys, both clocks and the signals the features read,
    with NaN already turned into null.

    With ``with_start_time`` it also carries ``start_time_int``, the time of
    the window's first real sample (not the grid start); windows can share it.
    """
    needed = dict.fromkeys([*order.columns, *sorted({f.signal for f in features})])
    return trip_features(split_trips(df.select(*needed), order, p.gap_ms).rows_by_slot(p.length_ms), order, p, features, with_start_time)


def trip_features(
    rows: DataFrame,
    order: SeriesOrder = SeriesOrder(),
    p: WindowParams = WindowParams(),
    features: list[Feature] = FEATURES,
    with_start_time: bool = True,
) -> DataFrame:
    """``window_features`` of rows that already have their trips (from ``Trips.rows_by_slot``)."""
    kept = kept_windows(trip_windows(rows, order, p, features), p, features)
    extra = [F.col("first_ms").alias("start_time_int")] if with_start_time else []
    return kept.select(
        *order.keys,
        "trip_id",
        "window_idx",
        "window_start",
        *extra,
        "rows",
        *[f.name for f in features],
    )


FEATURE_COLUMNS = FEATURE_NAMES
