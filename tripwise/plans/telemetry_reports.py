"""Row-, trip- and window-level jobs over stored telemetry, and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.functions.columns import clamp_non_negative, epoch_day
from tripwise.operators import windows as W
from tripwise.operators.cleaning import (
    ARRIVAL,
    COLLECTION,
    clean_telemetry as clean_rows,
    distinct_reports as distinct_rows,
    empty_columns,
    fill_signals,
)
from tripwise.operators.runs import missing_runs
from tripwise.operators.series import idiv, row_numbers
from tripwise.operators.trips import SLOT, TRIP_MOVING, TRIP_START, Trips, split_trips, time_gaps
from tripwise.plans.features import collection_features
from tripwise.plans.workspace import run_folder, write_table
from tripwise.schema import COLLECT, FEATURE_NAMES, RECEIVE, SIGNALS, STATUS, VIN
from tripwise.sources import tables

PARAMS = W.WindowParams()


def _trips(spark: SparkSession, folder: str):
    rows = tables.telemetry(spark, folder).select(VIN, COLLECT, RECEIVE, *SIGNALS)
    return split_trips(rows, COLLECTION, PARAMS.gap_ms)


def assign_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with the minutes since its vehicle's previous sample and its trip number."""
    return time_gaps(tables.telemetry(spark, folder).select(VIN, COLLECT, RECEIVE), COLLECTION, PARAMS.gap_ms)


def trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trip: bounds, duration, samples, top speed and whether it moved."""
    return _trips(spark, folder).trips


def moving_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of trips in which the vehicle moved; idle rows inside such trips stay."""
    rows = _trips(spark, folder).rows
    return rows.filter(F.col(TRIP_MOVING)).select(VIN, "trip_id", COLLECT, RECEIVE, "vehicleSpeed")


def window_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The sliding windows of each moving trip, anchored at its first sample."""
    return W.grid(_trips(spark, folder).trips, [VIN], PARAMS)


def window_membership(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (row, window containing it) within each moving trip."""
    members = W.membership(_trips(spark, folder).rows, COLLECT, PARAMS)
    return members.select(VIN, "trip_id", "window_idx", COLLECT, RECEIVE)


def _filled_windows(trips: Trips) -> DataFrame:
    """Grid windows that hold a row: their rows, first sample time and the odometer at their first and last row."""
    start = F.col(TRIP_START) + F.col("window_idx") * PARAMS.step_ms
    at = W.position(COLLECTION, F.col(COLLECT) - start, PARAMS.length_ms)
    members = W.membership(trips.rows_by_slot(PARAMS.length_ms), COLLECT, PARAMS).filter(idiv(start, PARAMS.gap_ms) == F.col(SLOT))
    return members.groupBy(VIN, SLOT, "trip_id", "window_idx").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(COLLECT).alias("first_ms"),
        F.min_by("totalMileage", at).alias("first_odo"),
        F.max_by("totalMileage", at).alias("last_odo"),
    ).drop(SLOT)


def dense_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per grid window and whether the window is dense enough (at least six rows)."""
    trips = _trips(spark, folder)
    counts = W.grid(trips.trips, [VIN], PARAMS).join(_filled_windows(trips), [VIN, "trip_id", "window_idx"], "left")
    rows = F.coalesce("rows", F.lit(0)).cast("long")
    return counts.select(VIN, "trip_id", "window_idx", rows.alias("rows"), "first_ms", (rows >= PARAMS.min_rows).alias("dense"))


def window_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Odometer at the first and last row of each dense window, and the distance floored at zero."""
    counts = _filled_windows(_trips(spark, folder)).filter(F.col("rows") >= PARAMS.min_rows)
    raw = F.col("last_odo") - F.col("first_odo")
    return counts.select(
        VIN,
        "trip_id",
        "window_idx",
        "first_odo",
        "last_odo",
        raw.alias("raw_km"),
        clamp_non_negative(raw).alias("mileage_covered"),
        (raw < 0).alias("clamped"),
    )


def window_drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle: trips, parked trips, grid windows and why windows were lost, beside those kept."""
    telemetry = tables.telemetry(spark, folder)
    trips = split_trips(telemetry.select(VIN, COLLECT, RECEIVE, *SIGNALS), COLLECTION, PARAMS.gap_ms)
    windows = W.trip_windows(trips.rows_by_slot(PARAMS.length_ms), COLLECTION, PARAMS)
    per_trip = trips.trips.groupBy(VIN).agg(
        F.count(F.lit(1)).alias("trips"), F.sum((~F.col("moving")).cast("long")).alias("parked_trips")
    )
    grid = W.grid(trips.trips, [VIN], PARAMS).groupBy(VIN).agg(F.count(F.lit(1)).alias("grid_windows"))
    complete = F.lit(True)
    for f in FEATURE_NAMES:
        complete = complete & F.col(f).isNotNull()
    dense = F.col("rows") >= PARAMS.min_rows
    per_window = windows.groupBy(VIN).agg(
        F.sum(dense.cast("long")).alias("_dense"),
        F.sum((dense & complete).cast("long")).alias("kept"),
    )
    vins = telemetry.select(VIN).distinct()
    out = vins.join(per_trip, VIN, "left").join(grid, VIN, "left").join(per_window, VIN, "left")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return out.select(
        VIN,
        z("trips").alias("trips"),
        z("parked_trips").alias("parked_trips"),
        z("grid_windows").alias("grid_windows"),
        (z("grid_windows") - z("_dense")).alias("sparse"),
        (z("_dense") - z("kept")).alias("null_feature"),
        z("kept").alias("kept"),
    )


def fill_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The 19 signals with each gap filled from the next known value, else the previous one."""
    return fill_signals(tables.telemetry(spark, folder))


def sensor_dropout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle and signal, the share of rows without a value and the longest run of them, to find dead sensors."""
    return missing_runs(tables.telemetry(spark, folder), COLLECTION, SIGNALS)


def row_order(spark: SparkSession, folder: str, clock: str = COLLECT) -> DataFrame:
    """Each vehicle's rows numbered from 0 in collection (or arrival) order."""
    order = COLLECTION if clock == COLLECT else ARRIVAL
    rows = tables.telemetry(spark, folder).select(VIN, COLLECT, RECEIVE)
    return row_numbers(rows, order, "row_no").select(VIN, COLLECT, RECEIVE, "row_no")


def drop_empty_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the telemetry columns that hold no value in any row."""
    names = empty_columns(tables.telemetry(spark, folder))
    return spark.createDataFrame([(n,) for n in names], "column string")


def clean_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning run: drop named and empty columns, fill each vehicle's gaps in arrival order; written."""
    clean = clean_rows(tables.telemetry(spark, folder))
    return write_table(clean, f"{run_folder(spark, 'clean_telemetry')}/clean")


def repeated_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle: rows, exact copies, resent reports, shared and conflicting sample times."""
    raw = tables.read_table(spark, folder, "telemetry")
    copies = (
        raw.groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(VIN)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("_distinct"))
    )
    resent = raw.groupBy(VIN).agg(F.sum((F.col("resendFlag") == "1").cast("long")).alias("resent"))
    signals = tables.telemetry(spark, folder)
    differs = F.lit(False)
    for s in SIGNALS:
        some_null = (F.count(s) > 0) & (F.count(s) < F.count(F.lit(1)))
        differs = differs | (F.min(s) != F.max(s)) | some_null
    per_time = signals.groupBy(VIN, COLLECT).agg(
        F.count(F.lit(1)).alias("_n"), F.coalesce(differs, F.lit(False)).alias("_conflict")
    )
    times = per_time.groupBy(VIN).agg(
        F.sum((F.col("_n") >= 2).cast("long")).alias("shared_times"),
        F.sum(F.col("_conflict").cast("long")).alias("conflicting_times"),
    )
    return copies.join(resent, VIN).join(times, VIN).select(
        VIN,
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") - F.col("_distinct")).cast("long").alias("exact_copies"),
        F.col("resent").cast("long").alias("resent"),
        F.col("shared_times").cast("long").alias("shared_times"),
        F.col("conflicting_times").cast("long").alias("conflicting_times"),
    )


def distinct_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry without repeated reports, so that resent copies don't weigh on window features; written."""
    return write_table(distinct_rows(tables.read_table(spark, folder, "telemetry")), f"{run_folder(spark, 'distinct_reports')}/telemetry")


def late_arrival_report(spark: SparkSession, folder: str, late_ms: int = 300_000) -> DataFrame:
    """Per vehicle and collection day: rows, late rows, largest delay and arrivals before collection."""
    raw = tables.read_table(spark, folder, "telemetry").select(VIN, COLLECT, RECEIVE)
    delay = F.col(RECEIVE) - F.col(COLLECT)
    return raw.groupBy(VIN, epoch_day(COLLECT).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((delay > late_ms).cast("long")).alias("late_rows"),
        F.max(delay).alias("max_delay_ms"),
        F.sum((delay < 0).cast("long")).alias("negative_delays"),
    )


class InputCheckError(ValueError):
    """Telemetry that a labelling run cannot use."""


def input_checks(telemetry: DataFrame) -> list[tuple[str, bool, str]]:
    """The checks that need no windows, as (check, passed, detail): columns, clock, no status column."""
    missing = [c for c in [VIN, COLLECT, *SIGNALS] if c not in telemetry.columns]
    rows = [("columns", not missing, ", ".join(missing))]
    if COLLECT in telemetry.columns:
        bad = telemetry.filter(F.col(COLLECT).isNull()).count()
        rows.append(("clock", bad == 0, "" if bad == 0 else str(bad)))
    else:
        rows.append(("clock", False, COLLECT))
    rows.append(("no_status", STATUS not in telemetry.columns, "" if STATUS not in telemetry.columns else STATUS))
    return rows


def window_check(windows: int, min_windows: int = 7) -> tuple[str, bool, str]:
    return "windows", windows >= min_windows, "" if windows >= min_windows else str(windows)


def validation_checks(telemetry: DataFrame) -> DataFrame:
    """The input checks a labelling run needs, one row each; windows are counted only if the columns are there."""
    rows = input_checks(telemetry)
    rows.append(window_check(collection_features(telemetry).count() if rows[0][1] else 0))
    return telemetry.sparkSession.createDataFrame(rows, "check string, passed boolean, detail string")


def require_valid(checks: list[tuple[str, bool, str]]) -> None:
    """Stops a run when any check failed."""
    failed = [f"{check} ({detail})" for check, passed, detail in checks if not passed]
    if failed:
        raise InputCheckError("input checks failed: " + "; ".join(failed))


def validate_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Checks before a labelling run: columns, clocks, no status column, enough windows to cluster."""
    return validation_checks(tables.telemetry(spark, folder))


def approx_active_vehicles(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct vehicles reporting per UTC day, and of those with a kept window that day.

    At this deviation, counts below 100 are rarely off by more than one.
    """
    telemetry = tables.telemetry(spark, folder)
    active = telemetry.groupBy(epoch_day(COLLECT).alias("day")).agg(
        F.approx_count_distinct(VIN, rsd).alias("vehicles")
    )
    windowed = (
        collection_features(telemetry)
        .groupBy(epoch_day("window_start").alias("day"))
        .agg(F.approx_count_distinct(VIN, rsd).alias("windowed"))
    )
    return active.join(windowed, "day", "left").select(
        "day", F.col("vehicles").cast("long"), F.coalesce("windowed", F.lit(0)).cast("long").alias("windowed")
    )


QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def feature_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles (rank error about n / accuracy) and exact extremes of each feature."""
    features = collection_features(tables.telemetry(spark, folder))
    aggs = []
    for i, f in enumerate(FEATURE_NAMES):
        aggs += [
            F.percentile_approx(f, QUANTILES, accuracy).alias(f"q{i}"),
            F.min(f).alias(f"lo{i}"),
            F.max(f).alias(f"hi{i}"),
        ]
    one = features.agg(*aggs)
    per_feature = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"q{i}").alias("qs"),
                F.col(f"lo{i}").alias("min_value"),
                F.col(f"hi{i}").alias("max_value"),
            )
            for i, f in enumerate(FEATURE_NAMES)
        ]
    )
    ps = F.array(*[F.lit(p) for p in QUANTILES])
    rows = one.select(F.explode(per_feature).alias("r")).select(
        "r.feature", F.arrays_zip(ps.alias("p"), F.col("r.qs").alias("value")).alias("pq"), "r.min_value", "r.max_value"
    )
    return rows.select(
        "feature",
        F.explode("pq").alias("x"),
        "min_value",
        "max_value",
    ).select("feature", F.col("x.p").cast("double").alias("p"), F.col("x.value").alias("value"), "min_value", "max_value")


def label_sheet_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per analyst sheet: rows, clusters, repeats, blanks, distinct codes and whether it is usable."""
    sheets = tables.label_sheets(spark, folder)
    per_cluster = sheets.groupBy("sheet_id", "cluster_id").agg(F.count(F.lit(1)).alias("_n"))
    repeats = per_cluster.groupBy("sheet_id").agg(F.sum((F.col("_n") > 1).cast("long")).alias("repeated"))
    main = sheets.groupBy("sheet_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("cluster_id").alias("clusters"),
        F.sum(F.col(STATUS).isNull().cast("long")).alias("blank"),
        F.count_distinct(STATUS).alias("codes"),
        F.max("cluster_id").cast("int").alias("max_cluster"),
        F.min("analyst").alias("analyst"),
        F.max("edited_at").alias("last_edit"),
    )
    return main.join(repeats, "sheet_id").select(
        F.col("sheet_id").cast("long"),
        F.col("rows").cast("long"),
        F.col("clusters").cast("long"),
        F.col("repeated").cast("long"),
        F.col("blank").cast("long"),
        F.col("codes").cast("long"),
        "max_cluster",
        (F.col("repeated") == 0).alias("usable"),
        "analyst",
        F.col("last_edit").cast(T.TimestampNTZType()).alias("last_edit"),
    )


# Reference SQL (DuckDB, over views named after the stored tables) that states
# what some of the jobs above return, for tests that compare the two.

_TRIPS_SQL = """
WITH src AS (
  SELECT vin, collectTime, receiveTime,
         CASE WHEN isnan(vehicleSpeed) THEN NULL ELSE vehicleSpeed END AS vehicleSpeed,
         CASE WHEN isnan(totalMileage) THEN NULL ELSE totalMileage END AS totalMileage
  FROM telemetry
),
ordered AS (
  SELECT *, collectTime - lag(collectTime) OVER (PARTITION BY vin ORDER BY collectTime, receiveTime) AS gap
  FROM src
),
tripped AS (
  SELECT *, CAST(sum(CASE WHEN gap > 600000 THEN 1 ELSE 0 END)
      OVER (PARTITION BY vin ORDER BY collectTime, receiveTime ROWS UNBOUNDED PRECEDING) AS BIGINT) AS trip_id
  FROM ordered
)
"""

ASSIGN_TRIPS_SQL = _TRIPS_SQL + """
SELECT vin, collectTime, receiveTime, gap / 60000.0 AS gap_minutes, trip_id FROM tripped
"""

TRIP_SUMMARY_SQL = _TRIPS_SQL + """
SELECT vin, trip_id, min(collectTime) AS start_ms, max(collectTime) AS end_ms,
       (max(collectTime) - min(collectTime)) / 1000.0 AS duration_s, count(*) AS samples,
       max(vehicleSpeed) AS max_speed, max(vehicleSpeed) IS DISTINCT FROM 0 AS moving
FROM tripped GROUP BY vin, trip_id
"""

MOVING_TRIPS_SQL = _TRIPS_SQL + """
SELECT r.vin, r.trip_id, r.collectTime, r.receiveTime, r.vehicleSpeed
FROM tripped r
JOIN (SELECT vin, trip_id FROM tripped GROUP BY vin, trip_id
      HAVING max(vehicleSpeed) IS DISTINCT FROM 0) m
  ON r.vin = m.vin AND r.trip_id = m.trip_id
"""

WINDOW_GRID_SQL = _TRIPS_SQL + """,
trips AS (
  SELECT vin, trip_id, min(collectTime) AS t0, max(collectTime) AS t1, max(vehicleSpeed) AS top
  FROM tripped GROUP BY vin, trip_id
),
grid AS (
  SELECT vin, trip_id, t0, unnest(range(0, (t1 - t0 - 60000) // 10000 + 1)) AS window_idx
  FROM trips WHERE top IS DISTINCT FROM 0 AND t1 - t0 >= 60000
)
SELECT vin, trip_id, window_idx, t0 + window_idx * 10000 AS window_start,
       t0 + window_idx * 10000 + 60000 AS window_end
FROM grid
"""

# Grid windows with their member rows found by an interval join on [start, start + 60 s).
_WINDOW_MEMBERS_SQL = _TRIPS_SQL + """,
trips AS (
  SELECT vin, trip_id, min(collectTime) AS t0, max(collectTime) AS t1, max(vehicleSpeed) AS top
  FROM tripped GROUP BY vin, trip_id
),
grid AS (
  SELECT vin, trip_id, t0, unnest(range(0, (t1 - t0 - 60000) // 10000 + 1)) AS window_idx
  FROM trips WHERE top IS DISTINCT FROM 0 AND t1 - t0 >= 60000
),
members AS (
  SELECT g.vin, g.trip_id, g.window_idx, r.collectTime, r.receiveTime, r.totalMileage
  FROM grid g JOIN tripped r
    ON r.vin = g.vin AND r.trip_id = g.trip_id
   AND r.collectTime >= g.t0 + g.window_idx * 10000
   AND r.collectTime < g.t0 + g.window_idx * 10000 + 60000
),
counted AS (
  SELECT g.vin, g.trip_id, g.window_idx, count(m.collectTime) AS rows, min(m.collectTime) AS first_ms,
         first(m.totalMileage ORDER BY m.collectTime, m.receiveTime) AS first_odo,
         last(m.totalMileage ORDER BY m.collectTime, m.receiveTime) AS last_odo
  FROM grid g LEFT JOIN members m
    ON m.vin = g.vin AND m.trip_id = g.trip_id AND m.window_idx = g.window_idx
  GROUP BY g.vin, g.trip_id, g.window_idx
)
"""

WINDOW_MEMBERSHIP_SQL = _WINDOW_MEMBERS_SQL + """
SELECT vin, trip_id, window_idx, collectTime, receiveTime FROM members
"""

DENSE_WINDOWS_SQL = _WINDOW_MEMBERS_SQL + """
SELECT vin, trip_id, window_idx, rows, first_ms, rows >= 6 AS dense FROM counted
"""

WINDOW_DISTANCE_SQL = _WINDOW_MEMBERS_SQL + """
SELECT vin, trip_id, window_idx, first_odo, last_odo, last_odo - first_odo AS raw_km,
       CASE WHEN last_odo - first_odo < 0 THEN 0.0 ELSE last_odo - first_odo END AS mileage_covered,
       last_odo - first_odo < 0 AS clamped
FROM counted WHERE rows >= 6
"""

ROW_ORDER_SQL = """
SELECT vin, collectTime, receiveTime,
       row_number() OVER (PARTITION BY vin ORDER BY collectTime, receiveTime) - 1 AS row_no
FROM telemetry
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT vin, CAST(epoch_ms(collectTime) AS DATE) AS day, count(*) AS rows,
       sum(CASE WHEN receiveTime - collectTime > 300000 THEN 1 ELSE 0 END) AS late_rows,
       max(receiveTime - collectTime) AS max_delay_ms,
       sum(CASE WHEN receiveTime < collectTime THEN 1 ELSE 0 END) AS negative_delays
FROM telemetry GROUP BY ALL
"""

LABEL_SHEET_AUDIT_SQL = """
WITH per_cluster AS (
  SELECT sheet_id, cluster_id, count(*) AS n FROM label_sheets GROUP BY ALL
),
repeats AS (
  SELECT sheet_id, sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS repeated FROM per_cluster GROUP BY ALL
)
SELECT s.sheet_id, count(*) AS rows, count(DISTINCT s.cluster_id) AS clusters, any_value(r.repeated) AS repeated,
       sum(CASE WHEN s.Status_Code IS NULL THEN 1 ELSE 0 END) AS blank,
       count(DISTINCT s.Status_Code) AS codes, max(s.cluster_id) AS max_cluster,
       any_value(r.repeated) = 0 AS usable, min(s.analyst) AS analyst, max(s.edited_at) AS last_edit
FROM label_sheets s JOIN repeats r ON s.sheet_id = r.sheet_id
GROUP BY s.sheet_id
"""

_SIGNAL_LIST = ", ".join(f"CASE WHEN isnan({s}) THEN NULL ELSE {s} END AS {s}" for s in SIGNALS)

FILL_GAPS_SQL = (
    "WITH src AS (SELECT vin, collectTime, receiveTime, " + _SIGNAL_LIST + " FROM telemetry)\n"
    "SELECT vin, collectTime, receiveTime, "
    + ", ".join(
        f"coalesce(first_value({s} IGNORE NULLS) OVER (PARTITION BY vin ORDER BY collectTime, receiveTime "
        f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), last_value({s} IGNORE NULLS) OVER "
        f"(PARTITION BY vin ORDER BY collectTime, receiveTime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS {s}"
        for s in SIGNALS
    )
    + "\nFROM src"
)

# Rows between two known values are numbered apart from the known ones; each island of them is one run.
SENSOR_DROPOUT_SQL = f"""
WITH src AS (SELECT vin, row_number() OVER (PARTITION BY vin ORDER BY collectTime, receiveTime) AS n, {_SIGNAL_LIST} FROM telemetry),
cells AS (SELECT * FROM src UNPIVOT INCLUDE NULLS (v FOR signal IN ({", ".join(SIGNALS)}))),
islands AS (SELECT *, count(v) OVER (PARTITION BY vin, signal ORDER BY n) AS island FROM cells),
runs AS (SELECT vin, signal, count(*) AS rows, count(*) - count(v) AS missing FROM islands GROUP BY vin, signal, island)
SELECT vin, signal, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(missing) AS BIGINT) AS missing,
       sum(missing) / sum(rows) AS missing_share, max(missing) AS longest_run
FROM runs GROUP BY vin, signal
"""

REPEATED_REPORTS_SQL = (
    "WITH copies AS (SELECT vin, count(*) AS n FROM (SELECT DISTINCT * FROM telemetry) GROUP BY vin),\n"
    "src AS (SELECT vin, collectTime, resendFlag, " + _SIGNAL_LIST + " FROM telemetry),\n"
    "per_time AS (SELECT vin, collectTime, count(*) AS n, ("
    + " OR ".join(
        f"coalesce(min({s}) <> max({s}), false) OR (count({s}) > 0 AND count({s}) < count(*))" for s in SIGNALS
    )
    + ") AS conflict FROM src GROUP BY vin, collectTime),\n"
    "times AS (SELECT vin, sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS shared_times,\n"
    "  sum(CASE WHEN conflict THEN 1 ELSE 0 END) AS conflicting_times FROM per_time GROUP BY vin),\n"
    "base AS (SELECT vin, count(*) AS rows, sum(CASE WHEN resendFlag = '1' THEN 1 ELSE 0 END) AS resent\n"
    "  FROM telemetry GROUP BY vin)\n"
    "SELECT b.vin, b.rows, b.rows - c.n AS exact_copies, b.resent, t.shared_times, t.conflicting_times\n"
    "FROM base b JOIN copies c ON b.vin = c.vin JOIN times t ON b.vin = t.vin"
)
