"""Keeps a stored feature table up to date with reports that arrive later.

A late report can join or split trips, renumber those after them and shift a
trip's windows. Trips that gained no report keep their rows, so their stored
features are carried over (with the new trip number); only the other trips
are computed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators.cleaning import COLLECTION
from tripwise.operators.series import idiv
from tripwise.operators.trips import TRIP_START, split_trips
from tripwise.operators.windows import WindowParams, trip_features
from tripwise.plans.workspace import run_folder, write_table
from tripwise.schema import COLLECT, FEATURES, RECEIVE, VIN
from tripwise.sources import tables

PARAMS = WindowParams()
FEATURE_INPUT = list(dict.fromkeys([*COLLECTION.columns, "vehicleSpeed", *sorted({f.signal for f in FEATURES})]))


def arrivals(telemetry: DataFrame, through: int | None) -> DataFrame:
    """What the features need of the rows that arrived before ``through``; none if that is null."""
    return telemetry.select(*FEATURE_INPUT).filter(F.col(RECEIVE) < F.lit(through).cast("long"))


def store_windows(telemetry: DataFrame, through: int | None) -> str:
    """Stores the features of all rows that arrived before ``through``; returns their folder, for ``catch_up``."""
    spark = telemetry.sparkSession
    folder = run_folder(spark, "stored_windows")
    split = split_trips(arrivals(telemetry, through), COLLECTION, PARAMS.gap_ms)
    write_table(trip_features(split.rows_by_slot(PARAMS.length_ms), COLLECTION, PARAMS), f"{folder}/features")
    write_table(split.trips, f"{folder}/trips")
    write_table(spark.createDataFrame([(through,)], "through long"), f"{folder}/arrived")
    return folder


def new_rows_of(windows: DataFrame, late: DataFrame) -> DataFrame:
    """Adds ``new_rows``: how many rows of ``late`` each window spans.

    A window touches at most two slots of its own length, so rows and windows meet on equal slots.
    """
    length = PARAMS.length_ms
    moments = late.groupBy(VIN, COLLECT).agg(F.count(F.lit(1)).alias("_n")).withColumn("_slot", idiv(F.col(COLLECT), length))
    slot = idiv(F.col("window_start"), length)
    spans = windows.select(VIN, "window_start", F.explode(F.array(slot, slot + 1)).alias("_slot"))
    met = spans.join(moments, [VIN, "_slot"]).filter(
        (F.col(COLLECT) >= F.col("window_start")) & (F.col(COLLECT) < F.col("window_start") + length)
    )
    counts = met.groupBy(VIN, "window_start").agg(F.sum("_n").alias("new_rows"))
    return windows.join(counts, [VIN, "window_start"], "left").fillna(0, ["new_rows"])


def catch_up(telemetry: DataFrame, stored: str) -> str:
    """Brings the windows in folder ``stored`` up to date with all of ``telemetry``; returns the new version's folder.

    Its ``features`` equal those of all rows, and ``changes`` lists each window that was removed, added or
    changed: renumbered, or with a new row in it. The version before stays as it is, so a run that was
    stopped is simply started again. Rows count as new if they arrived after all rows of that version.
    """
    spark = telemetry.sparkSession
    folder = run_folder(spark, "stored_windows")
    before = spark.read.parquet(f"{stored}/features")
    (through,) = spark.read.parquet(f"{stored}/arrived").first()
    newest = telemetry.agg(F.max(RECEIVE)).first()[0]
    upto = through if newest is None else max(newest + 1, through or 0)
    rows = arrivals(telemetry, upto)
    split = split_trips(rows, COLLECTION, PARAMS.gap_ms)
    trips = write_table(split.trips, f"{folder}/trips")

    # Rows are only ever added, so a trip with the same ends and as many samples has the same rows.
    same = [VIN, "start_ms", "end_ms", "samples"]
    old_trips = spark.read.parquet(f"{stored}/trips").select(*same)
    grown = trips.join(old_trips, same, "left_anti").select(VIN, "trip_id")
    kept = trips.join(old_trips, same, "left_semi").select(VIN, F.col("start_ms").alias(TRIP_START), F.col("trip_id").alias("_now"))
    began = F.col("window_start") - F.col("window_idx") * PARAMS.step_ms
    carried = before.withColumn(TRIP_START, began).join(kept, [VIN, TRIP_START]).withColumn("trip_id", F.col("_now")).select(*before.columns)
    again = trip_features(split.rows_by_slot(PARAMS.length_ms).join(grown, [VIN, "trip_id"], "left_semi"), COLLECTION, PARAMS)
    after = write_table(carried.unionByName(again), f"{folder}/features")

    was = before.select(VIN, "window_start", F.col("trip_id").alias("_was"))
    pairs = was.join(after.select(VIN, "window_start", "trip_id"), [VIN, "window_start"], "full")
    late = rows if through is None else rows.filter(F.col(RECEIVE) >= through)
    change = (
        F.when(F.col("trip_id").isNull(), "removed")
        .when(F.col("_was").isNull(), "added")
        .when((F.col("_was") != F.col("trip_id")) | (F.col("new_rows") > 0), "changed")
    )
    listed = new_rows_of(pairs, late).withColumn("change", change).filter("change is not null")
    write_table(listed.select(VIN, "window_start", "trip_id", "change", "new_rows"), f"{folder}/changes")
    write_table(spark.createDataFrame([(upto,)], "through long"), f"{folder}/arrived")
    return folder


def default_arrival_cutoff(telemetry: DataFrame) -> int | None:
    """Three tenths of the way from the first arrival to the last."""
    first, last = telemetry.agg(F.min(RECEIVE), F.max(RECEIVE)).first()
    return None if first is None else first + (last - first) * 3 // 10


def late_report_catch_up(spark: SparkSession, folder: str, cutoff: int | None = None) -> DataFrame:
    """Stores the windows of reports that arrived before ``cutoff``, catches up with the rest, and lists what changed."""
    telemetry = tables.telemetry(spark, folder)
    cutoff = default_arrival_cutoff(telemetry) if cutoff is None else cutoff
    return spark.read.parquet(f"{catch_up(telemetry, store_windows(telemetry, cutoff))}/changes")
