"""Labelling jobs: apply an analyst's status sheet to a saved fit, and report on the labels."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.functions.columns import epoch_day, epoch_to_timestamp, format_epoch, normalize_series
from tripwise.operators import labels as L
from tripwise.operators.cleaning import clean_telemetry as clean_rows
from tripwise.operators.clustering import CLUSTER
from tripwise.operators.series import SeriesOrder, row_numbers
from tripwise.operators.trips import split_trips, trip_energy
from tripwise.operators.windows import WindowParams, window_features as window_table
from tripwise.operators.cleaning import COLLECTION
from tripwise.plans.exports import CLEAN_EXPORT_COLUMNS, clean_export_rows, refused_files
from tripwise.plans.features import prepare
from tripwise.plans.fitting import Fitted, load_fit, reproducible, reproducible_fit, with_cluster
from tripwise.plans.telemetry_reports import input_checks, require_valid, window_check
from tripwise.plans.workspace import run_folder, write_table
from tripwise.schema import CLEAN_COLUMNS, COLLECT, FEATURE_NAMES, STATUS, VIN
from tripwise.sources import tables
from tripwise.sources.sinks import write_centres_sheet, write_csv_bom, write_csv_bom_per_file

# Each export file is a series of its own, whichever vehicle it names.
EXPORT_FILE = SeriesOrder(keys=("file_id",), clock=COLLECT, tiebreak=("line_no",))
LABELLED_COLUMNS = [VIN, "trip_id", "window_start", "start_time_int", *FEATURE_NAMES, CLUSTER, STATUS]


@dataclass
class Labelled:
    fitted: Fitted
    smap: DataFrame
    windows: DataFrame


def status_map(spark: SparkSession, folder: str, sheet_id: int | None = None) -> DataFrame:
    """One analyst sheet as a cluster-to-status map; a sheet listing a cluster twice stops the job."""
    return L.status_map(tables.label_sheets(spark, folder), sheet_id)


def labelled(spark: SparkSession, folder: str, job: str, sheet_id: int | None = None) -> Labelled:
    """Checks the sheet first, then fits reproducibly and labels every window."""
    smap = status_map(spark, folder, sheet_id)
    fitted = reproducible_fit(spark, folder, job)
    windows = L.label_windows(fitted.assigned(), smap, fitted.k)
    return Labelled(fitted, smap, windows.select(*LABELLED_COLUMNS))


def label_windows(spark: SparkSession, folder: str, sheet_id: int | None = None) -> DataFrame:
    """Every window with its features, cluster and the sheet's status; written as CSV with a BOM."""
    lab = labelled(spark, folder, "label_windows", sheet_id)
    stored = write_table(lab.windows, f"{lab.fitted.fs.folder}/labelled_windows_table")
    write_csv_bom(stored, f"{lab.fitted.fs.folder}/labelled_windows")
    return stored


def label_lookup(spark: SparkSession, folder: str, sheet_id: int | None = None) -> DataFrame:
    """Distinct (vin, first sample time, status) triples of the labelled windows."""
    return L.label_lookup(labelled(spark, folder, "label_lookup", sheet_id).windows)


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    return clean_rows(tables.telemetry(spark, folder))


def label_rows(spark: SparkSession, folder: str, sheet_id: int | None = None) -> DataFrame:
    """Clean rows with the status of every labelled window whose first sample is that row; written as CSV."""
    lab = labelled(spark, folder, "label_rows", sheet_id)
    rows = L.label_rows(clean_table(spark, folder), L.label_lookup(lab.windows))
    stored = write_table(rows.select(*CLEAN_COLUMNS, STATUS), f"{lab.fitted.fs.folder}/labelled_rows_table")
    write_csv_bom(stored, f"{lab.fitted.fs.folder}/labelled_rows")
    return stored


def window_label_spread(spark: SparkSession, folder: str, sheet_id: int | None = None) -> DataFrame:
    """Every clean row with the status of the windows that contain it, not only rows at a window's first sample; written."""
    lab = labelled(spark, folder, "window_label_spread", sheet_id)
    rows = L.spread_labels(clean_table(spark, folder).select(*CLEAN_COLUMNS), lab.windows)
    return write_table(rows, f"{lab.fitted.fs.folder}/spread_labels")


def label_coverage(spark: SparkSession, folder: str, sheet_id: int | None = None) -> DataFrame:
    """Counts of windows, labelled windows, lookup pairs, clean rows, labelled output rows."""
    lab = labelled(spark, folder, "label_coverage", sheet_id)
    lookup = L.label_lookup(lab.windows)
    clean = write_table(clean_table(spark, folder), f"{lab.fitted.fs.folder}/clean")
    return L.coverage(lab.windows, lookup, clean, L.label_rows(clean, lookup))


def status_timeline(spark: SparkSession, folder: str, sheet_id: int | None = None) -> DataFrame:
    """Formatted first-sample time and status of each labelled window (repeats kept, no order)."""
    w = labelled(spark, folder, "status_timeline", sheet_id).windows
    return w.filter(F.col(STATUS).isNotNull()).select(
        VIN, format_epoch("start_time_int").alias("time"), STATUS
    )


def labelled_points(spark: SparkSession, folder: str, sheet_id: int | None = None) -> DataFrame:
    """First-sample timestamp (zone-less UTC) and status of each labelled window."""
    w = labelled(spark, folder, "labelled_points", sheet_id).windows
    return w.filter(F.col(STATUS).isNotNull() & F.col("start_time_int").isNotNull()).select(
        VIN, epoch_to_timestamp("start_time_int").alias("start_time"), STATUS
    )


def trip_window_order(windows: DataFrame) -> DataFrame:
    """Numbers each trip's windows by start, in ranges of like size, so that one long trip is not one task."""
    order = SeriesOrder(keys=(VIN, "trip_id"), clock="window_start", tiebreak=())
    return row_numbers(windows, order, "_pos")


def episodes(windows: DataFrame, length_ms: int = 60_000) -> DataFrame:
    """Runs of consecutive windows of a trip with one non-null status (gaps and islands)."""
    numbered = trip_window_order(windows.select(VIN, "trip_id", "window_start", STATUS))
    by_status = SeriesOrder(keys=(VIN, "trip_id", STATUS), clock="window_start", tiebreak=())
    numbered = row_numbers(numbered, by_status, "_spos")
    runs = numbered.filter(F.col(STATUS).isNotNull()).withColumn("_run", F.col("_pos") - F.col("_spos"))
    return runs.groupBy(VIN, "trip_id", STATUS, "_run").agg(
        F.min("window_start").alias("first_start"),
        (F.max("window_start") + F.lit(length_ms)).alias("last_end"),
        F.count(F.lit(1)).alias("windows"),
    ).select(VIN, "trip_id", "first_start", "last_end", STATUS, "windows")


def status_episodes(spark: SparkSession, folder: str, sheet_id: int | None = None) -> DataFrame:
    """Driving episodes: merged runs of same-status windows within each trip."""
    return episodes(labelled(spark, folder, "status_episodes", sheet_id).windows)


def with_share(counts: DataFrame, group: list[str], n: str = "windows") -> DataFrame:
    """Adds ``share``: the count over the group's total (groups hold a handful of statuses)."""
    total = F.sum(n).over(Window.partitionBy(*group))
    return counts.withColumn("share", F.col(n) / total)


def vehicle_status_daily(spark: SparkSession, folder: str, sheet_id: int | None = None) -> DataFrame:
    """Labelled windows per vehicle, UTC day of window start and status, with shares per day."""
    w = labelled(spark, folder, "vehicle_status_daily", sheet_id).windows
    counts = w.groupBy(VIN, epoch_day("window_start").alias("day"), STATUS).agg(
        F.count(F.lit(1)).alias("windows")
    )
    return with_share(counts, [VIN, "day"]).select(VIN, "day", STATUS, "windows", "share")


def vehicle_series(vehicles: DataFrame) -> DataFrame:
    """Registered vehicles with their product line folded for grouping."""
    return vehicles.select(VIN, normalize_series("vehicleSeries").alias("series"))


def series_status_mix(spark: SparkSession, folder: str, sheet_id: int | None = None) -> DataFrame:
    """Labelled windows per normalized product line and status; unregistered vins form the null line."""
    w = labelled(spark, folder, "series_status_mix", sheet_id).windows
    per_vin = w.groupBy(VIN, STATUS).agg(F.count(F.lit(1)).alias("windows"))
    joined = per_vin.join(vehicle_series(tables.vehicles(spark, folder)), VIN, "left")
    counts = joined.groupBy("series", STATUS).agg(F.sum("windows").cast("long").alias("windows"))
    return with_share(counts, ["series"]).select("series", STATUS, "windows", "share")


def trip_status_share(spark: SparkSession, folder: str, sheet_id: int | None = None) -> DataFrame:
    """Share of each trip's labelled windows in each status, with the trip's first window start."""
    w = labelled(spark, folder, "trip_status_share", sheet_id).windows
    counts = w.groupBy(VIN, "trip_id", STATUS).agg(
        F.count(F.lit(1)).alias("windows"), F.min("window_start").alias("_first")
    )
    trip = Window.partitionBy(VIN, "trip_id")
    return counts.select(
        VIN,
        "trip_id",
        STATUS,
        F.min("_first").over(trip).alias("trip_start"),
        "windows",
        (F.col("windows") / F.sum("windows").over(trip)).alias("share"),
    )


def status_mix(windows: DataFrame) -> DataFrame:
    """Per trip, its number of windows of each status, by status (null last)."""
    counts = windows.groupBy(VIN, "trip_id", STATUS).agg(F.count(F.lit(1)).alias("windows"))
    entry = F.struct(F.col(STATUS).isNull().alias("unknown"), STATUS, "windows")
    mix = F.transform(F.array_sort(F.collect_list(entry)), lambda e: F.struct(e[STATUS].alias(STATUS), e["windows"].alias("windows")))
    return counts.groupBy(VIN, "trip_id").agg(mix.alias("status_mix"))


def trip_energy_profile(spark: SparkSession, folder: str, sheet_id: int | None = None) -> DataFrame:
    """Per trip, battery charge used per km and per hour, next to the statuses of its windows."""
    lab = labelled(spark, folder, "trip_energy_profile", sheet_id)
    rows = tables.telemetry(spark, folder).select(*COLLECTION.columns, "vehicleSpeed", "battSocAct", "totalMileage")
    energy = trip_energy(split_trips(rows, COLLECTION), COLLECTION).join(status_mix(lab.windows), [VIN, "trip_id"], "left")
    none = F.array().cast(f"array<struct<{STATUS}: bigint, windows: bigint>>")
    return energy.withColumn("status_mix", F.coalesce("status_mix", none))


def transitions(windows: DataFrame) -> DataFrame:
    """Counts of (status, next status) over consecutive windows of each trip, nulls included."""
    numbered = trip_window_order(windows.select(VIN, "trip_id", "window_start", STATUS))
    nxt = numbered.select(
        VIN, "trip_id", (F.col("_pos") - 1).alias("_pos"), F.col(STATUS).alias("to_status")
    )
    pairs = numbered.withColumnRenamed(STATUS, "from_status").join(nxt, [VIN, "trip_id", "_pos"])
    counts = pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("pairs"))
    return with_share(counts, ["from_status"], "pairs").select("from_status", "to_status", "pairs", "share")


def status_transitions(spark: SparkSession, folder: str, sheet_id: int | None = None) -> DataFrame:
    """How often each status follows another between consecutive windows of a trip."""
    return transitions(labelled(spark, folder, "status_transitions", sheet_id).windows)


def names_and_sizes(spark: SparkSession, lab: Labelled) -> DataFrame:
    """Per cluster id: window count (0 if none) and display name (code, or 'category <id>')."""
    sizes = lab.fitted.fit.sizes_df(spark).withColumnRenamed("cluster", "cluster_id").withColumnRenamed("count", "size")
    smap = F.broadcast(L.bounded_status_map(lab.smap, lab.fitted.k))
    joined = sizes.join(smap, "cluster_id", "left")
    name = F.coalesce(F.col(STATUS).cast("string"), F.concat(F.lit("category "), F.col("cluster_id").cast("string")))
    return joined.select("cluster_id", F.col("size").cast("long").alias("size"), name.alias("name"))


def annotate_centers(spark: SparkSession, folder: str, sheet_id: int | None = None) -> DataFrame:
    """Legend captions: status name, cluster id and window count of each cluster."""
    smap = status_map(spark, folder, sheet_id)
    fitted = reproducible_fit(spark, folder, "annotate_centers")
    ns = names_and_sizes(spark, Labelled(fitted, smap, None))
    caption = F.format_string("%s (ID: %d, count: %d)", F.col("name"), F.col("cluster_id"), F.col("size"))
    return ns.select("cluster_id", "size", "name", caption.alias("caption"))


def radar_profile(spark: SparkSession, folder: str, sheet_id: int | None = None) -> DataFrame:
    """Scaled centre value per cluster and feature with its angle, closed back to the first feature."""
    smap = status_map(spark, folder, sheet_id)
    fitted = reproducible_fit(spark, folder, "radar_profile")
    ns = names_and_sizes(spark, Labelled(fitted, smap, None))
    n = len(FEATURE_NAMES)
    centres = fitted.fit.centres_df(spark)
    points = centres.select(
        "cluster_id",
        F.posexplode(F.array(*[F.col(f) for f in FEATURE_NAMES], F.col(FEATURE_NAMES[0]))).alias("position", "value"),
    )
    names = F.array(*[F.lit(f) for f in FEATURE_NAMES])
    j = F.when(F.col("position") == n, F.lit(0)).otherwise(F.col("position"))
    angle = F.lit(360.0) * j / F.lit(float(n))
    return points.join(ns, "cluster_id").select(
        "cluster_id",
        F.col("position").cast("int").alias("position"),
        F.element_at(names, (j + 1).cast("int")).alias("feature"),
        "value",
        angle.alias("angle_deg"),
        F.radians(angle).alias("angle_rad"),
        "size",
        "name",
    )


def save_fit(clean: DataFrame, order: SeriesOrder, folder: str, fit_on: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Windows of stored clean rows with a reproducible fit: features, scaler, centres and ``centres_sheet``, all in ``folder``."""
    spark = clean.sparkSession
    windows = window_table(clean, order, WindowParams(), with_start_time=True)
    fs = prepare(spark, windows, "labelling_fit", keys=order.keys, folder=folder, fit_on=fit_on)
    require_valid([window_check(fs.scaled.count())])
    fitted = reproducible(fs)
    fitted.save(spark)
    centres = fitted.fit.centres_df(spark, fs.scaler)
    rounded = [(F.rint(F.col(f) * 100) / 100).alias(f) for f in FEATURE_NAMES]
    write_centres_sheet(centres.select("cluster_id", *rounded), f"{folder}/centres_sheet")
    return folder


def fit_for_labels(telemetry: DataFrame, fit_on: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """First half of a labelling run: everything up to the sheet a person fills in.

    Checks the input (nothing is written if that fails), stores the clean rows, windows and fits
    them reproducibly, and saves features, scaler, centres and ``centres_sheet``. Returns the
    folder that holds them, for ``label_saved_fit``; the clean rows are in its ``clean`` table.
    ``fit_on`` picks the windows to fit on, if not all; the others are labelled by the same fit.
    """
    spark = telemetry.sparkSession
    require_valid(input_checks(telemetry))
    folder = run_folder(spark, "labelling_fit")
    clean = write_table(clean_rows(telemetry, keep_arrival=True), f"{folder}/clean")
    return save_fit(clean, COLLECTION, folder, fit_on)


def fit_exports_for_labels(lines: DataFrame) -> str:
    """``fit_for_labels`` on raw export files: each is cleaned and cut into windows by itself, and one fit covers all.

    Refused files are listed in ``quarantine`` and give no rows.
    """
    folder = run_folder(lines.sparkSession, "export_labelling_fit")
    write_table(refused_files(lines), f"{folder}/quarantine")
    return save_fit(write_table(clean_export_rows(lines), f"{folder}/clean"), EXPORT_FILE, folder)


def label_saved_fit(
    spark: SparkSession, fit_folder: str, statuses: DataFrame, order: SeriesOrder = COLLECTION, columns: list[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Second half: labels the windows and clean rows of a saved fit, without fitting again.

    ``statuses(cluster_id, Status_Code)`` comes from a stored sheet (``status_map``) or an edited
    centres sheet (``read_label_table``). Writes both labelled tables and the coverage counts to a
    new folder, so one fit can be labelled again with another sheet. For a fit of export files
    (``order=EXPORT_FILE``), each input file's labelled rows are in a folder of their own.
    """
    keys = list(order.keys)
    smap = L.checked_map(statuses, "the label table")
    run = run_folder(spark, "labelling_run")
    clean = spark.read.parquet(f"{fit_folder}/clean")
    scaler, fit = load_fit(spark, fit_folder)
    assigned = with_cluster(spark.read.parquet(f"{fit_folder}/features"), scaler, fit)
    windows = write_table(L.label_windows(assigned, smap, fit.k).select(*keys, *LABELLED_COLUMNS[1:]), f"{run}/windows")
    write_csv_bom(windows, f"{run}/labelled_windows")
    lookup = L.label_lookup(windows, keys)
    rows = L.label_rows(clean.select(*columns), lookup, keys).select(*columns, STATUS)
    stored_rows = write_table(rows, f"{run}/labelled_rows")
    if order == EXPORT_FILE:
        write_csv_bom_per_file(stored_rows, f"{run}/labelled_rows_csv", "file_id", "line_no")
    else:
        write_csv_bom(stored_rows, f"{run}/labelled_rows_csv")
    write_table(L.coverage(windows, lookup, clean, stored_rows), f"{run}/coverage")
    return stored_rows


def labelling_run(spark: SparkSession, folder: str, sheet_id: int | None = None) -> DataFrame:
    """Both halves of a labelling run at once, with a sheet stored before; it is checked before any write."""
    smap = status_map(spark, folder, sheet_id)
    return label_saved_fit(spark, fit_for_labels(tables.telemetry(spark, folder)), smap)


def label_exports(spark: SparkSession, fit_folder: str, statuses: DataFrame) -> DataFrame:
    """``label_saved_fit`` for a fit of export files."""
    return label_saved_fit(spark, fit_folder, statuses, EXPORT_FILE, CLEAN_EXPORT_COLUMNS)


def export_labelling_run(spark: SparkSession, folder: str, sheet_id: int | None = None) -> DataFrame:
    """From raw export files to every file's clean rows with the status of the windows that start there."""
    smap = status_map(spark, folder, sheet_id)
    return label_exports(spark, fit_exports_for_labels(tables.export_lines(spark, folder)), smap)


def fault_codes(telemetry: DataFrame) -> DataFrame:
    """``(vin, collectTime, codes)`` per moment: the distinct fault codes of all its reports, none for most moments."""
    pieces = F.transform(F.split("dtcCodes", "[,;]"), lambda code: F.trim(code))
    codes = F.array_distinct(F.flatten(F.collect_list(F.filter(pieces, lambda code: code != ""))))
    return telemetry.groupBy(VIN, COLLECT).agg(codes.alias("codes"))


def code_states(moments: DataFrame) -> DataFrame:
    """Per fault code and status of ``moments(vin, codes, Status_Code)``, how common the code is, and how much more than usual.

    ``share`` is the part of the status's moments that have the code, ``lift`` that share over the code's
    share of all moments. Moments without a status are a group of their own.
    """
    statuses = moments.groupBy(STATUS).agg(F.count(F.lit(1)).alias("status_moments"))
    statuses = statuses.withColumn("all_moments", F.sum("status_moments").over(Window.partitionBy(F.lit(0))))  # a row per status
    by_vehicle = moments.select(VIN, STATUS, F.explode("codes").alias("code")).groupBy("code", STATUS, VIN).agg(F.count(F.lit(1)).alias("n"))
    found = by_vehicle.groupBy("code", STATUS).agg(F.sum("n").alias("moments"), F.count(F.lit(1)).alias("vehicles"))
    found = found.withColumn("code_moments", F.sum("moments").over(Window.partitionBy("code")))
    same = found[STATUS].eqNullSafe(statuses[STATUS])
    share = F.col("moments") / F.col("status_moments")
    return found.join(statuses, same).select(
        "code",
        found[STATUS],
        "moments",
        "vehicles",
        "status_moments",
        share.alias("share"),
        (share / (F.col("code_moments") / F.col("all_moments"))).alias("lift"),
    )


def fault_code_states(spark: SparkSession, folder: str, sheet_id: int | None = None) -> DataFrame:
    """In which driving states vehicles report which fault codes, and how much more often than usual."""
    lab = labelled(spark, folder, "fault_code_states", sheet_id)
    moments = L.spread_labels(fault_codes(tables.telemetry(spark, folder)), lab.windows)
    return code_states(write_table(moments.select(VIN, "codes", STATUS), f"{lab.fitted.fs.folder}/moments"))


def name_clusters(spark: SparkSession, folder: str, sheet_id: int | None = None) -> DataFrame:
    """The form a person fills in: each cluster's size and rounded centre with the sheet's code and name.

    Clusters the sheet lacks appear with empty code and name, ready to be
    typed; the sheet is checked as the labelling run checks it.
    """
    sheets = tables.label_sheets(spark, folder)
    sid = L.default_sheet(sheets) if sheet_id is None else sheet_id
    L.status_map(sheets, sid)
    fitted = reproducible_fit(spark, folder, "name_clusters")
    names = sheets.filter(F.col("sheet_id") == sid).select(
        F.col("cluster_id").cast("int").alias("cluster_id"),
        F.col(STATUS).cast("long").alias(STATUS),
        F.trim("status_name").alias("status_name"),
    )
    from tripwise.plans.fitting import profile

    return profile(spark, fitted, rounded=True).join(names, "cluster_id", "left").select(
        "cluster_id", "size", STATUS, "status_name", *FEATURE_NAMES
    )


def series_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average window features per normalized product line, with window and vehicle counts.

    Per vehicle partial sums come first, so the join with the vehicle
    register moves one row per vehicle, not one per window.
    """
    from tripwise.plans.features import collection_features

    w = collection_features(tables.telemetry(spark, folder))
    per_vin = w.groupBy(VIN).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f).alias(f) for f in FEATURE_NAMES]
    )
    joined = per_vin.join(vehicle_series(tables.vehicles(spark, folder)), VIN, "left")
    agg = joined.groupBy("series").agg(
        F.sum("_n").alias("windows"),
        F.count(F.lit(1)).alias("vehicles"),
        *[F.sum(f).alias(f) for f in FEATURE_NAMES],
    )
    return agg.select(
        "series",
        F.col("windows").cast("long"),
        F.col("vehicles").cast("long"),
        *[(F.col(f) / F.col("windows")).alias(f) for f in FEATURE_NAMES],
    )
