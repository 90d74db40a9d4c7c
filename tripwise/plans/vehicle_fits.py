"""Driving states of each vehicle by itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.columns import round_half_even
from tripwise.operators.cleaning import clean_telemetry
from tripwise.operators.clustering import CLUSTER
from tripwise.operators.vehicle_clustering import fit_vehicles
from tripwise.plans.features import collection_features
from tripwise.plans.fitting import ASSIGNED_COLUMNS
from tripwise.plans.workspace import run_folder, write_table
from tripwise.schema import FEATURE_NAMES, VIN
from tripwise.sources import tables
from tripwise.sources.sinks import write_csv_bom_per_file


def vehicle_state_fits(spark: SparkSession, folder: str, k: int = 7) -> DataFrame:
    """One fit per vehicle, on its own clean windows and scale; a cluster id means something only within its vehicle.

    Scalers, centres and a centres sheet per vehicle are saved, and ``unfitted`` lists the vehicles with
    fewer than ``k`` windows, which have no fit.
    """
    run = run_folder(spark, "vehicle_state_fits")
    clean = write_table(clean_telemetry(tables.telemetry(spark, folder), keep_arrival=True), f"{run}/clean")
    windows = write_table(collection_features(clean), f"{run}/features")
    counts = windows.groupBy(VIN).agg(F.count(F.lit(1)).alias("windows"))
    vehicles = clean.select(VIN).distinct().join(counts, VIN, "left").fillna(0, ["windows"])
    write_table(vehicles.filter(F.col("windows") < k), f"{run}/unfitted")
    fits = fit_vehicles(windows, run, k)
    sheet = fits.real_centres().select(VIN, CLUSTER, *[round_half_even(f).alias(f) for f in FEATURE_NAMES])
    write_csv_bom_per_file(sheet, f"{run}/centres_sheets", VIN, CLUSTER)
    return fits.windows.select(*ASSIGNED_COLUMNS)
