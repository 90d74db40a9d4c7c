"""Feature-table jobs: window features in collection or arrival order, raw or cleaned input."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripwise.operators.cleaning import ARRIVAL, COLLECTION, clean_telemetry
from tripwise.operators.clustering import Scaler, fit_scaler, standardize, stored_points
from tripwise.operators.windows import WindowParams, window_features as window_table
from tripwise.plans.workspace import run_folder, write_table
from tripwise.schema import FEATURE_NAMES, VIN
from tripwise.sources import tables

ID_COLUMNS = [VIN, "trip_id", "window_start"]


def collection_features(telemetry: DataFrame, p: WindowParams = WindowParams()) -> DataFrame:
    """Features of windows laid on collection time (the labelling run's clock)."""
    return window_table(telemetry, COLLECTION, p, with_start_time=True)


def arrival_features(telemetry: DataFrame, p: WindowParams = WindowParams()) -> DataFrame:
    """Features of windows laid on arrival time (the exploration run's clock)."""
    return window_table(telemetry, ARRIVAL, p, with_start_time=False)


def contract_columns(features: DataFrame) -> DataFrame:
    extra = ["start_time_int"] if "start_time_int" in features.columns else []
    return features.select(*ID_COLUMNS, *extra, *FEATURE_NAMES)


def window_features(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: 43 features per kept window of each vehicle's trips, written as a table."""
    features = collection_features(tables.telemetry(spark, folder))
    stored = write_table(features, f"{run_folder(spark, 'window_features')}/features")
    return contract_columns(stored)


def exploration_features(spark: SparkSession, folder: str) -> DataFrame:
    """The same windows and features keyed on arrival time, as the exploration run computes them."""
    return contract_columns(arrival_features(tables.telemetry(spark, folder)))


def window_features_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Window features over the cleaned telemetry, as the labelling run computes them.

    The clean rows are stored first, so the windowing steps (which read their
    input more than once) start from the stored table, not from the fills.
    """
    clean = clean_telemetry(tables.telemetry(spark, folder), keep_arrival=True)
    stored = write_table(clean, f"{run_folder(spark, 'window_features_clean')}/clean")
    return contract_columns(window_table(stored, COLLECTION, WindowParams(), with_start_time=True))


@dataclass
class FeatureSet:
    """A stored feature table with its scaler and the z-scored view of it."""

    features: DataFrame
    scaler: Scaler
    scaled: DataFrame
    folder: str
    keys: list[str]

    @property
    def feature_names(self) -> list[str]:
        return self.scaler.features

    @cached_property
    def points(self) -> DataFrame:
        """The scaled view stored as points, for fits that pass over it many times."""
        return stored_points(self.scaled, self.feature_names, [*self.keys, "trip_id", "window_idx"])


def prepare(
    spark: SparkSession,
    features: DataFrame,
    job: str,
    keys: list[str] = (VIN,),
    folder: str | None = None,
    fit_on: Callable[[DataFrame], DataFrame] | None = None,
) -> FeatureSet:
    """Stores the feature table, fits the scaler on it and returns the scaled view.

    ``fit_on`` picks the stored windows that the scaler and the scaled view are made of; all unless given.

    The stored table is what every later k-means step reads, so the fit never
    recomputes windows from telemetry, and the scaler belongs to exactly the
    rows it was fitted on.
    """
    folder = folder or run_folder(spark, job)
    stored = write_table(features, f"{folder}/features")
    known = fit_on(stored) if fit_on else stored
    scaler = fit_scaler(known, FEATURE_NAMES)
    id_cols = [*keys, "trip_id", "window_idx", "window_start"] + (
        ["start_time_int"] if "start_time_int" in stored.columns else []
    )
    scaled = standardize(known, scaler, id_cols)
    write_table(scaler.to_df(spark), f"{folder}/scaler")
    return FeatureSet(stored, scaler, scaled, folder, list(keys))


def prepare_collection(spark: SparkSession, folder: str, job: str) -> FeatureSet:
    return prepare(spark, collection_features(tables.telemetry(spark, folder)), job)


def prepare_arrival(spark: SparkSession, folder: str, job: str) -> FeatureSet:
    return prepare(spark, arrival_features(tables.telemetry(spark, folder)), job)


def feature_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population scale of each feature over all kept windows, saved beside the features."""
    fs = prepare_collection(spark, folder, "feature_scaler")
    return spark.read.parquet(f"{fs.folder}/scaler")


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept window's 43 features as z-scores under the fleet-wide scaler."""
    fs = prepare_collection(spark, folder, "scaled_features")
    return fs.scaled.select(*ID_COLUMNS, *FEATURE_NAMES)
