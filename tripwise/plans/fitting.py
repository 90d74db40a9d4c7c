"""Clustering jobs: fit, save, reload and apply k-means models of the window features.

A fit is saved as three tables beside its feature table: the scaler, the
centres (scaled units) and the assigned windows. Labelling and scoring read
those tables back and never refit, so labels always refer to the fit a
person looked at.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.columns import round_half_even
from tripwise.operators.clustering import (
    CLUSTER,
    KMeansFit,
    Scaler,
    DIST,
    all_starts,
    assign,
    lloyd_many,
    many_starts_kmeans,
    most_matching,
    reproducible_kmeans,
    reproducible_kmeans_many,
    scaler_drift,
    shared_rows,
    sort_cluster_sizes as sorted_sizes,
)
from tripwise.plans.features import (
    FeatureSet,
    collection_features,
    prepare,
    prepare_arrival,
    prepare_collection,
)
from tripwise.plans.workspace import run_folder, write_table
from tripwise.schema import FEATURE_NAMES, VIN
from tripwise.sources import tables

ASSIGNED_COLUMNS = [VIN, "trip_id", "window_start", "start_time_int", CLUSTER]


@dataclass
class Fitted:
    """A feature set with a k-means fit over its scaled values."""

    fs: FeatureSet
    fit: KMeansFit

    @property
    def k(self) -> int:
        return self.fit.k

    def assigned(self) -> DataFrame:
        """Every stored window with its real features, ``window_idx`` and cluster."""
        return with_cluster(self.fs.features, self.fs.scaler, self.fit)

    def save(self, spark: SparkSession) -> str:
        """Writes centres and assigned windows beside the stored features and scaler."""
        write_table(self.fit.centres_df(spark), f"{self.fs.folder}/centres")
        keep = [*self.fs.keys, *[c for c in ASSIGNED_COLUMNS[1:] if c in self.fs.features.columns]]
        write_table(with_cluster(self.fs.features, self.fs.scaler, self.fit, keep), f"{self.fs.folder}/assigned")
        return self.fs.folder


def with_cluster(features: DataFrame, scaler: Scaler, fit: KMeansFit, keep: list[str] | None = None) -> DataFrame:
    """Adds the nearest saved centre to raw feature rows (or their ``keep`` columns), scaling them on the fly."""
    return assign(features, scaler.features, fit.centres, scaler, keep=keep).drop(DIST)


def load_fit(spark: SparkSession, folder: str) -> tuple[Scaler, KMeansFit]:
    """Reads a saved scaler and centres (both small) without touching the windows."""
    scaler = Scaler.from_df(spark.read.parquet(f"{folder}/scaler"))
    fit = KMeansFit.from_centres_df(spark.read.parquet(f"{folder}/centres"), scaler.features)
    return scaler, fit


def reproducible(fs: FeatureSet, k: int = 7, steps: int = 3) -> Fitted:
    return Fitted(fs, reproducible_kmeans(fs.scaled, k, steps, fs.feature_names, [*fs.keys, "trip_id", "window_idx"]))


def reproducible_fit(spark: SparkSession, folder: str, job: str, k: int = 7, steps: int = 3) -> Fitted:
    return reproducible(prepare_collection(spark, folder, job), k, steps)


# --- registered jobs -------------------------------------------------------


def kmeans_reproducible(spark: SparkSession, folder: str) -> DataFrame:
    """Seven clusters from fixed start windows and three centre updates; the fit is saved."""
    fitted = reproducible_fit(spark, folder, "kmeans_reproducible")
    saved = fitted.save(spark)
    return spark.read.parquet(f"{saved}/assigned").select(*ASSIGNED_COLUMNS)


def cluster_windows(spark: SparkSession, folder: str, k: int = 7) -> DataFrame:
    """General-use clustering into ``k`` driving states (best of ten k-means++ starts); scaler, centres and windows are saved."""
    fs = prepare_collection(spark, folder, "cluster_windows")
    fitted = Fitted(fs, settled_fit(fs, k))
    saved = fitted.save(spark)
    return spark.read.parquet(f"{saved}/assigned").select(*ASSIGNED_COLUMNS)


def elbow_rows(spark: SparkSession, fits: dict[int, KMeansFit]) -> DataFrame:
    return spark.createDataFrame([(k, float(f.sse)) for k, f in sorted(fits.items())], "k int, sse double")


# An elbow curve only reports errors, so its fits may stop once centres move
# less than this (total squared shift, scaled units); labelled fits settle exactly.
ELBOW_TOL = 1e-4


def many_starts(fs: FeatureSet, ks: list[int], starts: int = 10, tol: float = 0.0) -> dict[int, KMeansFit]:
    """Best of ``starts`` k-means++ fits for each k, all fitted in shared passes."""
    return many_starts_kmeans(
        fs.points, ks, starts, fs.feature_names, [*fs.keys, "trip_id", "window_idx"], tol=tol
    )


def settled_fit(fs: FeatureSet, k: int, starts: int = 10) -> KMeansFit:
    """The best of ``starts`` fits stopped at the elbow tolerance, then carried on until no window moves."""
    return settle(fs, many_starts(fs, [k], starts, tol=ELBOW_TOL)[k], k, starts)


def settle(fs: FeatureSet, best: KMeansFit, k: int, starts: int = 10) -> KMeansFit:
    """Carries the winning start on until no window moves.

    Only this start pays for exact convergence; should settling empty a
    cluster, every start is settled exactly instead.
    """
    fit = lloyd_many(fs.points, fs.feature_names, {k: best.centres})[k]
    return fit if len(fit.sizes) == k else many_starts(fs, [k], starts)[k]


def elbow_curve(spark: SparkSession, folder: str, ks: tuple[int, ...] = tuple(range(2, 10))) -> DataFrame:
    """Squared error of the best of ten settled k-means++ fits for each k, for a person to choose k."""
    fs = prepare_collection(spark, folder, "elbow_curve")
    return elbow_rows(spark, many_starts(fs, list(ks), tol=ELBOW_TOL))


def cluster_start_agreement(spark: SparkSession, folder: str, ks: tuple[int, ...] = tuple(range(2, 10)), starts: int = 10) -> DataFrame:
    """How far the k-means++ starts of each k agree: windows that each puts in the same clusters as the best start.

    Clusters are numbered differently by each start, so they are first paired one to one in the way that
    keeps the most windows together. A k on which most starts agree describes the data, not the start.
    """
    fs = prepare_collection(spark, folder, "cluster_start_agreement")
    fits = all_starts(fs.points, list(ks), starts, fs.feature_names, [*fs.keys, "trip_id", "window_idx"], tol=ELBOW_TOL)
    best = {k: min(range(starts), key=lambda s: (fits[k, s].sse, s)) for k in ks}
    number = {key: i for i, key in enumerate(sorted(fits))}
    others = {i: number[k, best[k]] for (k, _), i in number.items()}
    shared = shared_rows(fs.points, fs.feature_names, {i: fits[key] for key, i in number.items()}, others)
    rows = [
        (k, s, fits[k, s].centres, float(fits[k, s].sse), s == best[k], int(shared[i].sum()), most_matching(shared[i])) for (k, s), i in number.items()
    ]
    schema = "k int, start int, centers array<array<double>>, sse double, best boolean, windows long, matching long"
    return spark.createDataFrame(rows, schema)


def reproducible_elbow(fs: FeatureSet, ks: tuple[int, ...] = tuple(range(2, 10))) -> dict[int, KMeansFit]:
    """Reproducible fits for every k, sharing one pass over the windows per step."""
    return reproducible_kmeans_many(fs.scaled, list(ks), 3, fs.feature_names, [*fs.keys, "trip_id", "window_idx"])


def elbow_curve_reproducible(spark: SparkSession, folder: str) -> DataFrame:
    """Squared error of the reproducible fit for each k from 2 to 9."""
    fs = prepare_collection(spark, folder, "elbow_curve_reproducible")
    return elbow_rows(spark, reproducible_elbow(fs))


def exploration_elbow_reproducible(spark: SparkSession, folder: str) -> DataFrame:
    """The reproducible elbow curve on arrival-time features."""
    fs = prepare_arrival(spark, folder, "exploration_elbow_reproducible")
    return elbow_rows(spark, reproducible_elbow(fs))


def kmeans_sse(spark: SparkSession, folder: str) -> DataFrame:
    """Squared error of the reproducible 7-cluster fit in scaled units, with the window count."""
    fitted = reproducible_fit(spark, folder, "kmeans_sse")
    windows = sum(fitted.fit.sizes.values())
    return spark.createDataFrame([(7, fitted.fit.sse, windows)], "k int, sse double, windows long")


def kmeans_step_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Error, moved windows and empty clusters at each of the four assignments of the reproducible fit."""
    fitted = reproducible_fit(spark, folder, "kmeans_step_trace")
    rows = [(t["step"], t["sse"], t["moved"], t["empty"]) for t in fitted.fit.trace]
    return spark.createDataFrame(rows, "step int, sse double, moved long, empty long")


def sizes_df(spark: SparkSession, fit: KMeansFit) -> DataFrame:
    return fit.sizes_df(spark)


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Windows per cluster of the reproducible fit, empty clusters included."""
    return reproducible_fit(spark, folder, "cluster_sizes").fit.sizes_df(spark)


def cluster_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of clusters of the reproducible fit that hold a window."""
    fitted = reproducible_fit(spark, folder, "cluster_count")
    return fitted.assigned().agg(F.count_distinct(CLUSTER).cast("long").alias("clusters"))


def real_centres(spark: SparkSession, fitted: Fitted, rounded: bool) -> DataFrame:
    centres = fitted.fit.centres_df(spark, fitted.fs.scaler)
    if rounded:
        centres = centres.select("cluster_id", *[round_half_even(f).alias(f) for f in FEATURE_NAMES])
    return centres


def profile(spark: SparkSession, fitted: Fitted, rounded: bool) -> DataFrame:
    sizes = fitted.fit.sizes_df(spark).withColumnRenamed("cluster", "cluster_id").withColumnRenamed("count", "size")
    centres = real_centres(spark, fitted, rounded)
    return centres.join(sizes, "cluster_id", "left").select(
        "cluster_id", F.coalesce("size", F.lit(0)).cast("long").alias("size"), *FEATURE_NAMES
    )


def cluster_centers(spark: SparkSession, folder: str) -> DataFrame:
    """The centres sheet: real-unit centres to 2 decimals, cluster id first, written as one CSV with a BOM."""
    from tripwise.sources.sinks import write_centres_sheet

    fitted = reproducible_fit(spark, folder, "cluster_centers")
    sheet = real_centres(spark, fitted, rounded=True)
    write_centres_sheet(sheet, f"{fitted.fs.folder}/centres_sheet")
    return sheet


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Window count and unrounded real-unit centre of each cluster of the reproducible fit."""
    return profile(spark, reproducible_fit(spark, folder, "cluster_profile"), rounded=False)


def exploration_profile_reproducible(spark: SparkSession, folder: str, k: int = 7) -> DataFrame:
    """Sizes and rounded centres of a reproducible fit with the chosen k on arrival-time features."""
    fs = prepare_arrival(spark, folder, "exploration_profile_reproducible")
    return profile(spark, reproducible(fs, k), rounded=True)


def sort_cluster_sizes(spark: SparkSession, folder: str, k: int = 7) -> DataFrame:
    """Cluster sizes of the exploration fit, largest first, as a person reads them before looking at the centres."""
    fs = prepare_arrival(spark, folder, "sort_cluster_sizes")
    return sorted_sizes(reproducible(fs, k).fit.sizes_df(spark))


def exploration_run(spark: SparkSession, folder: str, k: int = 7) -> DataFrame:
    """The exploration run: arrival-time features, elbow curve, the elbow's fit for the chosen k, profile.

    The features, the elbow curve and the centres sheet are written beside
    each other in the run folder.
    """
    from tripwise.sources.sinks import write_centres_sheet

    if not 2 <= k <= 9:
        raise ValueError("k must be between 2 and 9")
    fs = prepare_arrival(spark, folder, "exploration_run")
    elbow = many_starts(fs, list(range(2, 10)), tol=ELBOW_TOL)
    write_table(elbow_rows(spark, elbow), f"{fs.folder}/elbow")
    # The chosen fit is carried on until no window moves, so its centres are its clusters' means.
    fitted = Fitted(fs, settle(fs, elbow[k], k))
    result = profile(spark, fitted, rounded=True)
    write_centres_sheet(result.drop("size"), f"{fs.folder}/centres_sheet")
    return result


def cluster_feature_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, deviation, least and greatest real value of each feature inside each cluster."""
    assigned = reproducible_fit(spark, folder, "cluster_feature_spread").assigned()
    stacked = assigned.select(
        CLUSTER,
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("v")) for f in FEATURE_NAMES])
        ).alias("_fv"),
    )
    return stacked.groupBy(CLUSTER, F.col("_fv.feature").alias("feature")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg("_fv.v").alias("mean"),
        F.stddev_samp("_fv.v").alias("std"),
        F.min("_fv.v").alias("min_value"),
        F.max("_fv.v").alias("max_value"),
    )


def default_cutoff(features: DataFrame) -> int:
    row = features.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi")).collect()[0]
    return (int(row["lo"]) + int(row["hi"])) // 2


def fit_before(spark: SparkSession, features: DataFrame, cutoff: int, job: str) -> str:
    """Fits the reproducible model on windows starting before ``cutoff`` and saves it; returns its folder."""
    fitted = reproducible(prepare(spark, features.filter(F.col("window_start") < cutoff), job))
    return fitted.save(spark)


def score_saved(spark: SparkSession, features: DataFrame, saved: str, keep: list[str] | None = None) -> DataFrame:
    """Assigns windows to a saved fit's centres with its saved scaler; nothing is refitted."""
    scaler, fit = load_fit(spark, saved)
    return with_cluster(features, scaler, fit, keep)


@dataclass
class EarlierFit:
    """Stored windows of all days, and the folder of the fit saved from those that start before ``cutoff``."""

    windows: DataFrame
    cutoff: int
    saved: str

    @property
    def earlier(self) -> DataFrame:
        return self.windows.filter(F.col("window_start") < self.cutoff)

    @property
    def later(self) -> DataFrame:
        return self.windows.filter(F.col("window_start") >= self.cutoff)


def earlier_fit(spark: SparkSession, folder: str, job: str, cutoff: int | None = None) -> EarlierFit:
    """Fits and saves the windows before ``cutoff`` (halfway between the first and the last start, unless given)."""
    stored = write_table(collection_features(tables.telemetry(spark, folder)), f"{run_folder(spark, job)}/features")
    cutoff = default_cutoff(stored) if cutoff is None else cutoff
    return EarlierFit(stored, cutoff, fit_before(spark, stored, cutoff, f"{job}_fit"))


def assign_new_windows(spark: SparkSession, folder: str, cutoff: int | None = None) -> DataFrame:
    """Fit on earlier windows, save, then score later windows from the saved scaler and centres."""
    fit = earlier_fit(spark, folder, "assign_new_windows", cutoff)
    return score_saved(spark, fit.later, fit.saved, ASSIGNED_COLUMNS[:-1])


def correlations(fs: FeatureSet) -> DataFrame:
    """Pearson's correlation of every pair of features, from one pass that sums products of scaled values.

    Null if a feature is constant (by the scaler's rule) or there are fewer than two windows.
    """
    names = fs.feature_names
    spreads = fs.scaled.agg(*[F.stddev_pop(f).alias(f) for f in names], F.count(F.lit(1)).alias("windows")).first()
    # Varying features have deviation 1 once scaled; constant ones keep theirs, which is rounding noise.
    varies = [spreads["windows"] > 1 and spreads[f] > 0.5 for f in names]
    matrix = None
    if any(varies):
        vectors = fs.scaled.select(array_to_vector(F.array(*names)).alias("features"))
        matrix = Correlation.corr(vectors, "features").first()[0].toArray()
    rows = [
        (a, b, max(-1.0, min(1.0, float(matrix[i, j]))) if varies[i] and varies[j] else None)
        for (i, a), (j, b) in combinations(enumerate(names), 2)
    ]
    return fs.scaled.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, correlation double")


def feature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Which window features repeat each other, and so weigh double in the clustering: all pairs with their correlation."""
    return correlations(prepare_collection(spark, folder, "feature_correlation"))


def fit_drift_report(spark: SparkSession, folder: str, cutoff: int | None = None) -> DataFrame:
    """How far windows from ``cutoff`` on have drifted from the scaler saved for the windows before, to decide when to refit."""
    features = collection_features(tables.telemetry(spark, folder))
    stored = write_table(features, f"{run_folder(spark, 'fit_drift_report')}/features")
    cutoff = default_cutoff(stored) if cutoff is None else cutoff
    saved = prepare(spark, stored.filter(F.col("window_start") < cutoff), "fit_drift_report_fit").folder
    return scaler_drift(Scaler.from_df(spark.read.parquet(f"{saved}/scaler")), stored.filter(F.col("window_start") >= cutoff))


def choose_k(spark: SparkSession, folder: str) -> DataFrame:
    """The elbow curve as a person reads it: error per k, its drop from k - 1, and a suggested k.

    The suggestion is the k after which the drop shrinks the most (largest
    second difference of the error); the person still types the k to use.
    """
    fs = prepare_arrival(spark, folder, "choose_k")
    fits = reproducible_elbow(fs)
    ks = sorted(fits)
    sse = [fits[k].sse for k in ks]
    drops = [None] + [sse[i - 1] - sse[i] for i in range(1, len(ks))]
    bends = {ks[i]: drops[i] - drops[i + 1] for i in range(1, len(ks) - 1)}
    suggested = max(bends, key=bends.get) if bends else ks[0]
    rows = [(k, s, d, k == suggested) for k, s, d in zip(ks, sse, drops)]
    return spark.createDataFrame(rows, "k int, sse double, drop double, suggested boolean")
