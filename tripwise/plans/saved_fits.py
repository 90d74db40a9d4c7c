"""What a saved fit still tells: later windows that are unlike anything in it, and labels for the fit that follows it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators import labels as L
from tripwise.operators.clustering import CLUSTER, DIST, KMeansFit, Scaler, assign
from tripwise.plans.features import prepare
from tripwise.plans.fitting import ASSIGNED_COLUMNS, Fitted, earlier_fit, load_fit, real_centres, reproducible, with_cluster
from tripwise.schema import STATUS
from tripwise.sources import tables
from tripwise.sources.sinks import write_centres_sheet

ROUNDING = 1e-9


def beyond_fit(known: DataFrame, new: DataFrame, scaler: Scaler, fit: KMeansFit) -> DataFrame:
    """The ``new`` windows that lie farther from their nearest centre than any ``known`` window of that centre.

    ``distance`` and ``fit_limit`` (the farthest known window, null if there is none) are squared distances
    in scaled units. ``main_feature`` is the one that adds most to the distance (the first of equal ones),
    ``value`` and ``expected`` are the window's and the centre's value of it in real units.
    """
    names = fit.features
    limits = assign(known, names, fit.centres, scaler).groupBy(CLUSTER).agg(F.max(DIST).alias("fit_limit"))
    rows = [
        (j, [float(v) for v in centre], [float(v * s + m) for v, m, s in zip(centre, scaler.mean, scaler.scale)])
        for j, centre in enumerate(fit.centres)
    ]
    centres = new.sparkSession.createDataFrame(rows, f"{CLUSTER} int, _centre array<double>, _real array<double>")
    # Both sides have one row per centre.
    found = assign(new, names, fit.centres, scaler).join(F.broadcast(centres.join(limits, CLUSTER, "left")), CLUSTER)

    def off(i: int) -> Column:
        return F.pow((F.col(names[i]) - scaler.mean[i]) / scaler.scale[i] - F.col("_centre")[i], 2)

    far = found.filter(F.col("fit_limit").isNull() | (F.col(DIST) > F.col("fit_limit") * (1 + ROUNDING)))
    parts = far.withColumn("_off", F.array(*[off(i) for i in range(len(names))]))
    placed = parts.withColumn("_main", F.array_position("_off", F.array_max("_off")).cast("int"))
    return placed.select(
        *[c for c in ASSIGNED_COLUMNS if c in placed.columns],
        F.col(DIST).alias("distance"),
        "fit_limit",
        F.element_at(F.array(*[F.lit(f) for f in names]), F.col("_main")).alias("main_feature"),
        F.element_at(F.array(*names), F.col("_main")).alias("value"),
        F.element_at("_real", F.col("_main")).alias("expected"),
    )


def unfamiliar_windows(spark: SparkSession, folder: str, cutoff: int | None = None) -> DataFrame:
    """Later windows that look like nothing in the saved fit, with the feature that sets each apart; nothing is refitted."""
    fit = earlier_fit(spark, folder, "unfamiliar_windows", cutoff)
    return beyond_fit(fit.earlier, fit.later, *load_fit(spark, fit.saved))


def proposed_statuses(windows: DataFrame, k: int) -> DataFrame:
    """Per cluster id below ``k``, the status that most of its ``windows(cluster_id, Status_Code)`` had before.

    Ties go to the lower code. ``agreeing`` counts the windows that had it; windows without a status
    count in ``size`` only. Clusters without windows are listed too.
    """
    votes = windows.groupBy("cluster_id", STATUS).agg(F.count(F.lit(1)).alias("n"))
    vote = F.when(F.col(STATUS).isNotNull(), F.struct((-F.col("n")).alias("less"), F.col(STATUS).alias("code")))
    counted = votes.groupBy("cluster_id").agg(F.sum("n").alias("size"), F.min(vote).alias("_top"))
    ids = windows.sparkSession.range(k).select(F.col("id").cast("int").alias("cluster_id"))
    agreeing = F.coalesce(-F.col("_top.less"), F.lit(0).cast("long"))
    return ids.join(counted, "cluster_id", "left").select(
        "cluster_id",
        F.coalesce("size", F.lit(0).cast("long")).alias("size"),
        F.col("_top.code").alias(STATUS),
        agreeing.alias("agreeing"),
        (agreeing / F.col("size")).alias("share"),
    )


def refit_label_transfer(spark: SparkSession, folder: str, cutoff: int | None = None, sheet_id: int | None = None) -> DataFrame:
    """After a refit on all windows, a status for each new cluster from the labels of the fit before it.

    The new centres sheet is written with the proposed codes, for a person to correct; the old sheet stays as it is.
    """
    statuses = L.status_map(tables.label_sheets(spark, folder), sheet_id)
    old = earlier_fit(spark, folder, "refit_label_transfer", cutoff)
    scaler, centres = load_fit(spark, old.saved)
    new: Fitted = reproducible(prepare(spark, old.windows, "refit_label_transfer_new"))
    new.save(spark)
    both = with_cluster(new.assigned().withColumnRenamed(CLUSTER, "new_cluster"), scaler, centres)
    labelled = L.label_windows(both, statuses, centres.k).select(F.col("new_cluster").alias("cluster_id"), STATUS)
    rows = proposed_statuses(labelled, new.k).collect()  # one row per cluster
    proposed = spark.createDataFrame(rows, f"cluster_id int, size long, {STATUS} long, agreeing long, share double")
    sheet = real_centres(spark, new, rounded=True).join(proposed.select("cluster_id", STATUS), "cluster_id")
    write_centres_sheet(sheet, f"{new.fs.folder}/centres_sheet")
    return proposed
