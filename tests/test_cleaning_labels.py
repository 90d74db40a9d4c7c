"""Gap filling, cleaning, scaling, clustering and labelling on hand-made inputs."""

import pytest
from pyspark.sql import functions as F

from helpers import frames_close, seconds, telemetry
from tripwise.functions.columns import format_epoch, round_half_even
from tripwise.operators import labels as L
from tripwise.operators.cleaning import COLLECTION, MissingColumnsError, clean_telemetry
from tripwise.operators.clustering import fit_scaler, lloyd_until_stable, mllib_kmeans, standardize
from tripwise.operators.series import fill_backward_forward


def test_fill_backward_then_forward(spark):
    rows = telemetry(spark, seconds(0, 1, 2, 3, 4, 5, vehicleSpeed=[None, 1.0, None, None, 4.0, None]))
    got = fill_backward_forward(rows, COLLECTION, ["vehicleSpeed"]).orderBy("collectTime").collect()
    assert [r.vehicleSpeed for r in got] == [1.0, 1.0, 4.0, 4.0, 4.0, 4.0]


def test_fill_twice_equals_fill_once(spark, sf0001):
    from tripwise.operators.cleaning import fill_signals
    from tripwise.sources import tables

    once = fill_signals(tables.telemetry(spark, sf0001))
    twice = fill_signals(once)
    assert frames_close(once, twice) == []


def test_cleaning_drops_named_and_empty_columns(spark):
    from tripwise.schema import CLEAN_DROPPED

    base = telemetry(spark, seconds(0, 1, 2, vehicleSpeed=[None, 2.0, None]))
    for c in CLEAN_DROPPED:
        if c not in base.columns:
            base = base.withColumn(c, F.lit("x"))
    base = base.withColumn("deadSensor", F.lit(None).cast("double"))
    out = clean_telemetry(base)
    assert "deadSensor" not in out.columns and "receiveTime" not in out.columns and "vin" in out.columns
    assert [r.vehicleSpeed for r in out.orderBy("collectTime").collect()] == [2.0, 2.0, 2.0]
    with pytest.raises(MissingColumnsError):
        clean_telemetry(telemetry(spark, seconds(0)))


def test_scaling_uses_population_deviation_and_unit_scale_for_constants(spark):
    df = spark.createDataFrame([(1.0, 7.0), (3.0, 7.0)], "a double, b double")
    scaler = fit_scaler(df, ["a", "b"])
    assert scaler.scale == [1.0, 1.0] and scaler.mean == [2.0, 7.0]
    got = standardize(df, scaler, []).orderBy("a").collect()
    assert [(r.a, r.b) for r in got] == [(-1.0, 0.0), (1.0, 0.0)]


def test_lloyd_settles_on_the_two_groups(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (10.0,), (12.0,)], "x double")
    scaler = fit_scaler(df, ["x"])
    scaled = standardize(df, scaler, [])
    fit = lloyd_until_stable(scaled, ["x"], [[-1.0], [1.0]])
    real = sorted(c[0] * scaler.scale[0] + scaler.mean[0] for c in fit.centres)
    assert real == pytest.approx([1.0, 11.0])
    assert fit.sse == pytest.approx(4 / 26)


def test_mllib_recovers_planted_clusters(spark):
    import random

    rnd = random.Random(3)
    pts = [(cx + rnd.gauss(0, 0.1), cy + rnd.gauss(0, 0.1)) for cx, cy in [(0, 0), (10, 0), (0, 10)] for _ in range(40)]
    df = spark.createDataFrame(pts, "a double, b double")
    fit = mllib_kmeans(df, 3, ["a", "b"])
    assert sorted(fit.sizes.values()) == [40, 40, 40]


def test_rounding_halves_to_even_on_the_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.575,)], "x double")
    assert [r.y for r in df.select(round_half_even("x").alias("y")).collect()] == [0.12, 1.01, 0.57]


def test_time_format_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.range(1).select(format_epoch(F.lit(1704067207179)).alias("t")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.t == "2024-01-01 00:00:07"


def _windows(spark, statuses):
    rows = [("V1", 0, 0, statuses[0]), ("V1", 0, 10000, statuses[1]), ("V1", 0, 20000, statuses[2])]
    starts = [0, 25000, 25000]
    return spark.createDataFrame(
        [(v, t, w, st, c) for (v, t, w, c), st in zip(rows, starts)],
        "vin string, trip_id long, window_start long, start_time_int long, Status_Code long",
    )


@pytest.mark.parametrize("statuses,pairs,out,labelled", [((1, 2, 2), 2, 10, 2), ((1, 1, 2), 3, 11, 3)])
def test_labels_return_by_first_sample_time(spark, statuses, pairs, out, labelled):
    rows = telemetry(spark, seconds(0, 25, 26, 27, 28, 29, 30, 65, 75, 80)).select("vin", "collectTime")
    lookup = L.label_lookup(_windows(spark, statuses))
    assert lookup.count() == pairs
    result = L.label_rows(rows, lookup)
    assert result.count() == out
    assert result.filter(F.col("Status_Code").isNotNull()).count() == labelled


def test_status_map_refuses_repeats_and_empty_sheets(spark):
    sheets = spark.createDataFrame(
        [(1, 0, 5), (1, 1, 6), (2, 0, 5), (2, 0, 6)], "sheet_id long, cluster_id int, Status_Code long"
    )
    assert L.status_map(sheets, 1).count() == 2
    with pytest.raises(L.LabelSheetError, match="cluster 0"):
        L.status_map(sheets, 2)
    with pytest.raises(L.LabelSheetError):
        L.status_map(sheets, 3)


def test_label_rows_refuses_an_existing_status(spark):
    rows = spark.createDataFrame([("V", 1, 3)], "vin string, collectTime long, Status_Code long")
    lookup = spark.createDataFrame([("V", 1, 3)], "vin string, start_time_int long, Status_Code long")
    with pytest.raises(L.LabelSheetError):
        L.label_rows(rows, lookup)


def test_means_and_deviations_of_more_features_than_one_aggregate_takes(spark):
    from tripwise.operators.clustering import FEATURES_AT_ONCE, means_and_deviations

    names = [f"x{i}" for i in range(2 * FEATURES_AT_ONCE + 1)]
    rows = [(*[float(i) for i in range(1, len(names))], None), (*[float(-i) for i in range(1, len(names))], None)]
    df = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names))
    want = {n: (0.0, float(i)) for i, n in enumerate(names[:-1], 1)} | {names[-1]: (None, None)}
    assert means_and_deviations(df, names) == want
