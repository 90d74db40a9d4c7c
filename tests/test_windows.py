"""Trips, windows and features on small hand-made series, with the expected values worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from helpers import frames_close, seconds, telemetry
from tripwise.operators.cleaning import COLLECTION
from tripwise.operators.trips import split_trips, time_gaps
from tripwise.operators.windows import WindowParams, window_features


def features(spark, rows, **kw):
    return window_features(telemetry(spark, rows), COLLECTION, WindowParams(), **kw).orderBy("window_start")


def test_trip_boundary_is_strictly_over_ten_minutes(spark):
    rows = telemetry(spark, seconds(0, 600, 1200.001))
    got = time_gaps(rows, COLLECTION).orderBy("collectTime").collect()
    assert [r.trip_id for r in got] == [0, 0, 1]
    assert got[0].gap_minutes is None
    assert got[1].gap_minutes == pytest.approx(10.0)


def test_parked_trip_is_skipped_but_numbering_keeps_it(spark):
    rows = (
        seconds(*range(0, 70), vehicleSpeed=[5.0] * 70)
        + seconds(*range(2000, 2070), vehicleSpeed=[0.0] * 70)
        + seconds(*range(4000, 4070), vehicleSpeed=[5.0] * 70)
    )
    trips = split_trips(telemetry(spark, rows), COLLECTION).trips.orderBy("trip_id").collect()
    assert [(t.trip_id, t.moving) for t in trips] == [(0, True), (1, False), (2, True)]
    got = features(spark, rows).select("trip_id").distinct().orderBy("trip_id").collect()
    assert [r.trip_id for r in got] == [0, 2]


def test_tasks_that_make_windows_follow_the_number_of_rows(spark, monkeypatch):
    from tripwise.operators import trips

    monkeypatch.setattr(trips, "ROWS_A_TASK", 10)
    rows = telemetry(spark, seconds(*range(0, 60_000, 60)))
    dealt = split_trips(rows, COLLECTION).rows_by_slot(1)
    held = dealt.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("_slot").alias("slots"), F.count("*").alias("rows")).collect()
    assert sum(r.rows for r in held) == 1000 and sum(r.slots for r in held) == 100  # a slot lies whole in one task
    assert len(held) > 40


def test_short_trip_has_no_window(spark):
    assert features(spark, seconds(*range(0, 60))).count() == 0


def test_exact_fit_gives_one_window_of_sixty_rows(spark):
    got = features(spark, seconds(*range(0, 61))).collect()
    assert len(got) == 1 and got[0].rows == 60


def test_windows_are_anchored_at_the_trip_start(spark):
    ts = list(range(3, 84))
    got = features(spark, seconds(*ts, vehicleSpeed=[float(t - 3) for t in ts])).collect()
    assert [r.window_start for r in got] == [3000, 13000, 23000]
    assert [r.avg_speed for r in got] == [29.5, 39.5, 49.5]
    assert [r.max_speed for r in got] == [59.0, 69.0, 79.0]
    for r in got:
        assert r.std_speed == pytest.approx(17.464249, abs=1e-6)


def test_density_needs_six_rows(spark):
    assert features(spark, seconds(0, 10, 20, 30, 40, 60)).count() == 0
    got = features(spark, seconds(0, 10, 20, 30, 40, 50, 60)).collect()
    assert len(got) == 1 and got[0].rows == 6


def _odometer(spark, values):
    ts = [0, 10, 20, 30, 40, 50, 60]
    return features(spark, seconds(*ts, totalMileage=values + [999.0])).collect()


def test_distance_is_by_position_and_floored(spark):
    assert _odometer(spark, [10.0, 50.0, 5.0, 11.0, 11.0, 12.0])[0].mileage_covered == 2.0
    assert _odometer(spark, [100.0, 101.0, 102.0, 0.0, 1.0, 2.0])[0].mileage_covered == 0.0
    assert _odometer(spark, [None, 1.0, 2.0, 3.0, 4.0, 5.0]) == []


def test_single_speed_value_drops_the_window(spark):
    ts = [0, 10, 20, 30, 40, 50, 60]
    assert features(spark, seconds(*ts, vehicleSpeed=[30.0, None, None, None, None, None, None])).count() == 0


def test_windows_can_share_a_first_sample(spark):
    got = features(spark, seconds(0, 25, 26, 27, 28, 29, 30, 65, 75, 80)).collect()
    assert [r.rows for r in got] == [7, 7, 8]
    assert [r.start_time_int for r in got] == [0, 25000, 25000]


def test_vehicles_do_not_mix(spark):
    a = [dict(r, vin="A") for r in seconds(*range(0, 61), vehicleSpeed=[1.0] * 61)]
    b = [dict(r, vin="B") for r in seconds(*range(30, 91), vehicleSpeed=[9.0] * 61)]
    got = features(spark, a + b).select("vin", "window_start", "avg_speed").orderBy("vin").collect()
    assert [(r.vin, r.window_start, r.avg_speed) for r in got] == [("A", 0, 1.0), ("B", 30000, 9.0)]


def test_input_order_and_partitioning_do_not_matter(spark, sf0001):
    from tripwise.sources import tables

    df = tables.telemetry(spark, sf0001)
    a = window_features(df, COLLECTION).drop("rows")
    b = window_features(df.repartition(7, F.rand(5)), COLLECTION).drop("rows")
    assert frames_close(a, b) == []


def test_nan_counts_as_missing(spark):
    from tripwise.sources.tables import nulls_for_nan

    ts = [0, 10, 20, 30, 40, 50, 60]
    rows = telemetry(spark, seconds(*ts, outsideAmbTemp=[1.0, math.nan, 3.0, 3.0, 3.0, 3.0, 3.0]))
    got = window_features(nulls_for_nan(rows)).collect()
    assert len(got) == 1 and got[0].avg_outsidetem == pytest.approx(13.0 / 5)


def plan_lines(df, capsys) -> list[tuple[int, str]]:
    """The lines of a plan with their depth."""
    df.explain()
    return [(len(line) - len(line.lstrip(" :+-")), line.lstrip(" :+-")) for line in capsys.readouterr().out.splitlines()]


def test_rows_are_moved_once_for_their_windows(spark, capsys):
    rows = telemetry(spark, seconds(*range(0, 61)))
    assert sum(text.startswith("Exchange") for _, text in plan_lines(window_features(rows), capsys)) == 1


def test_windows_across_time_slots_are_whole(spark):
    ts = [t / 2 for t in range(1000, 2800)]  # ten-minute slots begin at 600 s and at 1200 s
    got = features(spark, seconds(*ts, totalMileage=ts)).collect()
    assert [r.window_start for r in got] == list(range(500_000, 1_339_501, 10_000))
    assert {r.rows for r in got} == {120} and {r.mileage_covered for r in got} == {59.5}
    assert [r.start_time_int for r in got] == [r.window_start for r in got]


def test_distance_does_not_broadcast_the_window_grid(spark, sf0001, capsys):
    from tripwise.plans.telemetry_reports import window_distance

    sent = None
    for depth, text in plan_lines(window_distance(spark, sf0001), capsys):
        if sent is not None and depth <= sent:
            sent = None
        if text.startswith("BroadcastExchange"):
            sent = depth
        assert sent is None or not text.startswith("Generate")
