"""Row numbers, fills, trips and gaps where many rows share a clock value, and on clocks far out of range."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from helpers import frames_close, rows_close, seconds, telemetry
from tripwise.operators.cleaning import ARRIVAL, COLLECTION
from tripwise.operators.series import fill_backward_forward, row_numbers
from tripwise.operators.trips import COPIES_AT_ONCE, split_trips, time_gaps
from tripwise.operators.windows import window_features


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Small tables would otherwise be sorted in a single range."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def flood():
    """Most rows of the first vehicle lie on one clock value; a few of them are copies in every clock."""
    pick = random.Random(11)
    rows = []
    for vin in ("A", "B"):
        for t in (pick.choice([5_000, 5_000, 5_000, pick.randrange(0, 60_000_000)]) for _ in range(400)):
            speed = pick.choice([None, None, pick.random()])
            rows.append((vin, t, t + pick.randrange(3), speed))
    return rows + rows[:5]


def plain(rows, key):
    """Each vehicle's rows in order, as lists."""
    return [sorted(group, key=key) for _, group in groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0])]


def table(spark, rows):
    return spark.createDataFrame(rows, "vin string, collectTime long, receiveTime long, vehicleSpeed double").repartition(5)


def test_gaps_and_trips_match_a_plain_loop(spark, flood):
    want = []
    for series in plain(flood, key=lambda r: r[1:3]):
        trip, last = 0, None
        for vin, t, arrived, _ in series:
            gap = None if last is None else (t - last) / 60_000
            trip += gap is not None and gap > 10
            want.append((vin, t, arrived, gap, trip))
            last = t
    assert rows_close([tuple(r) for r in time_gaps(table(spark, flood), COLLECTION).collect()], want) == []
    found = split_trips(table(spark, flood), COLLECTION)
    assert sorted(tuple(r) for r in found.rows.select("vin", "collectTime", "trip_id").collect()) == sorted((w[0], w[1], w[4]) for w in want)
    totals = {(r.vin, r.trip_id): (r.start_ms, r.end_ms, r.samples) for r in found.trips.collect()}
    for (vin, trip), times in ((k, [w[1] for w in want if (w[0], w[4]) == k]) for k in totals):
        assert totals[vin, trip] == (min(times), max(times), len(times))
    assert len(totals) == len({(w[0], w[4]) for w in want}) > 4


def test_many_equal_rows_have_one_gap(spark):
    rows = spark.range(COPIES_AT_ONCE * 2 + 5).select(
        F.lit("A").alias("vin"), F.lit(60_000).cast("long").alias("collectTime"), F.lit(7).cast("long").alias("receiveTime")
    )
    first = spark.createDataFrame([("A", 0, 0)], rows.schema)
    got = time_gaps(rows.union(first), COLLECTION).groupBy("gap_minutes").count().collect()
    assert {r.gap_minutes: r["count"] for r in got} == {None: 1, 1.0: 1, 0.0: COPIES_AT_ONCE * 2 + 4}


@pytest.mark.parametrize("order", [COLLECTION, ARRIVAL])
def test_numbers_and_fills_match_a_plain_loop(spark, flood, order):
    at = (1, 2) if order is COLLECTION else (2, 1)
    numbered = row_numbers(table(spark, flood), order).collect()
    want = [(r[0], i, r[at[0]], r[at[1]]) for series in plain(flood, key=lambda r: (r[at[0]], r[at[1]])) for i, r in enumerate(series)]
    assert sorted((r.vin, r.row_no, r[at[0]], r[at[1]]) for r in numbered) == sorted(want)

    distinct = list({r[:3]: r for r in flood}.values())  # the order of rows with equal clocks is open
    want = []
    for series in plain(distinct, key=lambda r: (r[at[0]], r[at[1]])):
        speeds = [r[3] for r in series]
        for i, r in enumerate(series):
            onward = [s for s in speeds[i:] if s is not None] or [s for s in speeds[:i] if s is not None][-1:]
            want.append((*r[:3], onward[0]))
    got = fill_backward_forward(table(spark, distinct), order, ["vehicleSpeed"])
    assert rows_close([tuple(r) for r in got.collect()], want) == []


def test_one_clock_far_out_of_range_changes_no_other_vehicle(spark):
    """A clock in microseconds, or before 1970, is only a strange trip of its own."""
    rows = seconds(*range(0, 90))
    strange = [{"t": 1_772_000_000_000_000, "vin": "X"}, {"t": -5, "vin": "X"}]
    got = window_features(telemetry(spark, rows + strange))
    assert got.count() == 3 and frames_close(got, window_features(telemetry(spark, rows))) == []
