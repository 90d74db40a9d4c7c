"""Repeated reports, scaler drift, trip energy and status mixes on small made-up rows."""

import math

import pytest

from helpers import seconds, telemetry
from tripwise.operators.cleaning import COLLECTION, distinct_reports
from tripwise.operators.clustering import Scaler, scaler_drift
from tripwise.operators.trips import split_trips, trip_energy
from tripwise.plans.labelling import status_mix


def test_first_arrival_of_each_report_stays(spark):
    rows = [
        {"t": 0, "rt": 9, "vehicleSpeed": 1.0},
        {"t": 0, "rt": 5, "vehicleSpeed": 1.0},
        {"t": 0, "rt": 7, "vehicleSpeed": 2.0},
        {"t": 1, "rt": 8, "vehicleSpeed": math.nan},
        {"t": 1, "rt": 6, "vehicleSpeed": None},
        {"t": 1, "rt": 6, "vehicleSpeed": None, "vin": "V2"},
    ]
    table = telemetry(spark, rows).selectExpr("*", "cast(null as double) motorTemp", "cast(null as double) brakeWearPct", "'P1' dtcCodes", "string(receiveTime) reportTime")
    once = distinct_reports(table)
    assert once.columns == table.columns
    found = sorted((r.vin, r.collectTime, r.receiveTime, r.reportTime) for r in once.collect())
    assert found == [("V1", 0, 5, "5"), ("V1", 0, 7, "7"), ("V1", 1, 6, "6"), ("V2", 1, 6, "6")]
    assert sorted(map(repr, distinct_reports(once).collect())) == sorted(map(repr, once.collect()))


def test_drift_is_in_units_of_the_saved_scaler(spark):
    saved = Scaler(["a", "b"], [10.0, 5.0], [2.0, 1.0])
    new = spark.createDataFrame([(12.0, 7.0), (16.0, 7.0)], "a double, b double")
    assert [tuple(r) for r in scaler_drift(saved, new).collect()] == [("a", 10.0, 2.0, 14.0, 2.0, 2.0, 1.0), ("b", 5.0, 1.0, 7.0, 0.0, 2.0, 0.0)]
    assert [r[3:] for r in scaler_drift(saved, new.filter("a < 0")).collect()] == [(None,) * 4] * 2


def test_energy_uses_the_first_and_last_known_readings(spark):
    rows = seconds(0, 180, 360, 2000, 4000, 4100, battSocAct=[None, 80.0, 79.0, 70.0, None, None], totalMileage=[10.0, 12.0, None, 50.0, 60.0, 55.0])
    found = trip_energy(split_trips(telemetry(spark, rows), COLLECTION), COLLECTION).orderBy("trip_id").collect()
    assert [tuple(r)[1:5] for r in found] == [(0, 1.0, 2.0, 360.0), (1, 0.0, 0.0, 0.0), (2, None, 0.0, 100.0)]
    assert (found[0].soc_per_km, found[0].soc_per_hour) == (0.5, pytest.approx(10.0))
    assert [(r.soc_per_km, r.soc_per_hour) for r in found[1:]] == [(None, None)] * 2


def test_status_mix_lists_null_last(spark):
    windows = spark.createDataFrame([("A", 0, 5), ("A", 0, None), ("A", 0, 2), ("A", 0, 5), ("A", 1, None)], "vin string, trip_id long, Status_Code long")
    assert {r.trip_id: [tuple(e) for e in r.status_mix] for r in status_mix(windows).collect()} == {0: [(2, 1), (5, 2), (None, 1)], 1: [(None, 1)]}
