"""Stored windows brought up to date with late reports, against windows computed from scratch."""

from helpers import frames_close, seconds, telemetry
from tripwise.plans.catch_up import catch_up, default_arrival_cutoff, store_windows
from tripwise.plans.features import collection_features
from tripwise.sources import tables

LATE = 10**9


def expected_changes(old, new, late):
    """Changes between two lists of windows by comparing all of them, and counting the late rows in each."""
    before, after = ({(w.vin, w.window_start): w.trip_id for w in windows} for windows in (old, new))
    found = set()
    for vin, start in before.keys() | after.keys():
        rows = sum(v == vin and start <= t < start + 60_000 for v, t in late)
        was, now = before.get((vin, start)), after.get((vin, start))
        change = "removed" if now is None else "added" if was is None else "changed" if was != now or rows else None
        if change:
            found.add((vin, start, now, change, rows))
    return found


def check(spark, table, cutoff):
    stored = store_windows(table, cutoff)
    updated = catch_up(table, stored)
    features = spark.read.parquet(f"{updated}/features")
    right = collection_features(table)
    assert not frames_close(features, right)
    late = [(r.vin, r.collectTime) for r in table.filter(f"receiveTime >= {cutoff}").collect()]
    old = collection_features(table.filter(f"receiveTime < {cutoff}")).collect()
    changes = {tuple(r) for r in spark.read.parquet(f"{updated}/changes").collect()}
    assert changes == expected_changes(old, right.collect(), late)
    again = catch_up(table, updated)
    assert spark.read.parquet(f"{again}/changes").isEmpty()
    assert sorted(map(repr, spark.read.parquet(f"{again}/features").collect())) == sorted(map(repr, features.collect()))
    return {change for *_, change, _ in changes}


def test_late_rows_join_shift_and_renumber_trips(spark):
    def late(rows, vin):
        return [{**r, "vin": vin, "rt": LATE + i} for i, r in enumerate(rows)]

    run = [*range(0, 100, 5)]
    rows = seconds(*run, *[1000 + t for t in run], *[3000 + t for t in run])
    table = telemetry(
        spark,
        [{**r, "vin": vin} for r in rows for vin in ("joined", "shifted", "denser", "same")]
        + late(seconds(500), "joined")  # closes the gap between the first two trips
        + late(seconds(-7), "shifted")  # the first trip now starts earlier, and so do its windows
        + late(seconds(3050, 3050), "denser")
        + late(seconds(*run), "unseen"),
    )
    assert check(spark, table, LATE) == {"added", "changed", "removed"}


def test_stored_telemetry_catches_up(spark, sf0001):
    table = tables.telemetry(spark, sf0001)
    assert "added" in check(spark, table, default_arrival_cutoff(table))


def test_no_rows(spark):
    empty = telemetry(spark, seconds(1)).filter("vin is null")
    updated = catch_up(empty, store_windows(empty, default_arrival_cutoff(empty)))
    assert spark.read.parquet(f"{updated}/changes").isEmpty()
