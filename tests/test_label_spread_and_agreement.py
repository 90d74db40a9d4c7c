"""Statuses spread over a window's rows, runs of missing values, and how far clusterings agree."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import seconds, telemetry
from tripwise.operators import labels as L
from tripwise.operators.cleaning import COLLECTION
from tripwise.operators.clustering import all_starts, most_matching, shared_rows, sort_cluster_sizes
from tripwise.operators.runs import missing_runs


def plain_spread(t, windows):
    own = [(start, status) for start, status in windows if start <= t < start + 60_000]
    voting = [w for w in own if w[1] is not None]
    votes = Counter(status for _, status in voting)
    last = {status: max(s for s, x in voting if x == status) for status in votes}
    best = max(votes, key=lambda x: (votes[x], last[x]), default=None)
    return len(own), best, max(voting)[1] if voting else None


def test_rows_take_the_status_of_most_windows(spark):
    statuses = [1, 1, 2, 2, None, 3, 3, 1, None, None, None, None, None, None, None, 2]
    windows = {"A": [(4_321 + i * 10_000, s) for i, s in enumerate(statuses)], "B": [(900_007, 5)]}
    rows = [(v, t) for v in ("A", "B", "C") for t in [*range(0, 260_000, 1_777), 4_320, 4_321, 14_320, 14_321, 900_006, 900_007, 960_006, 960_007]]
    rows += rows[:20]
    labelled = spark.createDataFrame([(v, s, x) for v, ws in windows.items() for s, x in ws], "vin string, window_start long, Status_Code long")
    table = spark.createDataFrame(rows, "vin string, collectTime long")
    got = L.spread_labels(table, labelled).collect()
    want = [(v, t, *plain_spread(t, windows.get(v, []))) for v, t in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    with pytest.raises(L.LabelSheetError):
        L.spread_labels(table.withColumn("Status_Code", F.lit(1)), labelled)


@pytest.mark.parametrize("coalesced", ["true", "false"])
def test_missing_runs_cross_ranges_and_trips(spark, coalesced):
    known = {0, 1, 40, 41, 43, 90}
    speeds = [1.0 if i in known else None for i in range(130)]
    rows = seconds(*[i * 100 for i in range(130)], vehicleSpeed=speeds, accMode=[None] * 130, driveMode=[None, 1.0] * 65)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesced)
    try:
        got = missing_runs(telemetry(spark, rows), COLLECTION, ["vehicleSpeed", "accMode", "driveMode", "battSocAct"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.signal: (r.rows, r.missing, r.longest_run) for r in got} == {
        "vehicleSpeed": (130, 124, 46), "accMode": (130, 130, 130), "driveMode": (130, 65, 1), "battSocAct": (130, 0, 0)
    }


def test_pairing_keeps_as_many_rows_as_any_permutation():
    pick = np.random.default_rng(1)
    for k in (1, 2, 3, 5, 6):
        shared = pick.integers(0, 50, (k, k))
        assert most_matching(shared) == max(sum(shared[i, j] for i, j in enumerate(p)) for p in permutations(range(k)))


def test_starts_share_rows_as_counted_by_hand(spark):
    pick = np.random.default_rng(4)
    points = np.concatenate([pick.normal(c, 0.3, (40, 2)) for c in ((0, 0), (5, 0), (0, 5))])
    table = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "id long, a double, b double").repartition(4)
    fits = all_starts(table, [2, 3], 3, ["a", "b"], ["id"])
    assert set(fits) == {(k, s) for k in (2, 3) for s in range(3)}
    nearest = {key: ((points[:, None] - np.array(f.centres)) ** 2).sum(2).argmin(1) for key, f in fits.items()}
    for key, fit in fits.items():
        error = ((points - np.array(fit.centres)[nearest[key]]) ** 2).sum()
        assert fit.sse == pytest.approx(error) and fit.sizes == dict(Counter(nearest[key].tolist()))
    shared = shared_rows(table, ["a", "b"], {0: fits[3, 0], 1: fits[3, 1]}, {0: 1, 1: 1})
    assert shared[0].tolist() == [[int(((nearest[3, 0] == i) & (nearest[3, 1] == j)).sum()) for j in range(3)] for i in range(3)]
    assert most_matching(shared[1]) == 120


def test_sizes_are_placed_largest_first(spark):
    sizes = spark.createDataFrame([(0, 5), (1, 0), (2, 9), (3, 5)], "cluster int, count long")
    assert [tuple(r) for r in sort_cluster_sizes(sizes).collect()] == [(1, 2, 9), (2, 0, 5), (3, 3, 5)]
