"""Windows unlike a saved fit, labels carried to a new fit, and fits per vehicle, against plain NumPy."""

from collections import Counter, defaultdict
from hashlib import md5

import numpy as np
import pytest

from tripwise.operators.clustering import KMeansFit, Scaler
from tripwise.plans import fitting, saved_fits
from tripwise.plans.features import collection_features
from tripwise.schema import FEATURE_NAMES
from tripwise.sources import tables

K = 7


def plain_fit(windows, k=K):
    """Mean, scale, centres and clusters of ``windows`` after three updates."""
    raw = np.array([[w[f] for f in FEATURE_NAMES] for w in windows])
    mean, scale = raw.mean(axis=0), raw.std(axis=0)
    scale[scale <= 1e-12 * np.maximum(1, abs(mean))] = 1
    x = (raw - mean) / scale
    centres = x[np.argsort([md5(f"{w.vin}-{w.trip_id}-{w.window_idx}".encode()).hexdigest() for w in windows])[:k]]
    for _ in range(3):
        cluster = distances(x, centres).argmin(axis=1)
        centres = np.array([x[cluster == j].mean(axis=0) if (cluster == j).any() else centres[j] for j in range(k)])
    return mean, scale, centres, distances(x, centres).argmin(axis=1)


def distances(x, centres):
    return ((x[:, None] - centres) ** 2).sum(axis=2)


@pytest.fixture(scope="module")
def windows(spark, sf0001):
    return collection_features(tables.telemetry(spark, sf0001)).collect()


@pytest.fixture(scope="module")
def earlier(windows):
    """The cutoff, and every window's cluster and distance under the fit of the windows before it."""
    starts = [w.window_start for w in windows]
    cutoff = (min(starts) + max(starts)) // 2
    mean, scale, centres, _ = plain_fit([w for w in windows if w.window_start < cutoff])
    x = (np.array([[w[f] for f in FEATURE_NAMES] for w in windows]) - mean) / scale
    return cutoff, x, centres, distances(x, centres)


def test_windows_beyond_the_saved_fit(spark, sf0001, windows, earlier):
    cutoff, x, centres, d = earlier
    limits = defaultdict(float)
    for w, row in zip(windows, d):
        if w.window_start < cutoff:
            limits[row.argmin()] = max(limits[row.argmin()], row.min())
    want = {}
    for w, values, row in zip(windows, x, d):
        j = row.argmin()
        if w.window_start >= cutoff and (j not in limits or row[j] > limits[j] * (1 + 1e-9)):
            want[w.vin, w.window_start] = (j, FEATURE_NAMES[np.square(values - centres[j]).argmax()], row[j])
    got = {(r.vin, r.window_start): r for r in saved_fits.unfamiliar_windows(spark, sf0001).collect()}
    assert want and {key: (r.cluster, r.main_feature) for key, r in got.items()} == {key: v[:2] for key, v in want.items()}
    assert all(got[key].distance == pytest.approx(v[2]) for key, v in want.items())
    values = {(w.vin, w.window_start): w for w in windows}
    assert all(r.value == values[key][r.main_feature] for key, r in got.items())


def test_a_centre_without_known_windows_has_no_limit(spark):
    scaler, fit = Scaler(["a", "b"], [1.0, 0.0], [2.0, 1.0]), KMeansFit([[0.0, 0.0], [10.0, 10.0]], ["a", "b"])
    known = spark.createDataFrame([(1.0, 1.0)], "a double, b double")
    new = spark.createDataFrame([(1.0, 1.0), (1.0, -1.0), (5.0, 2.0), (21.0, 10.0)], "a double, b double")
    found = sorted(tuple(r) for r in saved_fits.beyond_fit(known, new, scaler, fit).collect())
    assert found == [(0, 8.0, 1.0, "a", 5.0, 1.0), (1, 0.0, None, "a", 21.0, 21.0)]


def test_statuses_move_to_the_new_fit(spark, sf0001, windows, earlier):
    rows = tables.label_sheets(spark, sf0001).collect()
    codes = {r.cluster_id: r.Status_Code for r in rows if r.sheet_id == max(x.sheet_id for x in rows)}
    votes = defaultdict(Counter)
    for old, new in zip(earlier[3].argmin(axis=1), plain_fit(windows)[3]):
        votes[new][codes.get(old)] += 1
    for r in saved_fits.refit_label_transfer(spark, sf0001).collect():
        known = [(-n, code) for code, n in votes[r.cluster_id].items() if code is not None]
        less, code = min(known, default=(0, None))
        size = sum(votes[r.cluster_id].values())
        assert tuple(r)[1:] == (size, code, -less, -less / size if size else None)


def test_proposed_status_of_ties_unlabelled_and_empty_clusters(spark):
    old = spark.createDataFrame([(0, 5), (0, 3), (0, None), (0, None), (2, None)], "cluster_id int, Status_Code long")
    found = sorted(tuple(r) for r in saved_fits.proposed_statuses(old, 4).collect())
    assert found == [(0, 4, 3, 1, 0.25), (1, 0, None, 0, None), (2, 1, None, 0, 0.0), (3, 0, None, 0, None)]


def test_new_windows_keep_the_saved_fit(spark, sf0001, windows, earlier):
    want = {(w.vin, w.window_start): d.argmin() for w, d in zip(windows, earlier[3]) if w.window_start >= earlier[0]}
    assert {(r.vin, r.window_start): r.cluster for r in fitting.assign_new_windows(spark, sf0001).collect()} == want
