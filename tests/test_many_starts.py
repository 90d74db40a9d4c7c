"""Joint many-start k-means against a plain NumPy fit of the same windows."""

import os

import numpy as np
import pytest

from tripwise.operators.cleaning import COLLECTION
from tripwise.operators.clustering import assign, fit_scaler, many_starts_kmeans, standardize
from tripwise.operators.windows import window_features
from tripwise.schema import FEATURE_NAMES
from tripwise.sources import tables

IDS = ["vin", "trip_id", "window_idx"]


@pytest.fixture(scope="module")
def scaled(spark, data_dir):
    features = window_features(tables.telemetry(spark, os.path.join(data_dir, "sf0.001")), COLLECTION).cache()
    return standardize(features, fit_scaler(features), IDS)


def numpy_kmeans(x, k, starts=10, steps=300):
    """Ten k-means++ starts, each iterated until no point changes cluster; the least error."""
    best = np.inf
    for s in range(starts):
        rng = np.random.default_rng(s)
        c = [x[rng.integers(len(x))]]
        for _ in range(1, k):
            d2 = ((x[:, None, :] - np.asarray(c)[None]) ** 2).sum(-1).min(1)
            c.append(x[rng.choice(len(x), p=d2 / d2.sum())])
        c = np.asarray(c)
        label = None
        for _ in range(steps):
            new = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
            if label is not None and (new == label).all():
                break
            label = new
            c = np.asarray([x[label == j].mean(0) if (label == j).any() else c[j] for j in range(k)])
        best = min(best, ((x - c[label]) ** 2).sum())
    return best


def test_errors_are_within_five_percent_of_a_careful_fit(scaled):
    x = np.asarray(scaled.select(*FEATURE_NAMES).collect(), dtype=float)
    fits = many_starts_kmeans(scaled, [2, 5, 9], starts=10, id_cols=IDS, tol=1e-4)
    for k, fit in fits.items():
        assert len(fit.sizes) == k
        assert fit.sse <= 1.05 * numpy_kmeans(x, k)


def test_settled_fit_puts_every_window_at_its_nearest_mean(scaled):
    fit = many_starts_kmeans(scaled, [7], starts=3, id_cols=IDS)[7]
    got = assign(scaled.select(*FEATURE_NAMES), FEATURE_NAMES, fit.centres).toPandas()
    x = got[FEATURE_NAMES].to_numpy()
    means = np.asarray([x[got["cluster"] == j].mean(0) for j in range(7)])
    d = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    nearest = d.min(1)
    mine = d[np.arange(len(x)), got["cluster"].to_numpy()]
    assert np.all(mine <= nearest * (1 + 1e-9) + 1e-12)
    assert sorted(got["cluster"].unique()) == list(range(7))


def test_fits_do_not_depend_on_partitioning(scaled):
    one = many_starts_kmeans(scaled.coalesce(1), [3], starts=2, id_cols=IDS)[3]
    many = many_starts_kmeans(scaled.repartition(5), [3], starts=2, id_cols=IDS)[3]
    assert one.sse == pytest.approx(many.sse, rel=1e-9)


def test_passes_read_stored_points(scaled):
    from tripwise.operators.clustering import POINT, multi_stats, stored_points

    stored = stored_points(scaled, FEATURE_NAMES, IDS)
    assert sorted(stored.columns) == [POINT, "_rid"] and stored_points(stored, FEATURE_NAMES, IDS) is stored
    x = np.asarray(scaled.select(*FEATURE_NAMES).collect(), dtype=float)
    sets = {2: x[:2].tolist(), 3: [x[5].tolist(), x[5].tolist(), x[9].tolist()]}  # equal centres: the lower id has all rows
    for rows in (scaled, stored):
        for k, found in multi_stats(rows, FEATURE_NAMES, sets).items():
            d = ((x[:, None, :] - np.asarray(sets[k])[None]) ** 2).sum(-1)
            label = d.argmin(1)
            assert found.sizes == {j: int(n) for j, n in enumerate(np.bincount(label, minlength=k)) if n}
            assert found.sse == pytest.approx(d.min(1).sum(), rel=1e-9)
            assert all(found.means[j] == pytest.approx(x[label == j].mean(0).tolist(), abs=1e-9) for j in found.sizes)


def test_stored_records_hold_several_points(scaled):
    from tripwise.operators.clustering import POINT, POINTS_A_RECORD, stored_points

    records = stored_points(scaled, FEATURE_NAMES, IDS).collect()
    sizes = [len(r[POINT]) // (8 * len(FEATURE_NAMES)) for r in records]
    assert sizes == [len(r["_rid"]) // 8 for r in records]
    assert sum(sizes) == scaled.count() and max(sizes) == POINTS_A_RECORD
