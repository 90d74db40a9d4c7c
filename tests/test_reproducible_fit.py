"""The reproducible fit and every report on it against plain NumPy on the smallest tables."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from hashlib import md5

import numpy as np
import pytest

from tripwise.plans import fitting, labelling
from tripwise.plans.features import collection_features
from tripwise.schema import FEATURE_NAMES
from tripwise.sources import tables

K, UPDATES = 7, 3


@pytest.fixture(scope="module")
def plain(spark, sf0001):
    """Windows, scaled values, centres, clusters and trace, computed without the library's clustering."""
    windows = collection_features(tables.telemetry(spark, sf0001)).collect()
    raw = np.array([[w[f] for f in FEATURE_NAMES] for w in windows])
    mean, scale = raw.mean(axis=0), raw.std(axis=0)
    scale[scale <= 1e-12 * np.maximum(1, abs(mean))] = 1
    x = (raw - mean) / scale
    ids = [md5(f"{w.vin}-{w.trip_id}-{w.window_idx}".encode()).hexdigest() for w in windows]
    centres, before, trace = x[np.argsort(ids)[:K]], None, []
    for step in range(UPDATES + 1):
        distance = ((x[:, None] - centres) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        trace.append((step, distance.min(axis=1).sum(), None if before is None else int((cluster != before).sum()), K - len(set(cluster))))
        if step < UPDATES:
            centres = np.array([x[cluster == j].mean(axis=0) if (cluster == j).any() else centres[j] for j in range(K)])
        before = cluster
    return {"windows": windows, "cluster": cluster, "centres": centres, "real": centres * scale + mean, "trace": trace, "sizes": Counter(cluster.tolist())}


@pytest.fixture(scope="module")
def statuses(spark, sf0001):
    """Codes of the latest sheet, by cluster."""
    rows = tables.label_sheets(spark, sf0001).collect()
    return {r.cluster_id: r.Status_Code for r in rows if r.sheet_id == max(x.sheet_id for x in rows)}


def test_windows_get_the_clusters(spark, sf0001, plain):
    got = {(r.vin, r.window_start): r.cluster for r in fitting.kmeans_reproducible(spark, sf0001).collect()}
    assert got == {(w.vin, w.window_start): c for w, c in zip(plain["windows"], plain["cluster"])}


def test_error_and_trace(spark, sf0001, plain):
    (row,) = fitting.kmeans_sse(spark, sf0001).collect()
    assert (row.k, row.windows) == (K, len(plain["windows"])) and row.sse == pytest.approx(plain["trace"][-1][1])
    trace = sorted(fitting.kmeans_step_trace(spark, sf0001).collect())
    assert [(r.step, r.moved, r.empty) for r in trace] == [(s, m, e) for s, _, m, e in plain["trace"]]
    assert [r.sse for r in trace] == pytest.approx([t[1] for t in plain["trace"]])


def test_sizes_and_centres(spark, sf0001, plain):
    sizes = plain["sizes"]
    assert {r.cluster: r["count"] for r in fitting.cluster_sizes(spark, sf0001).collect()} == {j: sizes[j] for j in range(K)}
    assert fitting.cluster_count(spark, sf0001).first().clusters == len(sizes)
    profile = {r.cluster_id: r for r in fitting.cluster_profile(spark, sf0001).collect()}
    sheet = {r.cluster_id: r for r in fitting.cluster_centers(spark, sf0001).collect()}
    for j in range(K):
        assert profile[j].size == sizes[j]
        assert [profile[j][f] for f in FEATURE_NAMES] == pytest.approx(plain["real"][j].tolist(), rel=1e-7, abs=1e-9)
        assert [sheet[j][f] for f in FEATURE_NAMES] == pytest.approx(plain["real"][j].tolist(), abs=0.00501)
        assert all(round(sheet[j][f], 2) == sheet[j][f] for f in FEATURE_NAMES)


def test_radar_and_captions(spark, sf0001, plain, statuses):
    def name(j):
        return f"category {j}" if statuses.get(j) is None else str(statuses[j])

    captions = {r.cluster_id: r.caption for r in labelling.annotate_centers(spark, sf0001).collect()}
    assert captions == {j: f"{name(j)} (ID: {j}, count: {plain['sizes'][j]})" for j in range(K)}
    polygons = defaultdict(list)
    for r in sorted(labelling.radar_profile(spark, sf0001).collect(), key=lambda r: r.position):
        polygons[r.cluster_id].append(r)
    for j in range(K):
        corners = polygons[j]
        assert [r.feature for r in corners] == [*FEATURE_NAMES, FEATURE_NAMES[0]] and {r.name for r in corners} == {name(j)}
        assert [r.value for r in corners] == pytest.approx([*plain["centres"][j], plain["centres"][j][0]], rel=1e-7, abs=1e-9)
        assert [r.angle_deg for r in corners] == pytest.approx([*(360 * i / 43 for i in range(43)), 0])


def test_timeline_points_and_coverage(spark, sf0001, plain, statuses):
    labels = [(w.vin, w.start_time_int, statuses.get(c)) for w, c in zip(plain["windows"], plain["cluster"])]
    known = Counter((v, datetime(1970, 1, 1) + timedelta(milliseconds=t), s) for v, t, s in labels if s is not None)
    assert Counter(tuple(r) for r in labelling.labelled_points(spark, sf0001).collect()) == known
    timeline = Counter((r.vin, r.time[:19], r.Status_Code) for r in labelling.status_timeline(spark, sf0001).collect())
    assert timeline == Counter((v, t.strftime("%Y-%m-%d %H:%M:%S"), s) for v, t, s in known.elements())
    lookup = defaultdict(set)
    for v, t, s in labels:
        lookup[v, t].add(s)
    rows = [lookup.get((r.vin, r.collectTime), {None}) for r in tables.telemetry(spark, sf0001).select("vin", "collectTime").collect()]
    got = labelling.label_coverage(spark, sf0001).first()
    assert tuple(got) == (
        len(labels), sum(known.values()), len(set(labels)), len(rows), sum(map(len, rows)), sum(s is not None for found in rows for s in found)
    )
