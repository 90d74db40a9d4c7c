"""Scaling and k-means clustering of window features.

The feature table is distributed; only statistics reach the driver: one row
of means and deviations, and ``k`` centres per step. Distances to the
centres are computed per Arrow batch with NumPy, so assignment is a map
over the windows (no join, no cross product, no code generated per
step), and each Lloyd update is one Spark aggregate with a partial stage
per partition.

Two fits are offered:

* :func:`reproducible_kmeans` starts from the windows with the smallest
  MD5 digests of ``vin-trip_id-window_idx`` and runs a fixed number of
  Lloyd steps, so any engine can recompute the same clusters.
* :func:`mllib_kmeans` is for general use: MLlib's k-means|| with several
  seeds, then exact Lloyd steps until no window changes cluster, so every
  window ends at its nearest cluster mean.
* :func:`many_starts_kmeans` fits many k and many k-means++ starts at once:
  seeding and Lloyd steps of all of them share each pass over the windows,
  which is what an elbow curve needs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.plans.workspace import run_folder, write_table
from tripwise.schema import FEATURE_NAMES

CLUSTER = "cluster"
DIST = "_sqdist"
POINT = "_point"

# Rows that a task compares with all centres at a time; their distances fit the processor's cache.
ROWS_AT_ONCE = 2048

# Points stored in one record: Spark hands records on one by one, and holds up to 10,000 of them in memory at a time.
POINTS_A_RECORD = 16

# Features whose means and deviations are found by one aggregate.
FEATURES_AT_ONCE = 11


@dataclass
class Scaler:
    """Mean and scale of each feature; scaling is ``(x - mean) / scale``."""

    features: list[str]
    mean: list[float]
    scale: list[float]

    def to_df(self, spark: SparkSession) -> DataFrame:
        rows = [(f, i + 1, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.mean, self.scale))]
        schema = "feature string, position int, mean double, scale double"
        return spark.createDataFrame(rows, schema)

    @classmethod
    def from_df(cls, df: DataFrame) -> "Scaler":
        rows = sorted(df.collect(), key=lambda r: r["position"])
        return cls([r["feature"] for r in rows], [r["mean"] for r in rows], [r["scale"] for r in rows])


def means_and_deviations(df: DataFrame, features: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population deviation of each feature of a stored table; null without values.

    Spark compiles one method for an aggregate, and Java runs a long one many times slower. So a few
    features are read at a time, each once.
    """
    found = {}
    for at in range(0, len(features), FEATURES_AT_ONCE):
        some = features[at : at + FEATURES_AT_ONCE]
        row = df.agg(*[g(f) for f in some for g in (F.avg, F.stddev_pop)]).first()
        found |= {f: (row[2 * i], row[2 * i + 1]) for i, f in enumerate(some)}
    return found


def fit_scaler(df: DataFrame, features: list[str] = FEATURE_NAMES, rel_tol: float = 1e-12) -> Scaler:
    """Population mean and deviation of each feature.

    A feature whose deviation is 0, or only rounding noise (at most
    ``rel_tol * max(1, |mean|)``), gets scale 1 so the noise is not inflated.
    """
    if df.isEmpty():
        raise ValueError("cannot scale an empty feature table")
    means, scales = [], []
    for m, s in means_and_deviations(df, list(features)).values():
        m, s = float(m), float(s)
        if s == 0.0 or s <= rel_tol * max(1.0, abs(m)):
            s = 1.0
        means.append(m)
        scales.append(s)
    return Scaler(list(features), means, scales)


def scaler_drift(saved: Scaler, df: DataFrame, rel_tol: float = 1e-12) -> DataFrame:
    """Per feature, the saved mean and scale beside those of ``df``, and how far the latter are off in saved units.

    A feature that is constant in ``df`` (by the rule of :func:`fit_scaler`) has scale 0 there. Without
    rows everything new is null.
    """
    new = means_and_deviations(df, saved.features)
    rows = []
    for f, mean, scale in zip(saved.features, saved.mean, saved.scale):
        now, spread = new[f]
        if now is None:
            rows.append((f, mean, scale, None, None, None, None))
            continue
        spread = 0.0 if spread <= rel_tol * max(1.0, abs(now)) else spread
        rows.append((f, mean, scale, now, spread, (now - mean) / scale, spread / scale))
    schema = "saved_mean double, saved_scale double, new_mean double, new_scale double, mean_shift double, scale_ratio double"
    return df.sparkSession.createDataFrame(rows, f"feature string, {schema}")


def standardize(df: DataFrame, scaler: Scaler, keep: list[str]) -> DataFrame:
    """Keeps ``keep`` columns and replaces each feature with its z-score."""
    return df.select(
        *keep,
        *[
            ((F.col(f) - F.lit(m)) / F.lit(s)).alias(f)
            for f, m, s in zip(scaler.features, scaler.mean, scaler.scale)
        ],
    )


def unscale(centres: list[list[float]], scaler: Scaler) -> list[list[float]]:
    return [[c * s + m for c, m, s in zip(row, scaler.mean, scaler.scale)] for row in centres]


def assign(
    df: DataFrame,
    features: list[str],
    centres: list[list[float]],
    scaler: Scaler | None = None,
    previous: list[list[float]] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Adds ``cluster`` (0-based id of the nearest centre, lower id on ties) and ``_sqdist``.

    The distances are computed per Arrow batch with NumPy; the centres (k
    rows) travel with the task. With ``scaler`` the features are raw values
    and are z-scored on the fly, exactly as :func:`standardize` does. With
    ``previous`` centres a ``_was`` column holds the nearest previous centre.
    With ``keep`` only these columns of ``df`` are returned.
    """
    keep = df.columns if keep is None else list(keep)
    c = np.asarray(centres, dtype=float)
    p = np.asarray(previous, dtype=float) if previous is not None else None
    mean = np.asarray(scaler.mean, dtype=float) if scaler is not None else None
    scale = np.asarray(scaler.scale, dtype=float) if scaler is not None else None
    fields = [df.schema[c] for c in keep] + [
        T.StructField(CLUSTER, T.IntegerType(), False),
        T.StructField(DIST, T.DoubleType(), False),
    ]
    if p is not None:
        fields.append(T.StructField("_was", T.IntegerType(), False))
    schema = T.StructType(fields)

    # Defined inside so the task function is shipped by value and executors
    # need nothing but NumPy and pandas.
    def _nearest_numpy(x, centres):
        d = np.empty((x.shape[0], centres.shape[0]))
        for j in range(centres.shape[0]):
            diff = x - centres[j]
            d[:, j] = np.einsum("ij,ij->i", diff, diff)
        idx = d.argmin(axis=1)
        return idx, d[np.arange(x.shape[0]), idx]

    def run(batches):
        for batch in batches:
            x = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False).astype(float) for f in features])
            if mean is not None:
                x = (x - mean) / scale
            idx, dist = _nearest_numpy(x, c)
            found = [pa.array(idx.astype(np.int32)), pa.array(dist)]
            if p is not None:
                found.append(pa.array(_nearest_numpy(x, p)[0].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in keep], *found], schema.fieldNames())

    return df.select(*dict.fromkeys([*keep, *features])).mapInArrow(run, schema)


@dataclass
class StepStats:
    """Per-cluster means and sizes of one assignment, its total squared error and moves."""

    means: dict[int, list[float]]
    sizes: dict[int, int]
    sse: float
    moved: int | None = None


def points(scaled: DataFrame, features: list[str]) -> DataFrame:
    """The rows' features as one column, ``_point``; rows of :func:`stored_points` have it already."""
    return scaled.select(POINT if POINT in scaled.columns else F.array(*features).alias(POINT))


def matrix_reader(d: int):
    """A function that reads an Arrow column of points with ``d`` features as matrices of some rows; made here so that it travels with a task."""

    def read(column):
        if pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
            x = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
        else:
            x = np.frombuffer(b"".join(column.to_pylist())).reshape(-1, d)
        return [x[at : at + ROWS_AT_ONCE] for at in range(0, len(x), ROWS_AT_ONCE)]

    return read


def stored_points(scaled: DataFrame, features: list[str], id_cols: list[str]) -> DataFrame:
    """Stores the rows' features, packed in the bytes of ``_point``, and hashes of their ids, likewise in ``_rid``; a record has some rows.

    Fits that pass over the rows a hundred times read them several times as fast as columns.
    """
    if POINT in scaled.columns:
        return scaled
    read = matrix_reader(len(features))

    def pack(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = [rows[at : at + POINTS_A_RECORD] for rows in read(batch.column(POINT)) for at in range(0, len(rows), POINTS_A_RECORD)]
            rid = np.split(batch.column("_rid").to_numpy(), np.cumsum([len(rows) for rows in x])[:-1])
            packed = [pa.array([rows.tobytes() for rows in column], pa.binary()) for column in (rid, x)]
            yield pa.RecordBatch.from_arrays(packed, ["_rid", POINT])

    ids = F.xxhash64(*[F.col(c) for c in id_cols]).alias("_rid")
    rows = scaled.select(ids, F.array(*features).alias(POINT)).mapInArrow(pack, f"_rid binary, {POINT} binary")
    return write_table(rows, f"{run_folder(scaled.sparkSession, 'points')}/points")


def multi_stats(
    scaled: DataFrame,
    features: list[str],
    centres_by_k: dict[int, list[list[float]]],
    previous_by_k: dict[int, list[list[float]]] | None = None,
) -> dict[int, StepStats]:
    """One pass that assigns every window under several centre sets at once.

    Each task reduces its windows in NumPy to sums per (set, cluster): count,
    squared error, moved windows and feature sums. Spark then adds these up,
    so the data is read once per step however many sets there are, and at
    most ``sum(k)`` rows reach the driver.
    """
    d = len(features)
    sets = {k: np.asarray(c, dtype=float) for k, c in centres_by_k.items()}
    prev = {k: np.asarray((previous_by_k or {}).get(k, c), dtype=float) for k, c in sets.items()} if previous_by_k else None
    names = ["n", "sse", "moved", *[f"s{i}" for i in range(d)]]
    read = matrix_reader(d)
    schema = "k int, cluster int, " + ", ".join(f"{c} double" for c in names)

    def held_by(x, squares, sets):
        """Per centre of all sets and row, 1 if the row is nearest to it in its set, else 0; and per set the rows' squared distances.

        One matrix product serves all sets. Ties and near ties are settled on exact distances, the lower id first.
        """
        every = np.concatenate(list(sets.values()))
        norms = np.square(every).sum(axis=1)
        far = (-2 * every) @ x.T  # squared distances, less the rows' own squares
        far += norms[:, None]
        rounding = 1e-12 * (1 + squares + norms.max())
        held, errors, start = np.empty(far.shape), [], 0
        for c in sets.values():
            own, mine = far[start : start + len(c)], held[start : start + len(c)]
            start += len(c)
            least = own.min(axis=0)
            near = own <= least + rounding
            mine[:] = near
            if np.count_nonzero(near) > len(x):
                unsure = np.flatnonzero(near.sum(axis=0) > 1)
                exact = np.square(x[unsure, None, :] - c).sum(axis=2)
                mine[:, unsure] = 0
                mine[exact.argmin(axis=1), unsure] = 1
                least[unsure] = exact.min(axis=1) - squares[unsure]
            errors.append(np.maximum(least + squares, 0))
        return held, errors

    def run(batches):
        totals = np.zeros((sum(map(len, sets.values())), len(names)))
        for batch in batches:
            for x in read(batch.column(POINT)):
                squares = np.square(x).sum(axis=1)
                held, errors = held_by(x, squares, sets)
                before = held_by(x, squares, prev)[0] if prev else held
                totals[:, 0] += held.sum(axis=1)
                totals[:, 3:] += held @ x
                start = 0
                for c, error in zip(sets.values(), errors):
                    own = slice(start, start + len(c))
                    start += len(c)
                    totals[own, 1] += held[own] @ error
                    if prev:
                        totals[own, 2] += held[own] @ (1 - (held[own] * before[own]).sum(axis=0))
        ids = np.asarray([(k, j) for k, c in sets.items() for j in range(len(c))], dtype=np.int32)
        used = totals[:, 0] > 0
        columns = [*ids[used].T, *totals[used].T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["k", "cluster", *names])

    partial = points(scaled, features).mapInArrow(run, schema)
    rows = partial.groupBy("k", "cluster").agg(*[F.sum(c).alias(c) for c in names]).collect()
    out: dict[int, StepStats] = {}
    for k in sets:
        mine = [r for r in rows if r["k"] == k]
        means = {r["cluster"]: [r[f"s{i}"] / r["n"] for i in range(d)] for r in mine}
        sizes = {r["cluster"]: int(r["n"]) for r in mine}
        moved = int(sum(r["moved"] for r in mine)) if k in (previous_by_k or {}) else None
        out[k] = StepStats(means, sizes, float(sum(r["sse"] for r in mine)), moved)
    return out


def reproducible_kmeans_many(
    scaled: DataFrame,
    ks: list[int],
    steps: int = 3,
    features: list[str] = FEATURE_NAMES,
    id_cols: list[str] = ("vin", "trip_id", "window_idx"),
) -> dict[int, "KMeansFit"]:
    """:func:`reproducible_kmeans` for several k in one pass per step.

    The start windows of every k are a prefix of those of the largest k, so
    one top-k query seeds them all.
    """
    features = list(features)
    seeds = seed_centres(scaled, features, max(ks), list(id_cols))
    centres = {k: [list(c) for c in seeds[:k]] for k in ks}
    previous = None
    traces = {k: [] for k in ks}
    stats = None
    for step in range(steps + 1):
        stats = multi_stats(scaled, features, centres, previous)
        for k in ks:
            st = stats[k]
            traces[k].append({"step": step, "sse": st.sse, "moved": st.moved, "empty": k - len(st.sizes)})
        if step < steps:
            previous = centres
            centres = {k: update_centres(centres[k], stats[k]) for k in ks}
    return {k: KMeansFit(centres[k], features, stats[k].sizes, stats[k].sse, traces[k]) for k in ks}


def update_centres(centres: list[list[float]], stats: StepStats) -> list[list[float]]:
    """Each centre moves to the mean of its windows; an empty cluster keeps its centre."""
    return [stats.means.get(j, c) for j, c in enumerate(centres)]


@dataclass
class KMeansFit:
    """Centres in scaled units, the assignment they give and its trace."""

    centres: list[list[float]]
    features: list[str]
    sizes: dict[int, int] = field(default_factory=dict)
    sse: float = 0.0
    trace: list[dict] = field(default_factory=list)

    def assign(self, df: DataFrame, scaler: Scaler | None = None) -> DataFrame:
        return assign(df, self.features, self.centres, scaler)

    @property
    def k(self) -> int:
        return len(self.centres)

    def centres_df(self, spark: SparkSession, scaler: Scaler | None = None) -> DataFrame:
        """One row per cluster id: ``cluster_id`` and each feature (real units when a scaler is given)."""
        values = unscale(self.centres, scaler) if scaler is not None else self.centres
        schema = T.StructType(
            [T.StructField("cluster_id", T.IntegerType(), False)]
            + [T.StructField(f, T.DoubleType(), True) for f in self.features]
        )
        rows = [(j, *[float(v) for v in row]) for j, row in enumerate(values)]
        return spark.createDataFrame(rows, schema)

    def sizes_df(self, spark: SparkSession) -> DataFrame:
        rows = [(j, int(self.sizes.get(j, 0))) for j in range(self.k)]
        return spark.createDataFrame(rows, "cluster int, count long")

    @classmethod
    def from_centres_df(cls, df: DataFrame, features: list[str]) -> "KMeansFit":
        rows = sorted(df.collect(), key=lambda r: r["cluster_id"])
        return cls([[float(r[f]) for f in features] for r in rows], list(features))


def digest(id_cols: list[str]) -> Column:
    """MD5 hex digest of the id columns joined with '-' (numbers in decimal)."""
    return F.md5(F.concat_ws("-", *[F.col(c).cast("string") for c in id_cols]))


def seed_centres(scaled: DataFrame, features: list[str], k: int, id_cols: list[str]) -> list[list[float]]:
    """The ``k`` windows with the smallest digests, in digest order (a distributed top-k)."""
    rows = scaled.select(digest(id_cols).alias("_dg"), *features).orderBy("_dg").limit(k).collect()
    if len(rows) < k:
        raise ValueError(f"k = {k} exceeds the {len(rows)} windows to cluster")
    return [[float(r[f]) for f in features] for r in rows]


def reproducible_kmeans(
    scaled: DataFrame,
    k: int = 7,
    steps: int = 3,
    features: list[str] = FEATURE_NAMES,
    id_cols: list[str] = ("vin", "trip_id", "window_idx"),
) -> KMeansFit:
    """Fixed start centres and a fixed number of centre updates, then a final assignment.

    ``trace`` holds one entry per assignment (``steps + 1`` of them): the
    squared error, windows that changed cluster since the previous
    assignment, and empty clusters.
    """
    return reproducible_kmeans_many(scaled, [k], steps, features, id_cols)[k]


def lloyd_until_stable(
    scaled: DataFrame, features: list[str], centres: list[list[float]], max_steps: int = 1000
) -> KMeansFit:
    """Exact Lloyd steps until no centre moves, so each window sits at its nearest cluster mean."""
    for _ in range(max_steps):
        stats = multi_stats(scaled, features, {0: centres})[0]
        new = update_centres(centres, stats)
        if new == centres:
            return KMeansFit(centres, list(features), stats.sizes, stats.sse)
        centres = new
    raise RuntimeError(f"k-means did not settle within {max_steps} steps")


def mllib_kmeans(
    scaled: DataFrame,
    k: int = 7,
    features: list[str] = FEATURE_NAMES,
    seeds: tuple[int, ...] = (42, 43, 44),
    max_iter: int = 300,
    tol: float = 1e-4,
) -> KMeansFit:
    """MLlib k-means|| for each seed, settled by exact Lloyd steps; the lowest error with no empty cluster wins."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    features = list(features)
    vectors = scaled.select(array_to_vector(F.array(*features)).alias("features"))
    best = None
    for seed in seeds:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, initMode="k-means||").fit(vectors)
        start = [list(map(float, c)) for c in model.clusterCenters()]
        if len(start) < k:
            continue
        fit = lloyd_until_stable(scaled, features, start)
        if len(fit.sizes) < k:
            continue
        if best is None or fit.sse < best.sse:
            best = fit
    if best is None:
        raise ValueError(f"no fit with {k} non-empty clusters; there may be fewer than {k} distinct windows")
    return best


def kmeanspp_starts(
    scaled: DataFrame,
    features: list[str],
    ks: dict[int, int],
    id_cols: list[str],
    seed: int = 42,
) -> dict[int, list[list[float]]]:
    """k-means++ start centres for many fits at once (``ks`` maps a fit id to its k).

    Step ``j`` picks the ``j``-th centre of every fit that needs one: each
    window draws ``E / d2`` with ``E`` exponential and ``d2`` its squared
    distance to the fit's centres so far (1 at the first step), and the
    smallest draw wins, which samples a window with probability proportional
    to ``d2``. Each task sends one candidate per fit and Spark keeps
    the least, so a step is one pass and at most one row per fit reaches the
    driver. Draws come from a hash of the window id, so a retried task draws
    the same values.
    """
    # Defined inside so the task function is shipped by value.
    def uniform(rid, salt):
        """Uniform draws in (0, 1) from 64-bit row ids and a salt (SplitMix64 finaliser)."""
        z = rid.astype(np.uint64) + np.uint64((salt * 0x9E3779B97F4A7C15) % (1 << 64))
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
        return ((z >> np.uint64(11)).astype(float) + 0.5) / float(1 << 53)

    def to_nearest(x, squares, c):
        """Squared distance of each row to its nearest centre; exact near 0, so that a centre is not drawn again."""
        norms = np.square(c).sum(axis=1)
        d2 = (norms[:, None] - 2 * (c @ x.T)).min(axis=0) + squares
        close = np.flatnonzero(d2 <= 1e-9 * (1 + squares + norms.max()))
        if len(close):
            d2[close] = np.square(x[close, None, :] - c).sum(axis=2).min(axis=1)
        return d2

    read = matrix_reader(len(features))
    rows = stored_points(scaled, features, id_cols)
    centres: dict[int, list[list[float]]] = {f: [] for f in ks}
    schema = "fit int, draw double, point array<double>"
    fit_ids = sorted(ks)
    for step in range(max(ks.values())):
        need = {f: np.asarray(centres[f], dtype=float) for f in fit_ids if len(centres[f]) < ks[f]}
        if not need:
            break

        def run(batches, need=need, step=step):
            best = {}
            for batch in batches:
                rids = np.frombuffer(b"".join(batch.column("_rid").to_pylist()), np.int64)
                for x in read(batch.column(POINT)):
                    rid, rids = rids[: len(x)], rids[len(x) :]
                    squares = np.square(x).sum(axis=1)
                    for f, c in need.items():
                        d2 = to_nearest(x, squares, c) if len(c) else np.ones(len(x))
                        e = -np.log(uniform(rid, (seed * 1_000_003 + f) * 64 + step))
                        with np.errstate(divide="ignore"):
                            draw = np.where(d2 > 0, e / d2, np.inf)
                        i = int(np.argmin(draw))
                        if draw[i] < best.get(f, (np.inf,))[0]:
                            best[f] = (float(draw[i]), x[i].tolist())
            found = [{"fit": f, "draw": draw, "point": point} for f, (draw, point) in best.items()]
            yield pa.RecordBatch.from_pylist(found, pa.schema([("fit", pa.int32()), ("draw", pa.float64()), ("point", pa.list_(pa.float64()))]))

        picked = (
            rows.mapInArrow(run, schema)
            .groupBy("fit")
            .agg(F.min_by("point", "draw").alias("point"))
            .collect()
        )
        chosen = {r["fit"]: r["point"] for r in picked}
        for f in need:
            if f not in chosen:
                raise ValueError(f"fit {f} needs {ks[f]} distinct windows, found {len(centres[f])}")
            centres[f].append([float(v) for v in chosen[f]])
    return centres


def lloyd_many(
    scaled: DataFrame,
    features: list[str],
    starts: dict[int, list[list[float]]],
    max_steps: int = 300,
    tol: float = 0.0,
) -> dict[int, KMeansFit]:
    """Lloyd steps for many fits in one pass per step, each fit stopping once no window moves.

    A fit has settled when the assignment under its new centres equals the
    one they were computed from: its centres are then the means of their
    windows and every window sits at its nearest centre. With ``tol`` > 0 a
    fit also stops once an update moves its centres by at most ``tol`` in
    total squared distance. A fit still moving after ``max_steps`` updates
    keeps its last centres. The error reported is that of the final centres.
    """
    active = {f: [list(c) for c in cs] for f, cs in starts.items()}
    previous: dict[int, list[list[float]]] = {}
    pending: dict[int, list[list[float]]] = {}
    done: dict[int, KMeansFit] = {}
    for step in range(max_steps + 1):
        stats = multi_stats(scaled, features, active, None if tol > 0 else previous or None)
        moving = {}
        for f, centres in active.items():
            st = stats[f]
            if st.moved == 0 or step == max_steps:
                done[f] = KMeansFit(centres, list(features), st.sizes, st.sse)
            else:
                moving[f] = centres
        updated = {f: update_centres(c, stats[f]) for f, c in moving.items()}
        if tol > 0:
            for f in list(updated):
                shift = sum((a - b) ** 2 for new, old in zip(updated[f], moving[f]) for a, b in zip(new, old))
                if shift <= tol:
                    pending[f] = updated.pop(f)
                    moving.pop(f)
        previous, active = moving, updated
        if not active:
            break
    if pending:
        stats = multi_stats(scaled, features, pending)
        for f, centres in pending.items():
            done[f] = KMeansFit(centres, list(features), stats[f].sizes, stats[f].sse)
    return done


def all_starts(
    scaled: DataFrame, ks: list[int], starts: int, features: list[str], id_cols: list[str], seed: int = 42, max_steps: int = 300, tol: float = 0.0
) -> dict[tuple[int, int], KMeansFit]:
    """The fit of every k and k-means++ start, ``(k, start)``; all of them share each pass over the rows."""
    plan = {k * 1000 + s: k for k in ks for s in range(starts)}
    scaled = stored_points(scaled, features, list(id_cols))
    seeds = kmeanspp_starts(scaled, features, plan, list(id_cols), seed)
    return {(k, f % 1000): fit for f, fit in lloyd_many(scaled, features, seeds, max_steps, tol).items() for k in [plan[f]]}


def most_matching(shared: np.ndarray) -> int:
    """The most rows that a one-to-one pairing of clusters keeps, from ``shared[i, j]`` rows in cluster i of one fit and j of the other.

    Clusters are paired one after another; ``best[s]`` is the most that the clusters so far keep with the
    set ``s`` of partners, so the work grows with ``2 ** k`` and not with the permutations.
    """
    k = len(shared)
    best = {0: 0}
    for row in shared.tolist():
        onward: dict[int, int] = {}
        for taken, kept in best.items():
            for j in range(k):
                if not taken >> j & 1:
                    partners = taken | 1 << j
                    onward[partners] = max(onward.get(partners, 0), kept + row[j])
        best = onward
    return int(best[(1 << k) - 1])


def shared_rows(scaled: DataFrame, features: list[str], fits: dict[int, KMeansFit], others: dict[int, int]) -> dict[int, np.ndarray]:
    """Per fit, how many rows each of its clusters shares with each cluster of the fit that ``others`` names.

    One pass over the rows serves all fits; only counts leave the tasks.
    """
    centres = {f: np.asarray(fit.centres, dtype=float) for f, fit in fits.items()}

    read = matrix_reader(len(features))

    def count(batches):
        found = {f: np.zeros((len(centres[f]), len(centres[g])), np.int64) for f, g in others.items()}
        for batch in batches:
            for x in read(batch.column(POINT)):
                nearest = {f: np.stack([np.square(x - one).sum(axis=1) for one in c]).argmin(axis=0) for f, c in centres.items()}
                for f, g in others.items():
                    np.add.at(found[f], (nearest[f], nearest[g]), 1)
        cells = [(f, int(i), int(j), int(n[i, j])) for f, n in found.items() for i, j in zip(*n.nonzero())]
        columns = np.asarray(cells, np.int64).reshape(-1, 4).T
        types = [pa.int32(), pa.int32(), pa.int32(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c).cast(kind) for c, kind in zip(columns, types)], ["fit", "own", "other", "n"])

    counts = points(scaled, features).mapInArrow(count, "fit int, own int, other int, n long")
    shared = {f: np.zeros((len(centres[f]), len(centres[g])), np.int64) for f, g in others.items()}
    for r in counts.groupBy("fit", "own", "other").agg(F.sum("n").alias("n")).collect():
        shared[r["fit"]][r["own"], r["other"]] = r["n"]
    return shared


def many_starts_kmeans(
    scaled: DataFrame,
    ks: list[int],
    starts: int = 10,
    features: list[str] = FEATURE_NAMES,
    id_cols: list[str] = ("vin", "trip_id", "window_idx"),
    seed: int = 42,
    max_steps: int = 300,
    tol: float = 0.0,
) -> dict[int, KMeansFit]:
    """For each k, the lowest-error fit with no empty cluster among ``starts`` k-means++ starts.

    Every start of every k is seeded and iterated together (one pass over the
    windows per step for all of them), so the cost in passes is that of the
    slowest fit, not the sum over fits. ``tol`` is passed to :func:`lloyd_many`.
    """
    fits = all_starts(scaled, ks, starts, list(features), id_cols, seed, max_steps, tol)
    best: dict[int, KMeansFit] = {}
    for (k, _), fit in sorted(fits.items()):
        if len(fit.sizes) < k:
            continue
        if k not in best or fit.sse < best[k].sse:
            best[k] = fit
    missing = [k for k in ks if k not in best]
    if missing:
        raise ValueError(f"no fit with all clusters used for k = {missing}; there may be too few distinct windows")
    return best


def sort_cluster_sizes(sizes: DataFrame) -> DataFrame:
    """Clusters that hold rows, largest first (ties by id), with their ``place`` from 1; there are k at most."""
    order = [F.col("count").desc(), F.col("cluster").asc()]
    placed = sizes.filter("count > 0").withColumn("place", F.row_number().over(Window.orderBy(*order)))
    return placed.select("place", "cluster", "count").orderBy("place")
