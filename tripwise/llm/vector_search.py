"""Exact top-k search by inner product, pruned with segment means and deviations.

Vectors are cut into segments. A segment's mean and deviation bound the part of
an inner product that it can give (Cauchy-Schwarz), and so bound the distance
from below. Bounds are taken coarse to fine, and exact scores are computed only
for candidates that no bound rules out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripwise.plans.workspace import run_folder, write_table
from tripwise.sources.tables import read_table

SEGMENTS = (1, 4, 16)
BLOCK_ROWS = 2048
CELL_BLOCKS = 4


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per vector and segment, mean and deviation times the root of the segment's length.

    The inner product of two vectors' statistics is never less than that of the vectors.
    """
    width = -(-vectors.shape[1] // segments)
    padded = np.zeros((len(vectors), width * segments))
    padded[:, : vectors.shape[1]] = vectors
    parts = padded.reshape(len(vectors), segments, width)
    return np.concatenate([parts.mean(axis=2), parts.std(axis=2)], axis=1) * np.sqrt(width)


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """``(query row, candidate row, score)`` of each query's ``k`` best candidates in the block, ties to smaller ids.

    The exact scores of the ``k`` candidates with the highest coarse bounds set a floor; whatever a
    bound puts below it is out. Arithmetic is exact while scores stay below 2^53.
    """
    own = query_ids[:, None] == ids[None, :]
    bound = segment_statistics(queries, SEGMENTS[0]) @ segment_statistics(block, SEGMENTS[0]).T
    bound[own] = -np.inf
    first = np.argpartition(-bound, min(k, len(ids)) - 1, axis=1)[:, :k]
    known = np.einsum("qd,qkd->qk", queries, block[first])
    known[np.take_along_axis(own, first, axis=1)] = -np.inf
    floor = known.min(axis=1) if len(ids) > k else np.full(len(queries), -np.inf)
    slack = 1e-9 * (np.abs(queries).sum(axis=1) * np.abs(block).max(initial=0.0)) + 0.5
    alive = (bound + slack[:, None] >= floor[:, None]) & ~own
    for segments in SEGMENTS[1:]:
        mine, theirs = segment_statistics(queries, segments), segment_statistics(block, segments)
        for q in np.flatnonzero(alive.any(axis=1)):
            at = np.flatnonzero(alive[q])
            alive[q, at] = theirs[at] @ mine[q] + slack[q] >= floor[q]
    found = []
    for q in np.flatnonzero(alive.any(axis=1)):
        at = np.flatnonzero(alive[q])
        scores = block[at] @ queries[q]
        best = np.lexsort((ids[at], -scores))[:k]
        found += [(int(q), int(at[i]), int(scores[i])) for i in best]
    return found


def _blocks(rows: DataFrame) -> DataFrame:
    """Vectors packed into blocks of up to ``BLOCK_ROWS``: ids and components, as bytes of 64-bit numbers."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[start : start + BLOCK_ROWS]
                widths = part["vector"].map(len)
                for width, same in part.groupby(widths):
                    flat = np.concatenate(same["vector"].to_list()).astype(np.float64) if width else np.zeros(0)
                    yield pd.DataFrame({"width": [width], "ids": [same["vec_id"].to_numpy(np.int64).tobytes()], "data": [flat.tobytes()]})

    return rows.select("vec_id", "vector").mapInPandas(pack, "width long, ids binary, data binary")


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` best candidates by inner product: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and an integral ``vector``. A query is held against every row of its
    length but those with its own id; ties go to the smaller id. Rows without id or vector take no
    part. Candidates are dealt out over cells of about ``CELL_BLOCKS`` blocks, which the blocks of queries
    visit one by one; each meeting returns at most ``k`` rows a query.
    """
    folder = run_folder(queries.sparkSession, "vector-search")
    usable = "vec_id IS NOT NULL AND vector IS NOT NULL"
    asked = queries.filter(usable).dropDuplicates(["vec_id", "vector"])
    left = write_table(_blocks(asked), f"{folder}/queries")
    right = write_table(_blocks(candidates.filter(usable)), f"{folder}/candidates")
    cells = -(-right.count() // CELL_BLOCKS)
    visits = left.withColumnsRenamed({"ids": "query_ids", "data": "query_data"}).withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(max(cells, 1) - 1))))
    dealt = right.withColumn("cell", F.pmod(F.xxhash64("ids"), F.lit(max(cells, 1))).cast("int"))
    meetings = dealt.hint("merge").join(visits, ["width", "cell"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                mine, ids = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.ids, np.int64)
                vectors = np.frombuffer(row.query_data).reshape(len(mine), row.width)
                found = best_of_block(vectors, mine, np.frombuffer(row.data).reshape(len(ids), row.width), ids, k)
                q, c, score = (np.array(x, np.int64) for x in (zip(*found) if found else ([], [], [])))
                yield pd.DataFrame({"query_id": mine[q], "vec_id": ids[c], "score": score})

    found = meetings.mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, each component x as floor(256 x); vectors with a null or non-finite component have none."""
    double = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(double, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return embeddings.select("vec_id", F.when(finite, F.transform(double, lambda x: F.floor(x * 256))).alias("vector"))


def nearest_vectors_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors nearest to every fiftieth id, among all others."""
    vectors = quantised(read_table(spark, folder, "embeddings"))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5)
