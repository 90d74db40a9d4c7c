"""Token counts under a unigram vocabulary, without making the tokens.

A batch's distinct pre-tokens form a trie. The forward score of a node, the best
segmentation of the prefix it stands for, is worked out once and serves every
pre-token that begins so; a pre-token's count is read at its last node.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.columns import slices
from tripwise.llm.piece_vocabulary import ROOT, PieceVocabulary, default_model, load_vocabulary, pre_tokens
from tripwise.sources.tables import read_table


def terminal_counts(data: np.ndarray, bounds: np.ndarray, v: PieceVocabulary) -> np.ndarray:
    """Number of pieces of each pre-token's best segmentation; ties go to the longest last piece.

    The trie grows a level at a time. Besides its own score, a level carries the piece matches still
    under way: the state in the piece trie, the score and count where the match began, and its node.
    """
    sizes = np.diff(bounds)
    counts = np.zeros(len(sizes), np.int64)
    token, parent = np.arange(len(sizes)), np.zeros(len(sizes), np.int64)
    score, count = np.zeros(1), np.zeros(1, np.int64)
    begun, state, before, pieces = np.zeros(1, np.int64), np.full(1, ROOT), np.zeros(1), np.zeros(1, np.int64)
    depth = 0
    while len(token):
        letter = data[bounds[token] + depth]
        edges, node = np.unique(parent * 256 + letter, return_inverse=True)
        above, byte = edges >> 8, edges & 255
        # Each match under way goes on into every child of its node that the piece trie allows.
        children = np.searchsorted(above, np.arange(len(score) + 1))
        fan = np.diff(children)[begun]
        child = np.repeat(children[begun] - (np.cumsum(fan) - fan), fan) + np.arange(int(fan.sum()))
        onward = v.base[np.repeat(state, fan)] + byte[child]
        real = (v.check[onward] == np.repeat(state, fan)) & (v.base[np.repeat(state, fan)] > 0)
        begun, state = child[real], onward[real]
        before, pieces = np.repeat(before, fan)[real], np.repeat(pieces, fan)[real]
        # One id for a byte that no piece covers, at the cost of one penalty per character.
        fallback = score[above] + np.where((byte & 0xC0) == 0x80, 0.0, v.unknown)
        piece = v.piece[state]
        whole = piece >= 0
        to, reach, used = begun[whole], before[whole] + v.score[piece[whole]], pieces[whole] + 1
        best, fewest = fallback.copy(), count[above] + 1
        np.maximum.at(best, to, reach)
        won = np.flatnonzero(reach == best[to])[::-1]  # matches begun first are first: the longest piece is set last
        fewest[to[won]] = used[won]
        score, count = best, fewest
        fresh = np.arange(len(score))
        begun, state = np.concatenate([begun, fresh]), np.concatenate([state, np.full(len(score), ROOT)])
        before, pieces = np.concatenate([before, score]), np.concatenate([pieces, count])
        depth += 1
        ended = sizes[token] == depth
        counts[token[ended]] = count[node[ended]]
        token, parent = token[~ended], node[~ended]
    return counts


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Adds ``n_tokens``, the number of pieces of the whole ``text``; null and empty texts have none."""
    v = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    @F.arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        totals = [np.zeros(0, np.int64)]
        for part in slices(texts):
            pre = pre_tokens(part, v.value)
            each = terminal_counts(pre.data, pre.bounds, v.value)[pre.used]
            owner = np.repeat(np.arange(len(part)), pre.per_text)
            totals.append(np.bincount(owner, each, len(part)).astype(np.int64))
        return pa.array(np.concatenate(totals))

    return docs.withColumn("n_tokens", tokens("text"))


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of unigram tokens."""
    return count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), default_model()).select("doc_id", "n_tokens")
