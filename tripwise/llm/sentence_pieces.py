"""SentencePiece encoding and decoding of whole texts: unigram Viterbi over a double-array trie."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.columns import list_array, slices
from tripwise.llm.piece_vocabulary import ROOT, PieceVocabulary, default_model, load_vocabulary, pre_tokens, spread
from tripwise.sources.tables import read_table


def _matches(data: np.ndarray, ends: np.ndarray, v: PieceVocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and id of every piece found in ``data``; ``ends`` is where the pre-token of each byte ends."""
    start = np.arange(len(data))
    state = np.full(len(data), ROOT)
    found, depth = [], 0
    while len(start):
        onward = v.base[state] + data[start + depth]
        real = (v.check[onward] == state) & (v.base[state] > 0)
        start, state = start[real], onward[real]
        depth += 1
        piece = v.piece[state]
        whole = piece >= 0
        found.append((start[whole], start[whole] + depth, piece[whole]))
        inside = start + depth < ends[start]
        start, state = start[inside], state[inside]
    return tuple(np.concatenate(parts) for parts in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def best_pieces(data: np.ndarray, bounds: np.ndarray, v: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the best segmentation of each pre-token, end to end, and how many ids each has.

    The best score up to a byte is settled for all pre-tokens together, byte by byte. A character
    that no piece covers costs the unknown penalty once and becomes one id per byte. Of equally good
    ways to reach a byte, that with the longest last piece wins.
    """
    sizes = np.diff(bounds)
    token = np.repeat(np.arange(len(sizes)), sizes)
    start, end, piece = _matches(data, bounds[1:][token], v)
    every = np.arange(len(data))
    # Shorter pieces come first here and stay so below, so the longest of equals is set last.
    start, end = np.concatenate([every, start]), np.concatenate([every + 1, end])
    score = np.concatenate([np.where((data & 0xC0) == 0x80, 0.0, v.unknown), v.score[piece]])
    piece = np.concatenate([v.byte_id[data], piece])
    # Node p + token stands before byte p: every pre-token has one node more than bytes.
    source, target = start + token[start], end + token[start]
    depth = end - bounds[token[start]]
    order = np.argsort(depth.astype(np.uint16) if sizes.max(initial=0) < 65536 else depth, kind="stable")
    source, target, score, piece, depth = source[order], target[order], score[order], piece[order], depth[order]
    best = np.full(len(data) + len(sizes), -np.inf)
    best[bounds[:-1] + np.arange(len(sizes))] = 0.0
    came, by = np.zeros(len(best), np.int64), np.zeros(len(best), np.int64)
    steps = np.searchsorted(depth, np.arange(1, int(sizes.max(initial=0)) + 2))
    for low, high in zip(steps[:-1], steps[1:]):
        reach = best[source[low:high]] + score[low:high]
        to = target[low:high]
        np.maximum.at(best, to, reach)
        won = low + np.flatnonzero(reach == best[to])
        came[target[won]], by[target[won]] = source[won], piece[won]
    at, first = bounds[1:] + np.arange(len(sizes)), bounds[:-1] + np.arange(len(sizes))
    walked, owner, active = [], [], np.arange(len(sizes))
    while len(active):
        walked.append(by[at])
        owner.append(active)
        at = came[at]
        open_ = at > first[active]
        at, active = at[open_], active[open_]
    if not walked:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ids, owner = np.concatenate(walked)[::-1], np.concatenate(owner)[::-1]
    return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))


def encode(texts: pa.Array, v: PieceVocabulary) -> pa.Array:
    """The ids of each text. Short runs of texts at a time, as the search holds many numbers for each byte."""
    parts = []
    for part in slices(texts, 1 << 20):
        pre = pre_tokens(part, v)
        ids, sizes = best_pieces(pre.data, pre.bounds, v)
        each = sizes[pre.used]
        tokens = spread(ids, (np.cumsum(sizes) - sizes)[pre.used], each)
        owner = np.repeat(np.arange(len(part)), pre.per_text)
        parts.append(list_array(tokens.astype(np.int32), np.bincount(owner, each, len(part)).astype(np.int64), pa.int32()))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def decode(ids: pa.Array, v: PieceVocabulary, most_ids: int = 1 << 18) -> pa.Array:
    """The texts that ids spell, without the leading space that encoding adds; null ids spell an empty text.

    Rows of at most ``most_ids`` ids together are spelled at a time; a longer one comes alone.
    """
    ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))
    parts, start = [pa.array([], pa.string())], 0
    while start < len(ids):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_ids, side="right")))
        parts.append(_spell(ids.slice(start, stop - start), v))
        start = stop
    return pa.concat_arrays(parts)


def _spell(ids: pa.Array, v: PieceVocabulary) -> pa.Array:
    ids = ids.fill_null([]) if ids.null_count else ids
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())]).astype(np.int64)
    sizes = v.spelled[flat + 1] - v.spelled[flat]
    letters = spread(v.spelling, v.spelled[flat], sizes)
    reach = np.concatenate([[0], np.cumsum(sizes)])[ends]
    own = np.ones(len(letters), bool)
    own[reach[:-1][np.diff(reach) > 0]] = False
    kept = np.concatenate([[0], np.cumsum(own)])[reach].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(kept), pa.py_buffer(letters[own].tobytes())).cast(pa.string())


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Adds ``ids``, the pieces of ``text``. Null and empty texts have no pieces; no text is cut short."""
    v = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return encode(texts, v.value)

    return docs.withColumn("ids", ids("text"))


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """Adds ``decoded``, the text that ``ids`` spell: exactly the encoded text, whatever it holds."""
    v = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    @F.arrow_udf("string")
    def texts(ids: pa.Array) -> pa.Array:
        return decode(ids, v.value)

    return encoded.withColumn("decoded", texts("ids"))


def sentence_piece_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, and whether they decode to its very text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, default_model()), default_model())
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "ids", F.size("ids").alias("n_pieces"), exact.alias("exact"))
