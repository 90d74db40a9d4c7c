"""Similarity digests of whole texts from their least probable features.

Every 64-byte window gets the Shannon entropy of its bytes. Windows far from the
entropy usual in prose are rare, and rare windows say most about a text. Those
that are rarest in their surroundings are hashed into a chain of Bloom filters;
two digests are alike as far as their filters share more bits than chance gives.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType
from pyspark.sql.window import Window

from tripwise.llm.columns import scramble, slices, text_bytes, text_key
from tripwise.plans.workspace import run_folder, write_table
from tripwise.sources.tables import read_table

WINDOW = 64
GAP = 2 * WINDOW
USUAL_ENTROPY = 3.8  # bits a byte in windows of prose
LEAST_ENTROPY = 1.0  # below it a window is padding or one run of a character
POPULAR = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5
NEIGHBOUR_ROWS = 512
FAR = np.int64(2**62)


def window_entropy(data: np.ndarray) -> np.ndarray:
    """Entropy in bits of each window of 64 bytes, from exact running sums of count * log(count)."""
    ahead, behind = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = (data[:-lag] == data[lag:]).view(np.uint8)
        ahead[:-lag] += same
        behind[lag:] += same
    counts = np.arange(WINDOW + 1)
    term = np.round(counts * np.log2(np.maximum(counts, 1)) * 2**20).astype(np.int64)
    grows = np.append(np.diff(term), 0)
    leaves = -grows[ahead[:-WINDOW]]
    enters = grows[behind[WINDOW:]]
    first = term[np.bincount(data[:WINDOW], minlength=256)].sum()
    return 6 - np.concatenate([[first], first + np.cumsum(leaves + enters)]) / 2**20 / WINDOW


def select_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each selected feature, in order of place; repeats in a text count once.

    A window is selected if it is the rarest of at least 16 of the runs of 64 neighbours it lies in.
    A text shorter than a window is one feature.
    """
    sizes = np.diff(bounds)
    starts = np.cumsum(np.append(GAP, sizes + GAP))[:-1]
    spaced = np.zeros(int(sizes.sum()) + GAP * (len(sizes) + 1), np.uint8)
    spaced[np.arange(len(data)) + np.repeat(starts - bounds[:-1], sizes)] = data
    entropy = window_entropy(spaced)
    windows = np.where(sizes > 0, np.maximum(sizes - WINDOW + 1, 1), 0)
    owner = np.repeat(np.arange(len(sizes)), windows)
    at = np.arange(len(owner)) + np.repeat(starts - (np.cumsum(windows) - windows), windows)
    usual = np.round(np.abs(entropy[at] - USUAL_ENTROPY) * 100).astype(np.int64)
    rank = np.where(entropy[at] < LEAST_ENTROPY, 1000, 1000 - usual)
    rarest = np.full(len(spaced), FAR)
    rarest[at] = (rank << 32) | at
    for step in (1, 2, 4, 8, 16, 32):
        rarest = np.minimum(rarest[:-step], rarest[step:])
    rarest = rarest[rarest < FAR] & 0xFFFFFFFF
    place, times = np.unique(rarest, return_counts=True)
    place = place[times >= POPULAR]
    text = np.searchsorted(starts, place, side="right") - 1
    bytes_at = np.lib.stride_tricks.sliding_window_view(spaced, WINDOW)[place]
    words = np.ascontiguousarray(bytes_at).view("<u8").reshape(len(place), WINDOW // 8)
    key = np.zeros(len(place), np.uint64)
    for j in range(WINDOW // 8):
        key = scramble(key + words[:, j] + np.uint64(j + 1))
    order = np.lexsort((place, key, text))
    again = np.zeros(len(order), bool)
    again[1:] = (text[order][1:] == text[order][:-1]) & (key[order][1:] == key[order][:-1])
    kept = np.sort(order[~again])
    return text[kept], key[kept]


def digests(texts: pa.Array) -> list[str]:
    """Base64 of each text's Bloom filters, 256 bytes each; an empty text has none."""
    found = []
    for part in slices(texts, 1 << 20):
        data, bounds = text_bytes(part)
        text, key = select_features(data, bounds)
        features = np.bincount(text, minlength=len(part))
        filters = -(-features // FILTER_FEATURES)
        first = np.cumsum(filters) - filters
        nth = np.arange(len(text)) - (np.cumsum(features) - features)[text]
        bits = np.zeros((int(filters.sum()), FILTER_BITS), bool)
        for i in range(BITS_PER_FEATURE):
            bits[first[text] + nth // FILTER_FEATURES, ((key >> np.uint64(11 * i)) % FILTER_BITS).astype(np.int64)] = True
        packed = np.packbits(bits, axis=1)
        found += [base64.b64encode(packed[a : a + n].tobytes()).decode() for a, n in zip(first, filters)]
    return found


def _filters(digest: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(digest or ""), "<u8").reshape(-1, FILTER_BITS // 64)


def likeness(a: str | None, b: str | None) -> float:
    """0 for digests that share no more bits than chance gives, 1 for equal ones.

    Each filter of the shorter digest is held against its best match in the other. Two empty
    digests are alike, an empty and a full one are not.
    """
    if a == b:
        return 1.0
    few, many = sorted((_filters(a), _filters(b)), key=len)
    if not len(few):
        return 1.0 if not len(many) else 0.0
    total = 0.0
    set_many = np.bitwise_count(many).sum(axis=1, dtype=np.int64)
    for one in few:
        own = int(np.bitwise_count(one).sum(dtype=np.int64))
        common = np.bitwise_count(many & one).sum(axis=1, dtype=np.int64)
        chance, most = own * set_many / FILTER_BITS, np.minimum(own, set_many)
        total += float(np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1).max())
    return total / len(few)


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The digest of each whole text; null counts as empty."""
    return pa.array(digests(texts), pa.string())


@F.arrow_udf(DoubleType())
def fingerprint_likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([likeness(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())


def with_next_text(docs: DataFrame) -> DataFrame:
    """Adds ``next_text`` and ``next_fingerprint`` of the next row by descending ``doc_id``; the first follows the last.

    ``docs`` has ``doc_id, text, fingerprint``. Rows are dealt out by ranges of ids, each with a guest:
    the first row of the range below. So texts are shuffled once and no order of all rows is needed.
    Rows without an id come last; rows with equal ids are ordered by their text's hash.
    """
    spark = docs.sparkSession
    low, high, rows = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    width = max(1, ((high or 0) - (low or 0) + 1) * NEIGHBOUR_ROWS // max(rows, 1))
    ranged = docs.withColumn("range", F.coalesce(F.floor((F.col("doc_id") - (low or 0)) / width), F.lit(-1)))
    ranges = ranged.groupBy("range").agg(F.max("doc_id").alias("head"))
    down = Window.orderBy(F.desc("range"))  # over one short row per range
    lowest = F.min("range").over(down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    guests = ranges.select("head", F.col("range").alias("own"), F.coalesce(F.lag("range").over(down), lowest).alias("host"))
    guests = write_table(guests, f"{run_folder(spark, 'fingerprints')}/guests")
    visiting = (
        ranged.join(guests, (F.col("range") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("head")))
        .select("doc_id", "text", "fingerprint", F.col("host").alias("range"), F.lit(1).alias("guest"))
    )
    both = ranged.select("doc_id", "text", "fingerprint", "range", F.lit(0).alias("guest")).union(visiting)
    order = Window.partitionBy("range").orderBy("guest", F.desc_nulls_last("doc_id"), text_key("text"))
    return (
        both.withColumns({"next_text": F.lead("text").over(order), "next_fingerprint": F.lead("fingerprint").over(order)})
        .filter("guest = 0")
        .drop("guest", "range")
    )


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, held against that of an edited copy and that of the next document.

    The edit replaces the second half of the text by as much of the next document's beginning.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next_text(docs.withColumn("fingerprint", fingerprint("text")))
    chars = F.char_length("text")
    half = F.floor(chars / 2).cast("int")
    edited = F.concat(F.expr("substring(text, 1, char_length(text) - int(floor(char_length(text) / 2)))"), F.substring("next_text", F.lit(1), half))
    compared = pairs.select("doc_id", "fingerprint", "next_fingerprint", chars.cast("long").alias("n_chars"), edited.alias("edited"))
    compared = compared.withColumn("edited_fingerprint", fingerprint("edited"))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        fingerprint_likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprint_likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
