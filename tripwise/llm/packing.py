"""Packs tokenised documents into sequences of a fixed length by minimum bin slack.

Only the number of pieces of each length decides a packing, so the search runs
on that histogram (at most one row per token count). For each sequence it takes
the longest piece left and the fullest combination of others beside it, found by
subset sums in a bitset. One combination serves as many sequences as the
histogram allows. Spark then ranks the pieces of each length and deals them out.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripwise.plans.workspace import run_folder, write_table
from tripwise.sources.tables import read_table

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
BLOCK_ROWS = 20_000
# The split pattern and byte spelling of byte-level BPE vocabularies in JSON form.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level BPE file of the tokenizers library, several times as fast."""
    spec = json.loads(vocabulary)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Pieces of at most ``length`` tokens of ``docs(doc_id, text)``, each document ending with the id ``end``.

    Returns ``doc_id, piece, start, length, token_ids``; ``token_ids`` holds little-endian unsigned
    32-bit ids. Only longer documents are cut, into full pieces after a first one that holds the
    rest. A null text is empty: one piece with ``end`` alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<binary>")
    def pieces(texts: pa.Array) -> pa.Array:
        encoding = _encoding(vocabulary.value)
        found, sizes = [], []
        for text in texts:
            ids = np.array([*encoding.encode(text.as_py() or "", allowed_special="all"), end], "<u4")
            cuts = range(len(ids) % length or length, len(ids), length)
            parts = np.split(ids, cuts) if len(ids) > length else [ids]
            found += [p.tobytes() for p in parts]
            sizes.append(len(parts))
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found, pa.binary()))

    # The outer form: the plain one filters on the pieces first, and so would tokenise every text twice.
    cut = docs.select("doc_id", pieces("text").alias("pieces")).select(
        "doc_id", (F.octet_length(F.col("pieces")[0]) / 4).cast("long").alias("first"), F.posexplode_outer("pieces").alias("piece", "token_ids")
    )
    start = F.when(F.col("piece") == 0, F.lit(0)).otherwise(F.col("first") + (F.col("piece") - 1) * length)
    size = (F.octet_length("token_ids") / 4).cast("long")
    return cut.select("doc_id", "piece", start.cast("long").alias("start"), size.alias("length"), "token_ids")


def fullest(lengths: dict[int, int], room: int) -> list[int]:
    """The combination of available lengths with the largest sum up to ``room``.

    ``reached`` is a bitset of the sums that the lengths seen so far can make; it is kept after
    each one, to read the combination back.
    """
    reached, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted((n for n, count in lengths.items() if count and n <= room), reverse=True):
        count, times = min(lengths[length], room // length), 1
        while count and not reached >> room:
            times = min(times, count)
            steps.append((reached, length, times))
            reached |= (reached << (length * times)) & within
            count, times = count - times, times * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, []
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * times
            total -= length * times
    return chosen


def plan_sequences(histogram: dict[int, int], room: int) -> list[tuple[list[int], int]]:
    """Combinations of piece lengths, each with the number of sequences it fills; together they use every piece."""
    left, plan = dict(histogram), []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = [longest, *fullest(left, room - longest)]
        left[longest] += 1
        times = min(left[n] // chosen.count(n) for n in set(chosen))
        plan.append((chosen, times))
        for n in set(chosen):
            left[n] -= times * chosen.count(n)
            if not left[n]:
                del left[n]
    return plan


def _slots(plan: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Per combination and length in it: length, first and last rank served, pieces a sequence, first sequence, offset."""
    taken: dict[int, int] = {}
    rows, first = [], 0
    for chosen, times in plan:
        offset = 0
        for length in sorted(set(chosen), reverse=True):
            each, start = chosen.count(length), taken.get(length, 0)
            rows.append((length, start, start + each * times, each, first, offset))
            taken[length] = start + each * times
            offset += each * length
        first += times
    return rows


def pack(pieces: DataFrame, room: int = SEQUENCE_LENGTH) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to stored ``pieces(doc_id, piece, length, ...)``; sequences have no gaps.

    Pieces longer than ``room`` are refused. Pieces of one length are ranked in blocks of hashed
    rows, so that a common length is never sorted in one task.
    """
    spark = pieces.sparkSession
    longest, rows = pieces.agg(F.max("length"), F.count("*")).first()
    if (longest or 0) > room:
        raise ValueError(f"a piece of {longest} tokens does not fit {room}")
    blocks = rows // BLOCK_ROWS + 64
    blocked = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    counts = write_table(blocked.groupBy("length", "block").agg(F.count("*").alias("n")), f"{run_folder(spark, 'packing')}/counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(
        _slots(plan_sequences(histogram, room)),
        "slot_length long, low long, high long, each long, first_sequence long, first_offset long",
    )
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "block").orderBy("doc_id", "piece"))
    ranked = blocked.withColumn("within", within).join(starts, ["length", "block"]).withColumn("rank", F.col("before") + F.col("within") - 1)
    # At most a few combinations per length up to the sequence length: a fixed bound on what is broadcast.
    dealt = ranked.join(
        F.broadcast(slots), (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    )
    turn = F.col("rank") - F.col("low")
    return dealt.select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(turn / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + (turn % F.col("each")) * F.col("length")).cast("long").alias("offset"),
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Every piece of ``docs(doc_id, text)`` with its tokens and its place in a training sequence."""
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer_file or default_tokenizer())
    return pack(write_table(pieces, f"{run_folder(docs.sparkSession, 'packing')}/pieces"))


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its tokens instead of the tokens."""
    pieces = token_pieces(read_table(spark, folder, "documents").select("doc_id", "text"), default_tokenizer())
    summed = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    packed = pack(write_table(summed, f"{run_folder(spark, 'packing')}/pieces"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
