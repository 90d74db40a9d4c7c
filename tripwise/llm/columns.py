"""Helpers shared by the text operators: texts as byte arrays, and rows carried past an operator."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CARRIED = "carried_columns"
TEXTS_PER_SLICE = 1 << 15  # text numbers must fit into the 16 bits that shingles leave for them


def carry(df: DataFrame, *used: str) -> DataFrame:
    """The columns an operator uses, and every other one packed into a single struct.

    However the other columns are named, they cannot clash with names inside the operator.
    """
    others = [F.col(f"`{c}`").alias(c) for c in df.columns if c not in used]
    return df.select(*used, F.struct(*others, F.lit(0).alias("carried")).alias(CARRIED))


def unpack(df: DataFrame, columns: list[str], used: tuple[str, ...]) -> DataFrame:
    """The original columns in their order, after ``carry`` and an operator."""
    return df.select(*[F.col(c) if c in used else F.col(CARRIED).getField(c).alias(c) for c in columns])


def text_key(text: Column | str) -> Column:
    """A 64-bit key of a text; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def slices(column: pa.Array, most_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """Runs of at most ``TEXTS_PER_SLICE`` whole texts and ``most_bytes`` together; a longer text comes alone."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, min(start + TEXTS_PER_SLICE, int(np.searchsorted(ends, before + most_bytes, side="right"))))
        yield column.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as UTF-8 bytes, and where each begins, with the end of the last."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    joined = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return joined, bounds - bounds[0]


def list_array(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from its values end to end and the length of each list."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values (the SplitMix64 finaliser), uniform for distinct inputs."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x
