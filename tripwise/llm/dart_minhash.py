"""DartMinHash: signatures of weighted sets whose agreement estimates their weighted Jaccard similarity.

Each element owns a strip as wide as its weight. Hashed darts fall on the
strip, unit cell by unit cell, as a Poisson process of rank; each dart also
names one signature coordinate, and the earliest dart per coordinate is kept.
Cells depend on the element alone, so two sets sharing an element share its
darts. Ranks are searched only as far as filling every coordinate needs.
"""

from __future__ import annotations

import math

import numpy as np

from tripwise.llm.columns import scramble

EMPTY = np.uint64(2**64 - 1)
FRACTION_BITS = 40
# Upper bounds, in 64-bit hash units, of 0, 1, 2, ... darts in a cell with one expected.
DARTS_IN_CELL = np.array(
    [int(sum(math.exp(-1) / math.factorial(i) for i in range(n + 1)) * 2**63) * 2 for n in range(16)], np.uint64
)


def _earliest(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, reach: np.ndarray, sets: int, k: int) -> np.ndarray:
    """Earliest dart per set and coordinate among ranks below ``reach`` of the set."""
    signature = np.full(sets * k, EMPTY)
    columns = np.ceil(weight).astype(np.int64)
    cells = columns * np.ceil(reach[owner]).astype(np.int64)
    row = np.repeat(np.arange(len(owner)), cells)
    number = np.arange(len(row)) - np.repeat(np.cumsum(cells) - cells, cells)
    column, rank = number % columns[row], number // columns[row]
    cell = scramble(element[row] + scramble((column.astype(np.uint64) << np.uint64(32)) | rank.astype(np.uint64)))
    darts = np.searchsorted(DARTS_IN_CELL, scramble(cell ^ np.uint64(1)), side="right")
    at = np.repeat(np.arange(len(row)), darts)
    nth = np.arange(len(at)) - np.repeat(np.cumsum(darts) - darts, darts)
    dart = scramble(cell[at] + (nth.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    place = scramble(dart ^ np.uint64(2))
    moment = dart >> np.uint64(64 - FRACTION_BITS)
    source = row[at]
    across = column[at] + (place >> np.uint64(32)).astype(np.float64) / 2**32
    hit = (across < weight[source]) & (rank[at] + moment.astype(np.float64) / 2**FRACTION_BITS < reach[owner[source]])
    when = (rank[at][hit].astype(np.uint64) << np.uint64(FRACTION_BITS)) | moment[hit]
    coordinate = (place[hit] & np.uint64(0xFFFFFFFF)) % np.uint64(k)
    np.minimum.at(signature, owner[source[hit]] * k + coordinate.astype(np.int64), when)
    return signature.reshape(sets, k)


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, sets: int, k: int) -> np.ndarray:
    """Signatures, one row of ``k`` values per set, of sets given as (set number, element hash, weight).

    ``owner`` is in order. A set without elements keeps ``EMPTY`` in every coordinate.
    """
    total = np.bincount(owner, weight, minlength=sets)
    reach = np.divide(k * (math.log(k) + 3), total, out=np.zeros(sets), where=total > 0)
    found = _earliest(owner, element, weight, reach, sets, k)
    while True:
        short = (found == EMPTY).any(axis=1) & (total > 0)
        if not short.any():
            return found
        reach = np.where(short, reach * 2, 0.0)
        again = short[owner]
        number = np.cumsum(short) - 1
        found[short] = _earliest(number[owner[again]], element[again], weight[again], reach[short], int(short.sum()), k)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per set and band of ``rows`` coordinates."""
    sets, k = signature.shape
    keys = np.zeros((sets, k // rows), np.uint64)
    for j in range(rows):
        keys = scramble(keys + signature[:, j::rows][:, : k // rows])
    return scramble(keys + np.arange(k // rows, dtype=np.uint64)).view(np.int64)
