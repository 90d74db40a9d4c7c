"""A piece vocabulary with log scores, as a double-array trie over UTF-8 bytes.

Pieces are stored with plain spaces where the file has the marker ``▁``, so a
marker that stands in a text itself matches no piece and is kept byte by byte.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tripwise.llm.columns import scramble, text_bytes

MARKER = "▁"
ROOT = 1
NO_PIECE_PENALTY = 10.0


@dataclass(frozen=True)
class PieceVocabulary:
    """``base``, ``check`` and ``piece`` are the trie: a byte c leads from node s to base[s] + c if check there is s.

    ``joined[x, y]`` tells whether any piece has byte y right after x; where none does, a text can be
    cut without changing its best segmentation. ``byte_id`` are the fallback pieces, ``spelling`` and
    ``spelled`` all pieces' bytes end to end and their bounds.
    """

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    unknown: float
    byte_id: np.ndarray
    joined: np.ndarray
    spelling: np.ndarray
    spelled: np.ndarray


def _longer(cells: np.ndarray, fill: int) -> np.ndarray:
    return np.concatenate([cells, np.full(len(cells), fill, np.int32)])


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lays out a trie of ``words``; ``piece`` holds a word's value at its last node and -1 elsewhere."""
    tree: dict = {}
    for word, value in words.items():
        node = tree
        for c in word:
            node = node.setdefault(c, {})
        node[-1] = value
    size = 1 << 16
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    check[:257] = 0  # so that every single child can go to the first free cell
    free, wide, queue = 257, 257, [(ROOT, tree)]
    for state, node in queue:
        piece[state] = node.get(-1, -1)
        codes = np.array([c for c in node if c >= 0], np.int64)
        if not len(codes):
            continue
        while check[free] >= 0:
            free += 1
        # Single children fill the gaps; nodes with more children only ever look further on.
        at = free - int(codes[0]) if len(codes) == 1 else wide
        if free + 1024 > len(check):
            base, check, piece = _longer(base, 0), _longer(check, -1), _longer(piece, -1)
        if len(codes) > 1:
            while True:
                if at + 1024 > len(check):
                    base, check, piece = _longer(base, 0), _longer(check, -1), _longer(piece, -1)
                fits = (check[at + np.arange(256)[:, None] + codes] < 0).all(axis=1)
                if fits.any():
                    at += int(fits.argmax())
                    break
                at += 256
            wide = max(wide, at - 64)
        base[state] = at
        check[at + codes] = state
        queue += [(at + c, node[c]) for c in codes.tolist()]
    return base, check, piece


def build_vocabulary(pieces: dict[str, tuple[int, float]], byte_ids: list[int]) -> PieceVocabulary:
    """A vocabulary from each piece's id and log score, and the 256 ids of the byte pieces."""
    words = {piece.replace(MARKER, " ").encode(): i for piece, (i, _) in pieces.items()}
    size = max([*words.values(), *byte_ids]) + 1
    score = np.full(size, -np.inf)
    for i, log_score in pieces.values():
        score[i] = log_score
    joined = np.zeros((256, 256), bool)
    spelled = [b""] * size
    for word, i in words.items():
        spelled[i] = word
        joined[list(word[:-1]), list(word[1:])] = True
    joined[:, 128:192] = True  # never inside a character
    for b, i in enumerate(byte_ids):
        spelled[i] = bytes([b])
    return PieceVocabulary(
        *double_array(words),
        score=score,
        unknown=min(s for _, s in pieces.values()) - NO_PIECE_PENALTY,
        byte_id=np.array(byte_ids),
        joined=joined,
        spelling=np.frombuffer(b"".join(spelled), np.uint8),
        spelled=np.concatenate([[0], np.cumsum([len(w) for w in spelled])]),
    )


@lru_cache(maxsize=2)
def load_vocabulary(model_file: str) -> PieceVocabulary:
    """The pieces of a SentencePiece model file.

    A unigram model's own scores are log probabilities. A merge-ranked (BPE) model has ranks instead
    (0, -1, -2, ...); its log scores follow Zipf's law, minus the log of the piece's place in the file.
    """
    model = SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    own = [model.get_score(i) for i in plain]
    ranks = all(score == round(score) for score in own)
    score = {i: -math.log(n + 2) if ranks else own[n] for n, i in enumerate(plain)}
    return build_vocabulary(
        {model.id_to_piece(i): (i, score[i]) for i in plain}, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    )


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass(frozen=True)
class PreTokens:
    """The distinct pre-tokens of a batch, end to end, and which of them each text consists of."""

    data: np.ndarray
    bounds: np.ndarray
    used: np.ndarray
    per_text: np.ndarray


def pre_tokens(texts: pa.Array, vocabulary: PieceVocabulary) -> PreTokens:
    """Cuts texts, each after a leading space, where no piece can reach across; equal cuts are kept once."""
    raw, starts = text_bytes(texts)
    sizes = np.diff(starts)
    filled = sizes > 0
    lengths = np.where(filled, sizes + 1, 0)  # a space before each text that is not empty
    opens = (np.cumsum(lengths) - lengths)[filled]
    data = np.full(int(lengths.sum()), 32, np.uint8)
    own = np.ones(len(data), bool)
    own[opens] = False
    data[own] = raw
    cut = np.ones(len(data), bool)
    cut[1:] = ~vocabulary.joined[data[:-1], data[1:]]
    cut[opens] = True
    begins = np.flatnonzero(cut)
    per_text = np.zeros(len(texts), np.int64)
    per_text[filled] = np.diff(np.searchsorted(begins, np.append(opens, len(data))))
    if not len(begins):
        return PreTokens(data, np.zeros(1, np.int64), begins, per_text)
    size = np.diff(np.append(begins, len(data)))
    place = np.arange(len(data)) - np.repeat(begins, size)
    powers = np.multiply.accumulate(np.full(int(size.max()), 0x100000001B3, np.uint64))
    keys = scramble(np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * powers[place], begins))
    _, first, used = np.unique(keys, return_index=True, return_inverse=True)
    return PreTokens(spread(data, begins[first], size[first]), np.concatenate([[0], np.cumsum(size[first])]), used, per_text)


def spread(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + size]`` end to end."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(int(ends[-1]) if len(ends) else 0)]
