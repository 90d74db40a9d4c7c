"""Aligns the tokens of two tokenizers over the same texts by products of sparse incidence matrices.

With A as the token-by-byte incidence matrix of the first tokenizer and B as that of the second, the
product A·Bᵀ holds the tokens that overlap. Tokens that overlaps connect form a group: it begins and
ends where tokens of both end. The product of the groups' incidence matrices then links every token of
a group with every token of the other side. Matrices are in compressed row form and multiplied row by row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripwise.llm.columns import list_array, slices
from tripwise.llm.packing import _encoding, default_tokenizer
from tripwise.llm.piece_vocabulary import default_model, spread
from tripwise.plans.workspace import run_folder, write_table
from tripwise.sources.tables import read_table

BLOCK_BYTES, SLICE_BYTES = 4 << 20, 1 << 19
ID_BITS = 32
LINKED = "doc_id long, block long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


@dataclass
class Csr:
    """A sparse matrix of counts: row i has ``values[starts[i]:starts[i + 1]]`` in the ``columns`` beside them."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, row: np.ndarray, column: np.ndarray, value: np.ndarray, rows: int) -> Csr:
        """From single entries; those of one place are added up."""
        width = int(column.max(initial=0)) + 1
        place = row * width + column
        if np.any(place[1:] < place[:-1]):
            order = np.argsort(place, kind="stable")
            place, value = place[order], value[order]
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])[: len(place)])
        value = np.add.reduceat(value, first) if len(first) else value
        row, column = np.divmod(place[first], width)
        return cls(np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))]), column, value)

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def times(self, other: Csr) -> Csr:
        """The matrix product: each row adds up the rows of ``other`` that its columns name."""
        starts, sizes = other.starts[self.columns], np.diff(other.starts)[self.columns]
        weights = np.repeat(self.values, sizes) * spread(other.values, starts, sizes)
        return Csr.of(np.repeat(self.rows(), sizes), spread(other.columns, starts, sizes), weights, len(self.starts) - 1)


def aligned_groups(lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of either side; both sides' tokens cover the same bytes end to end."""
    size = int(lengths_a.sum())
    every = np.arange(size + 1)
    bytes_of_a = Csr(np.concatenate([[0], np.cumsum(lengths_a)]), every[:-1], np.ones(size, np.int32))
    tokens_of_byte = Csr(every, np.repeat(np.arange(len(lengths_b)), lengths_b), np.ones(size, np.int32))
    overlap = bytes_of_a.times(tokens_of_byte)
    first, last = overlap.columns[overlap.starts[:-1]], overlap.columns[overlap.starts[1:] - 1]
    group_a = np.concatenate([[0], np.cumsum(first[1:] > last[:-1])])[: len(lengths_a)]
    group_b = np.zeros(len(lengths_b), np.int64)
    group_b[overlap.columns] = group_a[overlap.rows()]
    return group_a, group_b


def linked_ids(ids_a: np.ndarray, group_a: np.ndarray, ids_b: np.ndarray, group_b: np.ndarray, text_of_group: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per text: its linked id pairs (first id in the high bits), ascending, and how many token pairs each stands for."""
    owner = (text_of_group[group_a] << ID_BITS) | ids_a
    owners, row = np.unique(owner, return_inverse=True)
    groups_of_a = Csr.of(row, group_a, np.ones(len(row), np.int64), len(owners))
    ids_of_group = Csr.of(group_b, ids_b, np.ones(len(ids_b), np.int64), len(text_of_group))
    links = groups_of_a.times(ids_of_group)
    owner = owners[links.rows()]
    return owner >> ID_BITS, ((owner & ((1 << ID_BITS) - 1)) << ID_BITS) | links.columns, links.values


def written_groups(ids_a: np.ndarray, group_a: np.ndarray, ids_b: np.ndarray, group_b: np.ndarray, digits: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Groups as ``a1,a2|b1;a3|b2,b3;`` end to end as bytes, and where each ends. ``digits`` spells every id with one byte more."""
    at_a = np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)
    at_b = np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, side="right")
    ids = np.empty(len(ids_a) + len(ids_b), np.int64)
    ids[at_a], ids[at_b] = ids_a, ids_b
    after = np.full(len(ids), ord(","), np.uint8)
    ends_a, ends_b = (np.flatnonzero(np.diff(g, append=-1)) for g in (group_a, group_b))
    after[at_a[ends_a]], after[at_b[ends_b]] = ord("|"), ord(";")
    spelled, starts = digits
    sizes = np.diff(starts)[ids]
    text, ends = spread(spelled, starts[ids], sizes), np.cumsum(sizes)
    text[ends - 1] = after
    return text, ends[at_b[ends_b]]


class TokenizerPair:
    """A byte-level BPE file (side a) and a sentence piece model (side b), with the bytes of every id."""

    def __init__(self, tokenizer: str, model: bytes):
        self.a = _encoding(tokenizer)
        self.b = SentencePieceProcessor(model_proto=model)
        special = {self.a.encode_single_token(t) for t in self.a.special_tokens_set}
        bytes_a = [b"" if i in special else self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in table]) for table in (bytes_a, self.bytes_b))
        numbers = [f"{i},".encode() for i in range(max(len(bytes_a), len(self.bytes_b)))]
        self.digits = np.frombuffer(b"".join(numbers), np.uint8), np.concatenate([[0], np.cumsum([len(n) for n in numbers])])

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none if a side does not spell the text exactly."""
        if text:
            spaced = " " + text
            a, b = self.a.encode_to_numpy(spaced, disallowed_special=()).astype(np.int64), self.b.encode(text, num_threads=1)
            spelled = b"".join(map(self.bytes_b.__getitem__, b))
            # Byte-level tokens are cut from the text's own bytes, so only the other side can spell it differently.
            if spaced.encode() == spelled and self.sizes_a[a].sum() == len(spelled):
                return a, np.array(b, np.int64)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def links(self, texts: pa.Array) -> dict[str, pa.Array]:
        """The columns of linked texts, without id and block."""
        found = [self.tokens(t.as_py()) for t in texts]
        n_a, n_b = (np.array([len(x[side]) for x in found]) for side in (0, 1))
        ids_a, ids_b = (np.concatenate([x[side] for x in found]) for side in (0, 1))
        group_a, group_b = aligned_groups(self.sizes_a[ids_a], self.sizes_b[ids_b])
        text_of_group = np.repeat(np.arange(len(found)), n_a)[np.flatnonzero(np.diff(group_a, prepend=-1))]
        owner, pairs, times = linked_ids(ids_a, group_a, ids_b, group_b, text_of_group)
        groups = np.bincount(text_of_group, minlength=len(found))
        written, ends = written_groups(ids_a, group_a, ids_b, group_b, self.digits)
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(groups)])]
        each = np.bincount(owner, minlength=len(found))
        return {
            "n_a": pa.array(n_a),
            "n_b": pa.array(n_b),
            "n_groups": pa.array(groups),
            "n_links": pa.array(np.diff(np.concatenate([[0], np.cumsum(times)])[np.concatenate([[0], np.cumsum(each)])])),
            "groups_sha256": pa.array([sha256(written[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(bounds[:-1], bounds[1:])], pa.string()),
            "pairs": list_array(pairs, each, pa.int64()),
            "times": list_array(times, each, pa.int64()),
        }


@lru_cache(maxsize=1)
def _pair(tokenizer: str, model: bytes) -> TokenizerPair:
    return TokenizerPair(tokenizer, model)


def linked_texts(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """The groups and linked id pairs of each row of ``docs(doc_id, text)``; rows of a ``block`` hold some 4 MiB of text.

    ``pairs`` are distinct within a text, and ``times`` counts the token pairs that each stands for.
    """
    with open(tokenizer_file, encoding="utf-8") as a, open(model_file, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _pair(*files.value)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            done = 0
            for part in slices(batch["text"], BLOCK_BYTES):
                for texts in slices(part, SLICE_BYTES):
                    own = {"doc_id": batch["doc_id"].slice(done, len(texts)), "block": pa.array(np.full(len(texts), block))}
                    yield pa.RecordBatch.from_pydict(own | tokenizers.links(texts))
                    done += len(texts)
                block += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(link, LINKED)


def align_tokenizers(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """How two tokenizers' tokens align in each row of ``docs(doc_id, text)``, and how usual its links are.

    The count of an id pair is the number of rows that hold it linked. ``count_sum`` adds up the counts
    of a row's links, and ``n_best`` tells how many of them have the highest count of any pair with the
    same first id. Null and empty texts, and texts that either side spells differently, have zeros and an
    empty ``groups_sha256``. Other columns are left out.

    Counts are joined once per block of texts, not per text, so that common pairs are moved less often.
    """
    folder = run_folder(docs.sparkSession, "token-alignment")
    linked = write_table(linked_texts(docs, tokenizer_file, model_file), f"{folder}/linked")
    held = linked.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("rows"))
    held = write_table(held, f"{folder}/held")
    counts = held.groupBy("pair").agg(F.sum("rows").alias("count")).withColumn("a", F.shiftright("pair", ID_BITS))
    counts = write_table(counts, f"{folder}/counts")
    usual = counts.join(counts.groupBy("a").agg(F.max("count").alias("most")), "a")
    known = held.join(usual, "pair").select("block", "pair", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))

    def add_up(texts: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        pairs, times = (texts[c].combine_chunks() for c in ("pairs", "times"))
        at = np.searchsorted(known["pair"].to_numpy(), pairs.flatten().to_numpy())
        bounds = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy())])
        sums = [np.diff(np.concatenate([[0], np.cumsum(times.flatten().to_numpy() * known[c].to_numpy()[at])])[bounds]) for c in ("best", "count")]
        own = {c: texts[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
        return pa.table(own | {"n_best": sums[0], "count_sum": sums[1], "groups_sha256": texts["groups_sha256"]})

    summed = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return linked.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(add_up, summed)


def alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the sentence piece tokenizer align in every document."""
    return align_tokenizers(read_table(spark, folder, "documents").select("doc_id", "text"), default_tokenizer(), default_model())
