"""A Merkle manifest of a document table, with a digest per document, per source and for the whole.

Each parent hashes up to three children. While it is built, a copy of the hash state is kept before
each child's slot. To fold a changed child into the root, hashing resumes from the copy before its
slot: only the new digest and the siblings to its right are hashed again, never those to its left.

Trees are cut into blocks of ``3 ** levels`` nodes, each built in one task. A block's top is a
node of the next, smaller table of nodes; once every source has one node left, these are the leaves of
the tree above. Siblings on the way to the root are then handed down, once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripwise.plans.workspace import run_folder, write_table

FAN = 3
BLOCK_LEVELS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ABOVE = "array<struct<slot: int, run: array<string>>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: ``-`` for a null field, else its length in UTF-8 bytes, a colon and the value."""
    values = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in values]), 256)


class Parent:
    """A digest over a run of children, and the hash states kept before each of them."""

    def __init__(self, run: list[bytes]):
        state, self.run, self.before = sha256(), run, []
        for child in run:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def replaced(self, slot: int, child: bytes) -> bytes:
        """The digest with another child in ``slot``."""
        state = self.before[slot].copy()
        state.update(child)
        for right in self.run[slot + 1 :]:
            state.update(right)
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> list[bytes]:
        return self.run[:slot] + self.run[slot + 1 :]


class Block:
    """The subtree of ``levels`` levels over neighbouring nodes; one over all ``nodes`` of its tree ends at the last parent."""

    def __init__(self, digests: list[bytes], nodes: int, levels: int):
        whole = nodes <= FAN**levels
        self.levels: list[list[Parent]] = []
        while len(digests) > 1 if whole else len(self.levels) < levels:
            self.levels.append([Parent(digests[i : i + FAN]) for i in range(0, len(digests), FAN)])
            digests = [p.digest for p in self.levels[-1]]
        self.top = digests[0]

    def way_up(self, place: int) -> Iterator[tuple[Parent, int]]:
        """The parents of a node from the lowest up, each with the slot that leads to it."""
        for level in self.levels:
            place, slot = divmod(place, FAN)
            yield level[place], slot


def _block_of(nodes: pa.Table, levels: int) -> tuple[pa.Table, Block]:
    nodes = nodes.sort_by("place")
    return nodes, Block([d.encode() for d in nodes["digest"].to_pylist()], nodes["nodes"][0].as_py(), levels)


def _blocked(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FAN**levels))


def _placed(rows: DataFrame, folder: str, *order: str) -> DataFrame:
    """Stores ``rows(tree, ...)`` with each row's 0-based ``place`` in its tree and the tree's number of ``nodes``.

    Rows are sorted in ranges, so that a tree of any size is spread over many tasks.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    stored = write_table(dealt.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")), folder)
    ranges = stored.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        "tree", "range", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(Window.partitionBy("tree")).alias("nodes")
    )
    return stored.join(starts, ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift")).drop("range", "at", "shift")


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """One node per block of ``nodes(tree, place, nodes, digest)``: the next table of nodes."""

    def top(block: pa.Table) -> pa.Table:
        nodes, built = _block_of(block, levels)
        row = {"tree": nodes["tree"][0], "place": nodes["block"][0], "nodes": -(-nodes["nodes"][0].as_py() // FAN**levels), "digest": built.top.decode()}
        return pa.table({k: pa.array([v.as_py() if isinstance(v, pa.Scalar) else v]) for k, v in row.items()})

    return _blocked(nodes.select("tree", "place", "nodes", "digest"), levels).groupBy("tree", "block").applyInArrow(top, "tree string, place long, nodes long, digest string")


def _ways_up(nodes: DataFrame, folder: str, levels: int) -> DataFrame:
    """``(tree, place, top, above)`` per node of ``nodes(tree, place, nodes, digest)``: its tree's digest and the runs that lead there."""
    if nodes.filter("nodes > 1").isEmpty():
        return nodes.select("tree", "place", F.col("digest").alias("top"), F.array().cast(ABOVE).alias("above"))
    tops = write_table(_tops(nodes, levels), f"{folder}-up")
    further = _ways_up(tops, f"{folder}-up", levels).withColumnRenamed("place", "block")

    def ways(block: pa.Table, further: pa.Table) -> pa.Table:
        nodes, built = _block_of(block, levels)
        rest = further["above"][0].as_py()
        above = [[{"slot": slot, "run": [d.decode() for d in parent.run]} for parent, slot in built.way_up(i)] + rest for i in range(len(nodes))]
        top = pa.array([further["top"][0].as_py()] * len(nodes), pa.string())
        kind = pa.list_(pa.struct([("slot", pa.int32()), ("run", pa.list_(pa.string()))]))
        return pa.table({"tree": nodes["tree"], "place": nodes["place"], "top": top, "above": pa.array(above, kind)})

    grouped = _blocked(nodes, levels).groupBy("tree", "block").cogroup(further.groupBy("tree", "block"))
    return write_table(grouped.applyInArrow(ways, f"tree string, place long, top string, above {ABOVE}"), f"{folder}-ways")


def checked_documents(docs: DataFrame, received: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Checks the texts in column ``received`` of ``docs`` against a manifest of its documents.

    The manifest covers ``doc_id, source, lang, n_chars, text``. Leaves stand in order of ``doc_id``
    (null first, equal ids by digest) within their source, and sources in byte order (null first).
    Returns per row ``doc_id``, its ``leaf``, its source's ``subroot``, the ``root``, ``proof_sha256``
    over its siblings up to the root, ``folded_root`` with the received text in the leaf's place, and
    ``verified``: whether that is the root. An empty table has no rows and no root.
    """
    folder = run_folder(docs.sparkSession, "manifest")
    others = [F.col(c) for c in FIELDS[:-1]]
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),  # null sorts before every name
        F.col("doc_id").cast("long").alias("doc_id"),
        record_digest(*others, F.col("text")).alias("digest"),
        record_digest(*others, F.col(received)).alias("received"),
    )
    leaves = write_table(_placed(write_table(leaves, f"{folder}/digests"), f"{folder}/sorted", "doc_id", "digest", "received"), f"{folder}/leaves")
    blocks = write_table(_tops(leaves, levels), f"{folder}/blocks")
    to_subroot = _ways_up(blocks, f"{folder}/blocks", levels).withColumnRenamed("top", "subroot")
    subroots = to_subroot.filter("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), F.col("subroot").alias("digest"))
    subroots = write_table(_placed(subroots, f"{folder}/sources-sorted", "source_tree"), f"{folder}/sources")
    to_root = _ways_up(subroots, f"{folder}/sources", levels).select("place", F.col("top").alias("root"), F.col("above").alias("last"))
    to_root = subroots.select("place", F.col("source_tree").alias("tree")).join(to_root, "place").drop("place")
    further = to_subroot.join(to_root, "tree").select("tree", F.col("place").alias("block"), "subroot", "root", F.concat("above", "last").alias("above"))

    def check(block: pa.Table, further: pa.Table) -> pa.Table:
        nodes, built = _block_of(block, levels)
        way = further.to_pylist()[0]
        shared = [(Parent([d.encode() for d in step["run"]]), step["slot"]) for step in way["above"]]
        proofs, folded = [], []
        for i, digest in enumerate(nodes["received"].to_pylist()):
            digest, proof = digest.encode(), sha256()
            for parent, slot in (*built.way_up(i), *shared):
                digest = parent.replaced(slot, digest)
                for sibling in parent.siblings(slot):
                    proof.update(sibling)
            proofs.append(proof.hexdigest())
            folded.append(digest.decode())
        same = {c: pa.array([way[c]] * len(nodes), pa.string()) for c in ("subroot", "root")}
        return pa.table({"doc_id": nodes["doc_id"], "leaf": nodes["digest"], **same, "proof_sha256": proofs, "folded_root": folded})

    grouped = _blocked(leaves, levels).groupBy("tree", "block").cogroup(further.groupBy("tree", "block"))
    checked = grouped.applyInArrow(check, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
