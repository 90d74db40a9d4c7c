"""Near-duplicate documents: DartMinHash signatures, banded joining, exact checks, connected classes.

Texts that share a band lie in one bucket. In a small bucket every pair is
checked. In a larger one each text first proposes the text whose signature
agrees most with its own; the best few proposals are checked exactly, and the
links join most of a large group into one class. In the buckets that still have
several classes, every pair of texts of different classes is then compared,
block by block, and only links that join classes are written out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.columns import carry, list_array, scramble, slices, text_key, unpack
from tripwise.llm.components import connected_components
from tripwise.llm.dart_minhash import band_keys, signatures
from tripwise.llm.piece_vocabulary import spread
from tripwise.llm.shingles import shingle_hashes
from tripwise.plans.workspace import run_folder, write_table
from tripwise.sources.tables import read_table


@dataclass(frozen=True)
class NearDuplicates:
    """``bands`` of ``rows`` coordinates: two texts at similarity s share a band with chance 1 - (1 - s^rows)^bands.

    The default misses about 1 pair in 10,000 at similarity 0.8.
    """

    words: int = 5
    similarity: float = 0.8
    bands: int = 24
    rows: int = 5
    small_bucket: int = 8
    cell_texts: int = 256
    first_checks: int = 4
    block_shingles: int = 1 << 20


def _sketch(params: NearDuplicates):
    """Band keys, and the signature cut to 8 bits a coordinate."""
    k = params.bands * params.rows

    @F.arrow_udf("struct<bands: array<bigint>, signature: binary>")
    def sketch(texts: pa.Array) -> pa.Array:
        bands, short = [pa.array([], pa.list_(pa.int64()))], []
        for part in slices(texts, 1 << 20):
            owner, element, count = shingle_hashes(part, params.words)
            # A repeated shingle weighs at most a quarter more, so texts with equal shingle sets stay near.
            signature = signatures(owner, element, 1.25 - 0.25 / count, len(part), k)
            filled = np.bincount(owner, minlength=len(part)) > 0
            bands.append(list_array(band_keys(signature, params.rows)[filled].ravel(), filled * params.bands, pa.int64()))
            short += [row.tobytes() for row in scramble(signature).astype(np.uint8)]
        return pa.StructArray.from_arrays([pa.concat_arrays(bands), pa.array(short, pa.binary())], ["bands", "signature"])

    return sketch


def _shingles(words: int):
    @F.arrow_udf("array<int>")
    def shingles(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts):
            owner, element, _ = shingle_hashes(part, words)
            short = (element & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
            parts.append(list_array(short, np.bincount(owner, minlength=len(part)), pa.int32()))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return shingles


def _verified(pairs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose exact Jaccard similarity over distinct shingles is high enough."""
    a = shingles.select(F.col("text_key").alias("a"), F.col("shingles").alias("of_a"))
    b = shingles.select(F.col("text_key").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(a, "a")
        .join(b, "b")
        .select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("both"))
        .filter(F.col("common") >= similarity * (F.col("both") - F.col("common")))
        .select("a", "b")
    )


def _proposals(large: DataFrame, params: NearDuplicates) -> DataFrame:
    """Pairs of texts that look nearest, at most ``first_checks`` a text, from ``large(text_key, signature, buckets)``.

    A bucket is dealt out over cells of about ``cell_texts`` texts, so that one of any size is no task's
    alone. A text has many buckets, and meets others in each. Of the texts that are near beyond doubt
    the one with the smallest key is taken: links then meet in few texts, and components are found in
    few passes.
    """
    k = params.bands * params.rows
    chance = (params.similarity * (1 - params.similarity) / k) ** 0.5
    least = params.similarity - 4 * chance
    enough = int((params.similarity + 2 * chance) * k)

    def nearest(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("text_key")
        keys = cell["text_key"].to_numpy()
        signature = np.frombuffer(b"".join(cell["signature"]), np.uint8).reshape(len(cell), k)
        agree = np.zeros((len(cell), len(cell)), np.int16)
        for column in signature.T:
            agree += column[:, None] == column
        agree = np.minimum(agree, enough)
        np.fill_diagonal(agree, -1)
        best = agree.argmax(axis=1)  # the first of equals, so the smallest key
        most = agree[np.arange(len(cell)), best]
        good = most >= least * k
        return pd.DataFrame({"one": keys[good], "other": keys[best[good]], "apart": k - most[good]})

    cells = F.ceil(F.col("texts") / params.cell_texts)
    dealt = large.select("text_key", "signature", F.inline("buckets")).withColumn(
        "cell", F.pmod(F.xxhash64("text_key", "bucket"), cells)
    )
    found = dealt.groupBy("bucket", "cell").applyInPandas(nearest, "one long, other long, apart int")
    ranked = F.sort_array(F.collect_set(F.struct("apart", "other")))
    found = found.groupBy("one").agg(F.slice(ranked, 1, params.first_checks).alias("best")).select("one", F.inline("best"))
    return found.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"))


def _all_links(large: DataFrame, shingles: DataFrame, params: NearDuplicates) -> DataFrame:
    """Links between near texts that share a bucket of ``large``, enough to join every two classes with a near pair.

    A bucket is cut into blocks of about ``block_shingles`` shingles, and the texts outside its largest
    class into blocks of askers. Each block meets each block of askers in a cell of its own, so a task
    holds two blocks however large the bucket is, and a few strangers in a large class stay cheap.
    A cell compares all its pairs, but writes only links that join two of its classes not joined yet,
    so that what it writes is never more than the texts it holds.
    """

    def links(cell: pa.Table) -> pa.Table:
        keys, joined, home, asks = (cell[c].to_numpy() for c in ("text_key", "class", "home", "asks"))
        sizes = pc.list_value_length(cell["shingles"]).to_numpy().astype(np.int64)
        element = pc.list_flatten(cell["shingles"]).to_numpy()
        owner = np.repeat(np.arange(len(keys)), sizes)
        ends = np.cumsum(sizes)
        held, holder = element[home[owner]], owner[home[owner]]
        order = np.argsort(held)
        held, holder = held[order], holder[order]
        joined = np.unique(joined, return_inverse=True)[1]
        one, other = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i in np.flatnonzero(asks):
            own = element[ends[i] - sizes[i] : ends[i]]
            first = np.searchsorted(held, own)
            common = np.bincount(spread(holder, first, np.searchsorted(held, own, "right") - first), minlength=len(keys))
            near = (common > 0) & (common >= params.similarity * (sizes[i] + sizes - common)) & (joined != joined[i])
            if near.any():
                reached, first = np.unique(joined[near], return_index=True)
                other.append(keys[near][first])
                one.append(np.full(len(reached), keys[i]))
                joined[np.isin(joined, reached)] = joined[i]
        one, other = np.concatenate(one), np.concatenate(other)
        return pa.table({"a": np.minimum(one, other), "b": np.maximum(one, other)})

    sizes = shingles.select("text_key", F.size("shingles").alias("size"))
    members = large.join(sizes, "text_key").select("text_key", "class", "size", F.inline("buckets"))
    of_class = members.groupBy("bucket", "class").agg(F.sum("size").alias("size"))
    of_bucket = of_class.groupBy("bucket").agg(F.sum("size").alias("all"), F.max(F.struct("size", "class")).alias("most"))
    blocks = of_bucket.select(
        "bucket",
        F.col("most.class").alias("largest"),
        F.ceil(F.col("all") / params.block_shingles).alias("blocks"),
        F.ceil((F.col("all") - F.col("most.size")) / params.block_shingles).alias("askers"),
    )
    number = F.xxhash64("text_key", "bucket")
    dealt = members.join(blocks, "bucket").select(
        "text_key",
        "class",
        "bucket",
        F.pmod(number, "blocks").alias("own_block"),
        F.when(F.col("class") != F.col("largest"), F.pmod(number, "askers")).alias("own_askers"),
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1).alias("blocks"),
        F.sequence(F.lit(0).cast("long"), F.col("askers") - 1).alias("askers"),
    )
    at_home = F.transform("askers", lambda x: F.struct(F.col("own_block").alias("block"), x.alias("asking")))
    visits = F.transform("blocks", lambda x: F.struct(x.alias("block"), F.col("own_askers").alias("asking")))
    cells = F.when(F.col("own_askers").isNull(), at_home).otherwise(F.array_union(at_home, visits))
    met = dealt.select("text_key", "class", "bucket", "own_block", "own_askers", F.inline(cells)).select(
        "text_key",
        "class",
        "bucket",
        "block",
        "asking",
        (F.col("block") == F.col("own_block")).alias("home"),
        F.coalesce(F.col("asking") == F.col("own_askers"), F.lit(False)).alias("asks"),
    )
    return met.join(shingles, "text_key").groupBy("bucket", "block", "asking").applyInArrow(links, "a long, b long")


def _shingles_of(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The shingles of each text of ``wanted(text_key, first_id)``, read from one of the documents that have it."""
    texts = docs.select(F.col("doc_id").alias("own_id"), "text", text_key("text").alias("own_key"))
    same = F.col("first_id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key"))
    return wanted.join(texts, same).select("text_key", _shingles(words)("text").alias("shingles")).dropDuplicates(["text_key"])


def _by_text(members: DataFrame) -> DataFrame:
    """One row per text with its buckets, at most one per band."""
    return members.groupBy("text_key").agg(F.collect_list(F.struct("bucket", "texts")).alias("buckets"))


def _still_mixed(large: DataFrame, classes: DataFrame) -> DataFrame:
    """``large`` with new classes, less the buckets whose texts are all of one class."""
    classed = large.drop("class").join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
    classed = classed.withColumn("class", F.coalesce("component", "text_key"))
    members = classed.select("text_key", "class", F.inline("buckets"))
    mixed = members.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    return _by_text(members.join(mixed, "bucket", "left_semi")).join(classed.select("text_key", "class", "signature"), "text_key")


def _joined(links: DataFrame, classes: DataFrame | None) -> DataFrame:
    """``classes`` after ``links`` joined some of them."""
    if classes is not None:
        links = links.union(classes.filter("node != component").select("node", "component"))
    return connected_components(links)


def _classes(docs: DataFrame, texts: DataFrame, folder: str, params: NearDuplicates) -> DataFrame | None:
    """``(node, component)`` of every text that is near another; None if there is none."""
    members = texts.select("text_key", F.explode(F.array_distinct("bands")).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("texts")).filter("texts > 1")
    buckets = write_table(members.join(shared, "bucket"), f"{folder}/buckets")
    if buckets.isEmpty():
        return None
    wanted = texts.select("text_key", "first_id").join(buckets, "text_key", "left_semi")
    shingles = write_table(_shingles_of(docs, wanted, params.words), f"{folder}/shingles")
    small = buckets.filter(F.col("texts") <= params.small_bucket)
    pairs = (
        small.select("bucket", F.col("text_key").alias("a"))
        .join(small.select("bucket", F.col("text_key").alias("b")), "bucket")
        .filter("a < b")
        .select("a", "b")
    )
    large = _by_text(buckets.filter(F.col("texts") > params.small_bucket)).join(texts.select("text_key", "signature"), "text_key")
    large = write_table(large.withColumn("class", F.col("text_key")), f"{folder}/large")
    pairs = _proposals(large, params).union(pairs).distinct()
    links = write_table(_verified(pairs, shingles, params.similarity), f"{folder}/links")
    classes = None
    if not links.isEmpty():
        classes = _joined(links, None)
        large = write_table(_still_mixed(large, classes), f"{folder}/mixed")
    if not large.isEmpty():
        links = write_table(_all_links(large, shingles, params), f"{folder}/links-of-mixed")
        if not links.isEmpty():
            classes = _joined(links, classes)
    return classes


def classify_texts(docs: DataFrame, params: NearDuplicates = NearDuplicates()) -> DataFrame:
    """``(text_key, class_key, class_id, class_size, keeper_key)`` for every distinct text of ``docs(doc_id, text)``.

    ``class_id`` is the smallest ``doc_id`` of the class and ``keeper_key`` the text it has.
    """
    folder = run_folder(docs.sparkSession, "near-duplicates")
    sketched = docs.select("doc_id", text_key("text").alias("text_key"), _sketch(params)("text").alias("sketch"))
    distinct = sketched.groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("sketch").alias("sketch")
    )
    texts = write_table(distinct.select("text_key", "first_id", "copies", "sketch.*"), f"{folder}/texts")
    classes = _classes(docs, texts, folder, params)
    classed = texts.select("text_key", "first_id", "copies")
    if classes is None:
        classed = classed.withColumn("class_key", F.col("text_key"))
    else:
        classed = classed.join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
        classed = classed.withColumn("class_key", F.coalesce("component", "text_key")).drop("component")
    heads = classed.groupBy("class_key").agg(
        F.min("first_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min_by("text_key", F.struct(F.col("first_id").isNull(), "first_id", "text_key")).alias("keeper_key"),
    )
    return write_table(classed.join(heads, "class_key").drop("first_id", "copies"), f"{folder}/classes")


def near_duplicate_classes(docs: DataFrame, params: NearDuplicates = NearDuplicates()) -> DataFrame:
    """``(doc_id, class_id, class_size)`` per row of ``docs(doc_id, text)``: equal and near-equal texts share a class.

    ``class_id`` is the class's smallest ``doc_id`` (null if no row of it has one). Null texts count
    as empty and are copies of each other; texts without words are only ever copies. Texts of fewer
    than five words are near only if their words are the same.
    """
    classes = classify_texts(docs, params)
    return (
        docs.select("doc_id", text_key("text").alias("text_key"))
        .join(classes, "text_key")
        .select("doc_id", "class_id", "class_size")
    )


def one_of_each_class(docs: DataFrame, params: NearDuplicates = NearDuplicates()) -> DataFrame:
    """``docs`` with one row of each near-duplicate class, that with the smallest ``doc_id``."""
    used = ("doc_id", "text")
    classes = classify_texts(docs.select(*used), params)
    keepers = classes.filter("text_key = keeper_key").select(F.col("text_key").alias("keep_key"), F.col("class_id").alias("keep_id"))
    rows = carry(docs, *used).withColumn("own_key", text_key("text"))
    kept = rows.join(keepers, F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("own_key") == F.col("keep_key")))
    return unpack(kept.dropDuplicates(["doc_id", "own_key"]), docs.columns, used)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the near-duplicate class it belongs to."""
    return near_duplicate_classes(read_table(spark, folder, "documents").select("doc_id", "text"))
