"""Drops lines that several documents share, all but in one of them.

Lines are exploded, keyed by a 128-bit hash of their normalised form, and
counted by distinct document. Only line keys and positions are shuffled for
that; each document's lines are shuffled once, to be joined again by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.columns import carry, text_key, unpack
from tripwise.plans.workspace import run_folder, write_table
from tripwise.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def normalised(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """Drops every line whose key at least ``min_documents`` documents hold, except in the smallest ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``; other columns pass through. The result has the kept
    lines as ``text``, and ``n_lines`` (before dropping) and ``n_dropped``. Keys shorter than
    ``min_chars`` code points never count. A null text is an empty one, and an empty text is one
    empty line. Rows with one ``doc_id`` are one document; rows without an id are one document
    that sorts last. A document whose lines all go keeps an empty text.
    """
    lines = (
        docs.select("doc_id", text_key("text").alias("row_key"), F.posexplode(split_lines(F.col("text"))).alias("pos", "line"))
        .select("doc_id", "row_key", "pos", normalised(F.col("line")).alias("key"))
        .filter(F.char_length("key") >= min_chars)
        .select("doc_id", "row_key", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("line"), "key").alias("h2"))
    )
    shared = (
        lines.groupBy("h1", "h2", "doc_id")
        .agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("keeper"))
        .filter(F.col("documents") >= min_documents)
        .select("h1", "h2", "keeper")
    )
    # Stored, so that the join below shuffles both sides afresh and can split a very common line.
    shared = write_table(shared, f"{run_folder(docs.sparkSession, 'line-dedup')}/shared")
    dropped = (
        lines.join(shared, ["h1", "h2"])
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("dropped_id"), F.col("row_key").alias("dropped_key"))
        .agg(F.collect_set("pos").alias("dropped"))
    )
    # The lines are split below the join: above it, the split would run again for each line picked.
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(*others, text_key("text").alias("row_key"), split_lines(F.col("text")).alias("lines"))
    joined = rows.join(
        dropped, F.col("doc_id").eqNullSafe(F.col("dropped_id")) & (F.col("row_key") == F.col("dropped_key")), "left"
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    text = F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.col("lines")[i]), "\n")
    )
    return joined.select(
        *[text.alias("text") if c == "text" else F.col(c) for c in docs.columns],
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """Documents with the same columns, their texts without lines that an earlier document has."""
    used = ("doc_id", "text")
    return unpack(drop_shared_lines(carry(docs, *used)), docs.columns, used)


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them went, and a digest of the kept text."""
    kept = drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
