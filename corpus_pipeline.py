"""Builds packed training sequences from a folder of documents.

Poor documents go first, then lines that documents share, then all but one of
each group of near duplicates; what is left is tokenised and packed. Each
stage's result is stored and read again as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.llm import line_dedup, near_duplicates, packing, quality
from tripwise.plans.workspace import run_folder, write_table
from tripwise.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return line_dedup.without_shared_lines(docs)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.one_of_each_class(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.packed_sequences(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", keep_one_near_duplicate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies every stage to the folder's documents and returns the packed sequences' pieces."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
