"""Readers for the stored tables of a data folder (one Parquet file or directory per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tripwise.functions.columns import nan_to_null


def table_path(folder: str, name: str) -> str:
    path = os.path.join(folder, f"{name}.parquet")
    return path if os.path.exists(path) or "://" in folder else os.path.join(folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def nulls_for_nan(df: DataFrame) -> DataFrame:
    """Turns every floating NaN into null, so averages and maxima skip it like a missing value."""
    return df.select(
        *[
            nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry rows as stored, with NaN read as null."""
    return nulls_for_nan(read_table(spark, folder, "telemetry"))


def vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vehicles")


def label_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "label_sheets")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")
