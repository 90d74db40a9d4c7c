"""Jobs over raw CSV export files: checks, parsing, the file-by-file cleaning run and ingest."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators.series import SeriesOrder, fill_backward_forward
from tripwise.plans.workspace import exists, run_folder, write_table
from tripwise.schema import COLLECT, IDENTITY_TRANSPORT, RECEIVE, SIGNALS, VIN
from tripwise.sources import export_csv as X
from tripwise.sources import tables
from tripwise.sources.sinks import write_csv

# Later than any arrival clock: rows without one come last in their file.
NO_ARRIVAL = (1 << 43) - 1
CLEAN_EXPORT_COLUMNS = ["file_id", "line_no", VIN, COLLECT, *SIGNALS, "motorTemp", "dtcCodes"]
INGEST_COLUMNS = ["file_id", "line_no", VIN, RECEIVE, COLLECT, *SIGNALS, "motorTemp", "dtcCodes", "brakeWearPct"]

# One row per export file that a load has judged.
VERDICTS = "file_id long, file_name string, lines long, bad_lines long, first_bad_line int, missing_columns array<string>, state string, load string"


def csv_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Each export file's text encoding (UTF-8 unless a line is not valid UTF-8, then GBK) and BOM."""
    return X.file_encodings(tables.export_lines(spark, folder))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed telemetry rows from every data line of every export file, by header name."""
    return X.scan(tables.export_lines(spark, folder)).select(*X.SCAN_COLUMNS)


def csv_clock_check(spark: SparkSession, folder: str) -> DataFrame:
    """Files a run must refuse because a collection clock is missing or not a number; written as a quarantine list."""
    lines = tables.export_lines(spark, folder)
    refused = X.clock_check(X.scan(lines), X.file_encodings(lines))
    return write_table(refused, f"{run_folder(spark, 'csv_clock_check')}/quarantine")


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's header against the needed and the dropped columns."""
    return X.header_check(tables.export_lines(spark, folder))


def clean_export_rows(lines: DataFrame) -> DataFrame:
    """Accepted files' rows, each file filled backward then forward in arrival order."""
    scanned = X.scan(lines)
    ok = X.accepted_files(scanned, lines, need_header=True)
    rows = scanned.join(ok, "file_id").withColumn(RECEIVE, F.coalesce(RECEIVE, F.lit(NO_ARRIVAL)))
    order = SeriesOrder(keys=("file_id",), clock=RECEIVE, tiebreak=("line_no",))
    fill = [c for c in CLEAN_EXPORT_COLUMNS if c not in ("file_id", "line_no")]
    return fill_backward_forward(rows.select(*CLEAN_EXPORT_COLUMNS, RECEIVE), order, fill).select(
        *CLEAN_EXPORT_COLUMNS
    )


def refused_files(lines: DataFrame) -> DataFrame:
    """Files that a cleaning run leaves out: a bad clock, or a header that lacks a needed column."""
    ok = X.accepted_files(X.scan(lines), lines, need_header=True)
    return lines.select("file_id", "file_name").distinct().join(ok, "file_id", "left_anti")


def csv_cleaning_run(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning run file by file; refused files are listed in a quarantine table, clean rows written as CSV."""
    lines = tables.export_lines(spark, folder)
    run = run_folder(spark, "csv_cleaning_run")
    refused_files(lines).write.parquet(f"{run}/quarantine")
    clean = clean_export_rows(lines)
    write_csv(clean, f"{run}/clean_csv")
    return clean


def judged_files(lines: DataFrame, scanned: DataFrame) -> DataFrame:
    """One row per file: whether it is ``loaded`` or ``refused``, its bad clocks and the columns its header lacks.

    A bad clock refuses the whole file. Missing columns are only listed: they are null in its rows.
    """
    bad = X.clock_check(scanned, X.file_encodings(lines)).drop("file_name")
    headers = X.header_check(lines).select("file_id", F.col("missing").alias("missing_columns"))
    files = lines.groupBy("file_id").agg(F.min("file_name").alias("file_name"), F.count(F.lit(1)).alias("lines"))
    state = F.when(F.col("bad_lines").isNull(), "loaded").otherwise("refused")
    return files.join(bad, "file_id", "left").join(headers, "file_id", "left").withColumn("state", state)


def load_files(lines: DataFrame, rows_path: str, files_path: str) -> None:
    """Writes the rows of accepted files in the telemetry layout, and the verdict on every file.

    Repeated lines count once. The verdicts are written last: a file without one was not loaded.
    """
    lines = lines.dropDuplicates(["file_id", "line_no"])
    scanned = X.scan(lines, IDENTITY_TRANSPORT)
    verdicts = judged_files(lines, scanned)
    accepted = verdicts.filter("state = 'loaded'").select("file_id")
    scanned.join(accepted, "file_id").select(*INGEST_COLUMNS, *IDENTITY_TRANSPORT).write.mode("overwrite").parquet(rows_path)
    verdicts.write.mode("overwrite").parquet(files_path)


def new_files(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """The lines of files on which ``target`` has no verdict yet."""
    if not exists(spark, f"{target}/files"):
        return lines
    return lines.join(spark.read.schema(VERDICTS).parquet(f"{target}/files").select("file_id"), "file_id", "left_anti")


def ingest(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Loads the files of ``lines`` that ``target`` has not seen yet and returns all rows loaded so far.

    ``target`` holds the loaded rows in ``telemetry`` and one verdict per file in ``files``, refused
    files included. Each call writes a load of its own, so that a call that stopped midway can be repeated.
    """
    load = f"load={uuid.uuid4().hex[:12]}"
    load_files(new_files(spark, lines, target), f"{target}/staged/{load}", f"{target}/files/{load}")
    return loaded_rows(spark, target)


def loaded_rows(spark: SparkSession, target: str) -> DataFrame:
    """The rows of every load that ended with its verdicts."""
    loads = spark.read.schema(VERDICTS).parquet(f"{target}/files").select("load").distinct()
    return spark.read.parquet(f"{target}/staged").join(loads, "load", "left_semi").drop("load")


def ingest_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Loads accepted export files into a telemetry-layout table, once per file, and lists the refused ones."""
    return ingest(spark, tables.export_lines(spark, folder), run_folder(spark, "ingest_export_files")).select(*INGEST_COLUMNS)
