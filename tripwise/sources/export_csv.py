"""Raw CSV export files stored one line per row: encoding, header and clock checks, parsing.

A file is the rows of one ``file_id`` ordered by ``line_no``; line 0 is the
header. Everything here is a DataFrame job over those rows: per-file facts
(encoding, header) are small aggregates joined back on ``file_id``, and
each line is decoded and split by ``from_csv`` inside the JVM, so no file
is ever assembled in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.functions.columns import cast_epoch
from tripwise.schema import COLLECT, IDENTITY_TRANSPORT, RECEIVE, SIGNALS, VIN

# Tokens read as missing values, besides the empty field.
MISSING_TOKENS = ["NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan"]

# Columns the cleaning and windowing jobs need in every file.
REQUIRED = [VIN, RECEIVE, COLLECT, *SIGNALS]
# Known optional columns that pass through.
OPTIONAL = ["motorTemp", "brakeWearPct", "dtcCodes"]
DOUBLE_COLUMNS = [*SIGNALS, "motorTemp", "brakeWearPct"]
TEXT_COLUMNS = [VIN, "dtcCodes"]

SCAN_COLUMNS = ["file_id", "line_no", VIN, RECEIVE, COLLECT, *SIGNALS, "motorTemp", "dtcCodes", "clock_ok"]

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def enable_gbk(spark) -> None:
    """Spark 4 decodes only a few charsets unless Java's full set is enabled for the session."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def file_encodings(lines: DataFrame) -> DataFrame:
    """One row per file: name, 'utf-8' if every line is valid UTF-8 else 'gbk', BOM flag, line count."""
    valid = F.is_valid_utf8(F.col("raw").cast("string"))
    starts_bom = (F.col("line_no") == 0) & (F.substring("raw", 1, 3) == F.unhex(F.lit("EFBBBF")))
    return lines.groupBy("file_id").agg(
        F.min("file_name").alias("file_name"),
        F.when(F.bool_and(valid), F.lit("utf-8")).otherwise(F.lit("gbk")).alias("encoding"),
        F.bool_or(starts_bom).alias("bom"),
        F.count(F.lit(1)).alias("lines"),
    )


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Each line as text in its file's encoding, without a leading BOM or a trailing carriage return."""
    enable_gbk(lines.sparkSession)
    enc = file_encodings(lines).select("file_id", "encoding", "file_name")
    joined = lines.drop("file_name").join(enc, "file_id")
    text = F.when(F.col("encoding") == "utf-8", F.decode("raw", "UTF-8")).otherwise(F.decode("raw", "GBK"))
    text = F.regexp_replace(text, "^﻿", "")
    text = F.regexp_replace(text, "\r$", "")
    return joined.select("file_id", "file_name", "line_no", "encoding", text.alias("text"))


def _width(decoded: DataFrame) -> int:
    """An upper bound on fields per line over all headers (commas plus one)."""
    row = (
        decoded.filter(F.col("line_no") == 0)
        .agg(F.max(F.size(F.split("text", ","))).alias("w"))
        .collect()[0]
    )
    return max(int(row["w"] or 1), 1)


def split_fields(text: Column, width: int) -> Column:
    """A CSV line as an array of ``width`` text fields (double-quote quoting, doubled quotes inside)."""
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    parsed = F.from_csv(text, schema, {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "nullValue": ""})
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def header_names(text: Column, width: int) -> Column:
    """A header line's names; a blank name keeps its place as null, also at the end."""
    separators = F.regexp_replace(F.regexp_replace(text, '"[^"]*"', ""), "[^,]", "")
    return F.slice(split_fields(text, width), F.lit(1), F.length(separators) + 1)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their file's header: ``header`` and ``fields`` arrays per line."""
    decoded = decoded_lines(lines)
    width = _width(decoded)
    headers = decoded.filter(F.col("line_no") == 0).select("file_id", header_names(F.col("text"), width).alias("header"))
    data = decoded.filter(F.col("line_no") >= 1).select(
        "file_id", "file_name", "line_no", split_fields(F.col("text"), width).alias("fields")
    )
    return data.join(headers, "file_id", "left")


def field(name: str) -> Column:
    """The value under header ``name`` in this line, null if the header lacks it or it is a missing token."""
    pos = F.array_position(F.coalesce(F.col("header"), F.array().cast("array<string>")), F.lit(name))
    v = F.when(pos > 0, F.element_at("fields", pos.cast("int")))
    return F.when(~(v.isin(MISSING_TOKENS) | (v == "")), v)


def parse_clock(v: Column) -> Column:
    """A decimal number truncated to a long; anything else (text, exponent forms) is null."""
    return F.when(F.trim(v).rlike(_DECIMAL), cast_epoch(v))


def scan(lines: DataFrame, carried: list[str] = ()) -> DataFrame:
    """Typed telemetry rows of every data line, values taken by header name; ``carried`` columns stay text."""
    p = parsed_lines(lines)
    collect = parse_clock(field(COLLECT))
    return p.select(
        "file_id",
        "line_no",
        field(VIN).alias(VIN),
        parse_clock(field(RECEIVE)).alias(RECEIVE),
        collect.alias(COLLECT),
        *[field(c).try_cast("double").alias(c) for c in SIGNALS],
        field("motorTemp").try_cast("double").alias("motorTemp"),
        field("dtcCodes").alias("dtcCodes"),
        field("brakeWearPct").try_cast("double").alias("brakeWearPct"),
        collect.isNotNull().alias("clock_ok"),
        *[field(c).alias(c) for c in carried],
    )


def clock_check(scanned: DataFrame, encodings: DataFrame) -> DataFrame:
    """Files with at least one data line whose collection clock is missing or not a number."""
    bad = scanned.filter(~F.col("clock_ok")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("bad_lines"), F.min("line_no").cast("int").alias("first_bad_line")
    )
    return bad.join(encodings.select("file_id", "file_name"), "file_id").select(
        "file_id", "file_name", "bad_lines", "first_bad_line"
    )


def header_check(lines: DataFrame) -> DataFrame:
    """Per file: header width, required or dropped names it lacks, and unknown names it has."""
    decoded = decoded_lines(lines)
    width = _width(decoded)
    headers = decoded.filter(F.col("line_no") == 0).select("file_id", header_names(F.col("text"), width).alias("header"))
    expected = F.array(*[F.lit(c) for c in REQUIRED + IDENTITY_TRANSPORT])
    known = F.array(*[F.lit(c) for c in REQUIRED + IDENTITY_TRANSPORT + OPTIONAL])
    missing = F.array_sort(F.array_except(expected, F.col("header")))
    extra = F.array_sort(F.array_except(F.array_compact("header"), known))
    return headers.select(
        "file_id",
        F.size("header").cast("int").alias("columns"),
        missing.alias("missing"),
        extra.alias("extra"),
        (F.size(missing) == 0).alias("ok"),
    )


def accepted_files(scanned: DataFrame, lines: DataFrame, need_header: bool) -> DataFrame:
    """File ids a run may load: no bad clock, and (when asked) a header with every needed column."""
    files = lines.select("file_id").distinct()
    bad = scanned.filter(~F.col("clock_ok")).select("file_id").distinct()
    ok = files.join(bad, "file_id", "left_anti")
    if need_header:
        ok = ok.join(header_check(lines).filter(F.col("ok")).select("file_id"), "file_id")
    return ok
