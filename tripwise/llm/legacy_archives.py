"""Converts legacy ARC web archives to WARC, and reads WARC files back.

An ARC file says in its version block how its record lines are laid out. Each
record's declared length is followed; identifiers, timestamps, record types and
payload digests that WARC wants and ARC lacks are derived from the record. Of
equal payloads one stays a response and the others become revisits of it.
Where a file is damaged, reading goes on at the next record line, and the
bytes in between are kept as a record of their own.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.plans.workspace import run_folder, write_table

BATCH_BYTES = 8 << 20
RECORDS_PER_FILE = 5_000
# Fields of a record line by the version number in the version block.
LAYOUTS = {
    "1": ("url", "ip", "date", "mime", "length"),
    "2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
NO_DATE = "1970-01-01T00:00:00Z"
# Record type, media type and name of what stands between records where a file is damaged.
DAMAGED = {"record_type": "metadata", "mime": "application/octet-stream", "url": "urn:damaged-stretch"}
RECORD_TYPE = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("url", pa.string()),
        ("ip", pa.string()),
        ("date", pa.string()),
        ("mime", pa.string()),
        ("truncated", pa.bool_()),
        ("http_head", pa.binary()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.string()),
    ]
)
RECORD_COLUMNS = (
    "record_id string, record_type string, url string, ip string, date string, mime string, truncated boolean, "
    "http_head binary, payload binary, payload_bytes long, payload_digest string, refers_to string"
)


def open_archive(content: bytes) -> io.BufferedIOBase:
    """The archive's bytes as a stream, unpacked piece by piece if it is gzipped (in one member or many)."""
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def iso_date(digits: str) -> str:
    """An ARC date (14 digits, or 12 or 8 in older files) as WARC writes it; the epoch if it is none."""
    if not re.fullmatch(r"\d{8}(\d{4}(\d\d)?)?", digits):
        return NO_DATE
    d = digits.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP response, with its closing blank line, and its body."""
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def is_record_line(fields: list[str], layout: tuple[str, ...], lost: bool) -> bool:
    """Whether ``fields`` open a record. Once the place is ``lost``, they must also have the layout's number, a URL and a date."""
    if len(fields) < 5 or not re.fullmatch("[0-9]+", fields[-1]):
        return False
    if not lost:
        return True
    named = LAYOUTS["1"] if fields[0].startswith("filedesc:") else layout
    return len(fields) == len(named) and ":" in fields[0] and iso_date(fields[2]) != NO_DATE


def arc_record(name: str, position: int, payload: bytes, **fields) -> dict:
    """A record as ``RECORD_TYPE`` has it; its identifier follows from its place in the file."""
    return {
        "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{position}')}",
        "ip": None,
        "date": NO_DATE,
        "truncated": False,
        "http_head": b"",
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": payload_digest(payload),
        "refers_to": None,
    } | fields


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file.

    A version block may stand anywhere and holds from there on; before the first, lines are read as
    version 1. Blank lines between records are skipped. A record that ends early is marked as
    truncated. After a wrong length or a damaged line, lines are skipped up to the next record line,
    and returned as one ``metadata`` record.
    """
    stream, layout, at = open_archive(content), LAYOUTS["1"], 0
    skipped: list[bytes] = []
    while line := stream.readline():
        position, at = at, at + len(line)
        fields = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        if fields == [""] and not skipped:
            continue
        if not is_record_line(fields, layout, bool(skipped)):
            skipped.append(line)
            continue
        if skipped:
            lost = b"".join(skipped)
            yield arc_record(name, position - len(lost), lost, **DAMAGED)
            skipped = []
        length = int(fields[-1])
        block = stream.read(length)
        at += len(block)
        if fields[0].startswith("filedesc:"):
            layout = LAYOUTS.get(block[:1].decode("ascii", "replace"), LAYOUTS["1"])
            named = dict(zip(LAYOUTS["1"], fields))
            kind, head, payload = "warcinfo", b"", block
        else:
            named = dict(zip(layout, fields))
            http = block.startswith(b"HTTP/")
            kind = "response" if http else "resource"
            head, payload = split_http(block) if http else (b"", block)
        yield arc_record(
            name,
            position,
            payload,
            record_type=kind,
            url=named["url"],
            ip=named["ip"],
            date=iso_date(named["date"]),
            mime=named["mime"],
            truncated=len(block) < length,
            http_head=head,
        )
    if skipped:
        lost = b"".join(skipped)
        yield arc_record(name, at - len(lost), lost, **DAMAGED)


def warc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of one WARC file; payload length and digest of a response are taken from the payload read."""
    stream = open_archive(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.strip().lower()] = value.strip()
        length = int(fields.get("content-length", 0))
        block = stream.read(length)
        kind = fields.get("warc-type")
        head, payload = split_http(block) if kind in ("response", "revisit") else (b"", block)
        revisit = kind == "revisit"
        yield {
            "record_id": fields.get("warc-record-id", "").strip("<>"),
            "record_type": kind,
            "url": fields.get("warc-target-uri"),
            "ip": fields.get("warc-ip-address"),
            "date": fields.get("warc-date"),
            "mime": fields.get("content-type"),
            "truncated": "warc-truncated" in fields or len(block) < length,
            "http_head": head,
            "payload": None if revisit else payload,
            "payload_bytes": None if revisit else len(payload),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(payload),
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        }


def _parsed(archives: DataFrame, parse, with_payload: bool) -> DataFrame:
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                for record in parse(path.as_py(), content.as_py() or b""):
                    if not with_payload:
                        record["payload"] = None
                    rows.append(record)
                    held += len(record["payload"] or b"") + 500
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_TYPE)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_TYPE)

    return archives.select("path", "content").mapInArrow(records, RECORD_COLUMNS)


def read_arc(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of ``archives(path, content)``, one row per ARC file as Spark's ``binaryFile`` source gives them."""
    return _parsed(archives, arc_records, with_payload)


def read_warc(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    return _parsed(archives, warc_records, with_payload)


def http_field(name: str) -> Column:
    """The value of a field of the record's HTTP head, or null."""
    value = F.regexp_extract(F.col("http_head").cast("string"), rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def with_revisits(archives: DataFrame, first_by: Column, least_bytes: int = 0) -> DataFrame:
    """The records of ARC ``archives``; of responses with equal payloads, all but the first by ``first_by`` are revisits.

    Payloads under ``least_bytes`` always stay responses. The digests that occur more than once are
    found without moving payloads, and stored: the planner broadcasts them only while they are few.
    """
    able = (F.col("record_type") == "response") & (F.col("payload_bytes") >= least_bytes)
    repeated = (
        read_arc(archives, with_payload=False)
        .filter(able)
        .groupBy(F.col("payload_digest").alias("digest"))
        .agg(F.count("*").alias("n"), F.min(F.struct(first_by.isNull().alias("last"), first_by.alias("order"), "record_id", "date", "url")).alias("first"))
        .filter("n > 1")
        .select("digest", F.col("first.record_id").alias("first_id"), F.col("first.date").alias("first_date"), F.col("first.url").alias("first_url"))
    )
    repeated = write_table(repeated, f"{run_folder(archives.sparkSession, 'archives')}/repeated")
    revisit = able & (F.col("first_id") != F.col("record_id"))
    joined = read_arc(archives).join(repeated, F.col("payload_digest") == F.col("digest"), "left")
    return joined.withColumns(
        {"record_type": F.when(revisit, "revisit").otherwise(F.col("record_type")), "refers_to": F.when(revisit, F.col("first_id"))}
    ).drop("digest", "first_id")


def _field(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_warc(records: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Writes gzipped WARC 1.1 files of at most ``records_per_file`` records.

    The text writer puts the two line ends that close a record between records, and bytes as they are.
    """
    kind = F.col("record_type")
    revisit, info = kind == "revisit", kind == "warcinfo"
    block = F.concat(F.col("http_head"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    mime = F.when(info, "application/warc-fields").when(kind.isin("resource", "metadata"), F.col("mime")).otherwise("application/http; msgtype=response")
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", kind),
        _field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        _field("WARC-Date", F.col("date")),
        _field("WARC-Target-URI", F.when(~info, F.col("url"))),
        _field("WARC-IP-Address", F.when(~info, F.col("ip"))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _field("WARC-Truncated", F.when(F.col("truncated"), F.lit("length"))),
        _field("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _field("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        _field("WARC-Refers-To-Target-URI", F.when(revisit, F.col("first_url"))),
        _field("WARC-Refers-To-Date", F.when(revisit, F.col("first_date"))),
        _field("Content-Type", mime),
        _field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    text = records.select(F.concat(head, block.cast("string")).alias("value"))
    text.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def convert_archives(archives: DataFrame, first_by: Column, least_bytes: int = 0) -> DataFrame:
    """Converts ARC ``archives(path, content)`` to WARC files in the shared folder and returns those as ``(path, content)``."""
    path = f"{run_folder(archives.sparkSession, 'archives')}/warc"
    write_warc(with_revisits(archives, first_by, least_bytes), path)
    return open_archives(archives.sparkSession, path)


def open_archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def archive_index(archives: DataFrame, label: Column) -> DataFrame:
    """Per response or revisit of WARC ``archives``: ``label``, payload size and digest, type, and the label it refers to.

    A revisit has the size of the response it refers to.
    """
    records = read_warc(archives, with_payload=False).filter("record_type IN ('response', 'revisit')")
    records = records.select("record_id", "record_type", "payload_bytes", "payload_digest", "refers_to", "url", "date", label.alias("label"))
    stored = write_table(records, f"{run_folder(archives.sparkSession, 'archives')}/index")
    first = stored.filter("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("label").alias("first_label"), F.col("payload_bytes").alias("first_bytes")
    )
    return stored.join(first, "refers_to", "left").select(
        "label",
        F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("first_label").alias("refers_to"),
        "url",
        "date",
    )
