"""Export-file parsing on made-up files: encodings, BOM, quoting, missing tokens and bad clocks."""

from pyspark.sql import functions as F

from tripwise.operators.cleaning import clean_telemetry
from tripwise.plans.exports import clean_export_rows, ingest
from tripwise.schema import COLLECT, RECEIVE
from tripwise.sources import export_csv as X
from tripwise.sources import tables

HEADER = "vin,receiveTime,collectTime,vehicleSpeed,dtcCodes,extraCol"


def _lines(spark, files):
    rows = []
    for fid, (name, lines) in enumerate(files, start=1):
        for i, line in enumerate(lines):
            rows.append((fid, name, i, line))
    return spark.createDataFrame(rows, "file_id long, file_name string, line_no int, raw binary")


def test_scan_reads_both_encodings_by_header_name(spark):
    utf8 = [("﻿" + HEADER).encode("utf-8"), 'V1,1000,1772409600123.0,12.5,"P01,P02",x\r'.encode("utf-8")]
    # Made-up GBK file whose header order differs and whose text holds CJK characters.
    gbk_header = "collectTime,vin,receiveTime,vehicleSpeed,dtcCodes,extraCol"
    gbk = [gbk_header.encode("gbk"), '2000,V2,3000,NA,"故障 ""A""",y'.encode("gbk")]
    lines = _lines(spark, [("a.csv", utf8), ("b.csv", gbk)])
    enc = {r.file_id: (r.encoding, r.bom, r.lines) for r in X.file_encodings(lines).collect()}
    assert enc == {1: ("utf-8", True, 2), 2: ("gbk", False, 2)}
    got = {r.file_id: r for r in X.scan(lines).collect()}
    assert got[1].vin == "V1" and got[1].collectTime == 1772409600123 and got[1].vehicleSpeed == 12.5
    assert got[1].dtcCodes == "P01,P02" and got[1].clock_ok
    assert got[2].vin == "V2" and got[2].collectTime == 2000 and got[2].vehicleSpeed is None
    assert got[2].dtcCodes == '故障 "A"'


def test_bad_clocks_are_found_per_file(spark):
    good = [HEADER.encode(), b"V1,1,100,1,,x"]
    bad = [HEADER.encode(), b"V1,1,abc,1,,x", b"V1,1,1.77e12x,1,,x", b"V1,1,NaN,1,,x", b"V1,1,,1,,x", b"V1,1,5,1,,x"]
    lines = _lines(spark, [("g.csv", good), ("b.csv", bad)])
    checked = X.clock_check(X.scan(lines), X.file_encodings(lines)).collect()
    assert [(r.file_id, r.bad_lines, r.first_bad_line) for r in checked] == [(2, 4, 1)]


def test_header_check_lists_missing_and_extra_columns(spark):
    lines = _lines(spark, [("h.csv", [HEADER.encode(), b"V1,1,2,3,,x"])])
    row = X.header_check(lines).collect()[0]
    assert row.columns == 6 and not row.ok
    assert "totalMileage" in row.missing and "vehicleSeries" in row.missing
    assert row.extra == ["extraCol"]
    assert list(row.missing) == sorted(row.missing)


def _brute_force_scan(path):
    """Parses the stored export lines with Python's csv module, file by file."""
    import csv
    import re

    import pyarrow.parquet as pq

    tokens = set(X.MISSING_TOKENS) | {""}
    table = pq.read_table(path).to_pylist()
    files = {}
    for r in table:
        files.setdefault(r["file_id"], []).append(r)
    out = {}
    for fid, rows in files.items():
        rows.sort(key=lambda r: r["line_no"])
        raw = [bytes(r["raw"]) for r in rows]
        try:
            texts = [b.decode("utf-8") for b in raw]
        except UnicodeDecodeError:
            texts = [b.decode("gbk") for b in raw]
        texts = [t[1:] if i == 0 and t.startswith("﻿") else t for i, t in enumerate(texts)]
        texts = [t[:-1] if t.endswith("\r") else t for t in texts]
        header = next(csv.reader([texts[0]]))
        for r, t in zip(rows[1:], texts[1:]):
            fields = dict(zip(header, next(csv.reader([t]))))

            def get(name):
                v = fields.get(name)
                return None if v is None or v in tokens else v

            ct = get("collectTime")
            ok = ct is not None and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", ct.strip()) is not None
            speed = get("vehicleSpeed")
            try:
                speed = float(speed) if speed is not None else None
            except ValueError:
                speed = None
            out[(fid, r["line_no"])] = (get("vin"), int(float(ct)) if ok else None, speed, get("dtcCodes"), ok)
    return out


def test_scan_matches_a_brute_force_parse(spark, sf001):
    import os


    expected = _brute_force_scan(os.path.join(sf001, "export_lines.parquet"))
    got = {
        (r.file_id, r.line_no): (r.vin, r.collectTime, r.vehicleSpeed, r.dtcCodes, r.clock_ok)
        for r in X.scan(tables.export_lines(spark, sf001)).collect()
    }
    assert len(got) == len(expected) > 0
    assert got == expected


def test_blank_header_name_keeps_its_place(spark):
    lines = _lines(spark, [("a.csv", [b"vin,,receiveTime,collectTime", b"V1,17,1000,2000"])])
    row = X.scan(lines).first()
    assert (row.vin, row.receiveTime, row.collectTime) == ("V1", 1000, 2000)
    assert X.header_check(lines).first().columns == 4


def test_rows_without_arrival_clock_are_kept_and_come_last(spark):
    names = [*X.REQUIRED, *X.IDENTITY_TRANSPORT]
    names = list(dict.fromkeys(names))

    def line(arrival, speed):
        known = {"vin": "V1", RECEIVE: arrival, COLLECT: "5", "vehicleSpeed": speed}
        return ",".join(known.get(n, "") for n in names).encode()

    lines = _lines(spark, [("a.csv", [",".join(names).encode(), line("", "9"), line("1000", ""), line("2000", "4")])])
    got = {r.line_no: r.vehicleSpeed for r in clean_export_rows(lines).collect()}
    assert got == {1: 9.0, 2: 4.0, 3: 4.0}


def test_file_given_twice_is_loaded_once(spark, tmp_path):
    lines = _lines(spark, [("a.csv", [HEADER.encode(), b"V1,1,100,1,,x", b"V1,2,200,1,,x"])])
    assert ingest(spark, lines.union(lines), f"{tmp_path}/rows").count() == 2
    assert ingest(spark, lines, f"{tmp_path}/rows").count() == 2


def test_blank_names_at_the_end_of_a_header_count(spark):
    lines = _lines(spark, [("a.csv", [b'vin,"a,""b",,']), ("b.csv", [b"vin"])])
    assert {r.file_id: r.columns for r in X.header_check(lines).collect()} == {1: 4, 2: 1}


def test_ingested_rows_have_the_telemetry_layout(spark, sf001, tmp_path):
    rows = ingest(spark, tables.export_lines(spark, sf001), str(tmp_path / "loads"))
    clean = clean_telemetry(rows)
    assert clean.count() == rows.count() > 0 and {"vin", COLLECT, "vehicleSpeed"} <= set(clean.columns)
    verdicts = spark.read.parquet(str(tmp_path / "loads/files"))
    refused = X.clock_check(X.scan(tables.export_lines(spark, sf001)), X.file_encodings(tables.export_lines(spark, sf001)))
    assert {r.file_id for r in verdicts.filter("state = 'refused'").collect()} == {r.file_id for r in refused.collect()}
