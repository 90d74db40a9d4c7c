"""Small builders and comparisons shared by the tests."""

from __future__ import annotations

import math

from pyspark.sql import types as T

from tripwise.schema import SIGNALS

TELEMETRY_SCHEMA = T.StructType(
    [
        T.StructField("vin", T.StringType()),
        T.StructField("collectTime", T.LongType()),
        T.StructField("receiveTime", T.LongType()),
        *[T.StructField(s, T.DoubleType()) for s in SIGNALS],
    ]
)


def telemetry(spark, rows: list[dict]):
    """Telemetry rows from dicts; missing signals default to 1.0 so every feature exists."""
    out = []
    for i, r in enumerate(rows):
        values = [r.get("vin", "V1"), r["t"], r.get("rt", r["t"] + 1000 + i)]
        values += [r.get(s, 1.0) for s in SIGNALS]
        out.append(tuple(values))
    return spark.createDataFrame(out, TELEMETRY_SCHEMA)


def seconds(*ts, **signals):
    """Rows one per given second (times in ms), with optional per-row signal lists."""
    rows = []
    for i, t in enumerate(ts):
        r = {"t": int(round(t * 1000))}
        for name, values in signals.items():
            r[name] = values[i]
        rows.append(r)
    return rows


def same_rows(got: list[tuple], expected: list[tuple], rel: float = 1e-9) -> bool:
    def norm(row):
        return tuple((round(v, 9) if isinstance(v, float) and not math.isnan(v) else v) for v in row)

    g = sorted((norm(r) for r in got), key=repr)
    e = sorted((norm(r) for r in expected), key=repr)
    if len(g) != len(e):
        return False
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


def _key(row):
    return tuple(
        ("~" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row
    )


def rows_close(got: list[tuple], expected: list[tuple], rel: float = 1e-9) -> list:
    """Differences between two multisets of rows, floats compared with a relative tolerance."""
    g = sorted(got, key=lambda r: repr(_key(r)))
    e = sorted(expected, key=lambda r: repr(_key(r)))
    if len(g) != len(e):
        return [("row count", len(g), len(e))]
    bad = []
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    ok = x is None and y is None
                elif math.isnan(x) or math.isnan(y):
                    ok = math.isnan(x) and math.isnan(y)
                else:
                    ok = math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
            else:
                ok = x == y
            if not ok:
                bad.append((a, b))
                break
    return bad


def frames_close(a, b, rel: float = 1e-9) -> list:
    cols = a.columns
    return rows_close([tuple(r) for r in a.collect()], [tuple(r) for r in b.select(*cols).collect()], rel)
