"""Analyst labels: read a status sheet, label windows, and carry labels back onto rows."""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.operators.series import idiv
from tripwise.schema import COLLECT, STATUS, VIN


class LabelSheetError(ValueError):
    """A label sheet that cannot be applied: empty, or listing a cluster twice."""


def default_sheet(sheets: DataFrame) -> int:
    row = sheets.agg(F.max("sheet_id").alias("m")).collect()[0]
    if row["m"] is None:
        raise LabelSheetError("there is no label sheet")
    return int(row["m"])


def status_map(sheets: DataFrame, sheet_id: int | None = None) -> DataFrame:
    """One of several stored sheets as ``(cluster_id, Status_Code)``, checked."""
    if sheet_id is None:
        sheet_id = default_sheet(sheets)
    sheet = sheets.filter(F.col("sheet_id") == F.lit(sheet_id)).select(
        F.col("cluster_id").cast("int").alias("cluster_id"), F.col(STATUS).cast("long").alias(STATUS)
    )
    return checked_map(sheet, f"label sheet {sheet_id}")


def checked_map(sheet: DataFrame, name: str) -> DataFrame:
    """``sheet(cluster_id, Status_Code)`` itself; stops if it is empty or repeats a cluster id."""
    stats = sheet.groupBy("cluster_id").count()
    check = stats.agg(
        F.count(F.lit(1)).alias("ids"),
        F.min(F.when(F.col("count") > 1, F.col("cluster_id"))).alias("repeated"),
    ).collect()[0]
    if check["ids"] == 0:
        raise LabelSheetError(f"{name} has no rows")
    if check["repeated"] is not None:
        raise LabelSheetError(f"{name} lists cluster {check['repeated']} more than once")
    return sheet


def bounded_status_map(smap: DataFrame, k: int) -> DataFrame:
    """The map restricted to cluster ids ``0 .. k-1``: at most k rows, so it is safe to broadcast."""
    return smap.filter((F.col("cluster_id") >= 0) & (F.col("cluster_id") < k))


def label_windows(assigned: DataFrame, smap: DataFrame, k: int, cluster: str = "cluster") -> DataFrame:
    """Adds each window's cluster status (null when the sheet lacks the cluster or its code)."""
    small = F.broadcast(bounded_status_map(smap, k))
    return assigned.join(small, F.col(cluster) == small["cluster_id"], "left").drop("cluster_id")


def label_lookup(labelled: DataFrame, keys: list[str] = (VIN,)) -> DataFrame:
    """Distinct (keys, start_time_int, Status_Code) pairs; a null status is a value of its own."""
    return labelled.select(*keys, "start_time_int", STATUS).distinct()


def label_rows(rows: DataFrame, lookup: DataFrame, keys: list[str] = (VIN,), clock: str = COLLECT) -> DataFrame:
    """Left join of rows to the lookup on equal keys and ``clock = start_time_int``.

    A row matching n pairs appears n times; unmatched rows appear once with a
    null status. Spark chooses the join strategy, since the lookup grows
    with the data.
    """
    if STATUS in rows.columns:
        raise LabelSheetError(f"input already has a {STATUS} column")
    right = lookup.withColumnRenamed("start_time_int", clock)
    return rows.join(right, [*keys, clock], "left")


def spread_labels(rows: DataFrame, labelled: DataFrame, length_ms: int = 60_000, step_ms: int = 10_000, clock: str = COLLECT) -> DataFrame:
    """Adds to each row what the windows that contain it say: their number, majority status and latest status.

    ``labelled(vin, window_start, Status_Code)`` holds windows of ``length_ms`` that start ``step_ms``
    apart within a trip. ``Status_Code`` is the status of most windows (of the tied one that starts last);
    ``latest_status`` that of the last one to start. Windows without a status have no vote.

    The same windows contain every row of a pane, the stretch between two window borders. So votes are
    counted once per pane, and each row looks up one time slot, which holds two panes at most.
    """
    if STATUS in rows.columns:
        raise LabelSheetError(f"input already has a {STATUS} column")
    width = gcd(length_ms, step_ms)
    borders = F.sequence(F.col("window_start"), F.col("window_start") + length_ms - width, F.lit(width).cast("long"))
    votes = labelled.select(VIN, "window_start", STATUS, F.explode(borders).alias("pane"))
    votes = votes.groupBy(VIN, "pane", STATUS).agg(F.count(F.lit(1)).alias("votes"), F.max("window_start").alias("last_start"))
    has_status = F.col(STATUS).isNotNull()
    panes = votes.groupBy(VIN, "pane").agg(
        F.sum("votes").alias("windows"),
        F.max_by(STATUS, F.when(has_status, F.struct("votes", "last_start"))).alias(STATUS),
        F.max_by(STATUS, F.when(has_status, F.col("last_start"))).alias("latest_status"),
    )
    slots = F.array_distinct(F.array(idiv(F.col("pane"), width), idiv(F.col("pane") + width - 1, width)))
    by_slot = panes.select("*", F.explode(slots).alias("_slot")).groupBy(VIN, "_slot")
    by_slot = by_slot.agg(F.collect_list(F.struct("pane", "windows", STATUS, "latest_status")).alias("_panes"))
    found = rows.withColumn("_slot", idiv(F.col(clock), width)).join(by_slot, [VIN, "_slot"], "left")
    own = F.filter("_panes", lambda p: (p["pane"] <= F.col(clock)) & (F.col(clock) < p["pane"] + width))
    found = found.withColumn("_pane", F.get(own, F.lit(0)))
    return found.select(
        *rows.columns, F.coalesce("_pane.windows", F.lit(0)).cast("long").alias("windows"), F.col(f"_pane.{STATUS}"), F.col("_pane.latest_status")
    )


def coverage(windows: DataFrame, lookup: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """One row of counts: windows, labelled windows, lookup pairs, input rows, output rows, labelled rows.

    Each input contributes one partial row; the rows are stacked and summed,
    so the report stays one lazy plan.
    """
    names = ["windows", "labelled_windows", "lookup_pairs", "input_rows", "output_rows", "labelled_rows"]

    def part(df: DataFrame, **counts) -> DataFrame:
        return df.agg(*[(counts[n] if n in counts else F.lit(0).cast("long")).alias(n) for n in names])

    one = F.count(F.lit(1))
    parts = [
        part(windows, windows=one, labelled_windows=F.count(STATUS)),
        part(lookup, lookup_pairs=one),
        part(inputs, input_rows=one),
        part(outputs, output_rows=one, labelled_rows=F.count(STATUS)),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(*[F.sum(n).cast("long").alias(n) for n in names])
