"""Runs of missing values: how long a signal was silent, over any number of rows and tasks.

Each range of a vehicle's sorted rows is reduced to what can be merged with
its neighbours: its rows, the first and last known value's position, and the
longest run between two known values. A run that crosses ranges is then the
distance between one range's last known value and the next one's first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.operators.series import AT, PIECE, SeriesOrder, in_order


def missing_runs(df: DataFrame, order: SeriesOrder, signals: list[str]) -> DataFrame:
    """Per entity and signal: ``rows``, ``missing`` ones, their ``missing_share`` and the ``longest_run`` of them."""
    keys = list(order.keys)
    rows = in_order(df.select(*order.columns, *signals), order)
    known = {s: F.when(F.col(s).isNotNull(), F.col(AT)) for s in signals}
    before = Window.partitionBy(*keys, PIECE).orderBy(AT).rowsBetween(Window.unboundedPreceding, -1)
    silent = [(at - F.last(at, ignorenulls=True).over(before) - 1).alias(f"_silent_{s}") for s, at in known.items()]
    ranges = rows.select("*", *silent).groupBy(*keys, PIECE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(AT).alias("_start"),
        *[
            F.struct(F.count(s).alias("known"), F.min(at).alias("first"), F.max(at).alias("last"), F.max(f"_silent_{s}").alias("inner")).alias(f"_{s}")
            for s, at in known.items()
        ],
    )
    each = F.array(*[F.struct(F.lit(s).alias("signal"), F.col(f"_{s}").alias("of")) for s in signals])
    ranges = ranges.select(*keys, PIECE, "rows", "_start", F.inline(each)).select(*keys, PIECE, "rows", "_start", "signal", "of.*")
    series = Window.partitionBy(*keys, "signal").orderBy(PIECE)
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)
    # Positions are counted from the entity's first row on.
    shift = F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("_start")
    placed = ranges.withColumn("first", F.col("first") + shift).withColumn("last", F.col("last") + shift)
    crossing = F.col("first") - F.coalesce(F.last("last", ignorenulls=True).over(earlier), F.lit(-1)) - 1
    merged = placed.withColumn("crossing", crossing).groupBy(*keys, "signal").agg(
        F.sum("rows").alias("rows"), F.sum("known").alias("_known"), F.max("last").alias("_last"), F.max(F.greatest("crossing", "inner")).alias("_run")
    )
    missing = F.col("rows") - F.col("_known")
    at_end = F.col("rows") - 1 - F.coalesce("_last", F.lit(-1))
    return merged.select(
        *keys, "signal", "rows", missing.alias("missing"), (missing / F.col("rows")).alias("missing_share"), F.greatest("_run", at_end).alias("longest_run")
    )
