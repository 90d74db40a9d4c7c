"""Connected components of a stored link table, by smallest labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.plans.workspace import run_folder, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each pass gives a node the smallest label among its neighbours and then that label's own
    label. Hubs are safe: labels are combined before the shuffle, and joins can be split. Every
    pass is stored in the shared folder, so a lost executor costs one pass.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = write_table(both, f"{folder}/links")
    labels = write_table(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("component")),
        f"{folder}/labels-0",
    )
    step = 0
    while True:
        step += 1
        reached = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        hooked = labels.join(reached, "node").select("node", "component", F.least("component", "near").alias("near"))
        onward = labels.select(F.col("node").alias("near"), F.col("component").alias("next"))
        moved = write_table(
            hooked.join(onward, "near").select("node", F.least("near", "next").alias("component"), (F.col("component") > F.least("near", "next")).alias("moved")),
            f"{folder}/labels-{step}",
        )
        labels = moved.select("node", "component")
        if moved.filter("moved").isEmpty():
            return labels
