"""Connected components of a large graph, by alternating hooking and pointer jumping."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagestrata.workspace import write_scratch_table_with_metrics


def connected_components(edges_df: DataFrame, scratch_dir: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` has two node ID columns. Edges are oriented from the larger ID to the smaller. Each
    iteration hooks a node's targets to the smallest of them, then redirects every edge to its
    target's smallest target. The edge count never grows, and the graph converges to one star per
    component. Iterations are materialised in ``scratch_dir``, so the join reads plain table scans
    and Spark can split partitions skewed by a high-degree root.
    """
    src_col, dst_col = edges_df.columns
    edges_df = edges_df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("target"),
        F.lit(True).alias("moved"),
    )
    needs_hook = F.col("target") != F.col("root")
    while True:
        distinct_edges_df = edges_df.groupBy("node", "target").agg(
            F.max("moved").alias("moved")
        )
        iteration_df, metrics = write_scratch_table_with_metrics(
            distinct_edges_df.withColumn(
                "root", F.min("target").over(Window.partitionBy("node"))
            ),
            scratch_dir,
            unsettled=F.count_if(F.col("moved") | needs_hook),
        )
        if not metrics["unsettled"]:
            return iteration_df.select("node", "root")
        hooked_df = iteration_df.select(
            F.when(needs_hook, F.col("target")).otherwise(F.col("node")).alias("node"),
            F.col("root").alias("target"),
            needs_hook.alias("moved"),
        )
        parents_df = iteration_df.filter(~needs_hook).select(
            F.col("node").alias("target"), "root"
        )
        edges_df = hooked_df.join(parents_df, "target", "left").select(
            "node",
            F.coalesce("root", "target").alias("target"),
            (F.col("moved") | F.isnotnull("root")).alias("moved"),
        )
