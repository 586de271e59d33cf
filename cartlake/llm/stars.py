"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Near-duplicate clusters are mostly stars or cliques, which converge in one or two iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.workspace import Workspace
from cartlake.operators.joins import skew_safe_join


def find_component_roots(pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Given edges ``(a, b)``, map each non-root ``node`` to ``root``, its component's minimum."""
    edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = workspace.store(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = workspace.store(_small_star(_large_star(edges)))
        workspace.drop(previous_edges)
    return edges


def with_root(
    df: DataFrame, roots: DataFrame, node_column: str, output_column: str
) -> DataFrame:
    """Set ``output_column`` to the root of ``node_column``, falling back to the node itself."""
    joined_df = skew_safe_join(
        df, roots.toDF(node_column, "found_root"), node_column, "left"
    )
    return joined_df.withColumn(
        output_column, F.coalesce("found_root", node_column)
    ).drop("found_root")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("n")
    )
    return degrees.filter("is_leaf = 1 AND n > 1").isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    return with_root(edges, _find_min_neighbours(edges), "root", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = skew_safe_join(edges, _find_min_neighbours(edges), "node")
    return joined_df.select(
        source.alias("node"), F.col("least").alias("root")
    ).distinct()
