"""Connected components of a graph of any size and shape."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import skew_safe_join
from cartlake.storage.scratch import checkpoint_reliably


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in edges ``(a, b)`` with its component's minimum node ID and node count.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every
    node into the node with the smallest hash among itself and its neighbours. The graph never
    grows and loses a constant fraction of its nodes, so even a long chain converges in O(log n)
    iterations. Returns one row per node with ``node``, ``component`` and ``size``.
    """
    mappings = []
    edges = checkpoint_reliably(edges.select("a", "b"))
    for seed in count():
        mappings.append(_choose_representatives(edges, seed))
        edges = checkpoint_reliably(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = skew_safe_join(
            mapping, labels.toDF("leader", "final"), "leader", "left"
        )
        labels = resolved.select("node", F.coalesce("final", "leader").alias("leader"))
    labels = checkpoint_reliably(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_safe_join(labels, components, "leader").drop("leader")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("id"))
        for endpoint in "ab"
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("lighter")
    )
    return endpoints.groupBy("node").agg(F.min("lighter")["id"].alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in "ab":
        joined = skew_safe_join(
            edges.withColumnRenamed(endpoint, "node"), representatives, "node"
        )
        edges = joined.drop("node").withColumnRenamed("leader", endpoint)
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter("a != b").distinct()
