"""Distributed connected components using local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomark.operators.keyed import skew_join
from foliomark.workspace import materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every non-isolated node. A component's id is the id of one of its nodes.

    ``edges`` has two long columns, ``a`` and ``b``. Duplicate edges, self-loops and null endpoints are ignored.
    Each iteration merges every node into the minimum node within two hops, using a new hash ordering each time.
    This removes a constant fraction of the nodes, so even a long chain converges in O(log n) iterations.
    Neighbours are aggregated without building adjacency lists. Each iteration is materialized to shared storage.
    """
    edges, mappings = _deduplicate_edges(edges), []
    while not edges.isEmpty():
        mapping = materialize_as_parquet(
            _find_two_hop_minimum(edges, order=len(mappings))
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(endpoint, "component"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        edges = _deduplicate_edges(edges)
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return materialize_as_parquet(
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _find_two_hop_minimum(edges: DataFrame, order: int) -> DataFrame:
    min_node = F.min_by("component", F.xxhash64(F.lit(order), "component")).alias(
        "component"
    )
    directed_edges = edges.toDF("node", "neighbour").union(edges.select("b", "a"))
    one_hop = directed_edges.select(
        "neighbour", F.explode(F.array("node", "neighbour")).alias("component")
    )
    return (
        skew_join(
            directed_edges,
            one_hop.groupBy("neighbour").agg(min_node),
            "neighbour",
            "inner",
        )
        .groupBy("node")
        .agg(min_node)
    )
