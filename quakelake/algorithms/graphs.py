"""Connected components and tree roots, with iteration counts logarithmic in path length."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.algorithms.groups import first_per_key
from quakelake.schema import build_struct
from quakelake.scratch import materialize, materialize_measured

# Contraction stops once the graph has at most this many edges (tens of megabytes).
SMALL_GRAPH_EDGES = 250_000


def connected_components(
    edges: DataFrame, small_graph: int = SMALL_GRAPH_EDGES
) -> DataFrame:
    """Return the `component` of every `node` connected to another node by an edge `(a, b)`.

    Each component is labelled with one of its node ids. Uses randomised contraction (Bögeholz,
    Brand and Todor, 2020): every node merges into the neighbour with the lowest hash, which shrinks
    a graph of any shape by a constant factor. This needs only aggregations and joins, so it handles
    high-degree nodes. Once at most `small_graph` edges remain, they are processed in memory.
    """
    edges, edge_count = _materialize_edges(edges)
    mappings = []
    while edge_count > small_graph:
        mapping = materialize(_min_hash_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            joined = edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
            edges = joined.drop(endpoint).withColumnRenamed("merged_into", endpoint)
        edges, edge_count = _materialize_edges(edges)

    labels = materialize(_label_small_graph(edges))
    for mapping in reversed(mappings):
        parent_labels = labels.withColumnRenamed("node", "merged_into")
        component = F.coalesce("component", "merged_into").alias("component")
        labels = materialize(
            mapping.join(parent_labels, "merged_into", "left").select("node", component)
        )
    return labels


def with_component(
    df: DataFrame, node_col: str, labels: DataFrame, output_col: str
) -> DataFrame:
    """Add the component of `node_col` as `output_col`. An isolated node is its own component."""
    lookup = labels.select(
        F.col("node").alias(node_col), F.col("component").alias("_component")
    )
    joined = df.join(lookup, node_col, "left")
    return joined.withColumn(output_col, F.coalesce("_component", node_col)).drop(
        "_component"
    )


def find_roots(links: DataFrame) -> DataFrame:
    """Find each node's root in a forest by pointer jumping, doubling the distance per iteration.

    `links` has one row per `node`: an `ancestor`, the distance to it (`steps`), and whether that
    ancestor is known to be the root (`rooted`). A root is its own ancestor. The result has the same
    columns, with every ancestor resolved to a root.
    """
    unresolved_count = F.count_if(~F.col("rooted"))
    links, metrics = materialize_measured(links, unfinished=unresolved_count)
    resolved = []
    while metrics["unfinished"]:
        ancestors = reduce(DataFrame.unionByName, resolved, links).alias("above")
        resolved.append(links.where("rooted"))
        unresolved = links.where(~F.col("rooted")).alias("below")
        next_links = unresolved.join(
            ancestors, F.col("below.ancestor") == F.col("above.node")
        ).select(
            "below.node",
            "above.ancestor",
            (F.col("below.steps") + F.col("above.steps")).alias("steps"),
            "above.rooted",
        )
        links, metrics = materialize_measured(next_links, unfinished=unresolved_count)
    return reduce(DataFrame.unionByName, resolved, links)


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize distinct undirected edges without self-loops, and return them and their count."""
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    distinct_edges = normalized.where(F.col("a") != F.col("b")).distinct()
    materialized, metrics = materialize_measured(distinct_edges, edges=F.count("*"))
    return materialized, metrics["edges"]


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), "a", "b"
    ).select("node", F.explode(F.array("a", "b")).alias("merged_into"))
    order_by = [F.xxhash64(F.lit(seed), "merged_into"), "merged_into"]
    return first_per_key(candidates, ["node"], order_by, ["merged_into"])


def _label_small_graph(edges: DataFrame) -> DataFrame:
    """Label components with in-memory union-find. The caller must check the graph's size."""

    def label_components(batches):
        endpoints = [batch.to_numpy().ravel() for batch in batches]
        if not endpoints:
            return
        codes, nodes = pd.factorize(np.concatenate(endpoints))
        a, b = codes[0::2], codes[1::2]
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pd.DataFrame({"node": nodes, "component": nodes[root]})

    node_type = edges.schema["a"].dataType
    return edges.coalesce(1).mapInPandas(
        label_components, build_struct(node=node_type, component=node_type)
    )
