"""Distributed connected components for graphs with too many edges to fit on one machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tabgrove.llm.steps import build_group_lookup, checkpoint_with_metrics
from tabgrove.operators.lookup import join_lookups

LINKS_SCHEMA = "node long, parent long"


def connected_components(links: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Reduce (`node`, `parent`) edges to one edge from each node to its component's root, the smallest node.

    Roots have no output row. In each iteration, every task contracts its partition's edges into stars, then pointer
    jumping moves each node to its grandparent. Edges are partitioned by their larger endpoint to avoid skew from hubs.
    """
    forest, (edge_count,) = checkpoint_with_metrics(
        links.filter(col("node") != col("parent")), count("*")
    )
    partition_keys = ["node", "parent"]
    while edge_count:
        shuffled = forest.repartition(
            math.ceil(edge_count / links_per_task), *partition_keys
        )
        forest, (edge_count,) = checkpoint_with_metrics(
            shuffled.mapInArrow(_contract_edges, LINKS_SCHEMA), count("*")
        )
        endpoints = forest.selectExpr(
            "stack(2, node, parent, parent, NULL) AS (parent, above)"
        )
        node_stats = endpoints.groupBy("parent").agg(
            F.min("above").alias("above"),
            count("above").alias("parents"),
            count("*").alias("links"),
        )
        unresolved = build_group_lookup(
            node_stats.filter("parents > 0 AND links > 1"), ["parent"], "links"
        )
        if not unresolved.size_bytes:
            break
        forest = join_lookups(forest, unresolved).select(
            "node", coalesce("above", "parent").alias("parent")
        )
        partition_keys = ["node"]
    return forest


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_batches = [
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    ]
    if not edge_batches:
        return
    nodes, endpoints = np.unique(np.hstack(edge_batches), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.record_batch({"node": nodes[children], "parent": nodes[root[children]]})
