"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration rehashes the nodes and merges every node into the connected node with the lowest hash.
This removes a constant fraction of the nodes, so even a long chain converges in a logarithmic
number of iterations. This implementation searches beyond direct neighbours, following all edges
in the same task, so contraction speeds up as the graph shrinks.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from newsflow.workspace import IntermediateStore

# Number of Arrow batches a task holds in memory at a time (about two million edges).
_BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`.

    A component is identified by one of its nodes. Nodes with only a self-loop are omitted.
    """
    store, mappings = IntermediateStore(), []
    edges, edge_count = _deduplicate_edges(edges, store)
    while edge_count or not mappings:
        mapping, _ = store.save(_find_merge_targets(edges, len(mappings)))
        mappings.append(mapping)
        edges, edge_count = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping), store
        )
        store.keep_only(edges, *mappings)

    components = mappings.pop()
    for previous_mapping in reversed(mappings):
        components = _relabel_nodes(previous_mapping, "component", components)
    return store.finish(components)


def union_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of each `a[i]` and `b[i]`; `root` maps each element to its set's minimum."""
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _deduplicate_edges(
    edges: DataFrame, store: IntermediateStore
) -> tuple[DataFrame, int]:
    without_self_loops = edges.filter(col("a") != col("b"))
    canonical = without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    saved_edges, metrics = store.save(canonical.distinct(), edges=count("*"))
    return saved_edges, metrics["edges"]


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the node it merges into in this iteration."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            endpoints = pa.concat_arrays(
                [batch[end] for end in "ab" for batch in chunk]
            )
            hashes = np.concatenate(
                [batch[f"order_{end}"] for end in "ab" for batch in chunk]
            )
            encoded = endpoints.dictionary_encode()
            node_hashes = np.empty(len(encoded.dictionary), np.int64)
            node_hashes[encoded.indices] = hashes
            sort_indices = node_hashes.argsort()
            a, b = sort_indices.argsort()[encoded.indices].reshape(2, -1)

            root = union_sets(np.arange(len(node_hashes)), a, b)
            nodes = encoded.dictionary.take(sort_indices)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "target": nodes.take(root),
                    "order": node_hashes[sort_indices][root],
                }
            )

    node_type = edges.schema["a"].dataType.simpleString()
    hashed = edges.withColumns(
        {f"order_{end}": xxhash64(end, lit(iteration)) for end in "ab"}
    )
    candidates = hashed.mapInArrow(
        find_local_roots, f"node {node_type}, target {node_type}, order bigint"
    )
    return candidates.groupBy("node").agg(min_by("target", "order").alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its merge target. Spark handles join skew from hubs."""
    targets = mapping.select(
        col("node").alias(column), col("component").alias("_target")
    )
    joined = df.join(targets, column, "left")
    return joined.withColumn(column, coalesce("_target", column)).select(df.columns)
