"""Weighted PageRank on an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from newsflow.operators.joins import prepare_lookup_table
from newsflow.workspace import IntermediateStore

_CHECKPOINT_INTERVAL = 6
# Split the adjacency lists of high-degree nodes into chunks of about this size to bound row size.
_LINKS_PER_CHUNK = 4096


def compute_page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    max_iterations: int = 300,
) -> DataFrame:
    """Return each `node` with its `neighbours`, `strength` and PageRank `centrality`.

    `edges` contains (`node`, `neighbour`, `weight`) in both directions. Centralities sum to 1, and
    their L1 error is bounded by `tolerance`.

    Plain power iteration needs about a hundred iterations at the default damping. An undirected
    graph has real eigenvalues, which allows Chebyshev acceleration (Golub and Varga, 1961):
    combining each iterate with the previous one converges in a third as many iterations.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    degrees = edges.groupBy("node").agg(
        count("*").alias("neighbours"), F.sum("weight").alias("strength")
    )
    checkpoints = IntermediateStore()
    nodes, totals = checkpoints.save(
        degrees, count=count("*"), strength=F.sum("strength")
    )
    if not totals["count"]:
        return nodes.withColumn("centrality", lit(0.0))
    adjacency = prepare_lookup_table(_build_adjacency_lists(edges, nodes))

    # A self-loop with a null `share` carries each node's own state into the next iteration.
    rank, prev_rank, prev_relaxation = (
        F.sum(when(col("share").isNull(), col(name)))
        for name in ("rank", "previous", "mix")
    )
    power_iterate = (1 - damping) / totals["count"] + damping * F.sum(
        col("rank") * col("share")
    )
    relaxation = coalesce(prev_relaxation, lit(1.0))
    update_aggs = [
        (relaxation * power_iterate + (1 - relaxation) * prev_rank).alias("rank"),
        rank.alias("previous"),
        (1 / (1 - damping**2 * coalesce(prev_relaxation, lit(2.0)) / 4)).alias("mix"),
        power_iterate.alias("centrality"),
    ]
    message_cols = ["rank", "previous", "mix", inline("links")]
    # A power iteration contracts the error by `damping`, so its L1 change bounds the remaining error.
    error_bound = (
        F.sum(F.abs(col("centrality") - col("previous"))) * damping / (1 - damping)
    )

    initial_rank = col("strength") / totals["strength"]
    ranks = nodes.withColumns(
        {
            "rank": initial_rank,
            "previous": initial_rank,
            "mix": lit(None).cast("double"),
        }
    )
    for _ in range(0, max_iterations, _CHECKPOINT_INTERVAL):
        for _ in range(_CHECKPOINT_INTERVAL):
            ranks = (
                ranks.join(adjacency, "node")
                .select(message_cols)
                .groupBy("node")
                .agg(*update_aggs)
            )
        ranks, metrics = checkpoints.save(ranks, error=error_bound)
        checkpoints.keep_only(nodes, ranks)
        if metrics["error"] <= tolerance:
            return nodes.join(ranks.select("node", "centrality"), "node")
    raise RuntimeError(
        f"PageRank didn't come within {tolerance} in {max_iterations} steps"
    )


def _build_adjacency_lists(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build chunked `links` arrays per `node`, each entry a neighbour and its `share` of the rank."""
    num_chunks = ceil(col("neighbours") / _LINKS_PER_CHUNK)
    chunk_id = pmod(F.hash("neighbour"), num_chunks).alias("part")
    share = (col("weight") / col("strength")).alias("share")
    out_edges = edges.join(nodes, "node").select("node", "neighbour", share, chunk_id)
    with_self_loops = out_edges.union(nodes.select("node", "node", lit(None), lit(0)))
    link = struct(col("neighbour").alias("node"), "share")
    return (
        with_self_loops.groupBy("node", "part")
        .agg(collect_list(link).alias("links"))
        .drop("part")
    )
