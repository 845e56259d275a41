"""Community detection in a weighted graph by parallel modularity optimisation.

Uses the two operations of the Louvain method (Blondel et al., 2008): moving a node to another
community and merging one community into another. One join and two aggregations score the best
change for every node and community, then a random fraction of those with a positive gain is applied
at once. Simultaneous changes can conflict, so an iteration is accepted only if modularity rises.
Otherwise the fraction is halved, down to the single best change, which always improves modularity.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from newsflow.operators.components import connected_components
from newsflow.operators.ranking import first_per_group
from newsflow.workspace import IntermediateStore

_MAX_UPDATE_FRACTION = 0.8

# Finds the best target community and its modularity gain for each unit (a node or a community).
# Weights sum to 1. `size` is the unit's strength; `volume` is the total strength of a community.
_BEST_CHANGES_SQL = """
    WITH placed AS (
        SELECT node, strength, community, sum(strength) OVER (PARTITION BY community) AS volume
        FROM {members}
    ),
    ties AS (
        SELECT kind, unit, size, near.community, near.volume, far.community AS target,
               sum(weight) AS weight, round(sum(weight) - size * far.volume, 12) AS pull
        FROM {edges} AS edge
        JOIN placed AS near ON near.node = edge.node
        JOIN placed AS far ON far.node = edge.neighbour
        LATERAL VIEW stack(2, 'node', near.node, near.strength,
                              'community', near.community, near.volume) AS kind, unit, size
        GROUP BY kind, unit, size, near.community, near.volume, far.community, far.volume
    ),
    options AS (
        SELECT kind, unit, size, community, volume,
               sum(if(target = community, weight, 0)) AS inside,
               max(struct(pull, target)) FILTER (WHERE target != community) AS best
        FROM ties
        GROUP BY kind, unit, size, community, volume
    )
    SELECT kind, unit, size, community, inside, best.target,
           greatest(0, 2 * (best.pull - if(kind = 'node', inside - size * (volume - size), 0)))
               AS gain
    FROM options
"""


@dataclass(frozen=True)
class _ScoredAssignment:
    """An assignment's candidate changes, its `best` change, community count and modularity."""

    changes: DataFrame
    best: Row
    communities: int
    modularity: float

    @property
    def members(self) -> DataFrame:
        nodes = self.changes.filter("kind = 'node'")
        return nodes.selectExpr("unit AS node", "size AS strength", "community")


def find_communities(edges: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Return each `node` with its `community` (the minimum member node) and `community_size`.

    `edges` holds (`node`, `neighbour`, `weight`) in both directions. Every community is connected,
    and no single move or merge would raise modularity by more than `tolerance`.
    """
    total_weight = edges.agg(F.sum("weight")).first()[0]
    edges = edges.withColumn("weight", col("weight") / total_weight)
    store = IntermediateStore()
    nodes, _ = store.save(edges.groupBy("node").agg(F.sum("weight").alias("strength")))
    members = nodes.withColumn("community", col("node"))
    if total_weight:
        members = _optimise_modularity(edges, members, tolerance, store)
    community_window = Window.partitionBy("community")
    return members.select(
        "node",
        F.min("node").over(community_window).alias("community"),
        F.count("*").over(community_window).alias("community_size"),
    )


def _optimise_modularity(
    edges: DataFrame, members: DataFrame, tolerance: float, store: IntermediateStore
) -> DataFrame:
    current = _score_assignment(edges, members, store)
    fraction = _MAX_UPDATE_FRACTION
    for iteration in count():
        store.keep_only(current.changes)
        if current.best.gain > tolerance:
            candidate = _score_assignment(
                edges, _apply_changes(current, fraction, iteration), store
            )
            if candidate.modularity > current.modularity + tolerance / 2:
                current = candidate
                fraction = min(2 * fraction, _MAX_UPDATE_FRACTION)
            else:
                fraction /= 2
        else:
            # Moving a node can disconnect its old community. Splitting that only raises modularity.
            split_members = _split_disconnected_communities(edges, current.members)
            if (
                split_members.select("community").distinct().count()
                == current.communities
            ):
                return current.members
            current = _score_assignment(edges, split_members, store)


def _score_assignment(
    edges: DataFrame, members: DataFrame, store: IntermediateStore
) -> _ScoredAssignment:
    changes = edges.sparkSession.sql(_BEST_CHANGES_SQL, edges=edges, members=members)
    is_community = col("kind") == "community"
    saved_changes, metrics = store.save(
        changes,
        best=F.max(struct("gain", "kind", "unit")),
        communities=count_if(is_community),
        modularity=F.sum(when(is_community, col("inside") - col("size") ** 2)),
    )
    return _ScoredAssignment(saved_changes, **metrics)


def _apply_changes(
    assignment: _ScoredAssignment, fraction: float, seed: int
) -> DataFrame:
    """Apply the best change and a sample of the rest: node moves first, then community merges."""
    kind, unit = col("kind"), col("unit")
    is_sampled = (
        pmod(xxhash64(kind, unit, lit(f"draw {seed}")), 1000) + 1 <= fraction * 1000
    )
    is_best = (kind == assignment.best.kind) & (unit == assignment.best.unit)
    should_apply = (col("gain") > 0) & (is_sampled | is_best)

    moved = assignment.changes.filter(kind == "node").select(
        unit.alias("node"),
        col("size").alias("strength"),
        when(should_apply, col("target"))
        .otherwise(col("community"))
        .alias("community"),
    )
    # Keep one merge per pair: two communities that target each other would only swap labels.
    pair = sort_array(array(unit, "target"))
    merges = first_per_group(
        assignment.changes.filter((kind == "community") & should_apply), [pair], [unit]
    )
    merged = moved.join(merges.select("community", "target"), "community", "left")
    return merged.withColumn("community", coalesce("target", "community"))


def _split_disconnected_communities(edges: DataFrame, members: DataFrame) -> DataFrame:
    neighbours = members.select(col("node").alias("neighbour"), "community")
    internal_edges = edges.join(members, "node").join(
        neighbours, ["neighbour", "community"]
    )
    components = connected_components(
        internal_edges.select("node", "neighbour").toDF("a", "b")
    )
    labelled = members.join(components, "node", "left")
    return labelled.withColumn("community", coalesce("component", "node"))
