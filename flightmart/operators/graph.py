"""Graph algorithms built on iterative joins. Results are materialized periodically to truncate the lineage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.reshape import explode_rows, union_all
from flightmart.sources.scratch import materialize

_ITERATIONS_PER_JOB = 12

# Self-loop probabilities for regular nodes and the teleport node. Self-loops leave the final
# scores unchanged and stop the iteration from oscillating between hubs and spokes.
_SELF_LOOP_PROBABILITY = 0.05
_TELEPORT_SELF_LOOP_PROBABILITY = 0.4


def shortest_path_lengths(
    edges: DataFrame, per: Sequence[str] = (), hub_degree_threshold: int = 500
) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every other reachable ``target``, in each ``per`` group.

    Runs a breadth-first search from all nodes at once, expanding only the frontier. Each iteration
    may append known paths of up to half the current depth, so dense, shallow graphs take cheap
    single-hop steps while a long chain needs only logarithmically many iterations. A source drops
    out once it has reached all its targets.
    """
    source_keys = [*per, "source"]
    pair_keys = [*per, "source", "target"]
    frontier = materialize(
        edges.filter("source != target")
        .select(*pair_keys)
        .distinct()
        .withColumn("hops", F.lit(1))
    )
    hubs = materialize(
        frontier.groupBy(*source_keys)
        .count()
        .filter(F.col("count") > hub_degree_threshold)
        .toDF(*per, "via", "links")
    )
    hubs = None if hubs.isEmpty() else hubs
    paths_by_min_hops, depth = {1: frontier}, 1
    while not frontier.isEmpty():
        stride = max(1, depth // 2)
        short_paths = union_all(
            paths for min_hops, paths in paths_by_min_hops.items() if min_hops <= stride
        )
        extended_paths = extend_paths(
            frontier, short_paths.filter(F.col("hops") <= stride), per, hubs
        )
        candidate_paths = (
            extended_paths.filter("source != target")
            .groupBy(*pair_keys)
            .agg((F.min("hops") + depth).alias("hops"))
        )
        visited = union_all(paths_by_min_hops.values()).join(
            frontier.select(*source_keys).distinct(), source_keys, "left_semi"
        )
        new_paths = paths_by_min_hops[depth + 1] = materialize(
            candidate_paths.join(visited, pair_keys, "left_anti")
        )
        depth += stride
        frontier = new_paths.filter(F.col("hops") == depth)
    return union_all(paths_by_min_hops.values())


def extend_paths(
    paths: DataFrame, suffixes: DataFrame, per: Sequence[str], hubs: DataFrame | None
) -> DataFrame:
    """Return each path's ``source`` with the ``target`` and ``hops`` of every suffix that starts at its target.

    This join fans out, so it is repartitioned across all cores even for small inputs. To mitigate skew,
    paths ending at one of the ``hubs`` are salted by source, and the hub's suffixes are replicated per salt.
    """
    num_partitions = paths.sparkSession.sparkContext.defaultParallelism
    prefixes = paths.select(*per, "source", F.col("target").alias("via"))
    suffixes = suffixes.withColumnRenamed("source", "via")
    join_keys = [*per, "via"]
    if hubs is not None:
        num_salts = F.when(F.isnull("links"), 1).otherwise(4 * num_partitions)
        prefixes = prefixes.join(hubs, join_keys, "left").withColumn(
            "lane", F.pmod(F.hash("source"), num_salts)
        )
        suffixes = suffixes.join(hubs, join_keys, "left").withColumn(
            "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        join_keys.append("lane")
    return (
        prefixes.repartition(num_partitions, *join_keys)
        .join(suffixes, join_keys)
        .select(*per, "source", "target", "hops")
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_steps: int = 1000,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges (``source``, ``target``, ``weight``).

    Scores sum to 1. They are the stationary distribution of a random walk that follows an edge,
    chosen by weight, with probability ``damping`` and otherwise teleports to any node. Iteration
    stops when no node's relative change exceeds ``tolerance``.
    """
    transitions = materialize(_transition_probabilities(edges, damping))
    ranks = transitions.filter(F.isnull("source")).select(
        F.col("target").alias("node"), F.col("chance").alias("share")
    )
    new_rank = F.sum(F.col("share") * F.col("chance")).alias("share")
    previous_rank = F.sum(F.when(F.col("resting"), F.col("share"))).alias("before")
    join_condition = F.col("source").eqNullSafe(F.col("node"))
    node = F.col("target").alias("node")
    for _ in range(0, max_steps, _ITERATIONS_PER_JOB):
        for _ in range(_ITERATIONS_PER_JOB):
            ranks = (
                ranks.join(transitions, join_condition)
                .groupBy(node)
                .agg(new_rank, previous_rank)
            )
        ranks = materialize(ranks)
        unconverged_count, total_node_rank = ranks.agg(
            F.count_if(
                F.abs(F.col("share") - F.col("before")) > F.col("share") * tolerance
            ),
            F.sum(F.when(F.isnotnull("node"), F.col("share"))),
        ).first()
        if not unconverged_count:
            return ranks.dropna(subset="node").select(
                "node", (F.col("share") / total_node_rank).alias("score")
            )
    raise RuntimeError(f"PageRank has not settled after {max_steps} steps")


def _transition_probabilities(edges: DataFrame, damping: float) -> DataFrame:
    """Return the probability (``chance``) of each transition from ``source`` to ``target``.

    Teleports go through a virtual node with a null ID. This needs two transitions per node instead
    of one per node pair, and avoids a global aggregation in every iteration.
    """
    source = F.col("source")
    weight = F.col("weight")
    teleport_node = F.lit(None)
    endpoints = edges.select("source", "weight").union(edges.select("target", F.lit(0)))
    nodes = endpoints.groupBy("source").agg(F.sum(weight).alias("outgoing"))
    move_prob = 1 - _SELF_LOOP_PROBABILITY
    teleport_prob = F.when(F.col("outgoing") > 0, 1 - damping).otherwise(1.0)
    teleport_exit_prob = (1 - _TELEPORT_SELF_LOOP_PROBABILITY) / max(nodes.count(), 1)
    virtual_transitions = nodes.select(
        explode_rows(
            [
                {
                    "source": source,
                    "target": teleport_node,
                    "chance": move_prob * teleport_prob,
                    "resting": False,
                },
                {
                    "source": teleport_node,
                    "target": source,
                    "chance": teleport_exit_prob,
                    "resting": False,
                },
                {
                    "source": source,
                    "target": source,
                    "chance": _SELF_LOOP_PROBABILITY,
                    "resting": True,
                },
                {
                    "source": teleport_node,
                    "target": teleport_node,
                    "chance": _TELEPORT_SELF_LOOP_PROBABILITY,
                    "resting": True,
                },
            ]
        )
    )
    edge_transitions = edges.join(nodes, "source").select(
        "source",
        "target",
        move_prob * damping * weight / F.col("outgoing"),
        F.lit(False),
    )
    return virtual_transitions.distinct().union(edge_transitions)
