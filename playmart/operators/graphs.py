"""Iterative graph algorithms implemented with joins and aggregations.

Intermediate results are materialized in the shared scratch directory, which truncates lineage and limits the cost
of a lost executor to one step. Edges of high-degree nodes are only aggregated or joined with a salt, never collected.
"""

from functools import reduce

from pyspark.sql import DataFrame

from playmart.functions import named
from playmart.operators.joins import SMALL_SALT_COUNT, lookup_join
from playmart.operators.ranking import number_rows
from playmart.session import materialize

# Maximum number of iterations or BFS levels in a query plan before it is materialized.
_STEPS_PER_PLAN = 5
_LEVELS_PER_PLAN = 32

# ID of the virtual PageRank node that holds the total score of dangling nodes (those with no outgoing edges).
_DANGLING_NODE_ID = 0


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, the smallest ``node`` reachable over the undirected ``edges (src, dst)``.

    Large-star and small-star steps alternate until every component is a star around its smallest
    node. This converges in a polylogarithmic number of steps regardless of graph diameter (Kiveris
    et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    links = edges.filter("src != dst").selectExpr(
        "greatest(src, dst) AS hi", "least(src, dst) AS lo"
    )
    step, unchanged_steps = _large_star, 0
    while unchanged_steps < 2:
        links = materialize(step(links), "stars")
        unchanged_steps = unchanged_steps + 1 if links.filter("moved").isEmpty() else 0
        step = _small_star if step is _large_star else _large_star
    return nodes.join(links.selectExpr("hi AS node", "lo"), "node", "left").selectExpr(
        "* EXCEPT (lo)", "coalesce(lo, node) AS component"
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's lower endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = (
        links.groupBy("hi").agg(*named(lowest="min(lo)")).withColumnRenamed("hi", "lo")
    )
    return lookup_join(
        links, min_neighbours, ["lo"], "left", spread_by=["hi"], salts=SMALL_SALT_COUNT
    ).selectExpr("hi", "coalesce(lowest, lo) AS lo", "lowest IS NOT NULL AS moved")


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = links.groupBy("hi").agg(*named(lowest="min(lo)"))
    return (
        lookup_join(
            links, min_neighbours, ["hi"], spread_by=["lo"], salts=SMALL_SALT_COUNT
        )
        .selectExpr(
            "if(lo = lowest, hi, lo) AS hi", "lowest AS lo", "lo != lowest AS moved"
        )
        .groupBy("hi", "lo")
        .agg(*named(moved="bool_or(moved)"))
    )


def shortest_paths(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``hops`` from ``sources`` to every reachable ``node``, and its smallest predecessor ``via``.

    ``edges (src, dst)`` must contain both directions. A neighbour of the BFS frontier is then at most one
    level behind it, so each step checks the last two levels instead of the full visited set.
    """
    frontier = materialize(
        sources.selectExpr("node", "0 AS hops", "nullif(node, node) AS via"), "level"
    )
    previous_frontier = frontier
    levels = [frontier]
    hops = 0
    while not frontier.isEmpty():
        hops += 1
        next_frontier = (
            lookup_join(
                edges, frontier.selectExpr("node AS src"), ["src"], spread_by=["dst"]
            )
            .groupBy(*named(node="dst"))
            .agg(*named(hops=str(hops), via="min(src)"))
            .join(frontier.union(previous_frontier), "node", "left_anti")
        )
        previous_frontier = frontier
        frontier = materialize(next_frontier, "level")
        levels.append(frontier)
        if len(levels) > _LEVELS_PER_PLAN:
            levels = [materialize(reduce(DataFrame.union, levels), "levels")]
    return reduce(DataFrame.union, levels)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return each ``node``'s PageRank ``score`` after ``iterations`` steps over ``edges (src, dst, weight)``.

    Dangling nodes distribute their score uniformly. Their total is itself a linear function of the
    previous scores, so it is tracked by one virtual node. Each iteration is then one join and one
    aggregation, with no global total to collect to the driver between iterations.
    """
    out_weights = edges.groupBy(*named(node="src")).agg(*named(outflow="sum(weight)"))
    indexed_nodes = number_rows(nodes.join(out_weights, "node", "left"), ["node"], "id")
    node_count, dangling_count = indexed_nodes.selectExpr(
        "count(*)", "count_if(outflow IS NULL)"
    ).first()

    # Each node's share of a uniformly distributed score. The virtual node represents all dangling nodes.
    uniform_share = (
        f"if(id = {_DANGLING_NODE_ID}, {dangling_count}, 1) / {max(node_count, 1)}"
    )
    ids = indexed_nodes.select("id").union(
        nodes.sparkSession.range(
            _DANGLING_NODE_ID, _DANGLING_NODE_ID + 1, numPartitions=1
        )
    )
    dangling_transitions = ids.selectExpr(
        f"{_DANGLING_NODE_ID}L AS giver", "id", f"{uniform_share} AS share"
    )
    transitions = materialize(
        _build_transition_probabilities(edges, indexed_nodes).union(
            dangling_transitions
        ),
        "flows",
    )

    scores = ids.selectExpr("id", f"{uniform_share} AS score")
    next_score = named(
        score=f"{1 - damping}D * {uniform_share} + {damping}D * sum(score * share)"
    )
    for iteration in range(1, iterations + 1):
        source_scores = scores.withColumnRenamed("id", "giver")
        contributions = lookup_join(
            transitions,
            source_scores,
            ["giver"],
            spread_by=["id"],
            salts=SMALL_SALT_COUNT,
        )
        scores = contributions.groupBy("id").agg(*next_score)
        if iteration % _STEPS_PER_PLAN == 0:
            scores = materialize(scores, "scores")
    return indexed_nodes.join(scores, "id").select("node", "score")


def _build_transition_probabilities(
    edges: DataFrame, indexed_nodes: DataFrame
) -> DataFrame:
    """Return the probability ``share`` from ``giver`` to ``id``; edges to dangling nodes also go to the virtual node."""
    sources = indexed_nodes.selectExpr("node AS src", "id AS giver", "outflow")
    targets = indexed_nodes.selectExpr(
        "node AS dst",
        f"if(outflow IS NULL, array(id, {_DANGLING_NODE_ID}), array(id)) AS ids",
    )
    transitions = lookup_join(
        edges, sources, ["src"], spread_by=["dst"], salts=SMALL_SALT_COUNT
    )
    transitions = lookup_join(
        transitions, targets, ["dst"], spread_by=["src"], salts=SMALL_SALT_COUNT
    )
    return transitions.selectExpr(
        "giver", "explode(ids) AS id", "weight / outflow AS share"
    )
