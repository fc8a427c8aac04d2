"""Weighted PageRank on a collaboration graph defined by team memberships.

The edge weight between two members is the number of teams they share. Edges are never materialized: a
member's incoming contribution from a team is the team total minus their own, so an iteration processes
one row per membership rather than one per pair of members.
"""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.operators.joins import join_lookup
from reelscope.storage.scratch import materialize_to_scratch

STEPS_BETWEEN_CHECKS = 6
MAX_CHECKS = 50


def team_influence(
    teams: DataFrame, members_col: str, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return each non-isolated `node` with its degree (`partner_count`) and PageRank (`influence`, mean 1).

    `members_col` is an array column without duplicates. Scores are accurate to the relative `tolerance`,
    which is guaranteed once an unaccelerated step changes no score by more than tolerance × (1 - damping).
    """
    distinct_teams = materialize_to_scratch(
        teams.filter(F.size(members_col) > 1)
        .groupBy(F.sort_array(members_col).alias("members"))
        .agg(F.count("*").alias("times"))
        .withColumn("team", F.monotonically_increasing_id())
    )
    memberships = distinct_teams.select(
        "team",
        "times",
        F.size("members").alias("size"),
        F.explode("members").alias("node"),
    )
    nodes = memberships.groupBy("node").agg(
        F.sum(F.col("times") * (F.col("size") - 1)).alias("strength"),
        F.max_by("team", F.struct("size", "team")).alias("largest_team"),
    )
    memberships = materialize_to_scratch(join_lookup(memberships, nodes, ["node"]))

    state = memberships.filter(F.col("team") == F.col("largest_team")).select(
        "node", F.lit(1.0).alias("estimate"), F.lit(1.0).alias("previous")
    )
    weights = _chebyshev_weights(damping)
    for _ in range(MAX_CHECKS):
        for weight in islice(weights, STEPS_BETWEEN_CHECKS):
            state = _pagerank_step(memberships, state, damping, weight)
        state = materialize_to_scratch(state)
        if state.filter(
            F.abs(F.col("influence") - F.col("previous")) > tolerance * (1 - damping)
        ).isEmpty():
            return _partner_counts(memberships).join(
                state.select("node", "influence"), "node"
            )
    raise RuntimeError(
        f"Influence did not converge in {MAX_CHECKS * STEPS_BETWEEN_CHECKS} steps"
    )


def _pagerank_step(
    memberships: DataFrame, state: DataFrame, damping: float, weight: float
) -> DataFrame:
    """Run one PageRank iteration (`influence`) and compute the accelerated `estimate` for the next one."""
    outgoing = F.col("estimate") / F.col("strength")
    # Each team comes from a single row's array, which bounds the window partition size.
    incoming = F.col("times") * (
        F.sum(outgoing).over(Window.partitionBy("team")) - outgoing
    )
    influence = 1 - damping + damping * F.sum("received")
    return (
        join_lookup(memberships, state, ["node"], "inner")
        .select("node", "estimate", "previous", incoming.alias("received"))
        .groupBy("node")
        .agg(
            influence.alias("influence"),
            (weight * influence + (1 - weight) * F.max("previous")).alias("estimate"),
            F.max("estimate").alias("previous"),
        )
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield extrapolation weights for the Chebyshev semi-iterative method (Golub and Varga, 1961).

    The method applies because the graph is undirected, and it cuts the iteration count to less than a third.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _partner_counts(memberships: DataFrame) -> DataFrame:
    """Count each node's distinct neighbours.

    Nodes with identical team sets have the same degree, so they are grouped by a 128-bit hash of their
    teams (`circle`). A group's largest team is counted directly from its size. Only its other teams are
    exploded into pairs of groups, after repartitioning to distribute the work across tasks.
    """
    group_key = F.struct(
        *[
            F.bit_xor(F.xxhash64(F.lit(half), "team")).alias(half)
            for half in ("low", "high")
        ]
    )
    nodes = materialize_to_scratch(
        memberships.groupBy("node").agg(group_key.alias("circle"))
    )
    team_groups = join_lookup(memberships, nodes, ["node"]).groupBy(
        "team", "size", "circle", "largest_team"
    )
    team_groups = materialize_to_scratch(
        team_groups.agg(F.count("*").alias("partners"))
    )

    is_largest = F.col("team") == F.col("largest_team")
    group_list = F.collect_list(F.struct(F.col("circle").alias("met"), "partners"))
    groups_by_team = team_groups.groupBy("team").agg(group_list.alias("roster"))
    group_pairs = (
        join_lookup(team_groups.filter(~is_largest), groups_by_team, ["team"])
        .repartition("circle", "team")
        .select("circle", "largest_team", F.inline("roster"))
        .distinct()
    )
    already_counted = team_groups.select(
        F.col("team").alias("largest_team"), F.col("circle").alias("met")
    )
    uncounted = group_pairs.join(
        already_counted, ["largest_team", "met"], "left_anti"
    ).select("circle", "partners")
    by_group = uncounted.union(
        team_groups.filter(is_largest).select("circle", F.col("size") - 1)
    ).groupBy("circle")
    return join_lookup(
        nodes, by_group.agg(F.sum("partners").alias("partner_count")), ["circle"]
    ).drop("circle")
