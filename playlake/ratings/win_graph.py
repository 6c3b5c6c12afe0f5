"""Per-season win graph algorithms: PageRank, shortest paths and strongly connected components."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.frames import union_all
from playlake.operators.games import explode_game_sides
from playlake.operators.skew import broadcast_if_small, find_crowded, look_up
from playlake.ratings.graph import STEPS_PER_CHECKPOINT, Edges, propagate_min_label
from playlake.sources import storage

DAMPING = 0.85
PAGERANK_STEPS = 20


def aggregate_season_matchups(games: DataFrame) -> DataFrame:
    """Count ``games``, ``wins`` and ``losses`` per season, team and opponent."""
    return storage.checkpoint(
        explode_game_sides(games)
        .groupBy("season", "team", "opponent")
        .agg(
            F.count("*").alias("games"),
            F.count_if("won").alias("wins"),
            F.count_if("lost").alias("losses"),
        )
    )


def team_node(team_col: str) -> Column:
    """Build a node ID from a team column. It includes the season to keep season graphs disjoint."""
    return F.struct("season", F.col(team_col).alias("team"))


def compute_pagerank(
    games: DataFrame, damping: float = DAMPING, steps: int = PAGERANK_STEPS
) -> DataFrame:
    """Compute each team's PageRank ``score`` over loser-to-winner edges in ``steps`` iterations.

    The teleport mass, i.e. the ``1 - damping`` share plus all rank held by dangling nodes (unbeaten
    teams), is split evenly among a season's teams. Scores sum to 1 per season.

    Each iteration's teleport mass propagates identically, so only one uniform distribution is
    propagated along the edges. A score is the sum of the credit at each hop count, weighted by the
    teleport share from that many iterations earlier. Each iteration therefore needs one join, and
    a season's teams are never routed through a single node.
    """
    matchups = aggregate_season_matchups(games)
    team_key = ["season", "team"]
    teams = matchups.groupBy(*team_key).agg(F.sum("losses").alias("all_losses"))
    losses = matchups.where("losses > 0")
    loss_edges = look_up(
        losses, teams, team_key, find_crowded(losses, team_key)
    ).select(
        team_node("team").alias("source"),
        team_node("opponent").alias("target"),
        (damping * F.col("losses") / F.col("all_losses")).alias("weight"),
    )
    with Edges(loss_edges) as edges:
        hop_credits = _propagate_credit(
            edges, teams.select(team_node("team").alias("node")), steps
        )
    return (
        hop_credits.join(
            broadcast_if_small(_compute_teleport_shares(hop_credits, steps)), "season"
        )
        .groupBy(*team_key)
        .agg(F.expr("sum(credit * pools[hops]) AS score"))
    )


def _propagate_credit(edges: Edges, nodes: DataFrame, steps: int) -> DataFrame:
    """Return each team's ``credit`` after each number of ``hops``, starting from 1 per team."""
    held_expr = "(node, hops, credit AS held, double(NULL) AS received)"
    sent_expr = "(target AS node, hops + 1 AS hops, double(NULL) AS held, credit * weight AS received)"
    batch_results = [nodes.selectExpr("node", "0 AS hops", "1D AS credit")]
    for hop_batch in batched(range(steps), STEPS_PER_CHECKPOINT):
        credit = edges.compact(batch_results[-1].where(F.col("hops") == hop_batch[0]))
        for hop in hop_batch:
            credit = (
                edges.leaving(credit, "left", where=f"hops = {hop}")
                .selectExpr(f"inline(array({held_expr}, {sent_expr}))")
                .where("node IS NOT NULL")
                .groupBy("node", "hops")
                .agg(F.expr("coalesce(max(held), sum(received)) AS credit"))
            )
        batch_results.append(
            storage.checkpoint(credit.where(F.col("hops") > hop_batch[0]))
        )
    return union_all(batch_results).select("node.*", "hops", "credit")


def _compute_teleport_shares(hop_credits: DataFrame, steps: int) -> DataFrame:
    """Compute each season's per-team teleport share for every iteration, latest first.

    An iteration's teleport mass is 1 minus the mass left after all earlier shares move one more hop.
    """
    propagated_expr = (
        "transform(pools, (pool, ago) -> pool * zeroifnull(totals[ago + 1]))"
    )
    share_expr = f"(1 - aggregate({propagated_expr}, 0D, (total, part) -> total + part)) / totals[0]"
    step_expr = f"(pools, _) -> array_prepend(pools, {share_expr})"
    all_shares_expr = (
        f"aggregate(array_repeat(0, {steps:d}), array(1 / totals[0]), {step_expr})"
    )
    return (
        hop_credits.groupBy("season", "hops")
        .agg(F.sum("credit").alias("total"))
        .groupBy("season")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hops", "total"))).alias(
                "totals"
            )
        )
        .selectExpr("season", f"{all_shares_expr} AS pools")
    )


def compute_win_distances(games: DataFrame) -> DataFrame:
    """Compute the shortest win path from each season's leader in wins to every team in that season.

    ``hops`` is the path length, or null if the team is unreachable. ``beaten_by`` is the team's
    predecessor on the path. Ties for leader or predecessor go to the smallest team name.
    """
    matchups = aggregate_season_matchups(games)
    teams = matchups.groupBy("season", "team").agg(F.sum("wins").alias("wins"))
    leader = F.min_by("team", F.struct(-F.col("wins"), "team"))
    leaders = broadcast_if_small(teams.groupBy("season").agg(leader.alias("leader")))
    win_edges = matchups.where("wins > 0").select(
        team_node("team").alias("source"), team_node("opponent").alias("target")
    )

    def build_path_label(hops: Column, beaten_by: Column) -> Column:
        return F.struct(hops.alias("hops"), beaten_by.cast("string").alias("beaten_by"))

    initial_labels = leaders.select(
        team_node("leader").alias("node"),
        build_path_label(F.lit(0), F.lit(None)).alias("label"),
    )
    with Edges(win_edges) as edges:
        next_label = build_path_label(F.col("label.hops") + 1, F.col("node.team"))
        shortest_paths = propagate_min_label(
            edges, storage.checkpoint(initial_labels), next_label
        )
    return (
        teams.join(leaders, "season")
        .join(shortest_paths.select("node.*", "label.*"), ["season", "team"], "left")
        .drop("wins")
    )


def parity_circles(games: DataFrame) -> DataFrame:
    """Assign each team to its strongly connected component (``circle``) in the win graph.

    A component is identified by its smallest team name. Each iteration labels every team with its
    minimum ancestor and minimum descendant. If the two match, they identify its component. Teams in
    one component share both labels, so the next iteration keeps only edges between teams that do.
    """
    matchups = aggregate_season_matchups(games)
    wins = matchups.where("wins > 0").selectExpr(
        "season", "team AS winner", "opponent AS loser"
    )
    candidates = [matchups.selectExpr("season", "team", "team AS circle")]
    while True:
        with Edges(_build_bidirectional_edges(wins)) as edges:
            if not edges.count:
                break
            labels = _find_min_reachable_names(edges)
            wins = storage.checkpoint(_filter_unresolved_edges(edges, labels))
        resolved = labels.where("above = below")
        candidates.append(resolved.selectExpr("season", "team", "above AS circle"))
    members = storage.checkpoint(
        union_all(candidates)
        .groupBy("season", "team")
        .agg(F.min("circle").alias("circle"))
    )
    component_key = ["season", "circle"]
    sizes = members.groupBy(*component_key).agg(F.count("*").alias("circle_size"))
    members_with_size = look_up(
        members, sizes, component_key, find_crowded(members, component_key)
    )
    return members_with_size.select("season", "team", "circle", "circle_size")


def _directed_node(team_col: str, downward: Column) -> Column:
    return F.struct("season", F.col(team_col).alias("team"), downward.alias("downward"))


def _build_bidirectional_edges(wins: DataFrame) -> DataFrame:
    """Build two disjoint copies of the graph: winner to loser (``downward``) and its reverse."""

    def build_edge(source: str, target: str, downward: bool) -> Column:
        return F.struct(
            _directed_node(source, F.lit(downward)).alias("source"),
            _directed_node(target, F.lit(downward)).alias("target"),
        )

    edge_pair = F.array(
        build_edge("winner", "loser", downward=True),
        build_edge("loser", "winner", downward=False),
    )
    return wins.select(F.inline(edge_pair))


def _find_min_reachable_names(edges: Edges) -> DataFrame:
    """Find each team's minimum ancestor (``above``) and descendant (``below``), including itself."""
    nodes = edges.rows.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    label = F.col("label")
    downward = F.col("node.downward")
    return (
        propagate_min_label(edges, nodes.withColumn("label", F.col("node.team")), label)
        .groupBy("node.season", "node.team")
        .agg(
            F.min(F.when(downward, label)).alias("above"),
            F.min(F.when(~downward, label)).alias("below"),
        )
    )


def _filter_unresolved_edges(edges: Edges, labels: DataFrame) -> DataFrame:
    """Return the win edges between unassigned teams that could belong to the same component.

    Both endpoints emit their labels for an edge, which is kept only if the labels match.
    """
    downward = F.col("downward")
    team = F.col("team")
    neighbor = F.col("target.team")
    unresolved = (
        labels.where("above <> below")
        .withColumn("downward", F.explode(F.lit([True, False])))
        .withColumn("node", _directed_node("team", downward))
    )
    return (
        edges.leaving(unresolved)
        .groupBy(
            "season",
            F.when(downward, team).otherwise(neighbor).alias("winner"),
            F.when(downward, neighbor).otherwise(team).alias("loser"),
            "above",
            "below",
        )
        .count()
        .where("count = 2")
        .select("season", "winner", "loser")
    )
