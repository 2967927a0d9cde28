"""Community detection on the user-link graph, using the constant Potts model of Traag et al.

A user's score is the total affinity of their links to other members, minus a ``min_density`` penalty per
other member. A community therefore grows only while it stays dense, and no label can propagate across a
sparse ring. Every step increases the integer-valued total score, which guarantees termination. The
algorithm stops when no move improves a user's score and every community is connected.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    max_by,
    struct,
    xxhash64,
)

from chargesift.operators.graph import find_user_components, find_shared_links
from chargesift.operators.ordered import top_n_per_group
from chargesift.operators.skew import attach
from chargesift.scratch import materialize, materialize_and_count, release

# Fixed-point scale factor for affinities and penalties.
WEIGHT_SCALE = 10**9
# Maximum number of users that join or leave one community per step; the rest are deferred to the next.
_MAX_CONCURRENT_MOVES = 1000
# With fewer user-link pairs per proposed move, most of the graph is affected and filtering isn't worthwhile.
_PAIRS_NEAR_A_WISH = 500


def detect_communities(shared: DataFrame, min_density: float) -> DataFrame:
    """Assign a ``community`` label to each user in :func:`~chargesift.operators.graph.find_shared_links`.

    ``shared`` must also have each link's ``affinity``, the edge weight it adds between any two of its users.
    """
    penalty = round(min_density * WEIGHT_SCALE)
    links = shared.select(
        "user_id",
        "link",
        F.round(col("affinity") * WEIGHT_SCALE).cast("long").alias("units"),
    )
    singletons = _mark_weak_links(links, penalty).withColumn(
        "community", concat(lit("0:"), "user_id")
    )
    members, num_pairs = materialize_and_count(singletons)
    active_members = members
    for step in count(1):
        proposals, num_proposals = materialize_and_count(
            _find_best_moves(active_members, penalty, step)
        )
        moves = _select_compatible_moves(proposals, penalty)
        if not num_proposals:
            moves, num_disconnected = materialize_and_count(
                _split_disconnected_communities(members, step)
            )
            if not num_disconnected:
                return members.select("user_id", "community").distinct()
        moved = attach(members, moves, ["user_id"], "left").withColumn(
            "community", coalesce("target", "community")
        )
        previous = members
        members = materialize(moved.drop("target"))
        release(previous, active_members, moves)
        is_localized = 0 < num_proposals * _PAIRS_NEAR_A_WISH < num_pairs
        active_members = (
            materialize(_get_affected_communities(proposals, members))
            if is_localized
            else members
        )
        release(proposals)


def _get_affected_communities(proposals: DataFrame, members: DataFrame) -> DataFrame:
    """Return all members of the communities to re-evaluate after some of ``proposals`` have been applied.

    A user can only gain by joining a community if they share a link with a member and it is strong for both.
    So only each proposal's source and target communities, and those strongly linked to them, are affected.
    """
    endpoints = proposals.select(
        explode(array("community", "target")).alias("community")
    )
    strong_links = members.filter("NOT is_weak")
    affected_links = attach(strong_links, endpoints, ["community"], "left_semi").select(
        "link"
    )
    affected_communities = attach(
        strong_links, affected_links, ["link"], "left_semi"
    ).select("community")
    return attach(members, affected_communities, ["community"], "left_semi")


def _mark_weak_links(links: DataFrame, penalty: int) -> DataFrame:
    """Mark as ``is_weak`` a user's weakest links, whose total weight (``weak_units``) is at most half the penalty.

    Even combined, they can't offset the penalty for one member, so they generate no candidate communities.
    """
    running_total = F.sum("total").over(Window.partitionBy("user_id").orderBy("units"))
    totals = (
        links.groupBy("user_id", "units")
        .agg(F.sum("units").alias("total"))
        .withColumn("total", running_total)
    )
    thresholds = totals.filter(col("total") <= penalty // 2).groupBy("user_id")
    thresholds = thresholds.agg(
        F.max("units").alias("weak_up_to"), F.max("total").alias("total")
    )
    weak_exprs = (
        "(units <= weak_up_to) <=> true AS is_weak",
        "zeroifnull(total) AS weak_units",
    )
    return attach(links, thresholds, ["user_id"], "left").selectExpr(
        *links.columns, *weak_exprs
    )


def _score_candidate_communities(members: DataFrame, penalty: int) -> DataFrame:
    """Compute each user's score (``worth``) for their own community and each ``option`` that could be their best.

    Weak links add at most ``weak_units`` per member. Candidates are pruned by this upper bound before weak links
    are joined, since a high-degree user's weak links times all their candidates would grow faster than the graph.
    """
    link_counts = members.groupBy("link", col("community").alias("option")).agg(
        F.count("*").alias("votes")
    )
    sizes = members.groupBy(col("community").alias("option")).agg(
        count_distinct("user_id").alias("size")
    )
    group_keys = ["user_id", "option", "is_own"]
    exprs = [
        "user_id",
        "option",
        "option = community AS is_own",
        "units * (votes - int(option = community)) AS worth",
    ]
    candidates = (
        attach(
            members.filter("NOT is_weak"),
            attach(link_counts, sizes, ["option"]),
            ["link"],
        )
        .selectExpr(*exprs, "weak_units", "size")
        .groupBy(*group_keys, "weak_units", "size")
        .agg(expr(f"sum(worth) - {penalty}L * (size - int(is_own)) AS worth"))
        .filter("is_own OR worth + weak_units * size > 0")
    )
    strong_scores = (
        attach(
            candidates,
            candidates.groupBy("user_id").agg(F.max("worth").alias("assured")),
            ["user_id"],
        )
        .filter("is_own OR worth + weak_units * size >= assured")
        .select(*group_keys, "worth")
    )
    weak_links = attach(
        members.filter("is_weak"),
        strong_scores.select("user_id", "option"),
        ["user_id"],
    )
    weak_scores = attach(weak_links, link_counts, ["link", "option"]).selectExpr(*exprs)
    return (
        strong_scores.unionByName(weak_scores)
        .groupBy(group_keys)
        .agg(F.sum("worth").alias("worth"))
    )


def _find_best_moves(members: DataFrame, penalty: int, step: int) -> DataFrame:
    """Return the best ``target``, possibly a new community, and its ``gain`` for each user who can improve."""
    best_expr = "max(struct(worth, xxhash64(option), option)) FILTER (WHERE NOT is_own AND worth > 0) AS best"
    return (
        _score_candidate_communities(members, penalty)
        .groupBy("user_id")
        .agg(
            expr(best_expr),
            expr("max(struct(worth, option)) FILTER (WHERE is_own) AS own"),
        )
        .selectExpr(
            "user_id",
            "own.option AS community",
            f"coalesce(best.option, concat('{step}:', user_id)) AS target",
            "zeroifnull(best.worth) - own.worth AS gain",
        )
        .filter("gain > 0")
    )


def _select_compatible_moves(proposals: DataFrame, penalty: int) -> DataFrame:
    """Select moves that improve the objective when applied together, always including the highest-priority one.

    A community either only gains or only loses users, as set by the highest-priority proposal involving it.
    Two moves then interact by at most the penalty, and only if they share a source or target. So a move is
    safe if its gain exceeds the total penalty for all higher-priority moves with the same source or target.
    """
    ranked = proposals.withColumn(
        "urgency", struct("gain", xxhash64("target"), "user_id")
    )
    roles = (
        ranked.selectExpr(
            "urgency", "stack(2, target, true, community, false) AS (party, takes)"
        )
        .groupBy("party")
        .agg(max_by("takes", "urgency").alias("takes"))
    )
    allowed = attach(
        ranked, roles.filter("takes").selectExpr("party AS target"), ["target"]
    )
    allowed = attach(
        allowed,
        roles.filter("NOT takes").selectExpr("party AS community"),
        ["community"],
    )
    for endpoint in ("target", "community"):
        allowed = top_n_per_group(
            allowed,
            [endpoint],
            [desc("urgency")],
            _MAX_CONCURRENT_MOVES,
            f"{endpoint}_rank",
        )
    return allowed.filter(
        f"gain > {penalty}L * (target_rank + community_rank - 2)"
    ).select("user_id", "target")


def _split_disconnected_communities(members: DataFrame, step: int) -> DataFrame:
    """Assign a new ``target`` to users with no path within their community to its lowest user ID."""
    labels = find_user_components(
        find_shared_links(
            members.select("user_id", struct("link", "community").alias("link"))
        )
    )
    users = members.select("user_id", "community").distinct()
    min_user_ids = users.groupBy("community").agg(F.min("user_id").alias("lowest"))
    return (
        attach(users.join(labels, "user_id", "left"), min_user_ids, ["community"])
        .withColumn("component", coalesce("component", "user_id"))
        .filter("component <> lowest")
        .selectExpr("user_id", f"concat('{step}:', component) AS target")
    )
