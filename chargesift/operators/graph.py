"""Graph algorithms over ``links``: distinct pairs of a ``user_id`` and a ``link`` such as a device.

Two users are neighbours if they share a link. User-to-user edges are never enumerated: values are
propagated from users to links and back by aggregation, so a link with a million users costs a
million rows. Each iteration is materialized in the shared scratch directory and released once superseded.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from chargesift.operators.components import connected_components
from chargesift.operators.skew import attach, get_hot_key_threshold
from chargesift.scratch import materialize, materialize_and_count, release

# Real networks are small-world graphs, so mostly chains remain unvisited after this many hops.
_HOPS_PER_STAGE = 8
_PAIRS_PER_TASK = 100_000
_DISTANCES_SCHEMA = "user_id string, hops int, nearest_source string"


def find_shared_links(links: DataFrame) -> DataFrame:
    """Return the user-link pairs whose link has multiple users, with its user count and lowest user ID."""
    link_stats = links.groupBy("link").agg(
        count("*").alias("link_users"), F.min("user_id").alias("first_user")
    )
    return attach(links, link_stats.filter("link_users > 1"), ["link"])


def find_user_components(shared: DataFrame) -> DataFrame:
    """Label each user in :func:`find_shared_links` with the lowest user ID in their connected ``component``."""
    edges = shared.filter("user_id <> first_user").selectExpr(
        "user_id AS high", "first_user AS low"
    )
    return connected_components(edges).withColumnRenamed("node", "user_id")


def compute_hop_distances(shared: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each reachable user's ``hops`` to the nearest of ``sources``, breaking ties by lowest source ID.

    Runs a multi-source breadth-first search with no depth limit. Each hop drops the visited links and
    users, so the graph shrinks as the search proceeds. Every few hops, the remaining components that fit
    in one task are searched to completion in memory, so a chain of thousands of users doesn't take
    thousands of iterations.
    """
    frontier, size = materialize_and_count(
        sources.selectExpr("user_id", "0 AS hops", "user_id AS nearest_source")
    )
    results = [frontier]
    remaining = shared.select("user_id", "link")
    hops = 0
    labelled = remaining
    while size:
        previous = labelled
        labelled = materialize(
            attach(remaining, frontier.drop("hops"), ["user_id"], "left")
        )
        release(previous)
        if hops and hops % _HOPS_PER_STAGE == 0:
            distances, oversized = _search_small_components(labelled, hops)
            superseded = [*results, labelled]
            results = [materialize(reduce(DataFrame.unionByName, results, distances))]
            labelled = materialize(oversized)
            release(*superseded)
        hops += 1
        min_source = F.min("nearest_source").alias("nearest_source")
        traversed = (
            labelled.filter("nearest_source IS NOT NULL")
            .groupBy("link")
            .agg(min_source)
        )
        unvisited = labelled.filter("nearest_source IS NULL").drop("nearest_source")
        reached = (
            attach(unvisited, traversed, ["link"])
            .groupBy("user_id")
            .agg(lit(hops).alias("hops"), min_source)
        )
        frontier, size = materialize_and_count(reached)
        results.append(frontier)
        remaining = attach(unvisited, traversed.select("link"), ["link"], "left_anti")
    release(labelled)
    return reduce(DataFrame.unionByName, results)


def _search_small_components(
    df: DataFrame, start_hops: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distances for components that fit in one task, and the user-link pairs of the larger ones.

    Components with no user in the frontier are unreachable and are dropped.
    """

    def run_bfs(pairs: pa.Table) -> pa.Table:
        links_by_user, users_by_link, frontier, rows, hops = {}, {}, {}, [], start_hops
        for user, link, source in zip(
            *(pairs[name].to_pylist() for name in ("user_id", "link", "nearest_source"))
        ):
            links_by_user.setdefault(user, []).append(link)
            users_by_link.setdefault(link, []).append(user)
            if source is not None:
                frontier[user] = source
        while frontier:
            messages = sorted(
                (source, link)
                for user, source in frontier.items()
                for link in links_by_user.pop(user)
            )
            frontier, hops = {}, hops + 1
            for source, link in messages:
                for user in filter(
                    links_by_user.__contains__, users_by_link.pop(link, [])
                ):
                    frontier.setdefault(user, source)
            rows += [
                {"user_id": user, "hops": hops, "nearest_source": source}
                for user, source in frontier.items()
            ]
        columns = {
            "user_id": pa.string(),
            "hops": pa.int32(),
            "nearest_source": pa.string(),
        }
        return pa.Table.from_pylist(rows, pa.schema(columns))

    components, num_pairs = materialize_and_count(
        attach(df, find_user_components(find_shared_links(df)), ["user_id"])
    )
    stats = components.groupBy("component").agg(
        count("*").alias("pairs"), count("nearest_source").alias("entries")
    )
    reachable = attach(components, stats.filter("entries > 0"), ["component"])
    is_small = col("pairs") <= get_hot_key_threshold(df.sparkSession)
    task = pmod(xxhash64("component"), lit(num_pairs // _PAIRS_PER_TASK + 1))
    result = (
        reachable.filter(is_small)
        .withColumn("task", task)
        .groupBy("task")
        .applyInArrow(run_bfs, _DISTANCES_SCHEMA)
    )
    return result, reachable.filter(~is_small).select(df.columns)
