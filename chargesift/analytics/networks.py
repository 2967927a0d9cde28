"""Link analysis of users connected by shared devices, IP addresses and merchants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    unix_seconds,
    when,
)

from chargesift.functions.clock import DAY
from chargesift.functions.money import sum_totals, exact_sum, round_to_cents
from chargesift.functions.rules import is_flagged
from chargesift.operators import graph
from chargesift.operators.cleaning import has_event_time
from chargesift.operators.communities import detect_communities
from chargesift.operators.skew import attach
from chargesift.scratch import materialize, release

# Edge weight per link type. Unrelated users share an IP address far more often than a device.
LINK_WEIGHTS = {"device": 1.0, "ip": 0.5}

_UNPIVOT_LINKS_SQL = (
    "stack(2, 'device', device_id, 'ip', ip_address) AS (link_type, link_value)"
)
# Iterations within one query plan reuse the edge shuffles, but longer plans take too long to optimize.
_ITERATIONS_PER_PLAN = 5
# Poisson log-likelihood ratio for an excess of victims. Unlike the victim rate, it is not
# inflated by a single defrauded customer.
_LOG_LIKELIHOOD_RATIO_SQL = "if(victims > expected_victims, victims * ln(victims / expected_victims) - victims + expected_victims, 0)"


def find_shared_devices_and_ips(scored: DataFrame) -> DataFrame:
    """Return devices and IP addresses shared by multiple users, with their flag counts."""
    return (
        scored.selectExpr(
            "user_id", "timestamp", "is_flagged_fraud", _UNPIVOT_LINKS_SQL
        )
        .filter("link_value IS NOT NULL")
        .groupBy("link_type", "link_value", "user_id")
        .agg(
            count("*").alias("txns"),
            count_if(is_flagged()).alias("flags"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .groupBy("link_type", "link_value")
        .agg(
            count("*").alias("user_count"),
            F.sum("txns").alias("total_txns"),
            F.sum("flags").alias("fraud_count"),
            count_if(col("flags") > 0).alias("flagged_users"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .filter("user_count > 1")
    )


def find_account_rings(cleaned: DataFrame) -> DataFrame:
    """Assign each user to a ring: a connected component over shared devices, identified by its minimum user ID."""
    device_usage = _aggregate_device_usage(cleaned)
    links = device_usage.filter("link IS NOT NULL")
    # A device belongs to exactly one ring, so attribute it to one of its users to avoid double counting.
    devices = (
        links.groupBy("link")
        .agg(F.min("user_id").alias("user_id"))
        .selectExpr("user_id", "1 AS devices")
    )
    user_stats = (
        device_usage.select("user_id", "frauds")
        .unionByName(devices, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(count("devices").alias("devices"), F.sum("frauds").alias("frauds"))
    )
    members = user_stats.join(
        graph.find_user_components(graph.find_shared_links(links)), "user_id", "left"
    ).withColumn("ring_id", coalesce("component", "user_id"))
    ring_stats = members.groupBy("ring_id").agg(
        count("*").alias("ring_size"),
        F.sum("devices").alias("ring_devices"),
        F.sum("frauds").alias("ring_fraud_txns"),
    )
    return attach(members.select("user_id", "ring_id"), ring_stats, ["ring_id"])


def compute_hops_from_fraud(cleaned: DataFrame) -> DataFrame:
    """Compute each user's distance, in shared-device hops, to the nearest user with confirmed fraud."""
    device_usage = _aggregate_device_usage(cleaned)
    shared_links = graph.find_shared_links(device_usage.filter("link IS NOT NULL"))
    fraud_users = device_usage.filter("frauds > 0").select("user_id").distinct()
    return (
        device_usage.select("user_id")
        .distinct()
        .join(graph.compute_hop_distances(shared_links, fraud_users), "user_id", "left")
    )


def propagate_risk(
    scored: DataFrame, num_iterations: int = 10, own_weight: float = 0.5
) -> DataFrame:
    """Propagate each user's flagged transaction rate across shared devices.

    In each iteration, a device gets the mean risk of its users, and a user gets a weighted average of their
    own risk and their devices' mean. Users with no shared device never change, so the iterations exclude them.
    """
    device_usage = materialize(
        scored.groupBy("user_id", col("device_id").alias("link")).agg(
            count("*").alias("txns"), count_if(is_flagged()).alias("flags")
        )
    )
    initial_risks = device_usage.groupBy("user_id").agg(
        (F.sum("flags") / F.sum("txns")).alias("own_risk")
    )
    user_links = device_usage.filter("link IS NOT NULL").select("user_id", "link")
    connected_users = initial_risks.join(
        graph.find_shared_links(user_links).select("user_id").distinct(), "user_id"
    )
    edges = materialize(attach(user_links, connected_users, ["user_id"]))

    risks = last_checkpoint = edges.selectExpr("user_id", "own_risk AS risk").distinct()
    weighted_risk = own_weight * F.max("own_risk") + (1 - own_weight) * avg(
        "device_risk"
    )
    for iteration in range(1, num_iterations + 1):
        device_risks = (
            attach(edges, risks, ["user_id"])
            .groupBy("link")
            .agg(avg("risk").alias("device_risk"))
        )
        risks = (
            attach(edges, device_risks, ["link"])
            .groupBy("user_id")
            .agg(weighted_risk.alias("risk"))
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            risks = materialize(risks)
            release(last_checkpoint)
            last_checkpoint = risks
    return initial_risks.join(risks, "user_id", "left").select(
        "user_id", "own_risk", coalesce("risk", "own_risk").alias("propagated_risk")
    )


def detect_ring_communities(cleaned: DataFrame, min_density: float = 0.04) -> DataFrame:
    """Split rings formed by shared devices and IP addresses into densely connected communities.

    Returns one row per user with their ring and community, each identified by its minimum user ID,
    and the community's confirmed fraud totals for ranking. A link's weight is divided among its
    users, so a public terminal or carrier IP address connects a ring without forming a community.
    At the default ``min_density``, a single device can form a community of up to 25 users.
    """
    user_links = materialize(
        cleaned.selectExpr("user_id", _UNPIVOT_LINKS_SQL)
        .filter("link_value IS NOT NULL")
        .selectExpr(
            "user_id", "link_type", "concat(link_type, ':', link_value) AS link"
        )
        .distinct()
    )
    link_weight = when(col("link_type") == "device", LINK_WEIGHTS["device"]).otherwise(
        LINK_WEIGHTS["ip"]
    )
    shared_links = materialize(
        graph.find_shared_links(user_links).withColumn(
            "affinity", link_weight / (col("link_users") - 1)
        )
    )
    members = materialize(
        cleaned.groupBy("user_id")
        .agg(
            count_if("is_fraud_label").alias("frauds"),
            exact_sum("is_fraud_label").alias("fraud_amount"),
        )
        .join(graph.find_user_components(shared_links), "user_id", "left")
        .join(detect_communities(shared_links, min_density), "user_id", "left")
        .withColumns(
            {
                "ring_id": coalesce("component", "user_id"),
                "community": coalesce("community", "user_id"),
            }
        )
    )
    ring_sizes = members.groupBy("ring_id").agg(count("*").alias("ring_size"))
    community_stats = members.groupBy("community").agg(
        F.min("user_id").alias("community_id"),
        count("*").alias("community_size"),
        count_if(col("frauds") > 0).alias("community_fraud_users"),
        F.sum("frauds").alias("community_fraud_txns"),
        round_to_cents(sum_totals("fraud_amount")).alias("community_fraud_amount"),
    )
    ring_members = attach(
        members.select("user_id", "ring_id", "community"), ring_sizes, ["ring_id"]
    )
    return attach(ring_members, community_stats, ["community"]).drop("community")


def find_common_points_of_purchase(
    cleaned: DataFrame, within_days: int = 7
) -> DataFrame:
    """Rank merchants by their excess of customers defrauded soon after a purchase.

    Victims of a card data breach have a merchant in common. ``customers`` counts users who bought there
    before their first confirmed fraud, if any; ``victims`` counts those who did so at most ``within_days``
    before it. ``surprise`` is the log-likelihood ratio against the victim rate across all merchants.
    """
    dated_txns = cleaned.filter(has_event_time())
    first_frauds = (
        dated_txns.filter("is_fraud_label")
        .groupBy("user_id")
        .agg(F.min("timestamp").alias("defrauded_at"))
    )
    is_within_lookback = (
        unix_seconds("defrauded_at") - unix_seconds("timestamp") <= within_days * DAY
    )
    merchant_stats = materialize(
        attach(
            dated_txns.filter("amount > 0 AND merchant IS NOT NULL"),
            first_frauds,
            ["user_id"],
            "left",
        )
        .filter("defrauded_at IS NULL OR timestamp < defrauded_at")
        .groupBy("merchant", "user_id")
        .agg(bool_or(is_within_lookback).alias("is_victim"))
        .groupBy("merchant")
        .agg(count("*").alias("customers"), count_if("is_victim").alias("victims"))
    )
    baseline_victim_rate = merchant_stats.agg(
        F.sum("victims") / F.sum("customers")
    ).scalar()
    return (
        merchant_stats.withColumn(
            "expected_victims", col("customers") * baseline_victim_rate
        )
        .withColumn("surprise", expr(_LOG_LIKELIHOOD_RATIO_SQL))
        .orderBy(desc("surprise"), "merchant")
    )


def _aggregate_device_usage(cleaned: DataFrame) -> DataFrame:
    """Count confirmed ``frauds`` per user and device. ``link`` holds the device ID, or null if it is missing."""
    by_user_device = cleaned.groupBy("user_id", col("device_id").alias("link"))
    return materialize(by_user_device.agg(count_if("is_fraud_label").alias("frauds")))
