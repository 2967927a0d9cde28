"""Graph analysis of users linked by devices, IP addresses and merchants."""

from pyspark.sql import DataFrame, SparkSession

from chargesift.analytics import networks
from chargesift.queries.common import DATED_SQL, scored, read_stored_transactions
from chargesift.queries.reports import FLAGGED_COUNT_SQL
from chargesift.queries.scoring import SCORED_SQL

# Shortest path length between every pair of users connected through shared devices.
_PATHS_SQL = """
    WITH RECURSIVE usage AS (SELECT DISTINCT user_id, device_id FROM stored_transactions),
    neighbours AS (SELECT DISTINCT a.user_id, b.user_id AS neighbour FROM usage a JOIN usage b USING (device_id)),
    paths (origin, user_id, hops) USING KEY (origin, user_id) AS (
        SELECT DISTINCT user_id, user_id, 0 FROM usage
        UNION ALL
        SELECT DISTINCT origin, neighbour, hops + 1 FROM paths JOIN neighbours USING (user_id)
        WHERE NOT EXISTS (
            FROM recurring.paths AS known WHERE known.origin = paths.origin AND known.user_id = neighbour))"""


def shared_devices_and_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices and IP addresses shared by multiple users, with their fraud flag counts."""
    return networks.find_shared_devices_and_ips(scored(spark, data_dir))


SHARED_LINKS_SQL = f"WITH scored AS ({SCORED_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{link_type}' AS link_type, {column} AS link_value, count(DISTINCT user_id) AS user_count,
               count(*) AS total_txns, {FLAGGED_COUNT_SQL} AS fraud_count,
               count(DISTINCT user_id) FILTER (is_flagged_fraud) AS flagged_users,
               min(timestamp) AS first_seen, max(timestamp) AS last_seen
        FROM scored WHERE {column} IS NOT NULL GROUP BY ALL HAVING user_count > 1"""
    for link_type, column in {"device": "device_id", "ip": "ip_address"}.items()
)


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into rings, the connected components of the shared-device graph."""
    return networks.find_account_rings(read_stored_transactions(spark, data_dir))


ACCOUNT_RINGS_SQL = f"""{_PATHS_SQL},
    members AS (SELECT user_id, min(origin) AS ring_id FROM paths GROUP BY ALL)
    FROM members JOIN (
        SELECT ring_id, count(DISTINCT user_id) AS ring_size, count(DISTINCT device_id) AS ring_devices,
               count(*) FILTER (is_fraud_label) AS ring_fraud_txns
        FROM stored_transactions JOIN members USING (user_id) GROUP BY ALL) USING (ring_id)"""


def hops_from_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-device hops from each user to the nearest user with confirmed fraud."""
    return networks.compute_hops_from_fraud(read_stored_transactions(spark, data_dir))


HOPS_FROM_FRAUD_SQL = f"""{_PATHS_SQL}
    SELECT user_id, min(hops) FILTER (is_source) AS hops,
           first(origin ORDER BY hops, origin) FILTER (is_source) AS nearest_source
    FROM (SELECT *, origin IN (SELECT user_id FROM stored_transactions WHERE is_fraud_label) AS is_source FROM paths)
    GROUP BY user_id"""


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from flagged users across shared devices to rank unflagged users."""
    return networks.propagate_risk(scored(spark, data_dir))


_RISK_STEPS_SQL = ", ".join(f"""risk_{step + 1} AS MATERIALIZED (
        SELECT user_id, own_risk, (own_risk + coalesce(avg(device_risk), own_risk)) / 2 AS propagated_risk
        FROM risk_0 LEFT JOIN usage USING (user_id)
        LEFT JOIN (SELECT device_id, avg(propagated_risk) AS device_risk
                   FROM usage JOIN risk_{step} USING (user_id) GROUP BY ALL) USING (device_id)
        GROUP BY user_id, own_risk)""" for step in range(10))
PROPAGATED_RISK_SQL = f"""
    WITH scored AS MATERIALIZED ({SCORED_SQL}),
    usage AS MATERIALIZED (SELECT DISTINCT user_id, device_id FROM scored WHERE device_id IS NOT NULL),
    risk_0 AS MATERIALIZED (
        SELECT user_id, {FLAGGED_COUNT_SQL} / count(*) AS own_risk, own_risk AS propagated_risk FROM scored GROUP BY user_id),
    {_RISK_STEPS_SQL}
    FROM risk_10"""


def ring_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split large account rings into densely connected communities small enough to investigate."""
    return networks.detect_ring_communities(read_stored_transactions(spark, data_dir))


def common_points_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where unusually many users made a purchase in the week before their first confirmed fraud."""
    return networks.find_common_points_of_purchase(
        read_stored_transactions(spark, data_dir)
    )


COMMON_POINTS_OF_PURCHASE_SQL = f"""
    SELECT *, customers * (sum(victims) OVER () / sum(customers) OVER ()) AS expected_victims,
           CASE WHEN victims <= expected_victims THEN 0
                ELSE victims * ln(victims / expected_victims) - victims + expected_victims END AS surprise
    FROM (SELECT merchant, count(DISTINCT user_id) AS customers,
                 count(DISTINCT user_id) FILTER (
                     date_trunc('second', defrauded_at) <= date_trunc('second', timestamp) + INTERVAL 7 DAYS) AS victims
          FROM (SELECT *, min(timestamp) FILTER (is_fraud_label) OVER (PARTITION BY user_id) AS defrauded_at
                FROM ({DATED_SQL}))
          WHERE amount > 0 AND merchant IS NOT NULL AND (timestamp < defrauded_at) IS NOT FALSE GROUP BY merchant)"""
