"""Tests for rings, hop distances, communities and common points of purchase on graphs with known structure."""

from collections import Counter, defaultdict
from itertools import pairwise, permutations
from random import Random

from chargesift.analytics import networks
from chargesift.operators import communities as potts
from chargesift.queries.common import read_stored_transactions
from tests.support import (
    make_cleaned_df,
    make_df,
    records,
    collect_tuples,
    make_raw_row,
)


def make_linked_transactions(users, **shared_fields):
    """Build one transaction per user, all sharing the given fields, such as a device or IP address."""
    return [
        make_raw_row(f"{user} {shared_fields}", user_id=user, **shared_fields)
        for user in users
    ]


def make_user_chain(users):
    return [
        row
        for pair in pairwise(users)
        for row in make_linked_transactions(pair, device_id="+".join(pair))
    ]


def groups(rows, column):
    members = defaultdict(set)
    for row in rows:
        members[row[column]].add(row["user_id"])
    return members


def test_long_chain_forms_single_ring(spark):
    users = Random(0).sample([f"u{i:03}" for i in range(300)], 300)
    isolated_rows = make_linked_transactions(
        ["x"], device_id="own"
    ) + make_linked_transactions(["y", "z"], device_id=None)
    rings = groups(
        records(
            networks.find_account_rings(
                make_cleaned_df(spark, make_user_chain(users) + isolated_rows)
            )
        ),
        "ring_id",
    )
    assert rings == {"u000": set(users), "x": {"x"}, "y": {"y"}, "z": {"z"}}


def test_hops_use_nearest_source_and_break_ties_by_lowest_id(spark):
    users = ["z", *(f"u{i:02}" for i in range(9)), "a"]
    fraud_rows = make_linked_transactions(["z", "a"], is_fraud_label="true")
    result = networks.compute_hops_from_fraud(
        make_cleaned_df(
            spark, make_user_chain(users) + fraud_rows + make_user_chain(["far", "off"])
        )
    )
    expected = {(user, *min((i, "z"), (10 - i, "a"))) for i, user in enumerate(users)}
    assert set(collect_tuples(result)) == expected | {
        ("far", None, None),
        ("off", None, None),
    }


def test_long_chain_needs_far_fewer_materializations_than_hops(spark, written_plans):
    users = Random(0).sample([f"u{i:03}" for i in range(401)], 401)
    endpoints = users[0], users[-1]
    rows = (
        make_user_chain(users)
        + make_linked_transactions(endpoints, is_fraud_label="true")
        + make_user_chain(["far", "off"])
    )
    expected = {
        (user, *min((i, endpoints[0]), (400 - i, endpoints[1])))
        for i, user in enumerate(users)
    }
    assert (
        set(
            collect_tuples(
                networks.compute_hops_from_fraud(make_cleaned_df(spark, rows)).dropna()
            )
        )
        == expected
    )
    assert len(written_plans) < 45


def test_public_terminal_forms_one_ring_without_merging_communities(spark):
    user_groups = [
        [f"g{group:02}-{member}" for member in range(5)] for group in range(12)
    ]
    rows = make_linked_transactions(
        [user for group in user_groups for user in group], device_id="terminal"
    )
    for i, group in enumerate(user_groups):
        rows += make_linked_transactions(
            group, device_id=f"phone {i}"
        ) + make_linked_transactions(group[1:], ip_address=f"192.0.2.{i}")
    result = records(
        networks.detect_ring_communities(
            make_cleaned_df(
                spark,
                rows + make_linked_transactions(user_groups[3][:2], is_fraud_label="1"),
            )
        )
    )

    assert {(row["ring_id"], row["ring_size"]) for row in result} == {("g00-0", 60)}
    assert groups(result, "community_id") == {
        group[0]: set(group) for group in user_groups
    }
    assert groups(result, "community_fraud_amount")[20.0] == set(user_groups[3])


def test_communities_are_connected_and_locally_optimal(spark, sample_dir):
    history_df = read_stored_transactions(spark, sample_dir)
    result = records(networks.detect_ring_communities(history_df))
    transactions = records(history_df)
    rings = groups(result, "ring_id")
    communities = groups(result, "community_id")
    linked_groups = [
        users
        for link in ("device_id", "ip_address")
        for value, users in groups(transactions, link).items()
        if value
    ]

    assert sorted(row["user_id"] for row in result) == sorted(
        groups(transactions, "user_id")
    )
    assert max(map(len, communities.values())) <= 30 < max(map(len, rings.values()))
    for row in result:
        members = communities[row["community_id"]]
        assert (row["community_id"], row["community_size"]) == (
            min(members),
            len(members),
        )
        assert members <= rings[row["ring_id"]]
    for community_id, members in communities.items():
        reachable = {community_id}
        for _ in members:
            reachable |= {
                user
                for users in linked_groups
                if users & reachable
                for user in users & members
            }
        assert reachable == members

    community_by_user = {row["user_id"]: row["community_id"] for row in result}
    affinities = defaultdict(Counter)
    for link, weight in (("device_id", 1.0), ("ip_address", 0.5)):
        for users in (
            users
            for value, users in groups(transactions, link).items()
            if value is not None
        ):
            for user, neighbour in permutations(users, 2):
                affinities[user][community_by_user[neighbour]] += weight / (
                    len(users) - 1
                )
    for user, current_label in community_by_user.items():
        scores = {
            label: affinities[user][label] - 0.04 * len(communities[label] - {user})
            for label in {current_label, *affinities[user]}
        }
        assert scores[current_label] >= max(0, *scores.values()) - 1e-6


def test_high_degree_ips_are_not_looked_up_per_neighbour(spark, monkeypatch):
    users = [f"u{i:03}" for i in range(200)]
    rows = [
        row
        for carrier in range(4)
        for row in make_linked_transactions(users, ip_address=f"192.0.2.{carrier}")
    ]
    rows += [
        row
        for office in range(8)
        for row in make_linked_transactions(
            users[office::8], ip_address=f"198.51.100.{office}"
        )
    ]
    lookup_counts, original_attach = [], potts.attach

    def spy_attach(left, right, keys, *how):
        if keys == ["link", "option"]:
            lookup_counts.append(left.count())
        return original_attach(left, right, keys, *how)

    monkeypatch.setattr(potts, "attach", spy_attach)
    result = records(networks.detect_ring_communities(make_cleaned_df(spark, rows)))
    assert groups(result, "community_id") == {user: {user} for user in users}
    assert 0 < max(lookup_counts) <= len(rows)


def test_incremental_passes_match_full_passes(spark, monkeypatch):
    rng = Random(0)
    users = [f"u{i:02}" for i in range(60)]
    linked_groups = [
        users,
        *(rng.sample(users, size) for size in [2] * 24 + [3, 3, 4, 6]),
    ]
    pairs = [
        (user, str(link), 0.5 / (len(group) - 1))
        for link, group in enumerate(linked_groups)
        for user in group
    ]
    shared_links_df = make_df(
        spark, pairs, "user_id string, link string, affinity double"
    )
    results = []
    for pair_limit in (0, len(pairs)):
        monkeypatch.setattr(potts, "_PAIRS_NEAR_A_WISH", pair_limit)
        results.append(
            sorted(collect_tuples(potts.detect_communities(shared_links_df, 0.04)))
        )
    assert results[0] == results[1] and len(results[0]) == len(users)


def test_merchant_common_to_all_victims_ranks_first(spark):
    rows = []
    for i in range(60):
        user, is_victim = f"u{i}", i < 6
        rows.append(
            make_raw_row(f"usual {user}", "2026-03-14", user_id=user, merchant="Grocer")
        )
        if i < 8:
            rows.append(
                make_raw_row(
                    f"exposed {user}", "2026-03-10", user_id=user, merchant="Leaky"
                )
            )
        if is_victim:
            rows.append(
                make_raw_row(
                    f"long ago {user}", "2026-01-01", user_id=user, merchant="Florist"
                )
            )
            rows.append(
                make_raw_row(
                    f"fraud {user}",
                    "2026-03-15",
                    user_id=user,
                    merchant="Jeweller",
                    is_fraud_label="1",
                )
            )
    result = networks.find_common_points_of_purchase(make_cleaned_df(spark, rows))
    assert collect_tuples(result.select("merchant", "customers", "victims")) == [
        ("Leaky", 8, 6),
        ("Florist", 6, 0),
        ("Grocer", 60, 6),
    ]
