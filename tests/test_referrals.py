"""Referral paths match a reference breadth-first search of the guest-host graph."""

from collections import Counter, defaultdict

import pytest

from stayledger.operators import graphs
from stayledger.plans.insights import referral_paths
from tests.rows import home, read_rows, stay, sorted_tuples, user


def reference_paths(input_dir, start=None):
    user_ids = {row["user_id"] for row in read_rows(input_dir, "users")}
    properties = read_rows(input_dir, "rental_properties")
    host_by_property = {row["property_id"]: row["host_id"] for row in properties}
    adjacency = defaultdict(set)
    for booking in read_rows(input_dir, "bookings"):
        guest = booking["guest_id"]
        host = host_by_property.get(booking["property_id"])
        if {guest, host} <= user_ids:
            adjacency[guest].add(host)
            adjacency[host].add(guest)
    property_counts = Counter(host_by_property.values())
    start = start or min(
        user_ids, key=lambda user_id: (-property_counts[user_id], user_id)
    )
    paths, frontier = {start: (0, None, str(start))}, {start}
    while frontier:
        next_frontier = {
            neighbor for user_id in frontier for neighbor in adjacency[user_id]
        } - paths.keys()
        for user_id in next_frontier:
            parent = min(adjacency[user_id] & frontier)
            paths[user_id] = (
                paths[parent][0] + 1,
                parent,
                f"{paths[parent][2]},{user_id}",
            )
        frontier = next_frontier
    return [
        (user_id, *paths.get(user_id, (None, None, None)))
        for user_id in sorted(user_ids)
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_paths_start_from_host_with_most_properties_by_default(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert sorted_tuples(referral_paths(spark, input_dir)) == reference_paths(input_dir)


def test_long_cycle_is_fully_traversed(spark, make_input, monkeypatch):
    monkeypatch.setattr(graphs, "PASSED_PER_PRUNING", 3)
    cycle_ids = range(1, 25)
    unknown_host_bookings = [stay(98, 99, 3), stay(99, 99, 50)]
    input_dir = make_input(
        users=[user(key) for key in (*cycle_ids, 50)],
        rental_properties=[home(key, key) for key in (*cycle_ids, 99)],
        bookings=[stay(key, key, key % 24 + 1) for key in cycle_ids]
        + unknown_host_bookings,
    )
    paths = sorted_tuples(referral_paths(spark, input_dir, start_user_id=3))
    assert paths == reference_paths(input_dir, start=3)
    assert paths[14][:3] == (15, 12, 14) and paths[-1] == (50, None, None, None)


def test_empty_input_returns_no_paths_and_rejects_explicit_start(spark, empty_dir):
    assert referral_paths(spark, empty_dir).collect() == []
    with pytest.raises(ValueError, match="no user 1"):
        referral_paths(spark, empty_dir, start_user_id=1)
