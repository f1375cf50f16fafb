"""Distributed jobs match reference implementations that process messages sequentially."""

from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from stayledger.operators import claims as claim_passes
from stayledger.operators.claims import find_conflicting_claims
from stayledger.plans.calendars import first_come_allocation
from stayledger.plans.edits import delete_rows_restricted
from stayledger.plans.intake import user_batches_atomic
from stayledger.schema import TABLES, USERS
from stayledger.sources.database_folder import DatabaseFolder
from tests.rows import (
    home,
    read_ordered_messages,
    read_rows,
    request,
    review,
    stay,
    sorted_tuples,
    user,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def input_dir(request, as_if_large):
    return request.getfixturevalue(request.param)


def reference_deletes(input_dir):
    rows_by_table = {
        s.name: {row[s.key]: row for row in read_rows(input_dir, s.name)}
        for s in TABLES
    }
    child_counts = Counter(
        (fk.refers_to, row[fk.name])
        for spec in TABLES
        for fk in spec.foreign_keys
        for row in rows_by_table[spec.name].values()
    )
    outcomes = []
    for message in read_ordered_messages(input_dir, "delete_requests"):
        for spec in reversed(TABLES):
            if (row_id := message[spec.key]) is None:
                continue
            if row_id not in rows_by_table[spec.name]:
                outcome = "not_found"
            elif child_counts[spec.name, row_id]:
                outcome = "still_referenced"
            else:
                outcome, row = "deleted", rows_by_table[spec.name].pop(row_id)
                child_counts.subtract(
                    (fk.refers_to, row[fk.name]) for fk in spec.foreign_keys
                )
            outcomes.append((message["seq"], spec.name, row_id, outcome))
    return sorted(outcomes), rows_by_table


def reference_batches(input_dir):
    existing_emails = {row["email"] for row in read_rows(input_dir, "users")}
    batches, outcomes = defaultdict(list), []
    for signup in read_ordered_messages(input_dir, "user_signups"):
        batches[signup["batch_id"]].append(signup)
    max_lengths = {"name": 100, "email": 150, "phone": 20}
    for batch_id, rows in batches.items():
        emails = {(row["email"] or "")[:150] for row in rows}
        if any(
            len((row[c] or "").rstrip(" ")) > n
            for row in rows
            for c, n in max_lengths.items()
        ):
            outcome = "too_long"
        elif any(row["name"] is None or row["email"] is None for row in rows):
            outcome = "not_null"
        elif emails & existing_emails or len(emails) < len(rows):
            outcome = "duplicate_key"
        else:
            outcome = "committed"
            existing_emails |= emails
        outcomes.append((batch_id, len(rows), outcome))
    return sorted(outcomes), existing_emails


def reference_allocation(input_dir):
    def get_property_nights(row):
        if None in (row["check_in"], row["check_out"]):
            return set()
        days = range(row["check_in"].toordinal(), row["check_out"].toordinal())
        return {(row["property_id"], night) for night in days}

    user_ids = {row["user_id"] for row in read_rows(input_dir, "users")}
    property_ids = {
        row["property_id"] for row in read_rows(input_dir, "rental_properties")
    }
    booked, granted, outcomes = set(), set(), []
    for row in read_rows(input_dir, "bookings"):
        if (row["status"] or "").strip(" ").lower() != "cancelled":
            booked |= get_property_nights(row)
    for row in read_ordered_messages(input_dir, "booking_requests"):
        if (
            (requested := get_property_nights(row))
            and row["guest_id"] in user_ids
            and row["property_id"] in property_ids
        ):
            outcome = (
                "taken"
                if requested & booked
                else "outrun" if requested & granted else "granted"
            )
            if outcome == "granted":
                granted |= requested
            outcomes.append((row["seq"], row["property_id"], outcome))
    return outcomes


def test_restricted_deletes_match_reference(spark, input_dir, database_dir):
    outcomes, remaining = reference_deletes(input_dir)
    assert (
        sorted_tuples(delete_rows_restricted(spark, input_dir, database_dir))
        == outcomes
    )

    db = DatabaseFolder(spark, database_dir).load()
    for spec in TABLES:
        assert sorted_tuples(db[spec].rows, spec.key) == [
            (key,) for key in sorted(remaining[spec.name])
        ]
        assert db[spec].last_id == max(
            row[spec.key] for row in read_rows(input_dir, spec.name)
        )


def test_rejected_delete_succeeds_when_retried_with_all_child_rows(spark, make_input):
    parent_keys = {"user_id": 1, "property_id": 1, "booking_id": 1}
    input_dir = make_input(
        users=[user(1)],
        rental_properties=[home(1, 1)],
        bookings=[stay(1, 1, 1)],
        reviews=[review(1, 1, 5)],
        delete_requests=[
            {"seq": 1, **parent_keys},
            {"seq": 2, **parent_keys, "review_id": 1},
            {"seq": 3, "user_id": 1},
            {"seq": 4},
        ],
    )
    assert Counter(
        sorted_tuples(delete_rows_restricted(spark, input_dir), "seq", "outcome")
    ) == {
        (1, "still_referenced"): 3,
        (2, "deleted"): 4,
        (3, "not_found"): 1,
    }


def test_signup_batches_match_reference(spark, input_dir, database_dir):
    outcomes, emails = reference_batches(input_dir)
    assert (
        sorted_tuples(user_batches_atomic(spark, input_dir, database_dir)) == outcomes
    )

    folder = DatabaseFolder(spark, database_dir)
    users = folder.load()[USERS]
    assert sorted_tuples(users.rows, "email") == [(email,) for email in sorted(emails)]
    assert (users.last_id,) == sorted_tuples(users.rows, "user_id")[-1]
    rejected_count = sum(
        size for _, size, outcome in outcomes if outcome != "committed"
    )
    assert folder.quarantine("signup_batches").count() == rejected_count


@pytest.mark.parametrize("length, walk_length", [(2000, 10_000), (40, 21)])
def test_conflict_chain_rejects_every_other_statement(spark, length, walk_length):
    turns = [turn for turn in range(length) for _ in range(2)]
    claim_keys = [turn + offset for turn in range(length) for offset in range(2)]
    claims = spark.createDataFrame(pa.table({"turn": turns, "claim": claim_keys}))
    rejected_turns = {
        row.turn for row in find_conflicting_claims(claims, walk_length).collect()
    }
    assert rejected_turns == set(range(1, length, 2))


def test_independent_conflict_chains_resolve_in_one_pass(
    spark, monkeypatch, as_if_large
):
    pass_results = []
    original_pass = claim_passes._beaten_among_earliest

    def record_pass(*args):
        pass_results.append(original_pass(*args))
        return pass_results[-1]

    monkeypatch.setattr(claim_passes, "_beaten_among_earliest", record_pass)
    n_chains, length = 50, 12
    turns = [turn for turn in range(n_chains * length) for _ in range(2)]
    claim_keys = [
        turn + offset for turn in range(n_chains * length) for offset in (0, n_chains)
    ]
    claims = spark.createDataFrame(pa.table({"turn": turns, "claim": claim_keys}))
    rejected_turns = {
        row.turn
        for row in find_conflicting_claims(claims, walk_length=2 * length).collect()
    }
    assert rejected_turns == {turn for turn in turns if turn // n_chains % 2}
    assert len(pass_results) == 1


def test_allocation_matches_reference(spark, input_dir):
    assert sorted_tuples(
        first_come_allocation(spark, input_dir)
    ) == reference_allocation(input_dir)


def test_rejected_request_does_not_block_later_requests(spark, make_input):
    overlapping_requests = [request(seq, 1, 1, seq, seq + 2) for seq in range(500)]
    input_dir = make_input(
        users=[user(1)],
        rental_properties=[home(1, 1)],
        bookings=[stay(1, 1, 1, 0, 1), stay(2, 1, 1, 0, 600, status="Cancelled ")],
        booking_requests=overlapping_requests,
    )
    outcomes = [
        outcome
        for _, _, outcome in sorted_tuples(first_come_allocation(spark, input_dir))
    ]
    assert outcomes == ["taken", *["granted", "outrun"] * 249, "granted"]
