"""Tests for erasing user PII. All users and their personal data are synthetic."""

import pytest

from stayledger import erasure, stages
from stayledger.plans.operations import erase_personal_data
from stayledger.sources.database_folder import DatabaseFolder, open_database
from tests.rows import home, review, stay, sorted_tuples, user

SIGNUP = {"seq": 1, "batch_id": 1, "name": "secret", "email": " SECRET@example.com "}
TABLES = {
    "users": [
        user(1, name="secret", email="secret@example.com", phone="secret"),
        user(2, name="secret", email="Secret@example.com"),
        user(3, email="user1@erased.invalid"),
    ],
    "rental_properties": [
        home(4, 1, address="secret", description=""),
        home(5, 3, address="kept"),
    ],
    "bookings": [stay(6, 5, 2), stay(7, 4, 3)],
    "reviews": [review(8, 6, 5, comment="secret"), review(9, 7, 1, comment="kept")],
    "delete_requests": [
        {"seq": seq, "user_id": key} for seq, key in enumerate([1, 2, 2, None, 99])
    ],
    "user_signups": [
        SIGNUP,
        SIGNUP,
        {**SIGNUP, "seq": 2, "name": "kept", "email": "kept"},
    ],
    "property_submissions": [
        {"seq": 1, "host_id": 2},
        {"seq": 2, "host_id": 3, "address": "kept"},
    ],
    "review_submissions": [{"seq": 1, "booking_id": 6, "comment": "secret"}],
    "review_edits": [{"seq": 1, "review_id": 8, "rating": 4, "comment": "secret"}],
}
EXPECTED_LOG = [
    ("property_submissions", 1, 2, 0),
    ("rental_properties", 4, 1, 2),
    ("review_edits", 1, 2, 1),
    ("review_submissions", 1, 2, 1),
    ("reviews", 8, 2, 1),
    ("user_signups", 1, 1, 2),
    ("users", 1, 1, 3),
    ("users", 2, 2, 2),
]


def test_erasure_removes_pii_from_existing_database_and_is_idempotent(
    spark, make_input, database_dir
):
    input_dir = make_input(**TABLES)
    for stage in (stages.NEW_REVIEWS, stages.EDITED_REVIEWS):
        stage.run(open_database(spark, input_dir, database_dir), input_dir)
    for _ in range(2):
        assert (
            sorted_tuples(erase_personal_data(spark, input_dir, database_dir))
            == EXPECTED_LOG
        )

    folder = DatabaseFolder(spark, database_dir)
    contents = {name: sorted_tuples(folder.read(name)) for name in folder.table_names}
    assert "secret" not in str(contents).lower() and str(contents).count("kept") == 5
    assert (
        len(contents["feeds/user_signups"]) == 3
        and len(contents["quarantine/new_reviews"]) == 1
    )
    assert [row[:4] for row in contents["users"]] == [
        (1, "Erased user", "user1@erased1.invalid", None),
        (2, "Erased user", "user2@erased1.invalid", None),
        (3, "U3", "user1@erased.invalid", None),
    ]
    assert [row[:3] for row in contents["reviews"]] == [(8, 6, 4), (9, 7, 1)]
    assert folder.load().bookings.count() == 2


def test_incomplete_erasure_is_not_committed(
    spark, make_input, database_dir, monkeypatch
):
    original_cleared = erasure.Erasure.cleared

    def clear_except_review_edits(self, df, pii_spec):
        return (
            df
            if pii_spec == erasure.REVIEW_EDIT_PII
            else original_cleared(self, df, pii_spec)
        )

    monkeypatch.setattr(erasure.Erasure, "cleared", clear_except_review_edits)
    with pytest.raises(erasure.IncompleteErasure, match="feeds/review_edits"):
        erase_personal_data(spark, make_input(**TABLES), database_dir)
    assert DatabaseFolder(spark, database_dir).version == 0
