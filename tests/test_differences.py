"""Tests for diffing two database snapshots. All data is synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from stayledger.operators.differences import changed_rows
from stayledger.plans import intake, operations
from stayledger.schema import USERS
from stayledger.sources.database_folder import read_database
from stayledger.sources.store import TableStore
from tests.rows import home, request, review, stay, sorted_tuples, user


def test_diff_detects_all_changes_and_writes_old_and_new_values(
    spark, make_input, tmp_path
):
    noon = datetime(2025, 1, 1, 12)
    old_dir = make_input(
        users=[
            user(1),
            user(2, created_at=noon),
            user(3, name="Zo\u00eb"),
            user(4),
            user(5),
        ],
        bookings=[stay(1, 1, 1, status="confirmed")],
        reviews=[review(1, None, None), review(2, None, 3, comment="NULL")],
    )
    new_dir = make_input(
        users=[
            user(1),
            user(2, created_at=noon.replace(microsecond=1)),
            user(3, name="Zoe\u0308"),
            user(4, name="u4", phone=""),
            user(6),
        ],
        bookings=[stay(1, 1, 1, status="confirmed ")],
        reviews=[review(1, None, None), review(2, 3, None)],
    )
    changes_dir = str(tmp_path / "changes")
    assert sorted_tuples(
        operations.database_diff(spark, new_dir, old_dir, changes_dir)
    ) == [
        ("bookings", 1, "updated", "status"),
        ("reviews", 2, "updated", "booking_id,rating,comment"),
        ("users", 2, "updated", "created_at"),
        ("users", 3, "updated", "name"),
        ("users", 4, "updated", "name,phone"),
        ("users", 5, "deleted", None),
        ("users", 6, "inserted", None),
    ]

    changes_df = TableStore(spark, changes_dir).read("changes/users")
    old_df = read_database(spark, old_dir).users
    new_df = read_database(spark, new_dir).users
    for source_df, side, target_df in [
        (old_df, "new", new_df),
        (new_df, "old", old_df),
    ]:
        unchanged_df = source_df.join(
            changes_df, source_df.user_id == changes_df.row_id, "left_anti"
        )
        patched_df = unchanged_df.union(
            changes_df.where(f"{side} IS NOT NULL").select(f"{side}.*")
        )
        assert sorted_tuples(patched_df) == sorted_tuples(target_df)


def test_diff_defaults_to_source_export_and_is_read_only(
    spark, make_input, database_dir
):
    input_dir = make_input(
        users=[user(1)],
        rental_properties=[home(1, 1)],
        booking_requests=[request(1, 1, 1)],
    )
    intake.booking_intake(spark, input_dir, database_dir)
    files_before = sorted(Path(database_dir).parent.rglob("*"))
    assert sorted_tuples(operations.database_diff(spark, database_dir)) == [
        ("bookings", 1, "inserted", None),
        ("rental_properties", 1, "updated", "booking_count"),
    ]
    assert sorted(Path(database_dir).parent.rglob("*")) == files_before
    with pytest.raises(ValueError, match="name the earlier state"):
        operations.database_diff(spark, input_dir)


def test_diff_skips_scan_of_table_shared_by_both_snapshots(spark, make_input):
    input_dir = make_input(users=[user(1)])
    changes_df = changed_rows(
        *[read_database(spark, input_dir)[USERS] for _ in range(2)]
    )
    assert changes_df.inputFiles() == [] and changes_df.isEmpty()
