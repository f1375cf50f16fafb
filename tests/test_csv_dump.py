import csv
from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayledger.schema import BOOKINGS, REVIEWS, USERS
from stayledger.sources.csv_dump import dump_table, restore_table
from tests.rows import arrow_table, review, stay, sorted_tuples

TEXTS = st.none() | st.text('a ,"\\\r\n\t\0#﻿N😀') | st.text() | st.just("NULL")
ROWS = st.fixed_dictionaries(
    {
        "user_id": st.integers(-(2**63), 2**63 - 1),
        "name": TEXTS,
        "email": TEXTS,
        "phone": TEXTS,
        "created_at": st.none() | st.datetimes(),
    }
)


def check_round_trip(spark, spec, rows, output_dir):
    original_df = spark.createDataFrame(arrow_table(spec.name, rows), spec.schema)
    dump_table(original_df, str(output_dir / "dump"))
    assert sorted_tuples(
        restore_table(spark, spec, str(output_dir / "dump"))
    ) == sorted_tuples(original_df)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(ROWS, min_size=30))
def test_arbitrary_strings_and_timestamps_round_trip(spark, tmp_path_factory, rows):
    check_round_trip(spark, USERS, rows, tmp_path_factory.mktemp("csv"))


def test_special_characters_and_boundary_dates_round_trip(spark, tmp_path):
    special_texts = [
        "".join(chars)
        for size in range(5)
        for chars in product('a ,"\\\r\n\0', repeat=size)
    ]
    texts = [None, "x" * 200_000, *special_texts]
    boundary_dates = {"check_in": date.min, "check_out": date.max}
    rows = [
        stay(key, 1, 1, status=text, **boundary_dates) for key, text in enumerate(texts)
    ]
    check_round_trip(spark, BOOKINGS, rows, tmp_path)


def test_dump_is_readable_by_standard_csv_reader(spark, tmp_path):
    comment = ' a "b",\\\r\nc '
    df = spark.createDataFrame(
        arrow_table("reviews", [review(1, None, 5, comment=comment)])
    )
    dump_table(df.coalesce(1), str(tmp_path / "dump"))
    (csv_path,) = (tmp_path / "dump").glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert list(csv.reader(csv_file)) == [
            REVIEWS.columns,
            ["1", "", "5", comment, ""],
        ]


HEADER = ",".join(REVIEWS.columns)


# These CSV files are intentionally malformed.
@pytest.mark.parametrize(
    "content",
    [
        f"{HEADER}\n1,2,five,,\n",
        f"{HEADER}\n1,2,5\n",
        f"{HEADER}\n1,2,5,a,,extra\n",
        f'{HEADER}\n1,2,5,"a"b",\n',
        "booking_id,review_id,rating,comment,created_at\n1,2,5,,\n",
    ],
)
def test_restore_rejects_malformed_files(spark, tmp_path, content):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        restore_table(spark, REVIEWS, str(tmp_path)).collect()
