"""Tests for JSON booking requests. All messages are synthetic, and some are deliberately invalid."""

import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stayledger.plans.exchanges import ingest_json_requests
from stayledger.plans.intake import booking_intake
from stayledger.sources.inputs import create_literal_df
from stayledger.sources.json_requests import (
    ACCEPTED,
    QUARANTINE,
    RequestInbox,
    parse_requests,
)
from tests.rows import home, sorted_tuples, user

DATES = '"check_in": "2026-05-01", "check_out": "2026-05-03"'
TYPED = (1, 2, date(2026, 5, 1), date(2026, 5, 3))
NULL_FIELDS = (None,) * 4

VALID_MESSAGES = {
    f'{{"guest_id": 1, "property_id": 2, {DATES}}}': TYPED,
    ' {"u_id": "1", "p_id": "+2", "start_d": "2026-05-01", "end_d": "2026-05-03"}\n': TYPED,
    f'{{"guest_id": null, "u_id": 1, "property_id": 2, "p_id": 3, "stay": {{{DATES}}}}}': TYPED,
    f'{{"guest_id": {2**63 - 1}, "p_id": "{-(2**63)}"}}': (
        2**63 - 1,
        -(2**63),
        None,
        None,
    ),
    '{"stay": null, "GUEST_ID": 1}': NULL_FIELDS,
    "{}": NULL_FIELDS,
}
TYPE_MISMATCHES = [
    *(
        f'{{"guest_id": {value}}}'
        for value in ("1.5", "true", '"one"', '""', "[1]", "{}", 2**63)
    ),
    *(
        f'{{"end_d": {value}}}'
        for value in ('"soon"', '"2026-02-30"', '"2026"', "20260501")
    ),
    *('{"stay": "long"}', '{"stay": {"check_in": 1}}', '{"guest_id": 1, "u_id": "x"}'),
]
MALFORMED = [
    None,
    "",
    "null",
    "7",
    '"{}"',
    "[{}]",
    '{"u_id": 1',
    "{'u_id': 1}",
    "{} {}",
    "{},{}",
]
MALFORMED += ["{}}", "{}] trailing", "{},1] trailing", '{"u_id": 1, "u_id": 2}']


def parse_messages(spark, messages):
    return parse_requests(
        create_literal_df(spark, [{"message": text} for text in messages])
    )


def test_parses_valid_messages_and_assigns_rejection_reasons(spark):
    actual = {
        row.message: row
        for row in parse_messages(
            spark, [*VALID_MESSAGES, *TYPE_MISMATCHES, *MALFORMED]
        ).collect()
    }
    assert {text: row.reason for text, row in actual.items()} == {
        **dict.fromkeys(VALID_MESSAGES),
        **dict.fromkeys(TYPE_MISMATCHES, "invalid_value"),
        **dict.fromkeys(MALFORMED, "malformed"),
    }
    assert {text: actual[text][2:6] for text in VALID_MESSAGES} == VALID_MESSAGES


def test_unknown_fields_are_preserved_in_extras(spark):
    unknown_fields = {"é": None, "party": {"ages": [34, 5.5]}, "a.b": "x", "Z": True}
    messages = [
        {"u_id": 1, **unknown_fields},
        {"stay": {"start_d": "2026-05-01", "late": 1}},
        {"p_id": 2},
    ]
    parsed_df = parse_messages(spark, map(json.dumps, messages)).orderBy("seq")
    rows = parsed_df.select("extra_fields", F.to_json("extras")).collect()
    assert [(names, extras and json.loads(extras)) for names, extras in rows] == [
        ("Z,a.b,party,é", unknown_fields),
        (None, {"stay": {"late": 1}}),
        (None, None),
    ]


def test_new_messages_are_ingested_as_deliveries_for_booking_intake(
    spark, make_input, tmp_path
):
    input_dir = make_input(users=[user(1)], rental_properties=[home(2, 1)])
    messages_dir = tmp_path / "messages"
    inbox_dir = str(tmp_path / "inbox")
    valid_json = f'{{"u_id": 1, "p_id": 2, {DATES}, "party": {{"adults": 2}}}}'

    def ingest(day, *messages):
        (messages_dir / day).mkdir(parents=True)
        table = pa.table(list(zip(*messages)), names=["seq", "message"])
        pq.write_table(table, messages_dir / day / "messages.parquet")
        result_df = ingest_json_requests(spark, input_dir, str(messages_dir), inbox_dir)
        return sorted_tuples(result_df, "seq", "outcome", "guest_id", "extra_fields")

    initial_outcomes = [(1, "accepted", 1, "party"), (2, "malformed", None, None)]
    assert (
        ingest("monday", (1, valid_json), (1, valid_json), (2, valid_json[:-1]))
        == initial_outcomes
    )
    assert ingest("tuesday", (2, valid_json[:-1])) == initial_outcomes
    assert ingest("wednesday", (3, TYPE_MISMATCHES[-1])) == [
        *initial_outcomes,
        (3, "invalid_value", None, None),
    ]

    inbox = RequestInbox(spark, inbox_dir)
    assert len(inbox.deliveries()) == 2
    assert sorted_tuples(inbox.read(QUARANTINE), "seq", "message") == [
        (2, valid_json[:-1]),
        (3, TYPE_MISMATCHES[-1]),
    ]
    assert sorted_tuples(
        inbox.read(ACCEPTED).selectExpr("extras:party.adults::int")
    ) == [(2,)]

    database_dir = str(tmp_path / "database")
    booking_intake(spark, input_dir, database_dir)
    outcomes_df = booking_intake(spark, inbox.deliveries()[0], database_dir)
    assert sorted_tuples(outcomes_df) == [(1, "accepted", 1, *TYPED)]
