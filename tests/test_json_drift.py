"""Tests for JSON request field profiling. All messages, including malformed ones, are synthetic."""

import json
import random
from collections import defaultdict

import pyarrow as pa

from stayledger.sources.json_drift import profile_field_usage

MESSAGES_SCHEMA = pa.schema(
    {"seq": pa.int64(), "message": pa.string(), "path": pa.int32()}
)
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
NAMES = [
    "guest_id",
    "stay",
    "end_d",
    "party",
    "Party",
    "a.b",
    'say "hi"',
    "",
    "é",
    "a: BIGINT, b",
]
LEAVES = [None, True, 7, -1.5, 1e300, 2**70, "", "7", [], [{"hidden": 1}], {}]


def usage(spark, messages):
    table = pa.Table.from_pylist(
        [{"seq": seq, "message": text} for seq, text in messages], MESSAGES_SCHEMA
    )
    profile_rows = profile_field_usage(
        spark.createDataFrame(table).repartition(3)
    ).collect()
    assert len({row[:2] for row in profile_rows}) == len(profile_rows)
    return {row[:2]: row[2:] for row in profile_rows}


def random_object(rng, depth):
    names = rng.sample(NAMES, rng.randrange(4))
    nested_flags = [depth and rng.random() < 0.4 for _ in names]
    values = [
        random_object(rng, depth - 1) if is_nested else rng.choice(LEAVES)
        for is_nested in nested_flags
    ]
    return dict(zip(names, values))


def iter_fields(value, path="$"):
    yield path, JSON_TYPES.get(type(value), "number")
    for name, child in value.items() if isinstance(value, dict) else ():
        is_identifier = name.isascii() and name.isidentifier()
        segment = (
            f".{name}" if is_identifier else json.dumps([name], ensure_ascii=False)
        )
        yield from iter_fields(child, path + segment)


def test_field_usage_matches_reference_traversal(spark):
    rng = random.Random(0)
    seqs_by_field = defaultdict(list)
    objects = {seq: random_object(rng, depth=3) for seq in range(-5, 600)}
    for seq, value in objects.items():
        for field in iter_fields(value):
            seqs_by_field[field].append(seq)
    messages = [(seq, json.dumps(value)) for seq, value in objects.items()]
    actual = usage(spark, messages + messages[:50] + messages[:1] * 300)
    expected = {
        field: (len(seqs), min(seqs), max(seqs))
        for field, seqs in seqs_by_field.items()
    }
    assert {field: stats[:3] for field, stats in actual.items()} == expected


def test_maps_known_fields_to_columns_and_counts_malformed_messages(spark):
    messages = ['{"u_id": 1}', '{"u_id": "1", "stay": {"end_d": null, "u_id": 2}}']
    messages += [None, "", "[1]", '{"u_id": 1', "{} {}"]
    assert usage(spark, enumerate(messages)) == {
        ("$", "object"): (2, 0, 1, None),
        ("$", "malformed"): (5, 2, 6, None),
        ("$.u_id", "number"): (1, 0, 0, "guest_id"),
        ("$.u_id", "string"): (1, 1, 1, "guest_id"),
        ("$.stay", "object"): (1, 1, 1, None),
        ("$.stay.end_d", "null"): (1, 1, 1, "check_out"),
        ("$.stay.u_id", "number"): (1, 1, 1, None),
    }


def test_empty_input_returns_no_rows(spark):
    assert usage(spark, []) == {}
