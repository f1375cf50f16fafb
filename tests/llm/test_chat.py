import random

import pyarrow as pa
import pytest

from stayledger.llm.chat import (
    BYTES_PER_TASK,
    expand_by_length,
    expand_replies,
    restore_conversations,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_tuples,
    generate_text,
    table,
    with_colliding_columns,
)

# All conversation turns below are synthetic test data.
TURNS_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("turn", pa.int64()),
        ("role", pa.string()),
        ("text", pa.string()),
    ]
)


def test_each_reply_yields_an_example_with_loss_on_that_reply_only(
    spark, assert_native
):
    messages = [
        ("user", "Hi 😀"),
        ("assistant", "a < b"),
        ("user", "?"),
        ("assistant", "</turn>"),
    ]
    rows = [
        (1, index, *turn) for index, turn in enumerate([*messages, ("user", "Bye")])
    ]
    result_df = expand_replies(
        table(spark, [*rows[::-1], (2, 0, "user", "Hello?")], TURNS_SCHEMA)
    )
    first, second = result_df.orderBy("n_turns").collect()
    assert (
        first.text
        == "<turn>user<text>Hi 😀</turn>\n<turn>assistant<text>a < b</turn>\n"
    )
    suffix = "<turn>user<text>?</turn>\n<turn>assistant<text><\\/turn></turn>\n"
    assert second.text == first.text + suffix
    loss_texts = [row.text[row.loss_start : row.loss_end] for row in (first, second)]
    assert loss_texts == ["a < b", "<\\/turn>"]
    assert (first.is_last, second.is_last) == (False, True)
    assert_native(result_df)


@pytest.mark.parametrize("bytes_per_task", [BYTES_PER_TASK, 300])
def test_conversations_round_trip(spark, bytes_per_task):
    rng = random.Random(9)
    fragments = [
        "<",
        ">",
        "\\",
        "/",
        "turn",
        "<turn>",
        "</turn>\n",
        "<text>",
        "<\\text>",
        "$1",
        "\n",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = ["user", "assistant", "assistant", None, "<text>assistant"]
    rows = [
        (index % 40, index, rng.choice(roles), generate_adversarial_text())
        for index in range(300)
    ]
    rows += [
        (None, index, "assistant", text) for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (50, None, "user", "last"),
        (50, 1, "user", "b"),
        *[(50, 1, "assistant", "z")] * 2,
    ]
    rows += [
        (51, 0, "system", "alone"),
        (52, 0, "assistant", generate_text("long", 100_000)),
    ]

    def turn_sort_key(row):
        return row[1] is None, row[1], row[2] or "", row[3] or ""

    expected = {}
    for conv_id, _, role, text in sorted(rows, key=turn_sort_key):
        expected.setdefault(conv_id, []).append((role or "", text or ""))
    turns_df = with_colliding_columns(table(spark, rows, TURNS_SCHEMA))
    examples_df = expand_replies(
        turns_df, keep_unanswered=True, bytes_per_task=bytes_per_task
    )
    restored_df = restore_conversations(examples_df).select(
        "conv_id", "turns", "trained_text"
    )
    assert sorted_tuples(restored_df.collect()) == sorted_tuples(
        (
            conv_id,
            messages,
            "".join(text for role, text in messages if role == "assistant"),
        )
        for conv_id, messages in expected.items()
    )


def test_long_conversation_is_expanded_across_partitions(spark):
    turns_df = table(
        spark, [(1, index, "assistant", "word") for index in range(200)], TURNS_SCHEMA
    )
    examples_df = expand_replies(turns_df, bytes_per_task=50_000)
    actual = examples_df.selectExpr("n_turns", "spark_partition_id() AS task").collect()
    assert sorted(row.n_turns for row in actual) == list(range(1, 201))
    assert len({row.task for row in actual}) > 2


def test_short_conversations_are_restored_without_an_extra_shuffle(spark):
    rows = [
        (n_turns, index, "assistant", "ab")
        for n_turns in (2, 200)
        for index in range(n_turns)
    ]
    example_dfs = expand_by_length(
        table(spark, rows, TURNS_SCHEMA), bytes_per_task=50_000
    )
    short_df, long_df = map(restore_conversations, example_dfs)
    assert (
        short_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("hashpartitioning")
        == 1
    )
    for restored_df, n_turns in [(short_df, 2), (long_df, 200)]:
        (row,) = restored_df.collect()
        assert (row.conv_id, len(row.turns), row.trained_text) == (
            n_turns,
            n_turns,
            "ab" * n_turns,
        )


def test_empty_input_yields_no_examples(spark):
    assert (
        restore_conversations(expand_replies(table(spark, [], TURNS_SCHEMA))).collect()
        == []
    )
