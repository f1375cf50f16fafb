import random
import re

import pyarrow as pa
import pytest

from stayledger.llm import automaton
from stayledger.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    sorted_tuples,
    generate_text,
    table,
    with_colliding_columns,
)


def reference_words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_overlap(text, items):
    tokens = reference_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_tokens = reference_words(item_text)
        n = min(10, len(item_tokens))
        ngrams = {
            tuple(item_tokens[start : start + n])
            for start in range(len(item_tokens) - n + 1)
        }
        for start in range(len(tokens) if item_tokens else 0):
            if tuple(tokens[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(tokens), len(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("lane_words", [automaton.LANE_WORDS, 3])
def test_hits_match_brute_force_ngram_search(spark, monkeypatch, lane_words):
    monkeypatch.setattr(automaton, "LANE_WORDS", lane_words)
    rng = random.Random(2)
    question = generate_text(1, 25)
    items = [
        (9, question),
        (10, question[40:]),
        (2, "äpfel 東京"),
        (3, "a b a"),
        (3, "c c c c"),
    ]
    items += [(4, None), (5, " ?! "), (None, "two words"), (9, question)]
    texts = [
        *EDGE_CASE_TEXTS,
        question.upper(),
        question.replace(" ", ",\n"),
        "ÄPFEL 東京, äPFEL-東京",
    ]
    texts += [" ".join(question.split()[3:stop]) for stop in (12, 13)] + [
        f"x{question}x"
    ]
    texts += [" ".join(rng.choices("abc", k=15)) for _ in range(30)]
    rows = [
        *enumerate(texts),
        (None, f"{generate_text(2, 40_000)} {question}"),
        (1, "a b a"),
        (1, "a b a"),
    ]

    docs_df = with_colliding_columns(table(spark, rows))
    benchmark_df = with_colliding_columns(table(spark, items, BENCHMARK_SCHEMA))
    actual = find_contamination(docs_df, benchmark_df)
    actual = actual.select("row.doc_id", "n_words", "n_hit", "item_ids").collect()
    assert sorted_tuples(actual) == sorted_tuples(
        (doc_id, *reference_overlap(text, items)) for doc_id, text in rows
    )


def test_matches_overlapping_and_suffix_patterns(spark):
    rng = random.Random(5)
    items = [
        (item_id, " ".join(rng.choices("ab", k=rng.randint(6, 14))))
        for item_id in range(40)
    ]
    texts = [" ".join(rng.choices("aaabbbc", k=40)) for _ in range(60)]
    actual = find_contamination(
        table(spark, enumerate(texts)), table(spark, items, BENCHMARK_SCHEMA)
    )
    actual = actual.select("row.doc_id", "n_words", "n_hit", "item_ids").collect()
    assert sorted_tuples(actual) == [
        (doc_id, *reference_overlap(text, items)) for doc_id, text in enumerate(texts)
    ]


def test_large_benchmark_uses_a_single_scan(spark, capsys):
    items = [(item_id, generate_text(item_id, 80)) for item_id in range(4000)]
    texts = [
        f"{generate_text(-item_id, 30)} {items[item_id][1][100:300]}"
        for item_id in (7, 3999)
    ]
    docs_df = table(spark, enumerate(texts))
    benchmark_df = table(spark, items, BENCHMARK_SCHEMA)
    result_df = find_contamination(docs_df, benchmark_df).select(
        "n_words", "n_hit", "item_ids"
    )
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        reference_overlap(text, items) for text in texts
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "ExistingRDD" not in plan
    with pytest.raises(ValueError, match="max_benchmark_bytes"):
        find_contamination(docs_df, benchmark_df, max_benchmark_bytes=1_000_000)


def test_question_and_answer_spans_use_original_text_offsets(spark):
    schema = pa.schema(
        [(name, pa.string()) for name in ("item_id", "question", "answer")]
    )
    benchmark_df = table(
        spark, [("q1", "How tall is Zürich's tower?", "forty two metres")], schema
    )
    text = "😀 Quiz:\n  HOW   tall is Zürich's tower?! Überraschung: Forty-two metres"
    row = find_contamination(
        table(spark, [(1, text)]), benchmark_df, ["question", "answer"]
    ).first()
    passages = [text[span.start : span.end] for span in row.spans]
    assert passages == ["HOW   tall is Zürich's tower", "Forty-two metres"]
    assert row.item_ids == ["q1"]


def test_clean_rows_are_unchanged(spark):
    clean_rows = [(1, "the answers"), (1, "the answers"), (None, None), (2, "")]
    docs_df = with_colliding_columns(
        table(spark, [*clean_rows, (1, "The answer!"), (None, "so the answer is")])
    )
    result_df = drop_contaminated(
        docs_df, table(spark, [(1, "the answer")], BENCHMARK_SCHEMA)
    )
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        with_colliding_columns(table(spark, clean_rows)).collect()
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            table(spark, [(1, "a")]), table(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
