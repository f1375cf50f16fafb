from collections import Counter

import pytest

import corpus_pipeline
from stayledger.sources.scratch import scratch_table
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    sorted_tuples,
    generate_text,
    table,
    with_colliding_columns,
    words,
)

QUESTION = generate_text("question", 15)


@pytest.fixture
def input_dir(spark, tmp_path):
    benchmark = table(spark, [(1, QUESTION), (None, None)], BENCHMARK_SCHEMA)
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, input_dir):
    clean = [(key, generate_text(key, 200), "abc"[key % 3]) for key in range(45)]
    clean += [
        (None, generate_text("no id", 200), None),
        (45, generate_text("long", 20_000), "b"),
    ]
    contaminated = [(50, f"{generate_text(50, 200)} {QUESTION}", "a")]
    duplicates = [
        clean[0],
        (60, clean[1][1].upper(), "c"),
        (61, f"{clean[-1][1]} more", "a"),
    ]
    low_quality = [(70, text, None) for text in EDGE_CASE_TEXTS] + [
        (71, "spam " * 50, "a")
    ]
    expected = [clean + contaminated + duplicates, clean + contaminated, clean]

    docs = with_colliding_columns(
        table(spark, clean + contaminated + duplicates + low_quality)
    )
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = scratch_table(stage(spark, docs, input_dir))
        results.append(docs.collect())

    for result, rows in zip(results, expected):
        assert sorted_tuples(row[:3] for row in result) == sorted_tuples(rows)
    mixed, packed = results[3:]
    word_counts = Counter(row.source for row in mixed for _ in words(row.text))
    # Of 29,200 words, "a" and the null source are upsampled 3x, and the remainder is split 2:1.
    assert word_counts == {"a": 9000, None: 600, "b": 13_067, "c": 6533}
    assert sorted_tuples(row[:1] for row in packed) == sorted_tuples(
        row[:1] for row in mixed
    )


def test_token_files_preserve_source_mixing_order(spark, input_dir, nothing_is_few):
    docs = table(
        spark, [(key, generate_text(key, 700), "abc"[key % 3]) for key in range(40)]
    )
    mixed = corpus_pipeline.mix_sources(spark, docs, input_dir)
    packed = corpus_pipeline.pack_token_ids(spark, scratch_table(mixed), input_dir)
    sampled_ids = [row.doc_id for row in mixed.collect()]
    assert (
        [row.doc_id for row in packed.orderBy("start").collect()]
        == sampled_ids
        != sorted(sampled_ids)
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", {3, None}),
        ("simhash_near_dedup", {0, 3, None}),
        ("benchmark_decontamination", {0, 1, 2, 3, None}),
        ("source_mixing", {3, None}),
        ("token_id_output", {0, 1, 2, 3, None}),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, input_dir, name, kept):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS[:3], generate_text("long", 30_000)]),
        *[(None, generate_text(1, 50), "a")] * 2,
    ]
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, with_colliding_columns(table(spark, rows)), input_dir)
    assert {row.doc_id for row in result.collect()} == kept


def test_empty_corpus_returns_no_rows(spark, input_dir):
    table(spark, []).write.parquet(f"{input_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, input_dir)
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result.collect() == []
