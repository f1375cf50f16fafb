import os
import random
import re
from collections import defaultdict
from itertools import combinations, product
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from stayledger.llm import line_dedup
from stayledger.llm.line_dedup import (
    BLOCK_BITS,
    SELECTIVE,
    dedup_lines,
    fingerprint_blocks,
)
from stayledger.operators.groups import ROWS_PER_TASK_SETTING
from stayledger.sources import scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_tuples,
    reference_component_labels,
    generate_text,
    replace_one_word,
    table,
    with_colliding_columns,
)


def reference_majority(hashes):
    values = np.array([value % 2**64 for value in hashes], np.uint64)
    bit_counts = [
        int((values >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)
    ]
    return sum(
        1 << bit for bit in range(BLOCK_BITS) if 2 * bit_counts[bit] > len(values)
    )


def reference_vote(line, pos):
    digest = 42
    for value, size in ((len(line), 4), (pos, 4), (ord(line[pos]) % 256, 1)):
        digest = xxhash.xxh64_intdigest(value.to_bytes(size, "little"), digest)
    return digest


def reference_similarity(a, b):
    offsets = np.arange(len(b) + 1)
    b_chars = np.array(list(b))
    row = offsets
    for i, char in enumerate(a, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (b_chars != char)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return 1 - row[-1] / max(len(a), len(b)) + 1e-12


def reference_dedup(texts, min_similarity):
    """Return each text's deduplicated lines, the candidate pair count and the matched pair count."""

    def normalise(line):
        return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))

    lines = sorted(
        {normalise(line) for text in texts for line in text.split("\n")} - {""}
    )
    candidates = {
        (a, b): similarity
        for (a, x), (b, y) in combinations(enumerate(lines), 2)
        if 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y))
        and (similarity := reference_similarity(x, y)) >= 0.8
    }
    edges = [
        pair for pair, similarity in candidates.items() if similarity >= min_similarity
    ]
    components = dict(zip(lines, reference_component_labels(len(lines), edges)))
    seen = set()
    results = []
    for text in texts:
        results.append([])
        for line in text.split("\n"):
            if (
                component_id := components.get(normalise(line))
            ) is None or component_id not in seen:
                results[-1].append(line)
            seen.add(component_id)
    return results, len(candidates), len(edges)


@pytest.mark.parametrize("min_similarity", [0.8, 0.993])
def test_dedup_matches_all_pairs_reference(
    spark, request, assert_native, min_similarity
):
    if min_similarity > 0.8:
        request.getfixturevalue("nothing_is_few")
    rng = random.Random(4)
    paragraphs = [generate_text(seed, 150) for seed in range(5)]
    line_pool = [
        replace_one_word(text, seed) for text in paragraphs for seed in range(8)
    ] + paragraphs
    line_pool += [
        "Accept cookies!",
        "ACCEPT   cookies",
        "---",
        "",
        "Größe: 1",
        "größe 1",
        "größe 2",
    ]
    texts = [
        "\n".join([*rng.choices(line_pool, k=5), generate_text(key, 9)])
        for key in range(100, 130)
    ]
    texts += [*EDGE_CASE_TEXTS[1:], *EDGE_CASE_TEXTS[1:]]

    docs = with_colliding_columns(table(spark, enumerate(texts)))
    result = dedup_lines(docs, min_similarity=min_similarity)
    expected_lines, n_candidates, n_matches = reference_dedup(texts, min_similarity)
    assert n_matches > 0 and (n_matches < n_candidates) == (min_similarity > 0.8)
    assert sorted_tuples(result.collect()) == [
        (key, "\n".join(lines), text.count("\n") + 1, text.count("\n") + 1 - len(lines))
        for key, (text, lines) in enumerate(zip(texts, expected_lines))
    ]
    assert_native(result)


def test_near_duplicate_removal_depends_only_on_edit_similarity_at_any_length(spark):
    # The lines and their typos are synthetic.
    lines = [
        generate_text((size, seed), size)
        for size in (3, 6, 12, 30, 80)
        for seed in range(12)
    ]
    edits = (
        lambda line: replace_one_word(line, line),
        lambda line: "".join(
            "x" if i % 15 == 3 else char for i, char in enumerate(line)
        ),
        lambda line: line[: len(line) - len(line) // 5].strip(),
        lambda line: line[: len(line) * 3 // 4].strip(),
    )
    pairs = [(line, edits[i % len(edits)](line)) for i, line in enumerate(lines)]
    expected = [
        a if reference_similarity(a, b) >= 0.8 else f"{a}\n{b}" for a, b in pairs
    ]
    assert 30 < len(set(expected) & set(lines)) < len(lines)
    result = dedup_lines(table(spark, enumerate(map("\n".join, pairs))))
    assert [row.text for row in result.orderBy("doc_id").collect()] == expected


def test_handles_edge_case_rows_and_very_long_lines(spark):
    long_line = generate_text("long", 50_000)
    rows = [
        (None, "shared\nown"),
        (5, "shared\nshared"),
        (5, "shared\nshared"),
        (5, "other"),
    ]
    rows += [
        (6, None),
        (6, ""),
        (7, long_line),
        (8, f"{replace_one_word(replace_one_word(long_line, 1), 2)}\nend"),
    ]
    assert sorted_tuples(dedup_lines(table(spark, rows)).collect()) == [
        (None, "own", 2, 1),
        (5, "other", 1, 0),
        (5, "shared", 2, 1),
        (6, None, 0, 0),
        (6, "", 1, 0),
        (7, long_line, 1, 0),
        (8, "end", 2, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(table(spark, [])).collect() == []


def compute_blocks(spark, lines):
    lines_df = table(
        spark,
        enumerate(lines),
        pa.schema([("node", pa.int64()), ("line", pa.string())]),
    )
    fingerprints = [{} for _ in lines]
    for node, block, bits in fingerprint_blocks(lines_df, SELECTIVE).collect():
        fingerprints[node][block] = bits
    return fingerprints


def test_block_fingerprint_is_bitwise_majority_of_sampled_hashes(spark):
    lines = [generate_text(size, size) for size in (1, 2, 5, 40, 3000)] + [
        " ".join("abcdefghijklmnopqrst")
    ]
    words_df = table(spark, enumerate(lines)).selectExpr(
        "doc_id", "explode(split(text, ' ')) AS w"
    )
    words_df = words_df.selectExpr(
        "doc_id", "hash(w) & -32 | length(w) AS code"
    ).distinct()
    words_df = words_df.selectExpr(
        "*", f"explode(sequence(0, {SELECTIVE.blocks - 1})) AS block"
    )
    by_block = defaultdict(list)
    for row in words_df.selectExpr(
        "*", "hash(code, block)", "xxhash64(code, block)"
    ).collect():
        by_block[row.doc_id, row.block].append(
            (row.code & 31, row[3] / 2**32 + 0.5, row[4])
        )

    expected = [{} for _ in lines]
    for (node, block), words in by_block.items():
        n_chars = sum(length for length, _, _ in words)
        sample_rate = min(SELECTIVE.max_chance, SELECTIVE.letters / n_chars)
        sampled = [
            (length, word_hash)
            for length, draw, word_hash in words
            if draw < sample_rate
        ]
        if sum(n for n, _ in sampled) >= min(
            SELECTIVE.min_letters, SELECTIVE.min_share * n_chars
        ):
            expected[node][block] = reference_majority(
                [word_hash for _, word_hash in sampled]
            )
    for node, line in enumerate(lines):
        for block, fractions in enumerate(SELECTIVE.place_shares(), SELECTIVE.blocks):
            positions = [int(fraction * len(line)) for fraction in fractions]
            expected[node][block] = reference_majority(
                [reference_vote(line, pos) for pos in positions]
            )
    assert compute_blocks(spark, lines) == expected


def test_selective_signature_matches_all_similar_candidates_with_high_recall(spark):
    rng, lines = random.Random(6), []
    for size in [*range(6, 40), *range(40, 400, 20)]:
        variants = [generate_text(size, size)]
        for _ in range(4):
            variant = rng.choice(variants)
            for _ in range(1 + size // 25):
                variant = replace_one_word(variant, rng.random())
            variants.append(variant)
        lines += [(size, line) for line in dict.fromkeys(variants)]
    similar_pairs = [
        (a, b)
        for (a, (size, x)), (b, (other_size, y)) in combinations(enumerate(lines), 2)
        if size == other_size and reference_similarity(x, y) >= 0.8
    ]
    lines = [line for _, line in lines]
    blocks = compute_blocks(spark, lines)
    shared_block_pairs = [
        (a, b) for a, b in similar_pairs if blocks[a].items() & blocks[b].items()
    ]

    def flag_duplicates(edges):
        return [
            int(label < node)
            for node, label in enumerate(reference_component_labels(len(lines), edges))
        ]

    result = dedup_lines(table(spark, enumerate(lines)), signature=SELECTIVE).orderBy(
        "doc_id"
    )
    assert [row.n_removed for row in result.collect()] == flag_duplicates(
        shared_block_pairs
    )
    assert sum(flag_duplicates(shared_block_pairs)) >= 0.95 * sum(
        flag_duplicates(similar_pairs)
    )


def test_selective_signature_tolerates_scattered_character_substitutions(spark):
    # The lines and their character substitutions are synthetic.
    rng, error_rates, texts = random.Random(9), [], []
    for size, rate, seed in product((20, 80, 250), (0.1, 0.15, 0.19), range(40)):
        line = generate_text((size, rate, seed), size)
        error_positions = set(rng.sample(range(len(line)), int(rate * len(line))))
        variant = "".join(
            rng.choice("é7ж") if i in error_positions else c for i, c in enumerate(line)
        )
        error_rates.append(rate)
        texts.append(f"{line}\n{variant}")
    result = dedup_lines(table(spark, enumerate(texts)), signature=SELECTIVE).orderBy(
        "doc_id"
    )
    removed_by_rate = defaultdict(list)
    for rate, text, row in zip(error_rates, texts, result.collect()):
        assert row.text in (text, text.split("\n")[0])
        removed_by_rate[rate].append(row.n_removed)
    assert min(map(np.mean, removed_by_rate.values())) >= 0.9


def test_lines_without_spaces_are_hashed_by_character(spark):
    line = "".join(chr(0x4E00 + 7 * i) for i in range(60))
    first, second = compute_blocks(spark, [line, line[:30] + line[31:]])
    assert first.items() & second.items()


def test_similarity_fast_paths_match_reference(spark):
    rng = random.Random(8)
    lines = {
        " ".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 7))) for _ in range(60)
    }
    pairs = list(combinations(sorted(lines), 2))
    for edit_len in range(5, 150, 3):
        line = generate_text(edit_len, 50)
        pairs += [
            (line, line[:70] + line[70 + edit_len :]),
            (f"x{line[edit_len:]}{line[:edit_len]}", line),
        ]
        filler = generate_text(-edit_len, 50)[:edit_len]
        pairs += [
            (line, filler + line[edit_len:]),
            (line[:-edit_len] + filler, line),
            (line, filler + line),
        ]
    for alphabet, n_edits in product(
        ("абв", "一丁七", "𠀀𠀁", "aя一𠀀"), range(10, 90, 2)
    ):
        line = variant = "".join(rng.choices(alphabet, k=150))
        for pos in rng.sample(range(130), n_edits):
            variant = (
                variant[:pos]
                + "".join(rng.choices(alphabet, k=rng.randint(0, 2)))
                + variant[pos + 1 :]
            )
        pairs.append((line, variant))
    pairs.sort()
    pairs_df = table(spark, pairs, pa.schema([("a", pa.string()), ("b", pa.string())]))
    similar_df = pairs_df.where(line_dedup._is_similar(F.col("a"), F.col("b"), 0.8))
    assert sorted_tuples(similar_df.collect()) == [
        pair for pair in pairs if reference_similarity(*pair) >= 0.8
    ]


def test_long_repetitive_lines_avoid_quadratic_comparison(spark):
    lines = [
        " ".join([generate_text(size, size)] * (4000 // size)) for size in (1, 3, 8, 17)
    ]
    pairs = [(line, f"{line[:5000]} other {line[5003:-900]}") for line in lines]
    pairs_df = table(spark, pairs, pa.schema([("a", pa.string()), ("b", pa.string())]))
    bound = line_dedup._piecewise_edit_distance(F.col("a"), F.col("b"), F.lit(2000))
    assert all(
        896 <= distance < 1200 for (distance,) in pairs_df.select(bound).collect()
    )


@pytest.fixture
def stored_tables(monkeypatch):
    tables = []
    original_scratch_table = line_dedup.scratch_table

    def scratch_table_spy(*args):
        tables.append(original_scratch_table(*args))
        return tables[-1]

    monkeypatch.setattr(line_dedup, "scratch_table", scratch_table_spy)
    return tables


def test_line_occurrence_files_are_under_half_the_text_size(spark):
    lines = [generate_text(seed, 400) for seed in range(200)]
    texts_df = (
        table(spark, enumerate(lines)).selectExpr("doc_id AS doc", "text").coalesce(1)
    )
    files = line_dedup._extract_line_occurrences(texts_df).inputFiles()
    assert (
        sum(os.path.getsize(urlparse(file).path) for file in files)
        < sum(map(len, lines)) / 2
    )


def test_fingerprint_task_count_scales_with_block_count(spark, settings, stored_tables):
    lines = [generate_text(seed, 60) for seed in range(60)]
    lines += [lines[0]] * 3 + [replace_one_word(lines[0], 1)]
    with settings({ROWS_PER_TASK_SETTING: "100"}):
        result = dedup_lines(table(spark, enumerate(lines)), signature=SELECTIVE)
    assert sorted(row.doc_id for row in result.collect() if row.n_removed) == [
        60,
        61,
        62,
        63,
    ]
    (blocks_df,) = [df for df in stored_tables if "fingerprint" in df.columns]
    # There are 61 distinct lines with 16 blocks each, and every task writes one file.
    assert len(blocks_df.inputFiles()) == 10


def test_lines_are_shuffled_once_and_tokenized_once(spark, nothing_is_few, capsys):
    docs = table(spark, enumerate(generate_text(seed, 20) for seed in range(30)))
    lines_df = scratch.scratch_table(docs.selectExpr("doc_id AS node", "text AS line"))
    blocks_df = fingerprint_blocks(lines_df, SELECTIVE)
    assert len({row.node for row in blocks_df.collect()}) == 30
    blocks_df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[node#\w+,line#", plan)) == 1
    assert plan.count("split(line") == 1
    # One shuffle is for the lines, and the other is for the selected nodes.
    assert plan.count("- Exchange ") == 2


def test_search_frees_scratch_space_before_rebuilding_texts(spark, monkeypatch):
    shared_dir = scratch.get_shared_folder(spark)
    original_scratch_table = line_dedup.scratch_table
    cleanup_flags = set()

    def scratch_table_spy(*args):
        cleanup_flags.add(spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING))
        return original_scratch_table(*args)

    monkeypatch.setattr(line_dedup, "scratch_table", scratch_table_spy)
    line = generate_text(1, 60)
    docs = scratch.scratch_table(
        table(spark, enumerate([line, line, replace_one_word(line, 1), "own"]))
    )
    before = {name for name in os.listdir(shared_dir) if name.startswith("scratch-")}
    result = dedup_lines(docs, signature=SELECTIVE)
    after = {name for name in os.listdir(shared_dir) if name.startswith("scratch-")}
    assert before < after and len(after - before) == 1
    assert (
        cleanup_flags == {"true"}
        and spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING) == "false"
    )
    assert [row.text for row in sorted(result.collect())] == [line, "", "", "own"]


def test_exact_search_has_no_false_negatives(spark):
    # The lines and their character deletions are synthetic.
    lines = [
        generate_text((size, seed), size)
        for size in (1, 2, 4, 12, 30)
        for seed in range(5)
    ]
    variants = ["".join(c for i, c in enumerate(line) if i % 5 != 4) for line in lines]
    texts = [*lines, *variants, *(replace_one_word(line, line) for line in lines)]
    assert not all(
        a.items() & b.items()
        for a, b in zip(compute_blocks(spark, lines), compute_blocks(spark, variants))
    )
    result = dedup_lines(
        table(spark, enumerate(texts)), signature=SELECTIVE, exact=True
    )
    expected_lines, _, _ = reference_dedup(texts, 0.8)
    assert [row.text for row in sorted(result.collect())] == [
        "\n".join(doc_lines) for doc_lines in expected_lines
    ]
