from itertools import combinations

import xxhash

from stayledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_tuples,
    reference_component_labels,
    generate_text,
    replace_one_word,
    table,
    with_colliding_columns,
    words,
)


def reference_fingerprint(text):
    tokens = [word.encode().lower() for word in words(text)]
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def test_groups_match_all_pairs_reference(spark):
    originals = [generate_text(seed, 500) for seed in range(6)]
    edited = [
        replace_one_word(text, seed) for text in originals[:3] for seed in range(12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited,
        *originals,
        originals[4].upper(),
        generate_text("long", 70_000),
    ]
    rows = [(10 * i - 50, text) for i, text in enumerate(texts)]
    rows += [
        rows[9],
        (None, originals[5]),
        (None, "alone without an id"),
        (-50, "same id"),
    ]

    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    component_ids = [rows[i][0] for i in reference_component_labels(len(rows), edges)]

    actual = near_duplicate_groups(with_colliding_columns(table(spark, rows))).collect()
    unsigned = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ]
    assert sorted_tuples(unsigned) == sorted_tuples(
        zip((row[0] for row in rows), fingerprints, component_ids)
    )


def test_keeps_one_complete_row_per_group(spark):
    duplicate_text = generate_text(1, 80)
    unique_text = generate_text(2, 80)
    rows = [
        (None, duplicate_text),
        (7, duplicate_text, "a"),
        (7, duplicate_text, "a"),
        (9, duplicate_text.title()),
        (7, unique_text),
    ]
    docs = with_colliding_columns(
        table(spark, [*rows, (None, None), (None, ""), (None, "three more words")])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted_tuples(
        (r.doc_id, r.text or "", r.source, r.first) for r in deduped_df.collect()
    ) == [
        (None, "", None, "extra"),
        (None, "three more words", None, "extra"),
        *sorted([(7, duplicate_text, "a", "extra"), (7, unique_text, None, "extra")]),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []
