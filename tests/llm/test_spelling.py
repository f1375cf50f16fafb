import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import pyarrow as pa
import pytest

from stayledger.llm import spelling
from stayledger.llm.spelling import group_variants, extract_alphabetic_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_tuples,
    generate_text,
    table,
    with_colliding_columns,
)

WORDS_SCHEMA = pa.schema([("word", pa.string())])


def reference_words(text):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def one_edit_apart(a, b):
    short, long = sorted((a, b), key=len)
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short)
    )
    suffix = short[prefix_len + 1 :] if len(short) == len(long) else short[prefix_len:]
    return a != b and len(long) - len(short) < 2 and suffix == long[prefix_len + 1 :]


def reference_variants(occurrences, min_length=7):
    """Yield the expected spelling variants using brute-force pairwise comparison."""
    counts = {
        w: n for w, n in Counter(occurrences).items() if len(w) >= min_length and n >= 2
    }
    neighbors, corrections = defaultdict(list), {}
    for a, b in combinations(counts, 2):
        if abs(len(a) - len(b)) < 2 and one_edit_apart(a, b):
            neighbors[a].append(b)
            neighbors[b].append(a)
    for word, candidates in neighbors.items():
        best = min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        if counts[best] >= 10 * counts[word]:
            corrections[word] = best
    for word, n in counts.items():
        root, correction = word, corrections.get(word)
        while root in corrections:
            root = corrections[root]
        yield word, correction, root, n, len(neighbors[word]), counts.get(correction)


def grouped(spark, counts, **options):
    rows = [(word,) for word, n in counts.items() for _ in range(n)]
    return sorted_tuples(
        group_variants(
            with_colliding_columns(table(spark, rows, WORDS_SCHEMA)), **options
        ).collect()
    )


def test_group_variants_breaks_ties_and_resolves_chains(spark):
    counts = {"accommodate": 2000, "acommodate": 200, "acomodate": 20, "acomodat": 2}
    counts |= {
        "colourful": 30,
        "colorfull": 30,
        "colorful": 3,
        "colorfu": 1,
        "colors": 50,
        None: 3,
    }
    counts |= {"receive": 19, "receeve": 2, "recieve": 2}
    assert grouped(spark, counts) == [
        ("accommodate", None, "accommodate", 2000, 1, None),
        ("acommodate", "accommodate", "accommodate", 200, 2, 2000),
        ("acomodat", "acomodate", "accommodate", 2, 1, 20),
        ("acomodate", "acommodate", "accommodate", 20, 2, 200),
        ("colorful", "colorfull", "colorfull", 3, 2, 30),
        ("colorfull", None, "colorfull", 30, 1, None),
        ("colourful", None, "colourful", 30, 1, None),
        ("receeve", None, "receeve", 2, 2, None),
        ("receive", None, "receive", 19, 1, None),
        ("recieve", None, "recieve", 2, 1, None),
    ]


@pytest.mark.parametrize("block_words", [1, 20, spelling.BLOCK_WORDS])
def test_dense_vocabulary_matches_reference_for_any_block_size(
    spark, monkeypatch, nothing_is_few, block_words
):
    monkeypatch.setattr(spelling, "BIN_WORDS", 700)
    rng = random.Random(block_words)
    words = [
        "".join(letters)
        for size in range(1, 9)
        for letters in product("aé", repeat=size)
    ]
    words += [
        "inter" + "".join(rng.choices("ab😀\0", k=rng.randint(2, 5)))
        for _ in range(400)
    ]
    counts = {word: rng.choice([1, 2, 2, 3, 20, 20, 30, 200]) for word in words}
    expected = sorted_tuples(
        reference_variants(Counter(counts).elements(), min_length=1)
    )
    assert grouped(spark, counts, min_length=1, block_words=block_words) == expected


def test_block_size_is_bounded_when_words_share_prefix_and_suffix(spark):
    words = [
        (f"un{''.join(middle)}ableness", 2) for middle in product("abcdef", repeat=4)
    ]
    vocabulary = table(
        spark, words, pa.schema([("word", pa.string()), ("n", pa.int64())])
    )
    block_sizes = (
        spelling._assign_blocks(vocabulary, 7, 50)
        .groupBy(spelling._blocking_key())
        .count()
    )
    assert max(row["count"] for row in block_sizes.collect()) <= 50


def test_variants_match_reference_for_edge_case_long_and_duplicate_texts(spark):
    long_word = generate_text("one word", 600).replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text('long', 8000)} Überschrift ÜBERSCHRIFT überschrift überschrift",
    ]
    texts += [
        f"{long_word},{long_word}1{long_word[:900]}{long_word[901:]} naïveté×2 naïveté÷ KELVIKNS"
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (1, "repeated"), (1, "repeated")]
    actual = group_variants(
        extract_alphabetic_words(with_colliding_columns(table(spark, rows)))
    ).collect()
    expected = reference_variants(
        word for _, text in rows for word in reference_words(text)
    )
    assert sorted_tuples(actual) == sorted_tuples(expected)
    assert {row.word: row.n_near for row in actual}[long_word] == 1


def test_long_word_matching_stops_early_when_no_candidates_remain(monkeypatch):
    middles = ["a" * 50_000, "a" * 20 + "b" * 49_980, "c" * 50_001]
    columns = {"middle": middles, "longer": [0, 0, 1], "gap": [50_000] * 3}
    batch = pa.table(columns | {"block": [0, 0, 1], "is_last": [True] * 3})
    original_bitsets, calls = spelling._bitsets, []
    monkeypatch.setattr(
        spelling, "_bitsets", lambda values: calls.append(1) or original_bitsets(values)
    )
    assert not spelling._match_single_edits(batch).any()
    assert len(calls) < 30


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "solitary")]])
def test_result_is_empty_without_repeated_words(spark, rows):
    assert group_variants(extract_alphabetic_words(table(spark, rows))).collect() == []


def test_rejects_min_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="commoner"):
        group_variants(table(spark, [], WORDS_SCHEMA), min_ratio=1)
