"""Small test corpora. All texts, hosts and conversations in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("source", pa.string()),
        ("lang", pa.string()),
        ("n_chars", pa.int64()),
    ]
)
BENCHMARK_SCHEMA = pa.schema([("item_id", pa.int64()), ("text", pa.string())])
# Column names the operators use internally, for testing name collisions.
COLLIDING_COLUMNS = (
    *(
        "doc",
        "row",
        "size",
        "start",
        "kept",
        "host",
        "found",
        "fingerprint",
        "node",
        "first",
    ),
    *(
        "n_words",
        "label",
        "content",
        "score",
        "key",
        "taken",
        "rule",
        "turns",
        "license",
        "_range",
    ),
    *(
        "digest",
        "tree",
        "position",
        "length",
        "ids",
        "shard",
        "block",
        "n",
        "count",
        "mention",
    ),
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "Äpfel\u00a0ÄPFEL İ ΟΔΟΣ 東京 😀 e\u0301 \u0301x\u2028y\x85z",
    "nul\x00inside \x1f# | <|endoftext|> it's 3.14\r\n\r\n",
]


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows, filling omitted trailing columns with null."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in COLLIDING_COLUMNS))


def generate_text(seed: object, num_words: int) -> str:
    """Generate text from random pseudo-words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_one_word(text: str, seed: object) -> str:
    """Return the text with one randomly chosen word replaced."""
    tokens = text.split(" ")
    tokens[random.Random(str(seed)).randrange(len(tokens))] = generate_text(seed, 1)
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_component_labels(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]


def sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
