"""Detect passages from benchmark questions and answers in a corpus with Aho-Corasick matching."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stayledger.llm.automaton import Automaton
from stayledger.llm.frames import text_or_empty
from stayledger.llm.tokenizing import chunk_ranges

# Every worker holds the automaton in memory, at about 20 times the size of the benchmark.
MAX_BENCHMARK_BYTES = 100_000_000

# Words consist of digits, letters and non-ASCII bytes. All other bytes become spaces.
_WORD_BYTES = {*(string.digits + string.ascii_letters).encode(), *range(0x80, 0x100)}
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_FINDINGS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("item_ids", pa.list_(pa.string())),
    ]
)


class _BenchmarkIndex(NamedTuple):
    """The vocabulary, and the source item of each n-gram, sorted by terminal state."""

    word_ids: dict[bytes, int]
    states: np.ndarray
    owners: np.ndarray
    item_ids: list[str]


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Return each document as the struct ``row``, with the benchmark matches in its ``text``.

    ``benchmark_df`` has an ``item_id`` and the text columns ``fields``, e.g. question and answer.
    The patterns are all n-grams of ``window_words`` words in a field, or the whole field if it is
    shorter. ASCII case, punctuation and whitespace are ignored. The other output columns are:

    - ``n_words`` and ``n_hit``: the word count, and the number of words covered by a match.
    - ``spans``: runs of matched words, from ``first_word`` up to ``end_word``, and from code point
      ``start`` up to ``end`` in the original text. All offsets are 0-based.
    - ``item_ids``: the ids of the matched items, as sorted strings.

    A single automaton holds all patterns, and each text is scanned once, in full and without a
    shuffle. The benchmark size is checked before the broadcast, raising ``ValueError`` if it
    exceeds ``max_benchmark_bytes``; set that limit according to the available worker memory.

    Null or empty texts and fields have no words. Items with the same id count as one, and a null
    id becomes the empty string. Duplicate documents each get a row, and ``doc_id`` is ignored.
    An empty benchmark matches nothing, and an empty ``docs_df`` yields no rows.
    """
    if window_words < 1:
        raise ValueError("a window needs a word")
    items_df = benchmark_df.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        F.explode(F.array(*(F.col(name).cast("binary") for name in fields))).alias(
            "text"
        ),
    )
    items_df = items_df.where(F.length("text") > 0).distinct()
    if (
        n_bytes := items_df.agg(F.sum(F.length("text"))).first()[0] or 0
    ) > max_benchmark_bytes:
        raise ValueError(
            f"the benchmark has {n_bytes} bytes, more than max_benchmark_bytes allows"
        )
    # Broadcast plain tuples so that workers can unpickle them without this package.
    index_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        list(map(tuple, _build_benchmark_index(items_df.collect(), window_words)))
    )

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        automaton = Automaton(*index_broadcast.value[0])
        index = _BenchmarkIndex(*index_broadcast.value[1])
        ranges = chunk_ranges(np.cumsum(pc.binary_length(texts).to_numpy()))
        chunks = (
            _scan(automaton, index, texts[start:stop].to_pylist())
            for start, stop in ranges
        )
        return pa.array(
            [findings for chunk in chunks for findings in chunk], _FINDINGS_TYPE
        )

    scanned_df = docs_df.select(
        F.struct("*"), scan(text_or_empty().cast("binary"))
    ).toDF("row", "found")
    n_hit = F.aggregate(
        "found.spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return scanned_df.select(
        "row", "found.n_words", n_hit.alias("n_hit"), "found.spans", "found.item_ids"
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    fields: Sequence[str] = ("text",),
    **options: int,
) -> DataFrame:
    """Return the documents with no ``find_contamination`` match, keeping all their columns."""
    findings_df = find_contamination(docs_df, benchmark_df, fields, **options)
    return findings_df.where(F.col("n_hit") == 0).select("row.*")


def _tokenize(text: bytes) -> list[bytes]:
    return bytes(text).translate(_NORMALIZATION_TABLE).split()


def _build_benchmark_index(
    items: Sequence[tuple[str, bytes]], ngram_size: int
) -> tuple[Automaton, _BenchmarkIndex]:
    word_ids = {}
    encoded = [
        [word_ids.setdefault(w, len(word_ids) + 1) for w in _tokenize(text)]
        for _, text in items
    ]
    lengths = np.array([len(item) for item in encoded], np.int64)
    ngram_counts = np.maximum(lengths - ngram_size + 1, lengths > 0)
    item_indices = np.repeat(np.arange(len(items), dtype=np.int32), ngram_counts)
    tail_lengths = lengths - ngram_counts
    starts = (
        np.arange(len(item_indices))
        + (np.cumsum(tail_lengths) - tail_lengths)[item_indices]
    )
    words = np.array([word for item in encoded for word in item], np.int32)
    automaton, states = Automaton.build(
        words, starts, np.minimum(lengths, ngram_size)[item_indices]
    )
    order = np.argsort(states)
    return automaton, _BenchmarkIndex(
        word_ids, states[order], item_indices[order], [item_id for item_id, _ in items]
    )


def _scan(
    automaton: Automaton, index: _BenchmarkIndex, texts: list[bytes]
) -> Iterator[dict]:
    """Yield findings per text, scanning all at once with an out-of-vocabulary word after each."""
    tokenized = ([*_tokenize(text), b""] for text in texts)
    encoded = [
        np.fromiter(map(index.word_ids.get, words, repeat(0)), np.int32)
        for words in tokenized
    ]
    offsets = np.cumsum([0, *map(len, encoded)])
    all_matches = automaton.find(np.concatenate(encoded))
    matches_by_text = np.split(
        all_matches, np.searchsorted(all_matches[:, 0], offsets[1:-1])
    )
    for text, words, start, matches in zip(texts, encoded, offsets, matches_by_text):
        findings = {"n_words": len(words) - 1, "spans": [], "item_ids": []}
        if len(matches):
            findings["spans"] = _locate_spans(
                text, _merge_intervals((matches[:, :2] - start).tolist())
            )
            findings["item_ids"] = _get_matched_item_ids(
                index, np.unique(matches[:, 2])
            )
        yield findings


def _get_matched_item_ids(index: _BenchmarkIndex, states: np.ndarray) -> list[str]:
    ranges = np.searchsorted(index.states, [states, states + 1]).T.tolist()
    item_indices = np.unique(
        np.concatenate([index.owners[start:stop] for start, stop in ranges])
    )
    return sorted({index.item_ids[i] for i in item_indices})


def _merge_intervals(intervals: Iterable[Sequence[int]]) -> list[list[int]]:
    merged = []
    for start, end in intervals:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _locate_spans(text: bytes, intervals: list[list[int]]) -> list[dict]:
    """Return each word interval with its code point offsets in the original text."""
    in_word = np.frombuffer(text.translate(_NORMALIZATION_TABLE), np.uint8) != ord(" ")
    begins_code_point = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
    boundaries = np.flatnonzero(
        np.diff(in_word[begins_code_point], prepend=False, append=False)
    )
    starts = boundaries[::2].tolist()
    ends = boundaries[1::2].tolist()
    return [
        {
            "first_word": first,
            "end_word": end,
            "start": starts[first],
            "end": ends[end - 1],
        }
        for first, end in intervals
    ]
