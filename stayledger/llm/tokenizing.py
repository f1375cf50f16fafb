"""Tokenize Arrow batches of text within a Spark task, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Target chunk size, in bytes of text or in token ids. Documents are never split across chunks.
CHUNK_SIZE = 2**21
MAX_REMEMBERED_WORDS = 600_000
LONGEST_REMEMBERED_WORD = 40
WORDS_PER_CALL = 256

_MARK = "^"
_PROBE = "It's 42  naïve\twords,\n\n (cafe\u0301 \u0301x) ΟΔΟΣ 東京 ... !"
_CLAUSES = "Well, it's over... He said so.com,a,'s café.) x"


class Encoder:
    """Tokenizer wrapper that appends ``end_id`` to every document. Each id fits in ``bits`` bits.

    ``by_word`` requires a tokenizer that discards whitespace and encodes each word independently.
    Word encodings are then cached, which produces the same ids several times faster.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str,
        end_id: int,
        by_word: bool = False,
    ):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self.bits = max(end_id, 1, *vocabulary.values()).bit_length()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._end = end_id.to_bytes(4, "little")
        self._by_word = by_word
        # Each worker deserializes a broadcast once, so the word cache is reused across its tasks.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

        text_ids, *word_ids = self.encode_whole([_PROBE, *_PROBE.split()])
        if by_word and text_ids != b"".join(word_ids):
            raise ValueError(
                f"{tokenizer_file} encodes white space, so it cannot go by word"
            )
        original_ids, separated_ids = self.encode_whole(
            [_CLAUSES, *_separate_punctuation(pa.array([_CLAUSES])).to_pylist()]
        )
        self._parts_clauses = original_ids == separated_ids

    def chunks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each chunk's rows, token ids and per-row end offsets. ``text`` must be non-null."""
        for batch in batches:
            for start, stop in chunk_ranges(
                np.cumsum(pc.binary_length(batch["text"]).to_numpy())
            ):
                rows = batch[start:stop]
                if self._by_word:
                    encoded = self.encode_by_word(rows["text"])
                else:
                    encoded = self.encode_whole(rows["text"].to_pylist())
                ids = np.frombuffer(self._end.join(encoded) + self._end, "<u4")
                yield rows, ids, np.cumsum(
                    [len(id_bytes) // 4 + 1 for id_bytes in encoded]
                )

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        """Encode each text to token ids, serialized as little-endian 32-bit integers."""
        tokenizer, _ = self._shared.value
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]

    def encode_by_word(self, texts: pa.Array) -> list[bytes]:
        """Return the same output as ``encode_whole`` by concatenating cached word encodings."""
        _, cache = self._shared.value
        words = pc.ascii_split_whitespace(
            _separate_punctuation(texts) if self._parts_clauses else texts
        )
        dict_array = words.flatten().dictionary_encode()
        unique_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(cache.get, unique_words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        if len(cache) + len(cache_misses) > MAX_REMEMBERED_WORDS:
            # Evict the newest entries first, since frequent words tend to be cached early.
            for _ in range(len(cache) - MAX_REMEMBERED_WORDS // 2):
                cache.popitem()
        cache_misses.sort(key=lambda i: unique_words[i].isalpha())
        uncached_words = [unique_words[i] for i in cache_misses]
        for i, ids in zip(
            cache_misses, self._encode_words(uncached_words), strict=True
        ):
            encoded[i] = ids
            if len(unique_words[i]) <= LONGEST_REMEMBERED_WORD:
                cache[unique_words[i]] = ids
        word_ids = pa.array(encoded, pa.large_binary()).take(dict_array.indices)
        ids_by_text = pa.ListArray.from_arrays(words.offsets, word_ids)
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode words in batches to amortize per-call overhead.

        Falls back to encoding each word separately if a batch's word boundaries are ambiguous.
        """
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            yield from self._cut_at_ends(batch) or self._cut_at_marks(
                batch
            ) or self.encode_whole(batch)

    def _cut_at_ends(self, words: list[str]) -> list[bytes] | None:
        """Encode the words in one call and split the ids at end-of-word tokens.

        Returns None unless all words are alphabetic and there is one end-of-word token per word.
        """
        if not (self._ends_word.any() and all(map(str.isalpha, words))):
            return None
        (ids,) = self.encode_whole([" ".join(words)])
        end_offsets = (
            4 * np.flatnonzero(self._ends_word[np.frombuffer(ids, "<u4")]) + 4
        ).tolist()
        return (
            [ids[a:b] for a, b in pairwise([0, *end_offsets])]
            if len(end_offsets) == len(words)
            else None
        )

    def _cut_at_marks(self, words: list[str]) -> list[bytes] | None:
        """Encode the words joined by a delimiter and split the ids on that delimiter.

        Works for any words, but returns None if the delimiter's ids also occur elsewhere.
        """
        delimiter_ids, ids = self.encode_whole([_MARK, f" {_MARK} ".join(words)])
        parts = ids.split(delimiter_ids) if delimiter_ids else []
        return (
            parts
            if len(parts) == len(words) and not any(len(p) % 4 for p in parts)
            else None
        )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter (a-z) and a following ``,`` or ``.`` to reduce cache misses."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    positions = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    positions = positions[
        (data[positions - 1] >= ord("a")) & (data[positions - 1] <= ord("z"))
    ]
    offsets = offsets - offsets[0]
    buffers = offsets + np.searchsorted(positions, offsets), np.insert(
        data, positions, ord(" ")
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


def chunk_ranges(cumulative_sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` row ranges that each total about ``CHUNK_SIZE``."""
    boundaries = np.flatnonzero(np.diff(cumulative_sizes // CHUNK_SIZE)) + 1
    return pairwise(
        [0, *boundaries.tolist(), len(cumulative_sizes)]
        if len(cumulative_sizes)
        else []
    )
