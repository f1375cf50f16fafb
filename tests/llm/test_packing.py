import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from stayledger.llm import tokenizing
from stayledger.llm.packing import PackedCorpus, pack_documents
from stayledger.llm.tokenizing import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_tuples,
    generate_text,
    table,
    with_colliding_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text("long", 30_000),
    *(generate_text(seed, seed) for seed in range(80)),
]
ROWS = [
    *enumerate(TEXTS),
    (None, "no id"),
    (3, "same id"),
    (3, "same id"),
    (-1, "a " * 63),
]


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return f"{tokenizer_dir}/word_bpe_49k.json"


@pytest.fixture(scope="module")
def folder(spark, tokenizer_file, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("packed")
    encoder = Encoder(spark, tokenizer_file, 2, by_word=True)
    pack_documents(
        with_colliding_columns(table(spark, ROWS)),
        str(output_dir),
        encoder,
        max_length=64,
    )
    return output_dir


@pytest.fixture(scope="module")
def packed(spark, folder):
    return PackedCorpus(spark, str(folder))


def reference_chunks(rows, tokenizer_file, eos_id=2, max_length=64):
    """Greedily split each document's token ids into power-of-two chunks of at most max_length."""
    encode = Tokenizer.from_file(tokenizer_file).encode
    for doc_id, text in rows:
        ids = [*encode(text or "", add_special_tokens=False).ids, eos_id]
        start = 0
        while start < len(ids):
            length = min(max_length, 2 ** ((len(ids) - start).bit_length() - 1))
            yield doc_id, start, length, len(ids), ids[start : start + length]
            start += length


def collect_chunks(packed):
    return sorted_tuples(
        (
            r.doc_id,
            r.start,
            r.length,
            r.doc_tokens,
            np.frombuffer(r.ids, packed.id_type).tolist(),
        )
        for r in packed.sequences().collect()
    )


def test_each_token_belongs_to_exactly_one_power_of_two_chunk(packed, tokenizer_file):
    assert collect_chunks(packed) == sorted_tuples(
        reference_chunks(ROWS, tokenizer_file)
    )


def test_checksums_match_stored_token_ids(packed, tokenizer_file):
    actual = packed.checksums().select("doc_id", "start", "ids_crc32").collect()
    assert sorted_tuples(actual) == sorted_tuples(
        (doc_id, start, zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, _, _, ids in reference_chunks(ROWS, tokenizer_file)
    )


def test_sequences_are_numbered_consecutively_and_shuffled_within_buckets(
    packed, folder
):
    sequences = packed.sequences().orderBy("sequence_id").collect()
    lengths = [row.length for row in sequences]
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert lengths == sorted(lengths, reverse=True)
    assert sorted_tuples(packed.buckets().collect()) == [
        (length, count, length * count, lengths.index(length))
        for length, count in sorted(Counter(lengths).items())
    ]
    assert {path.name for path in Path(folder, "sequences").glob("length=*")} == {
        f"length={2**power}" for power in range(7)
    }
    starts = [row.start for row in sequences[:50]]
    assert starts != sorted(starts)


def test_largest_bucket_is_balanced_across_all_tasks(spark, folder):
    shards = spark.read.parquet(f"{folder}/index").where("length = 64").collect()
    counts = [row["count"] for row in shards]
    assert len(counts) == 4 and max(counts) < 1.3 * min(counts)


def test_batches_have_equal_token_counts_except_last_in_bucket(packed):
    sizes = packed.batches(128).groupBy("length", "batch").sum("length").collect()
    last_batch = {
        length: max(row.batch for row in sizes if row.length == length)
        for length, *_ in sizes
    }
    assert all(
        size == 128 or batch == last_batch[length] for length, batch, size in sizes
    )
    with pytest.raises(ValueError, match="multiple of 64"):
        packed.batches(100)


def test_order_is_independent_of_partitioning_and_chunk_size(
    spark, packed, tokenizer_file, tmp_path, settings, monkeypatch, nothing_is_few
):
    monkeypatch.setattr(tokenizing, "CHUNK_SIZE", 500)
    docs = table(spark, ROWS[::-1]).repartition(3)
    with settings({"spark.sql.shuffle.partitions": "7"}):
        repacked = pack_documents(
            docs, str(tmp_path), Encoder(spark, tokenizer_file, 2), 64
        )
    assert sorted_tuples(repacked.sequences().collect()) == sorted_tuples(
        packed.sequences().collect()
    )


def test_token_ids_over_16_bits_use_wider_dtype(spark, tokenizer_file, tmp_path):
    rows = ROWS[:4]
    encoder = Encoder(spark, tokenizer_file, 70_000)
    corpus = pack_documents(table(spark, rows), str(tmp_path), encoder, max_length=1)
    assert collect_chunks(corpus) == sorted_tuples(
        reference_chunks(rows, tokenizer_file, 70_000, 1)
    )


def test_handles_empty_input_and_rejects_existing_output_or_invalid_max_length(
    spark, tokenizer_file, tmp_path
):
    args = table(spark, []), str(tmp_path), Encoder(spark, tokenizer_file, 2)
    assert pack_documents(*args).checksums().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        pack_documents(*args)
    with pytest.raises(ValueError, match="not a power of two"):
        pack_documents(*args, max_length=48)
