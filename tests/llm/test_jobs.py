"""Test the jobs on sample data against SQL or the operator tests' reference implementations."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from stayledger import cli
from stayledger.llm import jobs, jobs_sql
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpus import DOCUMENTS_SCHEMA, sorted_tuples
from tests.llm.test_decontamination import reference_overlap
from tests.llm.test_merkle import reference_audit
from tests.llm.test_near_duplicates import reference_fingerprint
from tests.llm.test_packing import reference_chunks
from tests.llm.test_quality_rules import reference_metrics
from tests.rows import read_rows


@pytest.fixture(scope="module")
def documents(small_dir):
    return sorted(
        (row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")
    )


def test_jobs_run_from_the_command_line(spark, small_dir, tmp_path):
    cli.main(
        ["chat_examples", small_dir, "--output", f"{tmp_path}/examples.parquet"],
        jobs.JOBS,
    )
    replies = [
        row
        for row in read_rows(small_dir, "conversations")
        if row["role"] == "assistant"
    ]
    assert len(read_rows(tmp_path, "examples")) == len(replies)


def test_url_verdicts(spark, medium_dir):
    expected = run_sql(jobs_sql.URL_VERDICTS, medium_dir)
    assert_same_table(jobs.url_verdicts(spark, medium_dir).toArrow(), expected)


def test_host_quality_rules(spark, small_dir, documents):
    actual = jobs.host_quality_rules(spark, small_dir).collect()
    assert sorted_tuples(row[:7] for row in actual) == [
        (doc_id, *reference_metrics(text)) for doc_id, text in documents
    ]
    assert not any(row.kept for row in actual if row.base_failed)


def test_benchmark_overlap(spark, small_dir, documents):
    items = [(row["item_id"], row["text"]) for row in read_rows(small_dir, "benchmark")]
    expected = []
    for doc_id, text in documents:
        n_words, n_hit, item_ids = reference_overlap(text, items)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))
    assert any(row[-1] for row in expected)
    assert (
        sorted_tuples(jobs.benchmark_overlap(spark, small_dir).drop("spans").collect())
        == expected
    )


def test_simhash_groups(spark, small_dir, documents):
    actual = sorted_tuples(jobs.simhash_groups(spark, small_dir).collect())
    expected = [
        (doc_id, f"{reference_fingerprint(text):016x}") for doc_id, text in documents
    ]
    assert [row[:2] for row in actual] == expected
    assert any(doc_id > canonical_id for doc_id, _, canonical_id in actual)


def test_packed_token_ids(spark, small_dir, tokenizer_dir, documents):
    encode = Tokenizer.from_file(f"{tokenizer_dir}/{jobs.TOKENIZER_FILE}").encode
    encoded_docs = [
        [*encode(text, add_special_tokens=False).ids, 2] for _, text in documents
    ]
    assert sorted_tuples(jobs.packed_token_ids(spark, small_dir).collect()) == [
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, _), start, token_ids in zip(
            documents, accumulate(map(len, encoded_docs), initial=0), encoded_docs
        )
    ]


def test_length_buckets(spark, small_dir, tokenizer_dir, documents):
    chunks = reference_chunks(
        documents, jobs.tokenizer_path(tokenizer_dir), max_length=4096
    )
    actual = jobs.length_buckets(spark, small_dir).collect()
    assert sorted_tuples(row[:5] for row in actual) == [
        (doc_id, start, length, zlib.crc32(np.array(token_ids, "<u4")), doc_tokens)
        for doc_id, start, length, doc_tokens, token_ids in chunks
    ]
    assert sorted_tuples(row[5:] for row in actual) == [
        (index, 0) for index in range(len(actual))
    ]


def test_documents_verify_against_their_own_manifest(spark, small_dir, tmp_path):
    rows = [
        tuple(map(row.get, DOCUMENTS_SCHEMA.names))
        for row in read_rows(small_dir, "documents")
    ]
    assert jobs.merkle_manifest(spark, small_dir, str(tmp_path)).count() == len(rows)
    actual = jobs.verify_documents(spark, small_dir, str(tmp_path)).collect()
    assert sorted_tuples(actual) == sorted_tuples(reference_audit(rows, rows))
