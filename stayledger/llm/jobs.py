"""Jobs that run the corpus operators on a directory of tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.llm.chat import expand_by_length, expand_replies, restore_conversations
from stayledger.llm.decontamination import find_contamination
from stayledger.llm.licenses import scan_licenses
from stayledger.llm.line_dedup import SELECTIVE, THOROUGH, dedup_lines
from stayledger.llm.merkle import Manifest, proof_digest, write_manifest
from stayledger.llm.mixing import plan_mix
from stayledger.llm.near_duplicates import near_duplicate_groups
from stayledger.llm.packing import pack_documents
from stayledger.llm.quality_classifier import score_quality
from stayledger.llm.quality_rules import evaluate_documents
from stayledger.llm.spelling import group_variants, extract_alphabetic_words
from stayledger.llm.token_output import read_token_ids, write_token_ids
from stayledger.llm.tokenizing import Encoder
from stayledger.llm.url_filter import ALLOW, BLOCK, Rule, evaluate_urls, create_rules_df
from stayledger.operators.joins import union_all
from stayledger.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
WEIGHT_CYCLE = (5, 2, 1)
URL_RULES = (
    Rule("net", "/", BLOCK),
    Rule("example.net", "/en/", ALLOW),
    Rule("example.com", "/de/", BLOCK),
    Rule("org", "/fr/", ALLOW),
)


def read_corpus_table(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{table_name}.parquet")


def cycling_weights(rank: Column) -> Column:
    """Assign source weights by rank, cycling through 5, 2, 1."""
    return F.lit(list(WEIGHT_CYCLE))[rank % len(WEIGHT_CYCLE)]


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def export_token_ids(
    docs_df: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    keep_order: bool = False,
) -> DataFrame:
    """Write the packed token ids of ``docs_df``, and read back each document's metadata.

    ``output_dir`` defaults to a new directory in the cluster's shared scratch space.
    """
    spark = docs_df.sparkSession
    tokenizer_file = tokenizer_path(tokenizer_dir)
    output_dir = output_dir or new_scratch_path(spark, "token-ids")
    write_token_ids(
        docs_df,
        output_dir,
        tokenizer_file,
        END_OF_DOCUMENT_ID,
        by_word=True,
        keep_order=keep_order,
    )
    return read_token_ids(spark, output_dir, with_ids=False)


def audit_chat_examples(turns_df: DataFrame) -> DataFrame:
    """Round-trip turns through formatting, returning counts and digests for reconciliation."""
    restored_df = union_all(
        map(restore_conversations, expand_by_length(turns_df, keep_unanswered=True))
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return restored_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("trained_text").cast("long").alias("loss_chars"),
        F.sha2("trained_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def audit_copy(manifest: Manifest, copy_df: DataFrame) -> DataFrame:
    """Verify each row of ``copy_df`` against a manifest, and return the compared digests."""
    return manifest.verify(copy_df).select(
        *("doc_id", "leaf", "subroot"),
        F.lit(manifest.root).cast("string").alias("root"),
        proof_digest(F.col("proof")).alias("proof_sha256"),
        *("folded_root", "verified"),
    )


def cotrained_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality from its text and its source, language and length."""
    docs_df, labels_df = (
        read_corpus_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    length_bin = F.floor(2 * F.log2(F.col("n_chars") + 1.0))
    return score_quality(
        docs_df, labels_df, metadata=[F.col("source"), F.col("lang"), length_bin]
    )


def license_scan(
    spark: SparkSession, input_dir: str, table: str = "files"
) -> DataFrame:
    """Detect the licence of each file in a table of ids, paths and texts."""
    return scan_licenses(read_corpus_table(spark, input_dir, table))


def packed_token_ids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenise all documents into bit-packed files, and return their locations and checksums."""
    docs_df = read_corpus_table(spark, input_dir, "documents")
    return export_token_ids(docs_df, output_dir, tokenizer_dir)


def host_quality_rules(
    spark: SparkSession, input_dir: str, host: str = "source"
) -> DataFrame:
    """Compute metrics per document, and reject it if it or its host fails the quality rules."""
    return evaluate_documents(
        read_corpus_table(spark, input_dir, "documents"), F.col(host)
    )


def chat_examples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build one training example per assistant reply, with its loss span."""
    return expand_replies(read_corpus_table(spark, input_dir, "conversations"))


def fuzzy_line_dedup(
    spark: SparkSession,
    input_dir: str,
    min_similarity: float = 0.8,
    search: str = "selective",
) -> DataFrame:
    """Remove lines that are exact or near-duplicates of earlier lines in the corpus.

    ``search`` is ``selective``, or ``thorough`` for smaller corpora with many typos. Both can miss
    near-duplicates. ``exact`` misses none, but its runtime is quadratic in the corpus size.
    """
    docs_df = read_corpus_table(spark, input_dir, "documents")
    signature = {"selective": SELECTIVE, "thorough": THOROUGH, "exact": SELECTIVE}[
        search
    ]
    exact = search == "exact"
    return dedup_lines(
        docs_df, min_similarity=min_similarity, signature=signature, exact=exact
    )


def benchmark_overlap(
    spark: SparkSession, input_dir: str, window_words: int = 10
) -> DataFrame:
    """Report benchmark overlap per document: counts, a digest of matched items, and JSON spans."""
    docs_df = read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    benchmark_df = read_corpus_table(spark, input_dir, "benchmark")
    return find_contamination(docs_df, benchmark_df, window_words=window_words).select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.to_json("spans").alias("spans"),
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    verdicts_df = evaluate_urls(
        read_corpus_table(spark, input_dir, "pages"), create_rules_df(spark, URL_RULES)
    )
    return verdicts_df.select("row.page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix weighted by source."""
    return plan_mix(
        read_corpus_table(spark, input_dir, "documents"), cycling_weights
    ).usage()


def simhash_groups(
    spark: SparkSession, input_dir: str, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    docs_df = read_corpus_table(spark, input_dir, "documents")
    groups_df = near_duplicate_groups(docs_df, shingle_words, radius)
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def length_buckets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    max_length: int = 4096,
) -> DataFrame:
    """Split documents into sequences of power-of-two lengths, and list the written sequences."""
    encoder = Encoder(
        spark, tokenizer_path(tokenizer_dir), END_OF_DOCUMENT_ID, by_word=True
    )
    docs_df = read_corpus_table(spark, input_dir, "documents")
    packed = pack_documents(
        docs_df, output_dir or new_scratch_path(spark, "sequences"), encoder, max_length
    )
    return packed.checksums().select(
        *("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def merkle_manifest(
    spark: SparkSession, input_dir: str, manifest_dir: str | None = None
) -> DataFrame:
    """Write a Merkle manifest of the documents, and return each document's proof and the root."""
    docs_df = read_corpus_table(spark, input_dir, "documents")
    manifest = write_manifest(
        docs_df, manifest_dir or new_scratch_path(spark, "manifest")
    )
    return manifest.proofs().withColumn("root", F.lit(manifest.root).cast("string"))


def verify_documents(
    spark: SparkSession, input_dir: str, manifest_dir: str | None = None
) -> DataFrame:
    """Find documents that were modified, removed or added since a manifest was written.

    ``manifest_dir`` defaults to the ``manifest`` directory under ``input_dir``.
    """
    manifest = Manifest(spark, manifest_dir or f"{input_dir}/manifest")
    return audit_copy(manifest, read_corpus_table(spark, input_dir, "documents"))


def spelling_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map longer words in the corpus to a much more frequent spelling at edit distance 1."""
    return group_variants(
        extract_alphabetic_words(read_corpus_table(spark, input_dir, "documents"))
    )


JOBS = {
    job.__name__: job
    for job in (
        cotrained_quality,
        license_scan,
        packed_token_ids,
        host_quality_rules,
        chat_examples,
        fuzzy_line_dedup,
        benchmark_overlap,
        url_verdicts,
        source_mix,
        simhash_groups,
        length_buckets,
        merkle_manifest,
        verify_documents,
        spelling_variants,
    )
}
