"""Convert raw documents to packed token ids: filter, deduplicate, decontaminate, mix and tokenise.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory.
All stages except the last preserve the input columns, including any extra ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.llm.decontamination import drop_contaminated
from stayledger.llm.jobs import cycling_weights, export_token_ids, read_corpus_table
from stayledger.llm.mixing import plan_mix
from stayledger.llm.near_duplicates import drop_near_duplicates
from stayledger.llm.quality_rules import drop_rejected
from stayledger.sources.scratch import scratch_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a blocked source.

    Null and empty texts are dropped. A null source is never blocked. Duplicate rows and null ids
    get no special handling, and long texts are evaluated in full. Empty input gives empty output.
    """
    return drop_rejected(docs, host=F.col("source"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster.

    Exact duplicates form one cluster, as do all null and empty texts. Long texts are
    fingerprinted without truncation. Empty input gives empty output.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or all of a shorter item.

    Only the text is checked, without truncation. Null and empty texts are kept, and duplicate
    rows are kept or dropped together. Empty input gives empty output.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and truncate documents so that each source reaches its target share of words.

    Rows are returned in sampling order, and upsampled copies keep their ``doc_id``. A long text
    may yield several passages, one per row. Null is treated as a separate source, and texts with
    no words are dropped. Duplicate rows and null ids get no special handling. Empty input gives
    empty output.
    """
    return plan_mix(docs, cycling_weights).documents()


def pack_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids to a new ``token-ids-*`` directory and return a manifest.

    Row order is preserved, so a trainer reading the files sequentially follows the source mix.
    Duplicate rows and null ids get no special handling, null text is treated as empty, and long
    texts are not truncated. Empty input produces no files.
    """
    return export_token_ids(docs, keep_order=True)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_id_output", pack_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
