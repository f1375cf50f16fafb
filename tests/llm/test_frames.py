from itertools import accumulate

from pyspark.sql import functions as F

from stayledger.llm.frames import (
    document_key,
    key_documents,
    deduplicate_by_key,
    bloom_prefilter,
    with_start_offset,
)
from stayledger.sources.scratch import scratch_table
from tests.llm.corpus import table


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(1_000_000)
    keys_df = spark.range(0, 1_000_000, 10)
    counts_by_match = dict(
        bloom_prefilter(df, keys_df, "id")
        .groupBy(F.col("id") % 10 == 0)
        .count()
        .collect()
    )
    assert counts_by_match[True] == 100_000 and counts_by_match.get(False, 0) < 1000


def test_deduplication_and_key_join_shuffle_documents_once(
    spark, nothing_is_few, capsys
):
    docs_df = scratch_table(table(spark, [(1, "a"), (1, "a"), (None, None)]))
    keys_df = scratch_table(key_documents(docs_df, document_key()).select("doc"))
    deduplicate_by_key(docs_df, document_key()).join(keys_df, "doc").explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_start_offsets_accumulate_across_range_partitions(spark, nothing_is_few):
    df = spark.range(1000).selectExpr("999 - id AS place", "id % 7 AS size")
    actual = with_start_offset(df, ["place"], "size").orderBy("place").collect()
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.size for row in actual[:-1]),
    ]
