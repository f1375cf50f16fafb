"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stayledger.sources.scratch import scratch_table

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Broadcast threshold in rows, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_SETTING = "spark.stayledger.llm.maxBroadcastRows"
ROWS_PER_FILE = 200_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once per row even if used in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which unlike ``/`` is exact for any long."""
    return F.call_function("div", dividend, F.lit(divisor))


def document_key(*extra_cols: Column | str) -> Column:
    """Build a non-null key that distinguishes documents even with null or duplicate ids.

    Keys sort by ``doc_id``, nulls last, and then by a hash of the text and ``extra_cols``.
    """
    doc_id = F.col("doc_id")
    key = F.struct(doc_id.isNull(), doc_id, F.xxhash64(text_or_empty(), *extra_cols))
    # Match the type of keys read from a table; a mismatch would add a shuffle to joins.
    return key.cast("struct<anonymous: boolean, doc_id: bigint, digest: bigint>")


def key_documents(docs_df: DataFrame, key: Column) -> DataFrame:
    """Select the key as ``doc`` and nest the input columns in ``row`` to avoid name collisions."""
    return docs_df.select(key.alias("doc"), F.struct("*").alias("row"))


def deduplicate_by_key(docs_df: DataFrame, key: Column) -> DataFrame:
    """Apply ``key_documents`` and keep one row per key. Duplicates are also dropped map-side."""
    return key_documents(docs_df, key).dropDuplicates(["doc"])


def broadcast_if_small(rows: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a small, narrow DataFrame; larger ones fall back to a shuffle join.

    Triggers a count unless ``max_rows`` gives an upper bound on the row count.
    """
    threshold = int(
        rows.sparkSession.conf.get(MAX_BROADCAST_SETTING, str(MAX_BROADCAST_ROWS))
    )
    n_rows = rows.count() if max_rows is None else max_rows
    return F.broadcast(rows) if n_rows <= threshold else rows


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df`` before a join shuffles them.

    The keys are broadcast as a fixed-size Bloom filter, with each key setting two bits of one long.
    Matching rows are never dropped. False positives increase beyond roughly ten million keys.
    """
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    word_index = F.pmod(key_hash, F.lit(MAX_BROADCAST_ROWS))
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (52, 58)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", one, position) for position in positions
    )
    bits = first_bit.bitwiseOR(second_bit)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bits).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bits) == bits
    )
    return rows.join(F.broadcast(bloom_df), might_contain, "left_semi")


def stored(rows: DataFrame, max_rows: int) -> DataFrame:
    """Materialise narrow rows as a scratch table, in no more files than ``max_rows`` rows need."""
    return scratch_table(rows.coalesce(math.ceil(max(max_rows, 1) / ROWS_PER_FILE)))


def with_start_offset(
    rows: DataFrame, order: Sequence[str], size_col: str
) -> DataFrame:
    """Add ``start``, the sum of ``size_col`` over all preceding rows in ``order``."""
    return with_prefix_sums(rows, order, start=F.col(size_col))


def with_prefix_sums(
    rows: DataFrame, order: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each of ``values``, ordered by ``order``.

    The rows are range-partitioned and materialised so that executor loss cannot change the range
    boundaries. Each range is summed independently. Only the totals, one per shuffle partition, are
    combined in a single task.
    """

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding), F.lit(0))

    partitioned_df = rows.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = scratch_table(partitioned_df)
    global_window = Window.orderBy("_range")
    partition_window = Window.partitionBy("_range").orderBy(*order)
    totals_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    offsets_df = totals_df.withColumns(
        {name: sum_preceding(F.col(name), global_window) for name in values}
    )
    sums = {
        name: F.col(name) + sum_preceding(value, partition_window)
        for name, value in values.items()
    }
    return (
        partitioned_df.join(F.broadcast(offsets_df), "_range")
        .withColumns(sums)
        .drop("_range")
    )
