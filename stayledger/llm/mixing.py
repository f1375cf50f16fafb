"""Mix sources to target weights by sampling fixed-length token blocks into shards.

Each source's documents are concatenated and split into blocks. Planning uses only block indices
and document sizes, so text is not shuffled until the mix is materialized. Tokens here are words.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.llm.frames import (
    WORD_PATTERN,
    broadcast_if_small,
    document_key,
    let,
    deduplicate_by_key,
    int_div,
    text_or_empty,
    with_prefix_sums,
    extract_words,
)
from stayledger.operators.joins import lookup
from stayledger.session import get_shuffle_partitions
from stayledger.sources.scratch import scratch_table

Weights = Mapping[str | None, float] | Callable[[Column], Column]

SHUFFLE_STEPS = 32
_STRETCH = 1024
# Decimal sums are order-independent, so targets do not depend on partitioning.
_WEIGHT_TYPE = "decimal(22,9)"


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. ``budget`` is the size of the mix as a fraction of the corpus."""

    budget: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix.

    ``layout`` has one row per input row: its ``doc`` key, ``size`` and corpus ``start`` offset.
    ``slots`` maps each ``slot`` of each ``shard`` to a source and ``block``.
    ``pieces`` lists the document spans in each slot: ``n_tokens`` starting at ``first_token``.
    """

    docs: DataFrame
    layout: DataFrame
    slots: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's source ``target`` and tokens ``taken``, including repeats."""
        # Non-empty documents have unique start offsets, so (start, size) identifies one row.
        token_counts = self.pieces.groupBy("start", "size").agg(
            F.sum("n_tokens").alias("taken")
        )
        usage_df = lookup(self.layout, token_counts, ["start", "size"]).fillna(
            {"taken": 0}
        )
        return usage_df.select(
            "doc.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the training sequences: ``tokens`` and ``source`` per ``shard`` and ``slot``."""

        def with_tokens(words: Column, piece: Column) -> Column:
            return piece.withField(
                "tokens", F.slice(words, piece.first_token + 1, piece.n_tokens)
            )

        tokenized_pieces = let(
            extract_words(F.col("row.text")),
            lambda words: F.transform(
                "pieces", lambda piece: with_tokens(words, piece)
            ),
        )
        source = F.col("row.source").cast("string").alias("source")
        texts = self._with_rows(self.docs.select("doc_id", "text", "source"))
        exploded = texts.select("start", source, F.inline(tokenized_pieces))
        sorted_pieces = F.sort_array(F.collect_list(F.struct("start", "tokens")))
        return exploded.groupBy("shard", "slot", "source").agg(
            F.flatten(sorted_pieces["tokens"]).alias("tokens")
        )

    def documents(self) -> DataFrame:
        """Return the mix with the input's columns, in sampling order.

        Each contiguous passage sampled from a document in one epoch becomes a row, ordered by the
        slot of its first block. Fully sampled documents are unchanged. Otherwise ``text`` is the
        passage with its original whitespace, and ``n_chars`` is updated to match. Rows with the
        same id, text and source all take their other columns from one of those rows.
        """
        pieces = F.col("pieces")

        def get_end_offset(piece: Column) -> Column:
            return piece.first_token + piece.n_tokens

        def is_passage_boundary(i: Column) -> Column:
            return ~get_end_offset(F.get(pieces, i - 1)).eqNullSafe(
                F.get(pieces, i).first_token
            )

        def with_text(text: Column) -> Column:
            row = F.col("row").withField("text", text)
            if "n_chars" not in self.docs.columns:
                return row
            length_type = self.docs.schema["n_chars"].dataType
            return row.withField("n_chars", F.length(text).cast(length_type))

        def with_slot(piece: Column, row: Column) -> Column:
            return F.struct(
                piece.shard.alias("shard"), piece.slot.alias("slot"), row.alias("row")
            )

        def extract_passages(words: Column) -> Column:
            def build_passage(first: Column, last: Column) -> Column:
                span = F.slice(
                    words,
                    first.first_token + 1,
                    get_end_offset(last) - first.first_token,
                )
                return with_slot(first, let(F.concat_ws("", span), with_text))

            first_pieces = F.filter(pieces, lambda _, i: is_passage_boundary(i))
            last_pieces = F.filter(pieces, lambda _, i: is_passage_boundary(i + 1))
            return F.zip_with(first_pieces, last_pieces, build_passage)

        spaced_words = F.regexp_extract_all(
            "row.text", F.lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0
        )
        full_doc = F.when(
            F.col("taken") == F.col("size"), F.array(with_slot(pieces[0], F.col("row")))
        )
        passages = F.inline(full_doc.otherwise(let(spaced_words, extract_passages)))
        passages_df = self._with_rows(self.docs).select("start", passages)
        return passages_df.orderBy("shard", "slot", "start").select("row.*")

    def _with_rows(self, docs: DataFrame) -> DataFrame:
        """Join documents to their ``pieces`` grouped by epoch, so text is split once per epoch."""
        piece = F.struct("first_token", "n_tokens", "shard", "slot")
        per_epoch = self.pieces.groupBy("doc", "start", "size", "epoch").agg(
            F.sort_array(F.collect_list(piece)).alias("pieces"),
            F.sum("n_tokens").alias("taken"),
        )
        return per_epoch.join(deduplicate_by_key(docs, _source_document_key()), "doc")


def plan_mix(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` where each ``source`` supplies tokens in proportion to its weight.

    ``weights`` maps sources to weights, or computes a weight from a source's zero-based rank in
    code point order, nulls last. Sources without a weight are excluded. Each source is capped at
    ``max_epochs`` epochs, and any shortfall is redistributed to the others. Each source supplies
    its target, rounded to a whole token, and is sampled without replacement within an epoch. Only
    an epoch's last block and a source's last sampled block may be partial. The mix is deterministic
    for the same rows and seed. Sources are kept in a DataFrame, so their number is not limited.

    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled,
    and long texts span as many blocks as needed. Rows with a null or duplicate id, and duplicate
    rows, count as separate documents. Other columns are ignored here and passed through by
    ``MixPlan.documents``. An empty table produces an empty mix.
    """
    if (
        min(config.block_tokens, config.shard_blocks, config.max_epochs) < 1
        or config.budget < 0
    ):
        raise ValueError(f"sizes must be positive in {config}")
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = scratch_table(
        docs.select(
            _source_document_key().alias("doc"),
            F.col("source").cast("string"),
            size.alias("size"),
        )
    )
    source_order = F.col("source").asc_nulls_last()
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sum_exprs = {"source_no": F.lit(1), "source_start": F.col("source_size")}
    ranked = with_prefix_sums(source_sizes, [source_order], **sum_exprs)
    plan = _with_sampling_ranges(
        allocate_source_targets(_with_weights(ranked, weights), config), config
    )
    sources = broadcast_if_small(plan)

    doc_offsets = with_prefix_sums(
        doc_sizes, [source_order, "doc"], start=F.col("size")
    )
    layout = scratch_table(lookup(doc_offsets, sources, "source", "inner"))
    slots = _assign_blocks_to_slots(_sample_block_counts(plan, config), sources, config)
    return MixPlan(
        docs, layout, slots, _join_blocks(slots, layout, config.block_tokens)
    )


def allocate_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` token count, based on its ``source_size`` and ``weight``.

    This is a water-filling allocation: sources are exhausted in order of size per unit weight. For
    each source, assume all earlier ones are exhausted and divide the remaining budget by the
    remaining weight. That level never exceeds the true level, and equals it at the first source
    that is not exhausted.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    order_by = [size / weight.cast("double"), "source"]
    weighted = with_prefix_sums(
        sources.where(weight > 0), order_by, dry_size=size, dry_weight=weight
    )
    budget = sources.agg(F.sum(size) * float(config.budget)).scalar()
    total_weight = sources.agg(F.sum(weight)).scalar()
    remaining = weighted.select(
        (budget - config.max_epochs * F.col("dry_size")).alias("tokens"),
        (total_weight - F.col("dry_weight")).cast("double").alias("weight"),
    )
    tokens, weight_sum = remaining.orderBy(
        (F.col("tokens") / weight).desc(), weight
    ).first() or (0, 1)
    share = weight.cast("double") * tokens / weight_sum
    return sources.withColumn("target", F.least(share, config.max_epochs * size))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``[0, size)`` determined by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012). Each round pairs up indices
    and swaps each pair based on a hash bit, so it works for any size without a lookup table or sort.
    """

    def derive_round_keys(seed: Column) -> Column:
        rounds = F.sequence(F.lit(1), F.lit(SHUFFLE_STEPS))
        return F.transform(
            rounds, lambda i: F.shiftrightunsigned(F.xxhash64(seed, i), 1)
        )

    def apply_round(position: Column, round_key: Column) -> Column:
        partner = F.pmod(round_key - position, size)
        should_swap = F.xxhash64(round_key, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    return F.aggregate(let(key, derive_round_keys), index.cast("long"), apply_round)


def _source_document_key() -> Column:
    return document_key(F.col("source").cast("string"))


def _evaluate_once(value: Column) -> Column:
    """Prevent a downstream join from re-evaluating ``value`` for its null check."""
    return F.explode(F.array(value))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if callable(weights):
        sources = sources.withColumn("weight", weights(F.col("source_no")))
    else:
        columns = pa.array(weights, pa.string()), pa.array(
            weights.values(), pa.float64()
        )
        weights_df = sources.sparkSession.createDataFrame(
            pa.table(columns, ["source", "weight"])
        )
        sources = lookup(sources, weights_df, "source")
    weight = F.coalesce("weight", F.lit(0)).cast(_WEIGHT_TYPE)
    sources = scratch_table(sources.withColumn("weight", weight))
    if not sources.where("weight < 0").isEmpty():
        raise ValueError("weights cannot be negative")
    return sources


def _with_sampling_ranges(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's token ``quota`` and range of sample indices (tickets), one per block."""

    def count_blocks(tokens: Column) -> Column:
        return int_div(tokens + config.block_tokens - 1, config.block_tokens)

    quota = F.bround("target").cast("long")
    size = F.greatest("source_size", F.lit(1))
    n_draws = int_div(quota, size) * count_blocks(size) + count_blocks(quota % size)
    quotas = sources.withColumns(
        {"quota": quota, "n_blocks": count_blocks(size), "n_draws": n_draws}
    )
    return scratch_table(
        with_prefix_sums(quotas, ["source_no"], first_ticket=F.col("n_draws"))
    )


def _sample_block_counts(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return the ``count`` of blocks that each ``shard`` samples from each source.

    Each slot draws a sample index (``ticket``) without replacement, and each source owns one index
    per block it must supply. The counts are therefore multinomial, conditioned on their totals
    meeting the targets. Independent draws would miss small targets by a wide margin and could
    exceed a source's epoch limit.
    """
    total = sources.agg(F.sum("n_draws")).first()[0] or 0
    ticket = permute_index(F.col("id"), F.lit(max(total, 1)), F.lit(config.seed))
    shard = int_div(F.col("id"), config.shard_blocks)
    draws = (
        sources.sparkSession.range(total)
        .select(shard, _evaluate_once(ticket))
        .toDF("shard", "ticket")
    )
    # Run the range join as an equi-join on bins (``stretch``). Bins are narrow enough that no
    # ticket joins to too many sources, even when several tiny sources are adjacent.
    first = F.col("first_ticket")
    last = F.col("first_ticket") + F.col("n_draws") - 1
    bins = F.sequence(int_div(first, _STRETCH), int_div(last, _STRETCH))
    binned_sources = sources.where("n_draws > 0").withColumn("stretch", F.explode(bins))
    binned_draws = draws.withColumn("stretch", int_div(F.col("ticket"), _STRETCH))
    joined = binned_draws.join(binned_sources.hint("shuffle_hash"), "stretch")
    return (
        joined.where(F.col("ticket").between(first, last))
        .groupBy("shard", "source_no")
        .count()
    )


def _assign_blocks_to_slots(
    counts: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Explode the counts into slots and map the n-th draw from a source to one of its blocks."""
    by_shard = Window.partitionBy("shard")
    by_source = Window.partitionBy("source_no")
    count = F.col("count")
    epoch = F.col("epoch")
    seed = F.lit(config.seed)
    offsets = counts.withColumns(
        {
            "first_draw": F.sum(count).over(by_source.orderBy("shard")) - count,
            "first_slot": F.sum(count).over(by_shard.orderBy("source_no")) - count,
            "shard_size": F.sum(count).over(by_shard),
        }
    )
    draw_index = F.col("first_draw") + F.col("step")
    # Repartition explicitly: the input is small before the explode, so Spark would use too few tasks.
    draws = (
        offsets.repartition(
            get_shuffle_partitions(counts.sparkSession), "shard", "source_no"
        )
        .join(sources, "source_no")
        .withColumn("step", F.explode(F.sequence(F.lit(0), count - 1)))
        .withColumns(
            {
                "epoch": int_div(draw_index, F.col("n_blocks")),
                "place": draw_index % F.col("n_blocks"),
            }
        )
    )
    # A partial block stays last in its epoch, so the token count before any draw is known.
    position = F.col("place")
    full_blocks = int_div(F.col("source_size"), config.block_tokens)
    shuffled = permute_index(position, full_blocks, F.xxhash64(seed, "source", epoch))
    remaining_quota = (
        F.col("quota") - epoch * F.col("source_size") - position * config.block_tokens
    )
    slot = F.col("first_slot") + F.col("step")
    return draws.select(
        "shard",
        permute_index(slot, F.col("shard_size"), F.xxhash64(seed, "shard")).alias(
            "slot"
        ),
        "source_no",
        "source",
        "epoch",
        _evaluate_once(
            F.when(position < full_blocks, shuffled).otherwise(position)
        ).alias("block"),
        F.least(remaining_quota, F.lit(config.block_tokens)).alias("capacity"),
    )


def _join_blocks(slots: DataFrame, layout: DataFrame, block_tokens: int) -> DataFrame:
    """Join each slot to the documents in its block, at most ``block_tokens`` per join key."""
    doc_start = F.col("start") - F.col("source_start")
    doc_end = doc_start + F.col("size")
    blocks = F.sequence(
        int_div(doc_start, block_tokens), int_div(doc_end - 1, block_tokens)
    )
    doc_blocks = (
        layout.where("size > 0").drop("source").withColumn("block", F.explode(blocks))
    )

    block_start = F.col("block") * block_tokens
    start = F.greatest(doc_start, block_start)
    end = F.least(doc_end, block_start + F.col("capacity"))
    pieces = slots.join(doc_blocks, ["source_no", "block"]).where(start < end)
    return pieces.select(
        *("shard", "slot", "epoch", "doc", "start", "size"),
        (start - doc_start).alias("first_token"),
        (end - start).alias("n_tokens"),
    )
