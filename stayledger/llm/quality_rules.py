"""Rule-based document quality filters, and host blocking based on document failure rates."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.frames import (
    WORD_PATTERN,
    broadcast_if_small,
    document_key,
    key_documents,
    let,
    text_or_empty,
    extract_words,
)
from stayledger.sources.scratch import scratch_table

WINDOW_WORDS = 5
# Minimum and maximum prior strength, as a pseudo-count of documents per host.
PRIOR_STRENGTH = (2.0, 1000.0)
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. ``min_words`` and ``max_repeat_words`` are the base rules.

    The repetition, symbol and duplicate-line limits are percentages of the word or line count.
    """

    min_words: int = 10
    max_repeat_words: int = 20
    max_symbols: int = 25
    max_dup_lines: int = 60
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    """Beta prior on a host's failure rate, expressed as pseudo-counts."""

    failures: float
    passes: float


def evaluate_documents(
    docs: DataFrame, host: Column, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the text metrics, ``host`` status and ``kept`` flag for each row of ``docs``.

    Metrics come from ``compute_text_metrics``. ``base_failed`` flags texts that are too short or
    too repetitive; ``failed`` also flags those with too many symbols or duplicate lines. A document
    is kept if it has not failed and its host is not blocked by ``evaluate_hosts``.

    Null text is treated as empty and fails. Documents with a null host skip the host check. Every
    row is counted and returned, including duplicates and null ids. A value exactly at a threshold
    passes, and long texts are not truncated. Other columns are ignored, and empty input returns an
    empty result.
    """
    status_cols = (
        "base_failed",
        "kept",
        "failed",
        "host",
        "host_failure_rate",
        "host_blocked",
    )
    return _with_quality_flags(docs, host, thresholds).select(
        "doc.doc_id", *METRIC_COLUMNS, *status_cols
    )


def drop_rejected(
    docs: DataFrame, host: Column, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Filter ``docs`` to the rows that ``evaluate_documents`` keeps, preserving all columns."""
    rejected_keys = (
        _with_quality_flags(docs, host, thresholds)
        .where(~F.col("kept"))
        .select("doc")
        .distinct()
    )
    keyed_docs = key_documents(docs, document_key(host.cast("string")))
    return keyed_docs.join(
        broadcast_if_small(scratch_table(rejected_keys)), "doc", "left_anti"
    ).select("row.*")


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts over the full text, computed per row without a shuffle.

    - ``n_words`` and ``word_chars``: number of words, and their total length in code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_lines`` and ``n_dup_lines``: lines containing a word, and duplicates among them.
    - ``n_repeat_words``: words covered by any 5-gram that occurs more than once.
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        extract_words(text),
        lambda words: let(lines_with_words, lambda lines: build_metrics(words, lines)),
    )


def evaluate_hosts(doc_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Compute ``host_failure_rate`` and ``host_blocked`` for each non-null ``host``.

    ``doc_results`` has one row per document, with ``host`` and ``failed``. The rate is the
    posterior mean under a beta prior fitted to all hosts. It shrinks towards the prior mean for
    hosts with few documents, and approaches the observed rate for hosts with many.
    """
    host_counts = scratch_table(
        doc_results.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("documents"), F.count_if("failed").alias("failures"))
    )
    prior = fit_prior(host_counts)
    rate = (F.col("failures") + prior.failures) / (F.col("documents") + sum(prior))
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > max_failure_rate}
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments.

    Uses the unweighted estimator from Kleinman, "Proportions with extraneous variance" (1973).
    Hosts are weighted equally so that a very large host cannot dominate the prior. The expected
    sampling variance is subtracted from the observed variance.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, mean_inverse_count = host_counts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH
    if mean is None:
        return BetaPrior(min_strength / 2, min_strength / 2)
    strength = max_strength
    if variance and mean_inverse_count < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_count) / (
            1 - mean_inverse_count
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), max_strength)
    # Round so that the result does not depend on floating-point summation order.
    return BetaPrior(round(mean * strength, 6), round((1 - mean) * strength, 6))


def _with_quality_flags(
    docs: DataFrame, host: Column, thresholds: QualityThresholds
) -> DataFrame:
    def exceeds_percent(count_col: str, total_col: str, max_percent: int) -> Column:
        return 100 * F.col(count_col) > max_percent * F.col(total_col)

    too_short = F.col("n_words") < thresholds.min_words
    base_failed = too_short | exceeds_percent(
        "n_repeat_words", "n_words", thresholds.max_repeat_words
    )
    failed = (
        base_failed
        | exceeds_percent("n_symbols", "n_words", thresholds.max_symbols)
        | exceeds_percent("n_dup_lines", "n_lines", thresholds.max_dup_lines)
    )
    host = host.cast("string")
    metrics = F.inline(F.array(compute_text_metrics(text_or_empty())))
    doc_metrics = docs.select(
        document_key(host).alias("doc"), host.alias("host"), metrics
    )
    # Materialize the metrics: they need a full text scan and feed both host and document results.
    doc_metrics = scratch_table(doc_metrics).withColumns(
        {"base_failed": base_failed, "failed": failed}
    )
    host_stats = evaluate_hosts(doc_metrics, thresholds.max_host_failure_rate)
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return doc_metrics.join(host_stats, "host", "left").withColumns(
        {"host_blocked": is_blocked, "kept": ~F.col("failed") & ~is_blocked}
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A hash check rules out repeats for most texts; the rest are compared exactly.
    """
    n_windows = F.size(words) - (WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(0), n_windows - 1)

    def get_window(values: Column, start: Column) -> list[Column]:
        return [values[start + offset] for offset in range(WINDOW_WORDS)]

    window_hashes = let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: F.transform(
            starts, lambda start: F.xxhash64(*get_window(hashes, start))
        ),
    )
    windows = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_window(words, start)).alias("words"),
            start.alias("start"),
        ),
    )
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(window_hashes)) == n_windows, 0)
        .otherwise(
            let(
                let(F.sort_array(windows), _find_repeated_window_starts),
                _count_covered_words,
            )
        )
    )


def _find_repeated_window_starts(windows: Column) -> Column:
    """Return the sorted start positions of repeated windows. ``windows`` must be sorted."""

    def is_repeated(window: Column, i: Column) -> Column:
        prev_words, next_words = (
            F.get(windows, i + offset)["words"] for offset in (-1, 1)
        )
        return (window["words"] == prev_words) | (window["words"] == next_words)

    return F.sort_array(F.filter(windows, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)
