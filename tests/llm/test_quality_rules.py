import random
from collections import Counter
from statistics import mean, variance

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stayledger.llm.quality_rules import (
    METRIC_COLUMNS,
    drop_rejected,
    fit_prior,
    evaluate_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_tuples,
    generate_text,
    table,
    with_colliding_columns,
    words,
)

HOSTS_SCHEMA = pa.schema([("documents", pa.int64()), ("failures", pa.int64())])


def reference_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_metrics_match_reference(spark, assert_native):
    rng = random.Random(5)
    random_texts = [
        "".join(rng.choices("ab  \n", k=rng.randint(0, 150))) for _ in range(60)
    ]
    boundary_text = f"a b c d e {generate_text(1, 40)} a b c d e"
    long_text = generate_text(2, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "x " * 5,
        "x " * 6,
        "a\na\r\na\n \n \n",
        generate_text(3, 10),
    ]
    texts += [
        boundary_text,
        f"a b c d e {generate_text(1, 39)} a b c d e",
        f"{long_text} {long_text[:300]}",
    ]
    rows = [*enumerate(texts), (0, boundary_text), (0, boundary_text), (None, "no id")]

    evaluated = evaluate_documents(
        with_colliding_columns(table(spark, rows)), F.col("source")
    )
    actual = evaluated.select("doc_id", *METRIC_COLUMNS, "base_failed").collect()
    assert sorted_tuples(actual) == sorted_tuples(
        (key, *reference_metrics(text)) for key, text in rows
    )
    assert reference_metrics(boundary_text)[-2:] == (10, False)
    assert_native(evaluated)


def test_only_hosts_with_enough_evidence_are_blocked(spark, nothing_is_few):
    hosts = {f"usual-{i}": (30, i % 4) for i in range(25)}
    hosts |= {"spam": (80, 64), "unlucky": (2, 1), "new": (1, 1), None: (40, 39)}
    rows = [
        (None, "too short" if i < failures else generate_text((host, i), 20), host)
        for host, (count, failures) in hosts.items()
        for i in range(count)
    ]
    evaluated = evaluate_documents(table(spark, rows), F.col("source")).collect()
    assert {row.host for row in evaluated if row.host_blocked} == {"spam"}
    assert all(
        row.kept == (row.n_words == 20 and row.host != "spam") for row in evaluated
    )
    rates = {row.host: row.host_failure_rate for row in evaluated}
    assert (
        0
        < rates["usual-0"]
        < rates["unlucky"]
        < rates["new"]
        < 0.5
        < rates["spam"]
        < 0.8
    )
    assert rates[None] is None


def test_host_filtering_matches_reference_shrinkage(spark):
    rng = random.Random(7)
    true_rates = {f"host-{i}": rng.betavariate(1, 2) for i in range(60)}
    failures = {
        h: [rng.random() < p for _ in range(rng.randint(1, 25))]
        for h, p in true_rates.items()
    }
    mean_rate, rate_variance = (
        stat([mean(flags) for flags in failures.values()]) for stat in (mean, variance)
    )
    mean_inv_count = mean(1 / len(flags) for flags in failures.values())
    prior_strength = (1 - mean_inv_count) / (
        rate_variance / (mean_rate * (1 - mean_rate)) - mean_inv_count
    ) - 1
    rates = {
        h: (sum(flags) + mean_rate * prior_strength) / (len(flags) + prior_strength)
        for h, flags in failures.items()
    }

    rows = [
        (0, "" if failed else generate_text(1, 20), host)
        for host, flags in failures.items()
        for failed in flags
    ]
    evaluated = evaluate_documents(table(spark, rows), F.col("source")).collect()
    assert {row.host: row.host_failure_rate for row in evaluated} == pytest.approx(
        rates, abs=1e-5
    )
    assert all(
        row.kept == (row.n_words > 0 and rates[row.host] <= 0.5) for row in evaluated
    )
    assert 0 < sum(rate > 0.5 for rate in rates.values()) < 30


def test_prior_recovers_host_failure_rate_distribution(spark):
    rng = random.Random(1)
    rates = [(rng.randint(5, 60), rng.betavariate(2, 8)) for _ in range(4000)]
    hosts = [
        (count, sum(rng.random() < rate for _ in range(count))) for count, rate in rates
    ]
    assert fit_prior(table(spark, hosts, HOSTS_SCHEMA)) == pytest.approx(
        (2, 8), rel=0.1
    )


@pytest.mark.parametrize("hosts", [[], [(5, 0)], [(5, 5), (9, 9)], [(1, 0), (1, 1)]])
def test_prior_is_defined_for_degenerate_host_counts(spark, hosts):
    assert sum(fit_prior(table(spark, hosts, HOSTS_SCHEMA))) >= 2


def test_drops_rejected_rows_and_preserves_valid_rows(spark):
    valid_text = generate_text(1, 30)
    symbol_heavy_text = valid_text.replace(" ", " | ")
    boilerplate_text = "\n".join(
        f"{generate_text(line, 9)}\nmenu\nhome\nhelp\nlogin" for line in range(9)
    )
    valid_rows = [
        (1, valid_text, "a"),
        (1, valid_text, "a"),
        (None, valid_text, None),
        (3, valid_text, "a"),
        (4, valid_text, "a"),
    ]
    rejected_rows = [
        (1, "short", "a"),
        (None, None, None),
        (5, symbol_heavy_text, "a"),
        (6, boilerplate_text, "a"),
    ]
    result = drop_rejected(
        with_colliding_columns(table(spark, valid_rows + rejected_rows)),
        F.col("source"),
    )
    assert sorted_tuples(result.collect()) == sorted_tuples(
        with_colliding_columns(table(spark, valid_rows)).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(table(spark, []), F.col("source")).collect() == []
