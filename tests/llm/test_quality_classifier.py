import math
import random
from itertools import product
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stayledger.llm import logistic, quality_classifier
from stayledger.llm.jobs import read_corpus_table
from stayledger.llm.quality_classifier import STUDENTS, CoTrainingConfig, score_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_tuples,
    generate_text,
    table,
    with_colliding_columns,
)

LABELS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("quality", pa.int32())])


def test_fitting_and_calibration_recover_known_log_odds():
    rng, n_samples = np.random.default_rng(0), 20_000
    has_term = rng.integers(0, 2, n_samples)
    numeric_features = rng.normal(5, 2, (n_samples, 1))
    features = logistic.Features(
        np.full(has_term.sum(), 7, np.uint16), has_term, numeric_features
    )
    true_log_odds = 1.5 * has_term - 0.8 * numeric_features[:, 0] + 3
    labels = (rng.random(n_samples) < logistic.probability(true_log_odds)).astype(float)

    model = logistic.fit(features, labels, np.ones(n_samples))
    coefficients = model.term_weights[7], model.measure_weights[0], model.bias
    assert coefficients == pytest.approx((1.5, -0.8, 3), rel=0.06)
    overconfident = logistic.LinearModel(
        3 * model.term_weights, 3 * model.measure_weights, 0
    )
    calibrated = logistic.calibrate(overconfident, features, labels)
    assert np.abs(calibrated.log_odds(features) - true_log_odds).mean() < 0.1


def test_text_features_have_bounded_size():
    terms, _ = quality_classifier._extract_text_features(
        " ".join(map(str, range(300_000))).encode()
    )
    buckets = np.frombuffer(terms, "<u2")
    assert len(set(buckets)) == len(buckets) <= logistic.TERM_BUCKETS


def test_held_out_labels_are_predicted(spark, medium_dir):
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    config = CoTrainingConfig(exchanges=2, per_exchange=100)
    scores = score_quality(
        docs, labels.where(~is_held_out), [F.col("source"), F.col("lang")], config
    )
    test_rows = scores.join(labels.where(is_held_out), "doc_id").collect()
    for quality, min_recall in ((1, 0.97), (0, 0.8)):
        assert (
            mean(row.kept == quality for row in test_rows if row.quality == quality)
            >= min_recall
        )
    assert mean((row.score - row.quality) ** 2 for row in test_rows) < 0.03


def reference_co_training(views, labelled, config):
    """Run co-training over in-memory lists and return each view's log odds for all documents."""

    def build_features(view, rows):
        return logistic.Features.of(
            pa.array([row[view] for row in rows], quality_classifier._VIEW)
        )

    def fit_predict(view):
        labels, weights = (
            [row[name] for row in train_rows[view]] for name in ("label", "importance")
        )
        model = logistic.fit(
            build_features(view, train_rows[view]), np.array(labels), np.array(weights)
        )
        held_out_labels = np.array([row["label"] for row in held_out])
        model = logistic.calibrate(
            model, build_features(view, held_out), held_out_labels
        )
        return model.log_odds(build_features(view, views))

    held_out = [row for row in labelled if row["held_out"]]
    train_rows = {
        view: [row for row in labelled if not row["held_out"]] for view in STUDENTS
    }
    positive_rate = mean(row["label"] for row in train_rows["content"])
    for _ in range(config.exchanges):
        log_odds = {view: fit_predict(view) for view in STUDENTS}
        used_keys = {
            row["sample_key"]
            for rows in (held_out, *train_rows.values())
            for row in rows
        }
        for teacher, (label, class_prior) in product(
            STUDENTS, enumerate([1 - positive_rate, positive_rate])
        ):
            candidates = sorted(
                (-confidence, row["sample_key"], row)
                for confidence, row in zip(
                    logistic.probability(log_odds[teacher] * (2 * label - 1)), views
                )
                if confidence >= config.min_confidence
                and row["sample_key"] not in used_keys
            )
            pseudo_label = {"label": label, "importance": config.pseudo_weight}
            for *_, row in candidates[: math.ceil(class_prior * config.per_exchange)]:
                train_rows[STUDENTS[teacher]].append(row | pseudo_label)
    return {view: fit_predict(view) for view in STUDENTS}


def test_scores_match_reference_co_training(spark, medium_dir, monkeypatch):
    original_co_train = quality_classifier.co_train
    captured_args = []

    def co_train_spy(views, labelled, settings):
        captured_args.extend(
            [views.toArrow().to_pylist(), labelled.to_pylist(), settings]
        )
        return original_co_train(views, labelled, settings)

    monkeypatch.setattr(quality_classifier, "co_train", co_train_spy)
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    docs = docs.dropDuplicates(["text"])
    config = CoTrainingConfig(exchanges=2, per_exchange=40)
    result = score_quality(docs, labels, [F.col("source")], config)
    scores = dict(result.select("doc_id", "score").collect())

    views, labelled, _ = captured_args
    n_positive = sum(row["label"] for row in labelled)
    log_odds = reference_co_training(*captured_args)
    combined = sum(log_odds.values()) - math.log(
        (n_positive + 1) / (len(labelled) - n_positive + 1)
    )
    expected = logistic.probability(combined)
    assert [scores[row["doc_id"]] for row in views] == pytest.approx(
        expected, abs=0.005
    )


def test_co_training_generalizes_to_unlabelled_words_and_hosts(spark):
    """Only old words on old hosts are labelled; mixed documents propagate labels to the new ones."""
    rng, rows, true_labels = random.Random(1), [], {}
    for vocab_group, host_group in (
        ("old", "old"),
        ("old", "new"),
        ("new", "old"),
        ("new", "new"),
    ):
        for quality in (0, 1) * 60:
            vocabulary = [
                f"{vocab_group}{'ab'[quality]}{letter}" for letter in "cdefghijklmn"
            ]
            true_labels[len(rows)] = quality
            text = " ".join(rng.sample(vocabulary, 8))
            rows.append((len(rows), text, f"{host_group}-{quality}"))
    labels = table(
        spark, [(key, true_labels[key]) for key in range(120)], LABELS_SCHEMA
    )

    def compute_accuracy_on_new_docs(n_rounds):
        config = CoTrainingConfig(exchanges=n_rounds, per_exchange=100)
        scores = score_quality(table(spark, rows), labels, [F.col("source")], config)
        return [
            mean(abs(row[name] - true_labels[row.doc_id]) < 0.25 for row in test_rows)
            for test_rows in [scores.where("doc_id >= 360").collect()]
            for name in ("content_score", "metadata_score", "score")
        ]

    assert max(compute_accuracy_on_new_docs(0)) < 0.1
    assert min(compute_accuracy_on_new_docs(2)) > 0.95


def test_edge_case_scores_are_independent_of_partitioning(spark):
    good = [(key, generate_text(key, 40), "a") for key in range(30)]
    bad = [
        (key, generate_text(key, 40).replace(" ", "$$$ "), None)
        for key in range(30, 50)
    ]
    edge_cases = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (99, generate_text("long", 80_000)),
        good[0],
        good[0],
    ]
    label_rows = [(key, int(key < 30)) for key in range(2, 48)] + [
        (2, 0),
        (3, 1),
        (None, 1),
        (4, None),
    ]
    rows = good + bad + edge_cases
    labels = with_colliding_columns(table(spark, label_rows, LABELS_SCHEMA))

    def collect_scores(docs):
        config = CoTrainingConfig(max_labelled=40, exchanges=1)
        return sorted_tuples(
            score_quality(docs, labels, [F.col("source")], config).collect()
        )

    actual = collect_scores(with_colliding_columns(table(spark, rows)))
    assert sorted_tuples(row[:1] for row in actual) == sorted_tuples(
        row[:1] for row in rows
    )
    assert all(0 <= row[1] <= 1 for row in actual)
    assert [row[2] for row in actual if row[0] in (1, 48, 49)] == [True, False, False]
    repartitioned = collect_scores(table(spark, rows[::-1]).repartition(3))
    assert [row[1] for row in repartitioned] == pytest.approx(
        [row[1] for row in actual]
    )


@pytest.mark.parametrize(
    "rows, marks, expected",
    [
        ([], [(1, 1)], []),
        ([(1, "a")], [], [0.5]),
        ([(1, "a"), (2, "b")], [(1, 0)], [1 / 3] * 2),
    ],
)
def test_score_falls_back_to_prior_when_a_class_is_missing(
    spark, rows, marks, expected
):
    scores = score_quality(
        table(spark, rows), table(spark, marks, LABELS_SCHEMA), [F.col("lang")]
    )
    assert [row.score for row in scores.collect()] == pytest.approx(expected)
