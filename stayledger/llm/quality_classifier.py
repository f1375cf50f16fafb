"""Document quality scoring by co-training a content classifier and a page metadata classifier.

Based on Blum and Mitchell, "Combining labeled and unlabeled data with co-training" (1998).
"""

from __future__ import annotations

import math
import operator
import string
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm import logistic
from stayledger.llm.frames import text_or_empty
from stayledger.llm.logistic import Features, LinearModel
from stayledger.operators.joins import union_all
from stayledger.sources.scratch import scratch_table

# Maps each teacher view to the student view that is trained on its pseudo-labels.
STUDENTS = {"content": "metadata", "metadata": "content"}
# Labelled texts are split into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 4

_BYTE_CLASSES = [
    list(chars.encode())
    for chars in (
        string.ascii_uppercase,
        string.digits,
        string.punctuation,
        ".,",
        "!?",
        "\n",
    )
]
_VIEW = pa.struct([("terms", pa.binary()), ("measures", pa.binary())])


@dataclass(frozen=True)
class CoTrainingConfig:
    """Sampling and pseudo-labelling settings for co-training.

    ``max_labelled`` caps the hash-based sample of labelled documents. A document stores each term
    bucket at most once, so it takes at most 128 KB regardless of text length.

    In each of the ``exchanges`` rounds, each view scores the whole corpus and pseudo-labels up to
    ``per_exchange`` documents for the other view, taking its most confident predictions that reach
    ``min_confidence``. The selection is stratified by the class distribution of the labels, and
    each pseudo-label has a weight of ``pseudo_weight`` relative to a true label.
    """

    max_labelled: int = 10_000
    exchanges: int = 3
    per_exchange: int = 500
    min_confidence: float = 0.85
    pseudo_weight: float = 0.3


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column],
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return each document's probability of being high quality (``score``) and a ``kept`` flag.

    ``labels`` assigns a ``quality`` of 0 or 1 to a subset of ``doc_id`` values. The content view
    uses terms and statistics from the full ``text``. The metadata view uses the ``metadata``
    expressions as categorical features. ``content_score`` and ``metadata_score`` are the calibrated
    probabilities of each view, and ``score`` combines their log odds assuming independence.
    Documents scoring 0.5 or higher are kept.

    Null text is treated as empty, and null metadata is its own category. Null and conflicting
    labels are ignored. If the training set lacks either class, every score is the smoothed positive
    label rate, or 0.5 if there are no labels. Duplicate rows and null ids are scored normally, but
    duplicates count once in training. Long texts are not truncated. Other columns are ignored, and
    empty input returns an empty result.
    """
    categorical_cols = [value.cast("string") for value in metadata]
    views = scratch_table(
        docs.select(
            F.col("doc_id").cast("long"),
            F.xxhash64(text_or_empty()).alias("text_hash"),
            F.xxhash64(text_or_empty(), *categorical_cols).alias("sample_key"),
            _content_view(text_or_empty()).alias("content"),
            _metadata_view(categorical_cols).alias("metadata"),
        )
    )
    labelled = _sample_labelled_examples(views, labels, settings.max_labelled)
    n_positive = pc.sum(labelled["label"]).as_py() or 0
    prior_log_odds = math.log((n_positive + 1) / (len(labelled) - n_positive + 1))

    if models := co_train(views, labelled, settings):
        scored = _with_log_odds(views, models)
    else:
        scored = views.withColumns(dict.fromkeys(STUDENTS, F.lit(prior_log_odds)))
    combined_log_odds = F.col("content") + F.col("metadata") - prior_log_odds
    return scored.select(
        "doc_id",
        _sigmoid(combined_log_odds).alias("score"),
        (combined_log_odds >= 0).alias("kept"),
        *(_sigmoid(F.col(view)).alias(f"{view}_score") for view in STUDENTS),
    )


def co_train(
    views: DataFrame, labelled: pa.Table, settings: CoTrainingConfig
) -> dict[str, LinearModel]:
    """Train a calibrated model per view, or return ``{}`` if the training set lacks a class."""
    held_out = labelled.filter(pc.field("held_out"))
    train_sets = dict.fromkeys(STUDENTS, labelled.filter(~pc.field("held_out")))
    positive_rate = pc.mean(train_sets["content"]["label"]).as_py()
    if positive_rate in (None, 0, 1):
        return {}

    models = {
        view: _fit_view_model(view, train_sets[view], held_out) for view in STUDENTS
    }
    for _ in range(settings.exchanges):
        used_keys = pa.concat_tables([held_out, *train_sets.values()]).select(
            ["sample_key"]
        )
        used_keys = F.broadcast(views.sparkSession.createDataFrame(used_keys))
        unlabelled = views.join(used_keys, "sample_key", "left_anti")
        pseudo_labelled = _collect_examples(
            views, _select_pseudo_labels(unlabelled, models, positive_rate, settings)
        )
        if not len(pseudo_labelled):
            break
        for view in STUDENTS:
            new_examples = pseudo_labelled.filter(
                pc.field("student") == view
            ).drop_columns("student")
            train_sets[view] = pa.concat_tables(
                [train_sets[view], new_examples.cast(labelled.schema)]
            )
            models[view] = _fit_view_model(view, train_sets[view], held_out)
    return models


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(log_odds / 2)


def _content_view(text: Column) -> Column:
    @F.arrow_udf("terms binary, measures binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_text_features(value.as_py()) for value in texts], _VIEW
        )

    return extract_features(text.cast("binary"))


def _extract_text_features(text: bytes) -> tuple[bytes, bytes]:
    """Return a text's hashed terms and its character and repetition statistics."""
    words = text.lower().split()
    unique_words = set(words)
    terms = np.fromiter(
        map(zlib.crc32, unique_words), np.uint32, len(unique_words)
    ).astype("<u2")
    n_bytes, n_words = len(text) + 1, len(words) + 1
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    numeric_features = [
        *(
            math.sqrt(byte_counts[byte_class].sum() / n_bytes)
            for byte_class in _BYTE_CLASSES
        ),
        math.log(n_bytes / n_words),
        1 / math.sqrt(n_words),
        len(unique_words) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        min(len(zlib.compress(text, 1)) / n_bytes, 1),
    ]
    return np.unique(terms).tobytes(), np.array(numeric_features, "<f4").tobytes()


def _metadata_view(categorical_cols: Sequence[Column]) -> Column:
    """Hash each categorical value to a two-byte term, using the content view's schema."""
    hashes = (F.xxhash64(F.lit(i), value) for i, value in enumerate(categorical_cols))
    hex_terms = (
        F.lpad(F.hex(F.pmod(h, F.lit(logistic.TERM_BUCKETS))), 4, "0") for h in hashes
    )
    return F.struct(
        F.unhex(F.concat_ws("", *hex_terms)).alias("terms"),
        F.lit(b"").alias("measures"),
    )


def _sample_labelled_examples(
    views: DataFrame, labels: DataFrame, limit: int
) -> pa.Table:
    label = F.col("quality").cast("int")
    valid_labels = (
        labels.where(label.isin(0, 1)).select("doc_id", label.alias("label")).distinct()
    )
    by_content = views.join(valid_labels, "doc_id").groupBy("sample_key", "text_hash")
    consistent_labels = by_content.agg(F.avg("label").alias("label")).where(
        "label IN (0, 1)"
    )
    # Duplicate texts share a fold to prevent leakage between training and calibration.
    held_out = F.pmod("text_hash", F.lit(CALIBRATION_FOLDS)) == 0
    sampled = consistent_labels.orderBy("sample_key").limit(limit)
    sampled = sampled.withColumns({"importance": F.lit(1.0), "held_out": held_out})
    return _collect_examples(views, sampled.drop("text_hash"))


def _collect_examples(views: DataFrame, selected: DataFrame) -> pa.Table:
    """Collect both views of the ``selected`` keys to the driver. The config caps the row count."""
    examples = views.select("sample_key", *STUDENTS).join(
        F.broadcast(selected), "sample_key"
    )
    return examples.dropDuplicates(selected.columns).toArrow().sort_by("sample_key")


def _fit_view_model(view: str, train_set: pa.Table, held_out: pa.Table) -> LinearModel:
    def get_features_and_labels(table: pa.Table) -> tuple[Features, np.ndarray]:
        return Features.of(table[view].combine_chunks()), table["label"].to_numpy()

    model = logistic.fit(
        *get_features_and_labels(train_set), train_set["importance"].to_numpy()
    )
    return (
        logistic.calibrate(model, *get_features_and_labels(held_out))
        if len(held_out)
        else model
    )


def _with_log_odds(views: DataFrame, models: Mapping[str, LinearModel]) -> DataFrame:
    """Replace each view column with the log odds predicted by its model."""
    broadcast_params = views.sparkSession.sparkContext.broadcast(
        {view: vars(model) for view, model in models.items()}
    )

    def predict_log_odds(view: str) -> Column:
        @F.arrow_udf("double")
        def predict_batch(rows: pa.Array) -> pa.Array:
            return pa.array(
                LinearModel(**broadcast_params.value[view]).log_odds(Features.of(rows))
            )

        return predict_batch(view)

    return views.withColumns({view: predict_log_odds(view) for view in models})


def _select_pseudo_labels(
    unlabelled: DataFrame,
    models: Mapping[str, LinearModel],
    positive_rate: float,
    settings: CoTrainingConfig,
) -> DataFrame:
    """Select each view's most confident predictions, with their ``label`` and ``student`` view."""
    scores = scratch_table(
        _with_log_odds(unlabelled, models).select("sample_key", *STUDENTS).distinct()
    )

    def select_most_confident(
        teacher: str, label: float, class_fraction: float
    ) -> DataFrame:
        label_log_odds = F.col(teacher) * (1 if label else -1)
        confident = scores.where(_sigmoid(label_log_odds) >= settings.min_confidence)
        ranked = confident.orderBy(label_log_odds.desc(), "sample_key")
        return ranked.limit(math.ceil(class_fraction * settings.per_exchange)).select(
            "sample_key",
            F.lit(label).alias("label"),
            F.lit(float(settings.pseudo_weight)).alias("importance"),
            F.lit(False).alias("held_out"),
            F.lit(STUDENTS[teacher]).alias("student"),
        )

    strata = ((1.0, positive_rate), (0.0, 1 - positive_rate))
    return union_all(
        select_most_confident(teacher, *stratum)
        for teacher in STUDENTS
        for stratum in strata
    )
