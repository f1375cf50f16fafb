"""Nightly price suggestions based on comparable properties."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.text import spelling_key, words
from stayledger.models.terms import fit_ridge, hash_terms, fit_term_encoder
from stayledger.operators.joins import lookup, union_all
from stayledger.session import map_concurrently
from stayledger.sources.scratch import truncate_lineage

FOLDS = 4
MIN_TERM_ROWS = 5
TERM_PRIOR_ROWS = 5.0
CITY_PRIOR_ROWS = 1.0
# Guest capacity is one-hot encoded; larger properties are capped at this size.
MAX_PROPERTY_SIZE = 30
# Prices are winsorized at this quantile in each tail to limit the effect of data entry errors.
TAIL_FRACTION = 0.02
# Suggested when there are no prices to train on.
FALLBACK_PRICE = 100.0


class _PriceModel(NamedTuple):
    home_effects: LinearRegressionModel
    city_effects: DataFrame


def suggest_prices(properties: DataFrame) -> DataFrame:
    """Return each property's id, stored price and ``suggested_price``.

    Log price is modelled as the sum of effects for property size, title and description terms, and
    city. Properties are split into folds by id and predicted out of fold, so a property's own price
    never leaks into its suggestion.
    """
    prepared_df = truncate_lineage(
        properties.select(
            "property_id",
            "price_per_night",
            spelling_key(F.col("city")).alias("city"),
            F.pmod(F.xxhash64("property_id"), FOLDS).alias("fold"),
            _hashed_text_terms().alias("terms"),
            F.array(_size_bucket().cast("string")).alias("size"),
        )
    )
    features = _with_features(prepared_df)

    def predict_fold(fold: int) -> DataFrame:
        in_fold = F.col("fold") == fold
        model = _fit_price_model(
            features.where(~in_fold & (F.col("price_per_night") > 0))
        )
        if model is None:
            return features.where(in_fold).withColumn(
                "suggested_price", F.lit(FALLBACK_PRICE)
            )
        scored = lookup(
            model.home_effects.transform(features.where(in_fold)),
            model.city_effects,
            "city",
        )
        log_price = F.col("prediction") + F.coalesce("city_effect", F.lit(0.0))
        return scored.withColumn("suggested_price", F.exp(log_price))

    fold_predictions = map_concurrently(
        properties.sparkSession, predict_fold, range(FOLDS)
    )
    return union_all(
        df.select("property_id", "price_per_night", "suggested_price")
        for df in fold_predictions
    )


def _hashed_text_terms() -> Column:
    def prefixed_words(column: str) -> Column:
        return F.transform(
            words(F.col(column)), lambda word: F.concat(F.lit(f"{column} "), word)
        )

    return hash_terms(F.concat(prefixed_words("title"), prefixed_words("description")))


def _size_bucket() -> Column:
    """Return the capped guest capacity, or 0 if it is null or not positive."""
    return F.least(F.greatest("max_guests", F.lit(0)), F.lit(MAX_PROPERTY_SIZE))


def _with_features(df: DataFrame) -> DataFrame:
    """Add the feature vector, encoding size separately to avoid hash collisions with terms."""
    with_words = fit_term_encoder(df, MIN_TERM_ROWS).setOutputCol("words").transform(df)
    buckets = list(map(str, range(MAX_PROPERTY_SIZE + 1)))
    encoded = CountVectorizerModel.from_vocabulary(buckets, "size", "sizes").transform(
        with_words
    )
    return VectorAssembler(
        inputCols=["words", "sizes"], outputCol="features"
    ).transform(encoded)


def _fit_price_model(priced_df: DataFrame) -> _PriceModel | None:
    log_price = F.log("price_per_night")
    count, bounds = priced_df.agg(
        F.count("*"), F.percentile_approx(log_price, [TAIL_FRACTION, 1 - TAIL_FRACTION])
    ).first()
    if count == 0:
        return None
    label = F.least(F.greatest(log_price, F.lit(bounds[0])), F.lit(bounds[1]))
    train_df = priced_df.withColumns({"label": label, "weight": F.lit(1.0)})
    model = fit_ridge(train_df, count, TERM_PRIOR_ROWS)

    # City cardinality is too high for one-hot encoding, so use each city's smoothed mean residual.
    effect = F.sum(F.col("label") - F.col("prediction")) / (
        F.count("*") + CITY_PRIOR_ROWS
    )
    return _PriceModel(
        model,
        model.transform(train_df).groupBy("city").agg(effect.alias("city_effect")),
    )
