"""Booking cancellation prediction."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.stays import nights, status_is
from stayledger.operators.joins import lookup
from stayledger.sources.scratch import truncate_lineage

# Columns to target-encode and their smoothing strength: the number of bookings at which a key's
# own cancellation rate has the same weight as the base rate.
TARGET_ENCODING_PRIOR_ROWS = {"guest_id": 20, "property_id": 15}


def predict_cancellations(bookings: DataFrame, cutoff: date) -> DataFrame:
    """Predict the cancellation ``probability`` of bookings with check-in on or after ``cutoff``.

    A logistic regression is trained on confirmed and cancelled bookings with an earlier check-in.
    Features are stay length, price, season and the cancellation history of the guest and property.
    The status of a scored booking is returned as ``was_cancelled`` but never used by the model.
    """
    was_cancelled = F.when(status_is("cancelled"), True).when(
        status_is("confirmed"), False
    )
    is_past = F.col("check_in") < cutoff
    df = bookings.withColumns(
        {
            "was_cancelled": was_cancelled,
            "label": F.when(is_past, was_cancelled.cast("int")),
        }
    )
    is_train = F.col("label").isNotNull()
    train_df = df.where(is_train)
    n_train, n_cancelled = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = (n_cancelled + 1) / (n_train + 2)
    if n_cancelled in (0, n_train):
        base_probability = F.lit(base_rate).alias("probability")
        return df.where(~is_past).select(
            "booking_id", "was_cancelled", base_probability
        )

    df = df.where(is_train | ~is_past)
    for key, prior_rows in TARGET_ENCODING_PRIOR_ROWS.items():
        df = _with_target_encoding(df, train_df, key, base_rate, prior_rows)
    features = F.array(
        *_stay_features(),
        *[F.col(f"{key}_record") for key in TARGET_ENCODING_PRIOR_ROWS],
    )
    df = truncate_lineage(
        df.select("booking_id", "was_cancelled", "label", features.alias("raw"))
    )
    df = df.withColumn("features", array_to_vector(F.col("raw")))

    model = LogisticRegression(regParam=1 / n_train, maxIter=30, tol=1e-4).fit(
        df.where(is_train)
    )
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    predictions = model.transform(df.where(~is_train))
    return predictions.select("booking_id", "was_cancelled", probability)


def _stay_features() -> list[Column]:
    price = F.col("total_price")
    season_angle = F.dayofyear("check_in") * (2 * F.pi() / 366)
    return [
        F.log(F.greatest(nights(), F.lit(1))),
        (nights() < 1).cast("double"),
        F.when(price > 0, F.log1p(price)).otherwise(0.0),
        F.when(price > 0, 0.0).otherwise(1.0),
        F.sin(season_angle),
        F.cos(season_angle),
    ]


def _with_target_encoding(
    df: DataFrame, train_df: DataFrame, key: str, base_rate: float, prior_rows: int
) -> DataFrame:
    """Add a leave-one-out target encoding of ``key``, as smoothed log odds of cancellation."""
    key_stats = train_df.groupBy(key).agg(
        F.count("*").alias("seen"), F.sum("label").alias("lost")
    )
    total = F.coalesce("seen", F.lit(0)) - F.col("label").isNotNull().cast("int")
    cancelled = F.coalesce("lost", F.lit(0)) - F.coalesce("label", F.lit(0))
    odds = (cancelled + prior_rows * base_rate) / (
        total - cancelled + prior_rows * (1 - base_rate)
    )
    return (
        lookup(df, key_stats, key)
        .withColumn(f"{key}_record", F.log(odds))
        .drop("seen", "lost")
    )
