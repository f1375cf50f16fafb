"""Model evaluation metrics on held-out rows, mostly expressed as a ratio to a simple baseline."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd

from stayledger.plans.defaults import TRAINING_CUTOFF


def table(input_dir, name):
    return pd.read_parquet(f"{input_dir}/{name}.parquet")


def read_bookings_with_properties(input_dir):
    return table(input_dir, "bookings").merge(table(input_dir, "rental_properties"))


def price_error_ratio(result):
    priced = result[result.price_per_night > 0]
    actual = np.log(priced.price_per_night.astype(float))
    error = (np.log(priced.suggested_price) - actual).abs().mean()
    return error / (actual - actual.median()).abs().mean()


def cancellation_auc(result):
    labelled = result.dropna(subset="was_cancelled")
    cancelled = labelled.was_cancelled.astype(bool)
    ranks = labelled.probability.rank()
    positives = cancelled.sum()
    return (ranks[cancelled].mean() - (positives + 1) / 2) / (~cancelled).sum()


def rating_error_ratio(result, input_dir):
    reviews = table(input_dir, "reviews").dropna(subset="comment")
    baseline = reviews[~reviews.review_id.isin(result.review_id)].rating.mean()
    rated = result[result.rating.between(1, 5)]
    mse = ((rated.predicted_rating - rated.rating) ** 2).mean()
    return np.sqrt(mse / ((baseline - rated.rating) ** 2).mean())


def recommendation_hits(result, input_dir):
    """Count guests who later book a recommendation, for the model and a popularity baseline."""
    bookings = read_bookings_with_properties(input_dir)
    is_train = bookings.check_in < TRAINING_CUTOFF
    train = bookings[is_train].groupby("guest_id").property_id.agg(set)
    holdout = bookings[~is_train].groupby("guest_id").property_id.agg(set)
    guest_counts = Counter(
        property_id for property_ids in train for property_id in property_ids
    )
    popular = sorted(
        guest_counts, key=lambda property_id: (-guest_counts[property_id], property_id)
    )
    baseline = train.map(
        lambda seen: [p for p in popular[: len(seen) + 10] if p not in seen][:10]
    )

    def count_hits(recs):
        return sum(
            not holdout.get(guest, set()).isdisjoint(ids) for guest, ids in recs.items()
        )

    return count_hits(result.groupby("guest_id").property_id.agg(list)), count_hits(
        baseline
    )


def forecast_error_ratio(result, input_dir):
    bookings = read_bookings_with_properties(input_dir)
    last_year = bookings[bookings.check_in.between(date(2024, 7, 1), date(2025, 6, 30))]
    baseline = result.city.map(last_year.city.value_counts()).fillna(0) / 12
    error = (result.forecast_arrivals - result.actual_arrivals).abs().sum()
    return error / (baseline - result.actual_arrivals).abs().sum()


def unexplained_variance_ratio(result):
    log_features = np.log1p(result[["booking_count", "mean_nights", "idle_days"]])
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled - scaled.groupby(result.segment).transform("mean")
    return (residuals**2).sum().sum() / (scaled**2).sum().sum()
