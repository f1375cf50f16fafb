"""Rating prediction from review text."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.logic import is_true
from stayledger.functions.stays import rating_in_range
from stayledger.functions.text import words
from stayledger.models.terms import fit_ridge, hash_terms, fit_term_encoder
from stayledger.schema import HIGHEST_RATING, LOWEST_RATING
from stayledger.sources.scratch import truncate_lineage

MIN_WORD_ROWS = 2
WORD_PRIOR_ROWS = 10.0


def predict_ratings(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Return a ``predicted_rating`` for every commented review outside the training set.

    The training set is the reviews created before ``cutoff`` with a comment and a valid rating.
    Comments with the same terms are aggregated into one weighted example to reduce training cost.
    """
    comment = F.col("comment")
    commented = reviews.where(comment.isNotNull()).withColumn(
        "terms", hash_terms(words(comment))
    )
    is_train = rating_in_range(F.col("rating")) & (
        F.col("created_at").cast("date") < cutoff
    )
    train_df = truncate_lineage(
        commented.where(is_train)
        .groupBy("terms")
        .agg(F.avg("rating").alias("label"), F.count("*").alias("weight"))
    )
    scoring_df = commented.where(~is_true(is_train))

    if total_weight := train_df.agg(F.sum("weight")).first()[0]:
        encoder = fit_term_encoder(train_df, MIN_WORD_ROWS)
        model = fit_ridge(encoder.transform(train_df), total_weight, WORD_PRIOR_ROWS)
        scoring_df = model.transform(encoder.transform(scoring_df))
    else:
        scoring_df = scoring_df.withColumn(
            "prediction", F.lit((LOWEST_RATING + HIGHEST_RATING) / 2)
        )
    clipped_rating = F.least(
        F.greatest("prediction", F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
    )
    return scoring_df.select(
        "review_id", "rating", clipped_rating.alias("predicted_rating")
    )
