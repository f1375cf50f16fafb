"""Feature hashing and linear models for bag-of-words features."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of hash buckets, which bounds the model size regardless of vocabulary size.
TERM_BUCKETS = 2**18


def hash_terms(terms: Column) -> Column:
    """Hash an array of terms into sorted, distinct bucket ids."""
    buckets = F.transform(terms, lambda term: F.pmod(F.xxhash64(term), TERM_BUCKETS))
    return F.sort_array(F.array_distinct(buckets)).cast("array<string>")


def fit_term_encoder(df: DataFrame, min_rows: int) -> CountVectorizerModel:
    """Fit an encoder that maps ``terms`` from :func:`hash_terms` to binary ``features``.

    Each bucket found in at least ``min_rows`` rows becomes a feature. Dropping empty buckets keeps
    a small vocabulary within the feature limit of the single-pass solver.
    """
    counts = df.select(F.explode("terms").alias("term")).groupBy("term").count()
    vocab = sorted(
        row.term for row in counts.where(F.col("count") >= min_rows).collect()
    )
    return CountVectorizerModel.from_vocabulary(
        vocab or [""], "terms", "features", binary=True
    )


def fit_ridge(
    train_df: DataFrame, total_weight: float, prior_rows: float
) -> LinearRegressionModel:
    """Fit a ridge regression of ``label`` on ``features``, weighted by ``weight``.

    Each coefficient is shrunk as if its term also appeared in ``prior_rows`` rows with no effect,
    so rare terms have little influence and regularization weakens as the data grows. Spark uses a
    single-pass solver for up to 4,096 terms and an iterative solver above that.
    """
    return LinearRegression(
        weightCol="weight",
        regParam=prior_rows / total_weight,
        standardization=False,
        maxIter=60,
    ).fit(train_df)
