"""Guest segmentation by booking frequency, length of stay and recency."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.numbers import ratio
from stayledger.functions.stays import dates_in_order, nights
from stayledger.sources.scratch import truncate_lineage

FEATURE_COLUMNS = ("booking_count", "mean_nights", "idle_days")
SEED = 1
# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def segment_guests(bookings: DataFrame, n_segments: int) -> DataFrame:
    """Return each guest's features and ``segment``, using k-means on standardized log features.

    Segments are numbered in ascending order of booking frequency.
    """
    guest_stats = truncate_lineage(
        bookings.where(dates_in_order())
        .groupBy("guest_id")
        .agg(
            F.count("*").alias("booking_count"),
            ratio(F.sum(nights()), F.count("*")).alias("mean_nights"),
            F.max(F.unix_date("check_in")).alias("last_day"),
        )
    )
    latest_day = guest_stats.agg(F.max("last_day")).first()[0]
    idle_days = F.lit(latest_day).cast("int") - F.col("last_day")
    guests = guest_stats.withColumn("idle_days", idle_days).select(
        "guest_id", *FEATURE_COLUMNS
    )
    if latest_day is None:
        return guests.withColumn("segment", F.lit(0))

    log_features = [F.log1p(name) for name in FEATURE_COLUMNS]
    moments = guests.agg(
        *[F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features]
    ).first()
    scaled = [
        (col - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for col, (mean, stddev) in zip(log_features, moments, strict=True)
    ]
    features = guests.withColumn("features", array_to_vector(F.array(*scaled)))
    # The block solver fails when there are fewer distinct feature vectors than segments.
    model = KMeans(k=n_segments, seed=SEED, maxIter=30, tol=0.01, solver="row").fit(
        features
    )

    centroids = model.clusterCenters()
    cluster_order = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment_ids = F.lit(
        [cluster_order.index(cluster) for cluster in range(len(centroids))]
    )
    segment = F.get(segment_ids, "prediction").alias("segment")
    return model.transform(features).select("guest_id", *FEATURE_COLUMNS, segment)
