"""Monthly arrival forecasts by city."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.analytics.summaries import join_bookings_to_properties
from stayledger.database import Database
from stayledger.functions.times import month_number
from stayledger.sources.scratch import truncate_lineage

# Exponential decay over the full history: each month's weight relative to the following month.
MONTHLY_DECAY = 0.97
# Expected arrivals at which a city's own seasonality has the same weight as the market's.
SEASON_PRIOR_ARRIVALS = 200.0
_RIDGE_PENALTY = 0.01


def forecast_arrivals(db: Database, cutoff: date, months: int) -> DataFrame:
    """Return monthly ``forecast_arrivals`` and ``actual_arrivals`` for each city.

    The forecast spans ``months`` months from the month of ``cutoff`` and uses only earlier months.

    Most cities have too few arrivals to estimate trend or seasonality, so both are fitted on the
    whole market. The market forecast is allocated by each city's recent share, then adjusted by a
    city seasonal factor that shrinks towards 1 when data is sparse.
    """
    first_month = cutoff.replace(day=1)
    offset = (month_number(F.col("check_in")) - month_number(F.lit(first_month))).alias(
        "offset"
    )
    arrivals = join_bookings_to_properties(db, "city").where(F.col("city").isNotNull())
    monthly = truncate_lineage(
        arrivals.groupBy("city", offset).agg(F.count("*").alias("arrivals"))
    )

    offset, count = F.col("offset"), F.col("arrivals")
    in_history = offset < 0
    totals = dict(
        monthly.where(in_history).groupBy("offset").agg(F.sum(count)).collect()
    )
    market_forecast = _forecast_market_totals(totals, months)

    def sum_where(condition: Column, value: Column = count) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    decayed = {month: total * MONTHLY_DECAY**-month for month, total in totals.items()}
    decayed_count = count * F.pow(MONTHLY_DECAY, -offset)
    share = sum_where(in_history, decayed_count) / (sum(decayed.values()) or 1)

    def forecast_month(step: int) -> Column:
        expected = share * sum(
            total for month, total in decayed.items() if (month - step) % 12 == 0
        )
        observed = sum_where(
            in_history & (F.pmod(offset - step, 12) == 0), decayed_count
        )
        seasonal_factor = (observed + SEASON_PRIOR_ARRIVALS) / (
            expected + SEASON_PRIOR_ARRIVALS
        )
        return F.struct(
            F.add_months(F.lit(first_month), step).alias("month"),
            sum_where(offset == step).alias("actual_arrivals"),
            (share * seasonal_factor * market_forecast[step]).alias(
                "forecast_arrivals"
            ),
        )

    forecasts = F.array(*[forecast_month(step) for step in range(months)])
    return (
        monthly.groupBy("city")
        .agg(F.bool_or(offset < 0).alias("has_past"), forecasts.alias("outlook"))
        .where("has_past")
        .select("city", F.inline("outlook"))
    )


def _forecast_market_totals(totals: dict[int, int], months: int) -> list[float]:
    """Forecast market totals with a log-linear trend and twelve monthly seasonal effects.

    ``totals`` is keyed by negative month offset. Months are weighted by arrivals and recency, so
    old outlier dates do not distort the fit. Trend cannot be separated from seasonality until the
    history spans more than a year, so it is zero until then. The forecast decays with each inactive
    month since the last arrival.
    """
    if not totals:
        return [0.0] * months
    past_offsets, counts = np.array(sorted(totals.items())).T
    latest = past_offsets[-1]
    weights = counts * MONTHLY_DECAY ** (latest - past_offsets)
    weights /= weights.max()

    def build_design_matrix(
        since_latest: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        years = (since_latest + np.average(latest - past_offsets, weights=weights)) / 12
        return np.column_stack(
            [years * (latest - past_offsets[0] >= 12), np.eye(12)[offsets % 12]]
        )

    log_counts = np.log(counts)
    design = build_design_matrix(past_offsets - latest, past_offsets)
    level = np.average(log_counts, weights=weights)
    weighted = design.T * weights
    coefs = np.linalg.solve(
        weighted @ design + _RIDGE_PENALTY * np.eye(design.shape[1]),
        weighted @ (log_counts - level),
    )
    steps = np.arange(months)
    decay = MONTHLY_DECAY ** (-1 - latest)
    return (
        decay * np.exp(level + build_design_matrix(steps + 1, steps) @ coefs)
    ).tolist()
