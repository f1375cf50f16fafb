"""Models outperform their baselines, avoid data leakage, and handle minimal training data."""

import random
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayledger.models.terms import hash_terms, fit_term_encoder
from stayledger.plans import predictions
from stayledger.plans.defaults import TRAINING_CUTOFF
from tests import model_scores as scores
from tests.comparison import assert_same_table, run_sql
from tests.rows import home, read_rows, review, stay, sorted_tuples


def test_suggested_prices_beat_median_baseline(spark, medium_dir):
    result = predictions.suggest_nightly_prices(spark, medium_dir).toPandas()
    properties = scores.table(medium_dir, "rental_properties")
    assert sorted(result.property_id) == sorted(properties.property_id)
    assert scores.price_error_ratio(result) < 0.7


def test_own_price_does_not_leak_into_suggestion(spark, awkward_dir, make_input):
    rows = read_rows(awkward_dir, "rental_properties")

    def get_suggestions(own_price):
        modified_rows = [{**rows[0], "price_per_night": Decimal(own_price)}, *rows[1:]]
        result = predictions.suggest_nightly_prices(
            spark, make_input(rental_properties=modified_rows)
        )
        return dict(sorted_tuples(result, "property_id", "suggested_price"))

    unpriced = get_suggestions(-1)
    high_priced = get_suggestions(5000)
    property_id = rows[0]["property_id"]
    assert unpriced[property_id] == pytest.approx(high_priced[property_id], rel=1e-9)
    assert unpriced != high_priced and all(
        0 < price < np.inf for price in high_priced.values()
    )


@pytest.mark.parametrize("prices", [[80], [0, -1], [50] * 30])
def test_suggested_prices_are_valid_with_minimal_data(spark, make_input, prices):
    rows = [home(key, 1, price, title="") for key, price in enumerate(prices)]
    result = predictions.suggest_nightly_prices(
        spark, make_input(rental_properties=rows)
    )
    is_valid = [
        0 < price < np.inf for (price,) in sorted_tuples(result, "suggested_price")
    ]
    assert is_valid == [True] * len(rows)


def test_prices_reflect_capacity_and_rare_terms_despite_many_common_terms(
    spark, make_input
):
    common_terms = " ".join(map(str, range(1100)))

    def make_listing(key):
        is_large, has_sauna = key % 2, key % 4 < 2
        attributes = {
            "max_guests": 2 + 4 * is_large,
            "description": common_terms + " sauna" * has_sauna,
        }
        return home(key, 1, 50 * 2**is_large * 3**has_sauna, title="", **attributes)

    input_dir = make_input(rental_properties=map(make_listing, range(400)))
    for row in predictions.suggest_nightly_prices(spark, input_dir).collect():
        assert row.suggested_price == pytest.approx(float(row.price_per_night), rel=0.1)


def test_term_encoder_does_not_truncate_vocabulary(spark):
    numbers = F.sequence(F.lit(0), F.when(F.col("id") < 2, 50_000).otherwise(40_000))
    terms_df = spark.range(3).select(hash_terms(numbers).alias("terms"))
    for row in fit_term_encoder(terms_df, min_rows=2).transform(terms_df).collect():
        assert row.features.numNonzeros() == len(row.terms) > 36_000


def test_cancellation_auc_beats_random_baseline(spark, medium_dir):
    result = predictions.predict_cancellations(spark, medium_dir).toPandas()
    bookings = scores.table(medium_dir, "bookings")
    upcoming = bookings[bookings.check_in >= TRAINING_CUTOFF]
    assert sorted(result.booking_id) == sorted(upcoming.booking_id)
    assert result.probability.between(0, 1).all()
    assert scores.cancellation_auc(result) > 0.63


def test_scored_booking_status_does_not_leak_into_prediction(
    spark, awkward_dir, make_input
):
    masked_bookings = [
        {**row, "status": None} if row["check_in"] >= TRAINING_CUTOFF else row
        for row in read_rows(awkward_dir, "bookings")
    ]
    with_status, without_status = (
        dict(
            sorted_tuples(
                predictions.predict_cancellations(spark, folder),
                "booking_id",
                "probability",
            )
        )
        for folder in (awkward_dir, make_input(bookings=masked_bookings))
    )
    assert with_status == pytest.approx(without_status)
    assert all(0 <= probability <= 1 for probability in without_status.values())


def test_cancellation_probability_defaults_without_training_data(spark, make_input):
    input_dir = make_input(bookings=[stay(1, 1, 1, 40, 39, status=" Cancelled")])
    assert sorted_tuples(predictions.predict_cancellations(spark, input_dir)) == [
        (1, True, 0.5)
    ]


def test_predicted_ratings_beat_mean_baseline(spark, medium_dir):
    result = predictions.rating_from_comment(spark, medium_dir).toPandas()
    assert result.predicted_rating.between(1, 5).all()
    assert scores.rating_error_ratio(result, medium_dir) < 0.75


@pytest.mark.parametrize(
    "examples", [[], [("", 4)], [("so good", 5), ("good", 5), ("so bad", 1)] * 20]
)
def test_predicted_rating_depends_only_on_comment_text(spark, make_input, examples):
    before_cutoff = {"created_at": datetime(2025, 6, 30, 23, 59)}
    rows = [
        review(-n - 1, None, r, comment=text, **before_cutoff)
        for n, (text, r) in enumerate(examples)
    ]
    rows += [
        review(1, None, 1, comment="GOOD", created_at=datetime(2025, 7, 1)),
        review(2, None, None, comment="good", **before_cutoff),
        review(3, None, 9, comment="", **before_cutoff),
        review(4, None, 5, comment="unheard"),
        review(5, None, 5, comment=None),
    ]
    result = predictions.rating_from_comment(spark, make_input(reviews=rows))
    predicted = dict(sorted_tuples(result, "review_id", "predicted_rating"))
    assert list(predicted) == [1, 2, 3, 4]
    assert 5 >= predicted[1] == predicted[2] >= predicted[3] == predicted[4] >= 1


def check_recommendations(result, input_dir):
    bookings = scores.read_bookings_with_properties(input_dir)
    booked_by_guest = (
        bookings[bookings.check_in < TRAINING_CUTOFF]
        .groupby("guest_id")
        .property_id.agg(set)
    )
    property_ids = set(scores.table(input_dir, "rental_properties").property_id)
    recommendations = result.groupby("guest_id").agg(list)
    assert set(recommendations.index) == {
        guest for guest, booked in booked_by_guest.items() if property_ids - booked
    }
    for guest, (positions, recommended) in recommendations[
        ["position", "property_id"]
    ].iterrows():
        candidates = property_ids - booked_by_guest[guest]
        assert sorted(positions) == list(range(1, min(10, len(candidates)) + 1))
        assert set(recommended) <= candidates and len(set(recommended)) == len(
            recommended
        )


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    result = predictions.recommend_properties(spark, medium_dir).toPandas()
    check_recommendations(result, medium_dir)
    model_hits, baseline_hits = scores.recommendation_hits(result, medium_dir)
    assert model_hits > 1.2 * baseline_hits


def test_recommends_remaining_properties_to_guests_who_booked_most(
    spark, make_input, as_if_large
):
    booked_by_guest = {1: range(1195), 2: range(1200), 3: range(1100), 4: [7, 7, 9999]}
    pairs = [(guest, key) for guest, keys in booked_by_guest.items() for key in keys]
    input_dir = make_input(
        rental_properties=[
            home(key, 1, city=[None, "A", "B"][key % 3]) for key in range(1200)
        ],
        bookings=[
            stay(booking_id, key, guest)
            for booking_id, (guest, key) in enumerate(pairs)
        ],
    )
    check_recommendations(
        predictions.recommend_properties(spark, input_dir).toPandas(), input_dir
    )


ACTUAL_ARRIVALS_SQL = """
WITH arrivals AS (SELECT city, check_in FROM bookings JOIN rental_properties USING (property_id))
SELECT m.city, month, count(check_in) AS actual_arrivals
FROM (
    SELECT DISTINCT city, make_date(2025, unnest(range(7, 13)), 1) AS month
    FROM arrivals WHERE check_in < DATE '2025-07-01' AND city IS NOT NULL
) m LEFT JOIN arrivals a ON a.city = m.city AND date_trunc('month', check_in) = month GROUP BY ALL
"""


def test_forecasts_beat_prior_year_mean_without_data_leakage(
    spark, medium_dir, make_input
):
    result = predictions.forecast_city_demand(spark, medium_dir).toArrow()
    actuals = run_sql(ACTUAL_ARRIVALS_SQL, medium_dir)
    assert_same_table(result.drop_columns("forecast_arrivals"), actuals)
    assert scores.forecast_error_ratio(result.to_pandas(), medium_dir) < 0.9

    training_only_dir = make_input(
        rental_properties=read_rows(medium_dir, "rental_properties"),
        bookings=[
            r
            for r in read_rows(medium_dir, "bookings")
            if r["check_in"] < TRAINING_CUTOFF
        ],
    )
    training_only_result = (
        predictions.forecast_city_demand(spark, training_only_dir)
        .drop("actual_arrivals")
        .toArrow()
    )
    assert_same_table(training_only_result, result.drop_columns("actual_arrivals"))


@pytest.mark.parametrize(
    "arrival", [date(2025, 6, 30), date(2023, 1, 1), date(1900, 1, 1)]
)
def test_forecast_handles_single_arrival(spark, make_input, arrival):
    input_dir = make_input(
        rental_properties=[home(1, 1, city="")],
        bookings=[stay(1, 1, 1, check_in=arrival)],
    )
    forecasts = sorted_tuples(
        predictions.forecast_city_demand(spark, input_dir), "forecast_arrivals"
    )
    assert [0 <= forecast <= 2 for (forecast,) in forecasts] == [True] * 6


def test_forecast_downweights_old_arrivals_without_dropping_them(spark, make_input):
    check_ins = {
        1: [date(year, month, 1) for year in (2019, 2020) for month in range(1, 13)]
        * 20,
        2: [
            date(year, month, 1) for year in range(2021, 2026) for month in range(1, 13)
        ]
        * 20,
        3: [date(1900, 1, 1)],
    }
    input_dir = make_input(
        rental_properties=[home(key, 1, city=str(key)) for key in check_ins],
        bookings=[
            stay(0, key, 1, check_in=day) for key in check_ins for day in check_ins[key]
        ],
    )
    result = predictions.forecast_city_demand(spark, input_dir).where(
        "month = '2025-07-01'"
    )
    historical, recent, outlier = (
        value for _, value in sorted_tuples(result, "city", "forecast_arrivals")
    )
    assert outlier < 0.01 and 1 < historical < recent / 4
    assert historical + recent == pytest.approx(20, rel=0.05)


GUEST_FEATURES_SQL = """
SELECT guest_id, count(*) AS booking_count, avg(check_out - check_in) AS mean_nights,
    CAST(max(max(check_in)) OVER () - max(check_in) AS INT) AS idle_days
FROM bookings WHERE check_in < check_out GROUP BY guest_id
"""


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "awkward_dir"])
def test_segments_explain_over_half_of_variance(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    result = predictions.guest_segments(spark, input_dir).toArrow()
    assert_same_table(
        result.drop_columns("segment"), run_sql(GUEST_FEATURES_SQL, input_dir)
    )
    assert set(result["segment"].to_pylist()) == set(range(5))
    assert scores.unexplained_variance_ratio(result.to_pandas()) < 0.5


@pytest.mark.parametrize("nights", [[1], [1] * 7, [1, 1, 5], [1, 3, 9, 27]])
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, make_input, nights
):
    input_dir = make_input(
        bookings=[stay(key, 1, key, 0, n) for key, n in enumerate(nights)]
    )
    result = predictions.guest_segments(spark, input_dir)
    distinct_nights = sorted(set(nights))
    assert sorted_tuples(result, "mean_nights", "segment") == [
        (n, distinct_nights.index(n)) for n in nights
    ]


def test_review_themes_are_attributed_to_correct_city_and_property(spark, make_input):
    rng = random.Random(1)
    # Synthetic comments. The complaint has three variants and follows a long filler prefix.
    complaints = ["A COLD shower again.", "Cold shower, sadly!", "Only a cold shower"]
    comment_factories = {
        1: lambda: "So. " * 3000 + rng.choice(complaints),
        2: lambda: "Lovely garden 🌞 It is.",
    }
    input_dir = make_input(
        rental_properties=[home(1, 1, city="Brim"), home(2, 1, city="Ayr")],
        bookings=[stay(key, 1 + key % 2, 1) for key in range(40)],
        reviews=[
            *[
                review(k, k, [1, 5][k % 2], comment=comment_factories[1 + k % 2]())
                for k in range(40)
            ],
            review(40, None, None, comment="One odd remark"),
            review(41, 1, 3, comment=None),
        ],
    )
    themes = predictions.review_themes(spark, input_dir)
    assert sorted_tuples(
        themes, "theme", "tone", "level", "city", "property_id", "review_count"
    ) == [
        ("cold shower", "complaint", "city", "Brim", None, 20),
        ("cold shower", "complaint", "overall", None, None, 20),
        ("cold shower", "complaint", "property", "Brim", 1, 20),
        ("lovely garden", "praise", "city", "Ayr", None, 20),
        ("lovely garden", "praise", "overall", None, None, 20),
        ("lovely garden", "praise", "property", "Ayr", 2, 20),
    ]
    assert (
        sorted_tuples(themes.where("level = 'city'"), "share", "lift")
        == [(1, pytest.approx(2.05))] * 2
    )


def test_review_themes_include_short_comments_and_preserve_negation(spark, make_input):
    # Synthetic comments.
    rating_by_comment = {
        "It was dirty.": 1,
        "Very noisy!": 1,
        "No real sea view": 1,
        "Lovely garden": 5,
    }
    rating_by_comment |= {"No proper sea view.": 1, "Spotless": 5}
    reviews = [
        review(key, None, rating, comment=comment)
        for key, (comment, rating) in enumerate([*rating_by_comment.items()] * 20)
    ]
    themes = predictions.review_themes(spark, make_input(reviews=reviews))
    assert sorted_tuples(themes, "theme", "tone", "review_count") == [
        ("dirty", "complaint", 20),
        ("lovely garden", "praise", 20),
        ("no sea view", "complaint", 40),
        ("noisy", "complaint", 20),
        ("spotless", "praise", 20),
    ]


def test_matches_relisted_properties_but_not_similar_listings(spark, make_input):
    # Synthetic listings.
    loft = {"title": "Airy Loft", "city": "Grün", "address": "7 Mill Lane, floor 2"}
    cabin = {"title": "Snug Cabin", "city": "Ayr", "description": "Dogs welcome."}
    listings = [
        home(1, 1, **loft),
        home(
            2,
            1,
            95,
            **{**loft, "title": "NEW! Loft, airy", "address": "7 mill ln fl.2"},
        ),
        home(3, 1, **{**loft, "title": "Bright Loft", "city": "grün "}),
        home(4, 1, **{**loft, "address": "7 Mill Lane, floor 3"}),
        home(5, 1, **{**loft, "city": "Brim"}),
        home(6, 1, **{**loft, "title": "Garden Suite", "max_guests": 6}),
        home(7, 2, **loft),
        home(10, 3, **cabin),
        home(11, 3, **{**cabin, "title": "New! Snug Cabin", "address": "1 Row"}),
        home(12, 3, 300, **{**cabin, "description": None}),
        home(13, 3, title=""),
        home(20, 4, **cabin, address="5 Quay Road, flat 1"),
        home(21, 4, 90, **cabin, address="Quay 5/1"),
        home(22, 4, **cabin, address="6 Quay Road, flat 1"),
        home(23, 4, **cabin, address="5 Mill Road, flat 1"),
    ]
    input_dir = make_input(
        rental_properties=listings,
        bookings=[
            stay(key, key, 1, total_price=Decimal(10 * key)) for key in (1, 2, 4)
        ],
        reviews=[review(1, 1, 5), review(2, 2, 2)],
    )
    matched_df = predictions.relisted_properties(spark, input_dir)
    home_id_by_property = dict(sorted_tuples(matched_df, "property_id", "home_id"))
    assert home_id_by_property == {1: 1, 2: 1, 3: 1, 10: 10, 11: 10, 20: 20, 21: 20}
    scorecard = sorted_tuples(predictions.home_scorecard(spark, input_dir))
    assert [row[0] for row in scorecard] == [1, 4, 5, 6, 7, 10, 12, 13, 20, 22, 23]
    assert scorecard[0] == (1, "Bright Loft", 3, 2, 30, 2, 3.5)
