"""DuckDB SQL equivalents of the jobs in :mod:`stayledger.plans.workflows`."""

from stayledger.plans.edits_sql import REPRICE_PROPERTIES
from stayledger.plans.reports_sql import PROPERTY_HOSTS, PROPERTY_REVENUE
from stayledger.plans.shared_sql import (
    SIGNUP_OUTCOMES,
    REMAINING_REVIEWS,
    VALID_REQUESTS,
    review_outcomes,
    last_id,
    mean,
    messages,
    money_sum,
    rounded_mean,
)

_NEW_USERS = f"(SELECT user_id FROM {SIGNUP_OUTCOMES} WHERE outcome = 'accepted')"

EDIT_AND_REPORT = f"""
SELECT city, count(*) AS property_count, count(*) > 1 AS has_several,
    {mean("edited.price_per_night")} AS avg_price, {money_sum("income")} AS total_revenue,
    CAST(coalesce(sum(reviewed), 0) AS BIGINT) AS review_count,
    (SELECT count(*) FROM users) + (SELECT count(*) FROM {_NEW_USERS}) AS user_count
FROM rental_properties JOIN ({REPRICE_PROPERTIES}) edited USING (property_id)
LEFT JOIN (
    SELECT property_id, sum(total_price) AS income FROM bookings GROUP BY ALL
) USING (property_id)
LEFT JOIN (
    SELECT property_id, count(*) AS reviewed
    FROM {REMAINING_REVIEWS} JOIN bookings USING (booking_id) GROUP BY ALL
) USING (property_id)
GROUP BY city
"""

PUBLISH_VIEWS = f"""
SELECT * FROM ({PROPERTY_HOSTS}) LEFT JOIN ({PROPERTY_REVENUE}) USING (title)
LEFT JOIN (
    SELECT title, {mean("rating")} AS avg_rating
    FROM {REMAINING_REVIEWS} JOIN bookings USING (booking_id) JOIN rental_properties USING (property_id)
    GROUP BY title
) USING (title)
"""

BOOKING_DESK_RUN = f"""
WITH all_bookings AS (
    SELECT booking_id, property_id, guest_id, false AS is_new FROM bookings
    UNION ALL SELECT booking_id, property_id, guest_id, true FROM {VALID_REQUESTS}
), all_reviews AS (
    SELECT booking_id, rating FROM reviews
    UNION ALL SELECT booking_id, rating FROM {review_outcomes(bookings="all_bookings")}
    WHERE outcome = 'accepted'
)
SELECT property_id, count(DISTINCT booking_id) FILTER (is_new) AS booking_count,
    max(booking_id) AS latest_booking_id, {rounded_mean("rating")} AS avg_rating,
    host_id IN (SELECT guest_id FROM all_bookings) AS host_is_active
FROM rental_properties LEFT JOIN all_bookings USING (property_id)
LEFT JOIN all_reviews USING (booking_id) GROUP BY property_id, host_id
"""

FULL_DATABASE_RUN = f"""
WITH new_users AS {_NEW_USERS}, new_bookings AS (
    SELECT {last_id("bookings", "booking_id")} + row_number() OVER (ORDER BY seq) AS booking_id
    FROM {messages("booking_requests")}
    WHERE check_in < check_out AND property_id IN (SELECT property_id FROM rental_properties)
        AND guest_id IN (SELECT user_id FROM users UNION ALL FROM new_users)
), all_bookings AS (SELECT booking_id FROM bookings UNION ALL FROM new_bookings),
changes(table_name, rows_before, inserted, updated, deleted, loaded_id) AS (
    SELECT 'users', count(*), (SELECT count(*) FROM new_users), 0, 0, max(user_id) FROM users
    UNION ALL
    SELECT 'rental_properties', count(*), 0, count(*) FILTER (applied_count > 0), 0,
        max(property_id)
    FROM ({REPRICE_PROPERTIES})
    UNION ALL
    SELECT 'bookings', count(*), (SELECT count(*) FROM new_bookings), 0, 0, max(booking_id)
    FROM bookings
    UNION ALL
    SELECT 'reviews', count(*), (
        SELECT count(*) FROM {review_outcomes(REMAINING_REVIEWS, "all_bookings")}
        WHERE outcome = 'accepted'
    ), 0, count(*) - (SELECT count(*) FROM {REMAINING_REVIEWS}), max(review_id)
    FROM reviews
)
SELECT * EXCLUDE (loaded_id), rows_before + inserted - deleted AS rows_after,
    coalesce(loaded_id, 0) + inserted AS last_id
FROM changes
"""
