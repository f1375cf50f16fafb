"""DuckDB SQL equivalents of the final results of the jobs in :mod:`stayledger.plans.streams`."""

from stayledger.plans.intake_sql import REVIEW_INTAKE
from stayledger.plans.shared_sql import (
    REQUEST_OUTCOMES,
    ROUNDED_CHANGES,
    VALID_REQUESTS,
    messages,
    money_sum,
    rounded_mean,
)

STREAM_BOOKING_COUNT = (
    "SELECT property_id, count(*) AS booking_count FROM bookings GROUP BY ALL"
)

STREAM_PROPERTY_REVENUE = f"""
SELECT title, count(*) AS booking_count, {money_sum("total_price")} AS total_income
FROM bookings JOIN rental_properties USING (property_id) GROUP BY title
"""

STREAM_REQUEST_OUTCOMES = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, outcome, count(*) AS request_count
FROM {REQUEST_OUTCOMES} GROUP BY ALL
"""

STREAM_BOOKING_INTAKE = f"""
SELECT seq, booking_id, guest_id, property_id, check_in, check_out,
    row_number() OVER (PARTITION BY property_id ORDER BY seq) AS booking_count
FROM {VALID_REQUESTS}
"""

STREAM_REVIEW_INTAKE = (
    f"SELECT seq, outcome, review_id, booking_id, rating FROM ({REVIEW_INTAKE})"
)

STREAM_RATING_GATE = f"""
SELECT seq, booking_id, rating, comment,
    if(rating NOT BETWEEN 1 AND 5, 'rejected', 'accepted') AS verdict
FROM {messages("review_submissions")}
"""

STREAM_PRICE_UPDATES = f"""
SELECT property_id, coalesce(price, price_per_night) AS price_per_night, sent_at AS changed_at
FROM rental_properties LEFT JOIN (
    SELECT * FROM {ROUNDED_CHANGES} WHERE price IS NOT NULL AND sent_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY sent_at DESC, seq DESC) = 1
) USING (property_id)
"""

STREAM_PROPERTY_RATINGS = f"""
WITH edits AS (
    SELECT * FROM review_edits WHERE coalesce(rating BETWEEN 1 AND 5, true)
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY seq DESC) = 1
), edited AS (
    SELECT booking_id, if(seq IS NULL, r.rating, e.rating) AS rating
    FROM reviews r LEFT JOIN edits e USING (review_id)
)
SELECT property_id, count(rating) AS rating_count, {rounded_mean("rating")} AS avg_rating
FROM edited JOIN bookings USING (booking_id) GROUP BY property_id
"""

STREAM_GUEST_SESSIONS = f"""
WITH paused AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY guest_id ORDER BY sent_at, seq)
        + INTERVAL 30 MINUTE AS opens
    FROM {messages("booking_requests")} WHERE guest_id IS NOT NULL AND sent_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY guest_id ORDER BY sent_at, seq) AS visit
    FROM paused
)
SELECT guest_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS request_count,
    count(*) - count(DISTINCT (property_id, check_in, check_out)) AS repeat_count
FROM numbered GROUP BY guest_id, visit
"""

STREAM_DEMAND_SURGES = """
WITH windows AS (
    SELECT city, time_bucket(INTERVAL 6 HOUR, sent_at) - to_hours(6 * back) AS window_start,
        count(*) FILTER (back >= 0) AS request_count, count(*) FILTER (back < 0) AS previous_count
    FROM (SELECT DISTINCT * FROM booking_requests WHERE sent_at IS NOT NULL)
    JOIN rental_properties USING (property_id), range(-4, 4) AS slides(back)
    GROUP BY ALL
)
FROM windows WHERE request_count >= greatest(5, 2 * previous_count)
"""

STREAM_PRICE_CHANGE_RESPONSE = """
WITH changes AS (
    SELECT DISTINCT seq, property_id, sent_at AS changed_at,
        CAST(round(new_price, 2) AS DECIMAL(10,2)) AS price_per_night
    FROM price_changes SEMI JOIN rental_properties USING (property_id)
    WHERE sent_at IS NOT NULL AND abs(new_price) < 99999999.995
)
SELECT changes.seq, changes.property_id, changed_at, price_per_night,
    count(*) FILTER (sent_at < changed_at) AS requests_before,
    count(*) FILTER (sent_at >= changed_at) AS requests_after
FROM changes LEFT JOIN (SELECT DISTINCT * FROM booking_requests) AS requests
    ON requests.property_id = changes.property_id
    AND sent_at >= changed_at - INTERVAL 24 HOUR AND sent_at < changed_at + INTERVAL 24 HOUR
GROUP BY ALL
"""

STREAM_FEED_SILENCES = """
WITH messages (table_name, seq, sent_at) AS (
    SELECT 'user_signups', seq, sent_at FROM user_signups
    UNION ALL SELECT 'property_submissions', seq, sent_at FROM property_submissions
    UNION ALL SELECT 'booking_imports', seq, sent_at FROM booking_imports
    UNION ALL SELECT 'booking_requests', seq, sent_at FROM booking_requests
    UNION ALL SELECT 'review_submissions', seq, sent_at FROM review_submissions
    UNION ALL SELECT 'price_changes', seq, sent_at FROM price_changes
    UNION ALL SELECT 'review_edits', seq, sent_at FROM review_edits
    UNION ALL SELECT 'delete_requests', seq, sent_at FROM delete_requests
),
pauses AS (
    SELECT table_name, sent_at AS silent_since, max(seq) AS last_seq,
        lead(sent_at) OVER (PARTITION BY table_name ORDER BY sent_at) AS resumed_at
    FROM messages WHERE sent_at IS NOT NULL GROUP BY table_name, sent_at
)
SELECT *, (epoch_us(resumed_at) - epoch_us(silent_since)) // 1000000 AS silent_seconds
FROM pauses WHERE resumed_at IS NULL OR resumed_at > silent_since + INTERVAL 10 MINUTE
"""
