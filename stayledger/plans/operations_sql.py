"""DuckDB reference queries for the jobs in :mod:`stayledger.plans.operations`."""

from stayledger.plans.shared_sql import last_id, money_sum

# Annotate each row with the steps that match it while it exists and the step that deletes it.
RUN_CHANGE_SCRIPT = f"""
WITH cancelled AS (
    SELECT booking_id FROM bookings WHERE status = 'cancelled'
), outcomes AS (
    SELECT CAST(step AS INT) AS step, CASE
        WHEN step = 2 AND EXISTS (FROM reviews WHERE rating >= 5) THEN 'rating_out_of_range'
        WHEN step = 3 AND EXISTS (
            SELECT 1 FROM users GROUP BY rtrim(email, ' ')
            HAVING count(*) > 1 AND bool_or(email LIKE '% ')) THEN 'duplicate_key'
        WHEN step = 4 AND EXISTS (FROM reviews JOIN cancelled USING (booking_id))
            THEN 'still_referenced'
        ELSE 'applied' END AS outcome
    FROM range(1, 8) AS steps(step)
), fates AS (
    SELECT 'users' AS table_name, CAST(NULL AS DECIMAL(10,2)) AS price,
        if(email LIKE '% ', [3], []) AS targeted_at, 8 AS gone_at
    FROM users
    UNION ALL
    SELECT 'rental_properties', if(repriced, 90, price_per_night), if(repriced, [1], []), 8
    FROM (SELECT *, property_id = 1 OR price_per_night <= 0 AS repriced FROM rental_properties)
    UNION ALL
    SELECT 'bookings', total_price, if(status = 'cancelled', [4, 6], [7]), CASE
        WHEN status IS DISTINCT FROM 'cancelled' THEN 7
        WHEN (SELECT outcome FROM outcomes WHERE step = 4) = 'applied' THEN 4 ELSE 6 END
    FROM bookings
    UNION ALL
    SELECT 'reviews', NULL, if(rating > 3, [2, removed_at], [removed_at]), removed_at
    FROM (SELECT rating, if(booking_id IN (FROM cancelled), 5, 7) AS removed_at FROM reviews)
), loaded AS (
    SELECT 'users' AS table_name, {last_id("users", "user_id")} AS highest_id
    UNION ALL SELECT 'rental_properties', {last_id("rental_properties", "property_id")}
    UNION ALL SELECT 'bookings', {last_id("bookings", "booking_id")}
    UNION ALL SELECT 'reviews', {last_id("reviews", "review_id")}
)
SELECT step, table_name, outcome,
    count(*) FILTER (step <= gone_at AND list_contains(targeted_at, step)) AS matched,
    count(*) FILTER (step < gone_at) AS row_count,
    if(step = 7 AND table_name IN ('bookings', 'reviews'), 0, highest_id) AS last_id,
    {money_sum("CASE WHEN step < gone_at THEN price END")} AS price_sum
FROM (SELECT *, unnest(range(1, 8)) AS number FROM loaded) JOIN outcomes ON number = step
    LEFT JOIN fates USING (table_name)
GROUP BY step, table_name, outcome, highest_id
"""

_EMAIL_KEY = """translate(
    trim({}.email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

ERASE_PERSONAL_DATA = f"""
WITH erased AS (FROM users WHERE user_id IN (SELECT user_id FROM delete_requests)),
stays AS (SELECT booking_id, user_id FROM bookings JOIN erased ON guest_id = user_id),
reached (table_name, row_id, user_id, personal) AS (
    SELECT 'users', user_id, user_id, [name, email, phone] FROM erased
    UNION ALL SELECT 'rental_properties', property_id, user_id, [address, description]
        FROM rental_properties JOIN erased ON host_id = user_id
    UNION ALL SELECT 'property_submissions', seq, user_id, [address, description]
        FROM property_submissions JOIN erased ON host_id = user_id
    UNION ALL SELECT 'reviews', review_id, user_id, [comment]
        FROM reviews JOIN stays USING (booking_id)
    UNION ALL SELECT 'review_submissions', seq, user_id, [comment]
        FROM review_submissions JOIN stays USING (booking_id)
    UNION ALL SELECT 'review_edits', seq, user_id, [review_edits.comment]
        FROM review_edits JOIN reviews USING (review_id) JOIN stays USING (booking_id)
    UNION ALL SELECT 'user_signups', seq, user_id, [sent.name, sent.email, sent.phone]
        FROM user_signups AS sent
        JOIN erased ON {_EMAIL_KEY.format("sent")} = {_EMAIL_KEY.format("erased")}
)
SELECT table_name, row_id, min(user_id) AS user_id,
    CAST(list_count(any_value(personal)) AS INTEGER) AS values_removed
FROM reached GROUP BY table_name, row_id
"""
