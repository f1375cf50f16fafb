"""DuckDB reference queries for the jobs in :mod:`stayledger.plans.intake`."""

from stayledger.plans.shared_sql import (
    CHECKED_IMPORTS,
    CHECKED_SIGNUPS,
    REQUEST_OUTCOMES,
    SIGNUP_OUTCOMES,
    RUN_TIME,
    if_accepted,
    review_outcomes,
    last_id,
    longer,
    messages,
    new_id,
    parse_number,
)

USER_INTAKE = f"""
SELECT seq, outcome, user_id, {if_accepted("name", "email", "phone", "created_at")}
FROM {SIGNUP_OUTCOMES}
"""

UPSERT_USERS = f"""
WITH latest AS (
    SELECT email, name, phone, min(seq) OVER (PARTITION BY email) AS first_seq
    FROM {CHECKED_SIGNUPS} WHERE fault IS NULL QUALIFY seq = max(seq) OVER (PARTITION BY email)
)
SELECT user_id, name, email, phone, 'unchanged' AS action FROM users ANTI JOIN latest USING (email)
UNION ALL
SELECT user_id, l.name, email, l.phone,
    if(l.name = u.name AND l.phone IS NOT DISTINCT FROM u.phone, 'unchanged', 'updated')
FROM users u JOIN latest l USING (email)
UNION ALL
SELECT {last_id("users", "user_id")} + row_number() OVER (ORDER BY first_seq), name, email, phone,
    'inserted'
FROM latest ANTI JOIN users USING (email)
"""

PROPERTY_INTAKE = f"""
WITH typed AS (
    SELECT *, {parse_number("price_per_night", "DECIMAL(10,2)")} AS price,
        TRY_CAST({parse_number("max_guests", "DECIMAL(18,0)")} AS INT) AS guests
    FROM {messages("property_submissions")}
), judged AS (
    SELECT seq, host_id, left(title, 200) AS title, left(city, 100) AS city,
        left(address, 200) AS address, price AS price_per_night, guests AS max_guests, CASE
        WHEN (t.price_per_night IS NOT NULL AND price IS NULL)
            OR (t.max_guests IS NOT NULL AND guests IS NULL) THEN 'invalid_value'
        WHEN {longer("t.title", 200)} OR {longer("t.city", 100)} OR {longer("t.address", 200)}
            THEN 'too_long'
        WHEN host_id IS NULL OR t.title IS NULL OR price IS NULL THEN 'not_null'
        WHEN host_id NOT IN (SELECT user_id FROM users) THEN 'foreign_key'
        ELSE 'accepted' END AS outcome
    FROM typed t
)
SELECT seq, outcome, {new_id("rental_properties", "property_id")},
    {if_accepted("host_id", "title", "city", "address", "price_per_night", "max_guests")}
FROM judged
"""

BOOKING_IMPORT = f"""
SELECT seq, outcome, {new_id("bookings", "booking_id")},
    {if_accepted("property_id", "guest_id", "check_in", "check_out", "total_price", "status")}
FROM (
    SELECT *, coalesce(
        fault, if(count(fault) OVER (PARTITION BY batch_id) > 0, 'rolled_back', 'accepted')
    ) AS outcome
    FROM {CHECKED_IMPORTS}
)
"""

BOOKING_INTAKE = f"""
SELECT seq, outcome, booking_id, guest_id, property_id, check_in, check_out FROM {REQUEST_OUTCOMES}
"""

REVIEW_INTAKE = f"""
SELECT seq, outcome, {new_id("reviews", "review_id")}, booking_id, rating, comment,
    CASE WHEN outcome = 'accepted' THEN {RUN_TIME} END AS created_at
FROM {review_outcomes()}
"""
