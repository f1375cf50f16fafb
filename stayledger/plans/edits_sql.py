"""DuckDB reference queries for the jobs in :mod:`stayledger.plans.edits`."""

from stayledger.plans.insights_sql import DUPLICATE_ACCOUNTS
from stayledger.plans.shared_sql import ROUNDED_CHANGES, VALID_REQUESTS, messages

REPRICE_PROPERTIES = f"""
SELECT property_id, p.price_per_night AS old_price,
    coalesce(arg_max(price, seq) FILTER (price IS NOT NULL), p.price_per_night) AS price_per_night,
    count(price) AS applied_count, count(seq) - count(price) AS rejected_count
FROM rental_properties p LEFT JOIN {ROUNDED_CHANGES} USING (property_id)
GROUP BY property_id, p.price_per_night
"""

EDIT_REVIEWS = f"""
WITH edits AS (
    SELECT *, coalesce(rating BETWEEN 1 AND 5, true) AS applies FROM {messages("review_edits")}
), tallies AS (
    SELECT review_id, max(seq) FILTER (applies) AS seq, count(*) FILTER (applies) AS applied,
        count(*) FILTER (NOT applies) AS rejected
    FROM edits GROUP BY review_id
)
SELECT r.review_id, booking_id, if(applies, e.rating, r.rating) AS rating,
    if(applies, e.comment, r.comment) AS comment, created_at,
    coalesce(applied, 0) AS applied_count, coalesce(rejected, 0) AS rejected_count
FROM reviews r LEFT JOIN tallies USING (review_id) LEFT JOIN edits e USING (seq)
"""

RAISE_PRICES_WHERE = """
SELECT property_id, price_per_night AS old_price,
    CAST(if(outcome = 'updated', raised, price_per_night) AS DECIMAL(10,2)) AS price_per_night,
    outcome
FROM (
    SELECT *, round(price_per_night * 1.125, 2) AS raised,
        CASE WHEN (max_guests >= 4) IS NOT TRUE THEN 'unmatched'
            WHEN abs(raised) >= 100000000 THEN 'invalid_value' ELSE 'updated' END AS outcome
    FROM rental_properties
)
"""

UPDATE_WHERE = """
SELECT * REPLACE (if(
    lower(trim(status, ' ')) = 'pending' AND check_in < DATE '2026-02-01', 'expired', status
) AS status) FROM bookings
"""

BACKFILL_BOOKING_PRICES = """
SELECT booking_id, CAST(check_out - check_in AS INT) AS nights,
    CASE WHEN nights < 1 THEN 'invalid_dates' WHEN title IS NULL THEN 'property_not_found'
        WHEN abs(nights * price_per_night) >= 100000000 THEN 'invalid_value'
        ELSE 'priced' END AS outcome,
    CAST(CASE WHEN outcome = 'priced' THEN nights * price_per_night END AS DECIMAL(10,2))
        AS total_price
FROM bookings b LEFT JOIN rental_properties USING (property_id) WHERE b.total_price IS NULL
"""

CASCADE_DELETE_PLAN = """
WITH gone_users AS (
    SELECT user_id AS row_id, true AS requested FROM users SEMI JOIN delete_requests USING (user_id)
), gone_properties AS (
    SELECT property_id AS row_id,
        (property_id IN (SELECT property_id FROM delete_requests)) IS TRUE AS requested
    FROM rental_properties WHERE property_id IN (SELECT property_id FROM delete_requests)
        OR host_id IN (SELECT row_id FROM gone_users)
), gone_bookings AS (
    SELECT booking_id AS row_id,
        (booking_id IN (SELECT booking_id FROM delete_requests)) IS TRUE AS requested
    FROM bookings WHERE booking_id IN (SELECT booking_id FROM delete_requests)
        OR guest_id IN (SELECT row_id FROM gone_users)
        OR property_id IN (SELECT row_id FROM gone_properties)
), gone_reviews AS (
    SELECT review_id AS row_id,
        (review_id IN (SELECT review_id FROM delete_requests)) IS TRUE AS requested
    FROM reviews WHERE review_id IN (SELECT review_id FROM delete_requests)
        OR booking_id IN (SELECT row_id FROM gone_bookings)
)
SELECT 'users' AS table_name, * FROM gone_users
UNION ALL SELECT 'rental_properties', * FROM gone_properties
UNION ALL SELECT 'bookings', * FROM gone_bookings
UNION ALL SELECT 'reviews', * FROM gone_reviews
"""

_KEYS = {
    "users": "user_id",
    "rental_properties": "property_id",
    "bookings": "booking_id",
    "reviews": "review_id",
}


def _change_counts(table: str, updated: str = "false", deleted: str = "false") -> str:
    return f"""SELECT '{table}' AS table_name, CAST(0 AS BIGINT) AS inserted,
        count(*) FILTER (moves) AS updated, count(*) FILTER (goes) AS deleted,
        count(*) - updated - deleted AS unchanged
    FROM (SELECT {updated} AS moves, {deleted} AS goes FROM {table})"""


DELETE_ROWS_CASCADING = f"WITH doomed AS ({CASCADE_DELETE_PLAN}) " + " UNION ALL ".join(
    _change_counts(
        name,
        deleted=f"{key} IN (SELECT row_id FROM doomed WHERE table_name = '{name}')",
    )
    for name, key in _KEYS.items()
)

MERGE_DUPLICATE_ACCOUNTS = f"""
WITH extra AS (SELECT user_id FROM ({DUPLICATE_ACCOUNTS}) WHERE user_id <> person_id)
{_change_counts("users", deleted="user_id IN (FROM extra)")}
UNION ALL {_change_counts("rental_properties", updated="host_id IN (FROM extra)")}
UNION ALL {_change_counts("bookings", updated="guest_id IN (FROM extra)")}
UNION ALL {_change_counts("reviews")}
"""

PURGE_REVIEWS_WHERE = """
SELECT * FROM reviews WHERE (rating = 1 OR created_at < TIMESTAMP '2024-01-01') IS NOT TRUE
"""

DELETE_WHERE = """
SELECT booking_id,
    if(booking_id IN (SELECT booking_id FROM reviews), 'still_referenced', 'deleted') AS outcome
FROM bookings WHERE lower(trim(status, ' ')) = 'cancelled'
"""

RECONCILE_BOOKING_COUNTER = f"""
WITH fates AS (
    SELECT property_id, 'new' AS fate FROM {VALID_REQUESTS}
    UNION ALL
    SELECT property_id, if(
        booking_id IN (
            SELECT booking_id FROM delete_requests EXCEPT SELECT booking_id FROM reviews),
        'deleted', 'kept')
    FROM bookings
)
SELECT property_id, count(*) FILTER (fate = 'new') AS booking_count,
    count(*) FILTER (fate = 'deleted') AS deleted_count,
    count(*) FILTER (fate <> 'deleted') AS true_count, true_count - booking_count AS drift
FROM rental_properties LEFT JOIN fates USING (property_id) GROUP BY property_id
"""
