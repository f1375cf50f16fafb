"""DuckDB SQL equivalents of the jobs in :mod:`stayledger.plans.previews`."""

from stayledger.plans import shared_sql
from stayledger.plans.shared_sql import (
    CHECKED_IMPORTS,
    REQUEST_OUTCOMES,
    RUN_TIME,
    VALID_REQUESTS,
    last_id,
    longer,
    messages,
)

SCAN_TABLE = "SELECT * FROM bookings"

PRICE_LIST = """
SELECT property_id, title AS home, max_guests AS sleeps, price_per_night AS nightly_price
FROM rental_properties
"""

BOOKINGS_WITH_STATUS = "SELECT * FROM bookings WHERE status = 'pending'"

STAYS_ON_NIGHT = (
    "SELECT * FROM bookings WHERE DATE '2025-06-01' BETWEEN check_in AND check_out - 1"
)

ROUNDED_RATINGS = shared_sql.ROUNDED_RATINGS

TYPED_IMPORTS = f"SELECT * EXCLUDE (batch_id, fault) FROM {CHECKED_IMPORTS}"

CLASSIFIED_IMPORTS = f"SELECT seq, batch_id, fault AS reason FROM {CHECKED_IMPORTS}"

NUMBERED_IMPORTS = f"""
SELECT seq, proposed_id,
    {last_id("bookings", "booking_id")} + row_number() OVER (ORDER BY seq) AS booking_id
FROM {messages("booking_imports")}
"""

SIGNUPS_WITH_DEFAULTS = f"""
SELECT seq, name, email, phone, if(created_at_given, created_at, {RUN_TIME}) AS created_at
FROM {messages("user_signups")}
"""

USERS_AFTER_MINIMAL_SIGNUPS = f"""
WITH sound AS (
    SELECT seq, left(name, 100) AS name, left(email, 150) AS email FROM user_signups s
    WHERE NOT ({longer("s.name", 100)}) AND NOT ({longer("s.email", 150)})
)
FROM users UNION ALL
SELECT {last_id("users", "user_id")} + row_number() OVER (ORDER BY min(seq)), arg_min(name, seq),
    email, NULL, {RUN_TIME}
FROM sound ANTI JOIN users USING (email) GROUP BY email
"""

STAMPED_REVIEWS = (
    f"SELECT *, {RUN_TIME} AS created_at FROM {messages('review_submissions')}"
)

CHECKED_REVIEW_EDITS = f"""
SELECT seq, review_id, rating,
    CASE WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range' END AS reason
FROM {messages("review_edits")}
"""

VALIDATED_REQUESTS = f"""
SELECT * EXCLUDE (outcome, booking_id), nullif(outcome, 'accepted') AS reason FROM {REQUEST_OUTCOMES}
"""

BOOKINGS_AFTER_REQUESTS = f"""
FROM bookings UNION ALL BY NAME
SELECT booking_id, property_id, guest_id, check_in, check_out FROM {VALID_REQUESTS}
"""

COUNTERS_AFTER_REQUESTS = f"""
SELECT property_id, count(seq) AS booking_count
FROM rental_properties LEFT JOIN {VALID_REQUESTS} USING (property_id) GROUP BY property_id
"""

BOOKING_TOTALS_AFTER_REQUESTS = f"""
SELECT property_id, any_value(booking_count) + count(booking_id) AS booking_count
FROM ({COUNTERS_AFTER_REQUESTS}) LEFT JOIN bookings USING (property_id) GROUP BY property_id
"""
