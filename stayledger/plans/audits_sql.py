"""DuckDB reference queries for the jobs in :mod:`stayledger.plans.audits`."""

from stayledger.plans.shared_sql import ROUNDED_CHANGES, longer, messages

_REQUIRED = {
    "user_signups": ("name", "email"),
    "property_submissions": ("host_id", "title", "price_per_night"),
    "booking_imports": ("property_id", "guest_id", "check_in", "check_out"),
}
_LIMITS = {
    "user_signups": {"name": 100, "email": 150, "phone": 20},
    "property_submissions": {"title": 200, "city": 100, "address": 200},
    "booking_imports": {"status": 50},
}
# (child table, child primary key, foreign key column, parent table, parent primary key)
_RELATIONSHIPS = (
    ("rental_properties", "property_id", "host_id", "users", "user_id"),
    ("bookings", "booking_id", "guest_id", "users", "user_id"),
    ("bookings", "booking_id", "property_id", "rental_properties", "property_id"),
    ("reviews", "review_id", "booking_id", "bookings", "booking_id"),
)

NOT_NULL_VIOLATIONS = " UNION ".join(
    f"""SELECT '{feed}' AS table_name, seq, '{column}' AS column_name
    FROM {feed} WHERE {column} IS NULL"""
    for feed, columns in _REQUIRED.items()
    for column in columns
)

PRIMARY_KEY_VIOLATIONS = f"""
SELECT seq, proposed_id, CASE WHEN proposed_id IS NULL THEN 'null_key'
    WHEN proposed_id IN (SELECT booking_id FROM bookings) THEN 'already_stored'
    WHEN uses > 1 THEN 'repeated' END AS problem, uses
FROM (
    SELECT *, nullif(count(proposed_id) OVER (PARTITION BY proposed_id), 0) AS uses
    FROM {messages("booking_imports")}
) WHERE problem IS NOT NULL
"""

UNIQUE_VIOLATIONS = """
SELECT *, count(*) OVER (PARTITION BY email, booking_id) AS occurrences FROM (
    SELECT 'users' AS table_name, user_id AS row_id, email, CAST(NULL AS BIGINT) AS booking_id
    FROM users
    UNION SELECT 'user_signups', seq, email, NULL FROM user_signups
    UNION SELECT 'reviews', review_id, NULL, booking_id FROM reviews
    UNION SELECT 'review_submissions', seq, NULL, booking_id FROM review_submissions
) WHERE email IS NOT NULL OR booking_id IS NOT NULL QUALIFY occurrences > 1
"""

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{child}' AS table_name, '{column}' AS column_name, {child_id} AS row_id,
        {column} AS missing_id
    FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {parent})"""
    for child, child_id, column, parent, key in _RELATIONSHIPS
)

RESTRICT_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{parent}' AS table_name, {column} AS row_id, '{child}' AS child_table,
        count(*) AS child_count
    FROM {child} WHERE {column} IN (SELECT {key} FROM {parent} JOIN delete_requests USING ({key}))
    GROUP BY {column}""" for child, _, column, parent, key in _RELATIONSHIPS
)

CHECK_VIOLATIONS = """
SELECT * FROM (
    SELECT 'reviews' AS table_name, review_id AS row_id, rating FROM reviews
    UNION SELECT 'review_submissions', seq, rating FROM review_submissions
    UNION SELECT 'review_edits', seq, rating FROM review_edits
) WHERE rating NOT BETWEEN 1 AND 5
"""

_TOO_LONG = " UNION ".join(
    f"""SELECT '{feed}' AS table_name, seq, '{column}' AS column_name, 'too_long' AS problem,
        CAST(length(rtrim({column}, ' ')) AS INT) AS text_length
    FROM {feed} WHERE {longer(column, max_length)}"""
    for feed, max_lengths in _LIMITS.items()
    for column, max_length in max_lengths.items()
)

TYPE_BOUND_VIOLATIONS = f"""
{_TOO_LONG}
UNION SELECT 'price_changes', seq, 'new_price', 'invalid_value', NULL
FROM {ROUNDED_CHANGES} WHERE new_price IS NOT NULL AND price IS NULL
"""

MISSING_REFERENCES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, q.{column} AS missing_id, count(*) AS request_count,
        min(seq) AS first_seq, max(seq) AS last_seq
    FROM {messages("booking_requests")} q ANTI JOIN {parent} p ON q.{column} = p.{key}
    GROUP BY q.{column}"""
    for child, _, column, parent, key in _RELATIONSHIPS
    if child == "bookings"
)

BOOKING_ANOMALIES = """
SELECT booking_id, check_in >= check_out AS bad_dates,
    coalesce(guest_id = host_id, false) AS own_property,
    booking_id > min(booking_id) OVER (PARTITION BY property_id, guest_id, check_in, check_out)
        AS repeated_stay,
    coalesce(total_price < 0, false) AS negative_price
FROM bookings LEFT JOIN rental_properties USING (property_id)
QUALIFY bad_dates OR own_property OR repeated_stay OR negative_price
"""

FEED_HEALTH = " UNION ALL ".join(
    f"""SELECT '{feed}' AS table_name, (SELECT count(*) FROM {feed}) AS delivered,
        count(*) AS messages, count(*) FILTER (sent_at IS NULL) AS undated,
        count(*) FILTER (lag_micros > 3600000000) AS late,
        max(lag_micros) // 1000000 AS max_lag_seconds
    FROM (
        SELECT sent_at, epoch_us(max(sent_at) OVER (ORDER BY seq)) - epoch_us(sent_at) AS lag_micros
        FROM {messages(feed)}
    )""" for feed in ("booking_requests", "review_submissions", "price_changes")
)
