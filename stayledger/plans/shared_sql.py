"""DuckDB SQL fragments shared by multiple queries."""

RUN_TIME = "TIMESTAMP '2026-02-01 00:00:00'"


def messages(feed: str) -> str:
    return f"(SELECT DISTINCT * FROM {feed})"


def last_id(table: str, key: str) -> str:
    return f"(SELECT coalesce(max({key}), 0) FROM {table})"


def new_id(table: str, key: str) -> str:
    """Build an expression that assigns consecutive ids to accepted rows in ``seq`` order."""
    id_offset = "count(*) FILTER (outcome = 'accepted') OVER (ORDER BY seq)"
    return f"CASE WHEN outcome = 'accepted' THEN {last_id(table, key)} + {id_offset} END AS {key}"


def if_accepted(*columns: str) -> str:
    return ", ".join(
        f"CASE WHEN outcome = 'accepted' THEN {c} END AS {c}" for c in columns
    )


def longer(column: str, max_length: int) -> str:
    return f"length(rtrim({column}, ' ')) > {max_length}"


def parse_number(column: str, target_type: str) -> str:
    return rf"""CASE WHEN regexp_full_match(trim({column}, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
        THEN TRY_CAST(trim({column}, ' ') AS {target_type}) END"""


def parse_date(column: str) -> str:
    return f"""CASE WHEN regexp_full_match(trim({column}, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND trim({column}, ' ') >= '0001' THEN TRY_CAST(trim({column}, ' ') AS DATE) END"""


def money_sum(amount: str) -> str:
    return f"CAST(sum({amount}) AS DECIMAL(20,2))"


def mean(value: str) -> str:
    return f"CAST(sum({value}) AS DOUBLE) / nullif(count({value}), 0)"


def rounded_mean(value: str) -> str:
    hundredths = (
        f"(200 * abs(sum({value})) + count({value})) // nullif(2 * count({value}), 0)"
    )
    return f"TRY_CAST(CAST(sign(sum({value})) * ({hundredths}) AS BIGINT) * 0.01 AS DECIMAL(3,2))"


ACTIVE_STAYS = """(
    SELECT * FROM bookings
    WHERE check_in < check_out AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'
)"""

REQUEST_OUTCOMES = f"""(
    SELECT *, {new_id("bookings", "booking_id")} FROM (
        SELECT *, CASE
            WHEN check_in >= check_out THEN 'invalid_dates'
            WHEN NOT EXISTS (FROM users WHERE user_id = q.guest_id) THEN 'user_not_found'
            WHEN NOT EXISTS (FROM rental_properties p WHERE p.property_id = q.property_id)
                THEN 'property_not_found'
            WHEN check_in IS NULL OR check_out IS NULL THEN 'not_null'
            ELSE 'accepted' END AS outcome
        FROM {messages("booking_requests")} q
    )
)"""

VALID_REQUESTS = f"(SELECT * FROM {REQUEST_OUTCOMES} WHERE outcome = 'accepted')"

# Price changes with the price rounded to two decimal places, or null on overflow.
ROUNDED_CHANGES = f"""(
    SELECT *, CASE WHEN abs(round(new_price, 2)) < 100000000
        THEN TRY_CAST(round(new_price, 2) AS DECIMAL(10,2)) END AS price
    FROM {messages("price_changes")}
)"""

ROUNDED_RATINGS = f"""
SELECT property_id, {rounded_mean("rating")} AS avg_rating
FROM reviews JOIN bookings USING (booking_id) GROUP BY property_id
"""

# Signups with truncation and defaults applied, plus any row-level validation error.
CHECKED_SIGNUPS = f"""(
    SELECT seq, batch_id, left(name, 100) AS name, left(email, 150) AS email,
        left(phone, 20) AS phone,
        CASE WHEN created_at_given THEN created_at ELSE {RUN_TIME} END AS created_at,
        CASE WHEN {longer("s.name", 100)} OR {longer("s.email", 150)} OR {longer("s.phone", 20)}
                THEN 'too_long'
            WHEN s.name IS NULL OR s.email IS NULL THEN 'not_null' END AS fault
    FROM {messages("user_signups")} s
)"""

SIGNUP_OUTCOMES = f"""(
    SELECT *, {new_id("users", "user_id")} FROM (
        SELECT *, CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN email IN (SELECT email FROM users)
                OR seq > min(seq) FILTER (fault IS NULL) OVER (PARTITION BY email)
                THEN 'duplicate_key'
            ELSE 'accepted' END AS outcome
        FROM {CHECKED_SIGNUPS}
    )
)"""

# Imported bookings cast to the table schema, plus any row-level validation error.
CHECKED_IMPORTS = f"""(
    SELECT seq, batch_id, property_id, guest_id, arrival AS check_in, departure AS check_out,
        price AS total_price, left(status, 50) AS status, CASE
        WHEN (i.check_in IS NOT NULL AND arrival IS NULL)
            OR (i.check_out IS NOT NULL AND departure IS NULL)
            OR (i.total_price IS NOT NULL AND price IS NULL) THEN 'invalid_value'
        WHEN {longer("i.status", 50)} THEN 'too_long'
        WHEN property_id IS NULL OR guest_id IS NULL OR arrival IS NULL OR departure IS NULL
            THEN 'not_null'
        WHEN property_id NOT IN (SELECT property_id FROM rental_properties)
            OR guest_id NOT IN (SELECT user_id FROM users) THEN 'foreign_key' END AS fault
    FROM (
        SELECT *, {parse_date("check_in")} AS arrival, {parse_date("check_out")} AS departure,
            {parse_number("total_price", "DECIMAL(10,2)")} AS price
        FROM {messages("booking_imports")}
    ) i
)"""


def review_outcomes(reviews: str = "reviews", bookings: str = "bookings") -> str:
    """Build a subquery that validates review submissions against the given tables."""
    return f"""(
    SELECT *, CASE
        WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
        WHEN booking_id IS NULL THEN 'accepted'
        WHEN booking_id IN (SELECT booking_id FROM {reviews}) THEN 'duplicate_key'
        WHEN booking_id NOT IN (SELECT booking_id FROM {bookings}) THEN 'foreign_key'
        WHEN seq > min(seq) FILTER (coalesce(rating BETWEEN 1 AND 5, true))
            OVER (PARTITION BY booking_id) THEN 'duplicate_key'
        ELSE 'accepted' END AS outcome
    FROM {messages("review_submissions")}
)"""


REMAINING_REVIEWS = (
    "(SELECT * FROM reviews ANTI JOIN delete_requests USING (review_id))"
)
