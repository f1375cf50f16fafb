"""DuckDB reference queries for the jobs in :mod:`stayledger.plans.lifecycle`."""

from stayledger.plans.shared_sql import last_id

# Each table's columns in schema order. An asterisk marks a required column.
_COLUMNS = {
    "users": "user_id* name* email* phone created_at",
    "rental_properties": (
        "property_id* host_id* title* description city address price_per_night* max_guests"
    ),
    "bookings": "booking_id* property_id* guest_id* check_in* check_out* total_price status",
    "reviews": "review_id* booking_id rating comment created_at",
}
_LAST_IDS = {
    table: last_id(table, columns.split("*")[0]) for table, columns in _COLUMNS.items()
}

CREATE_DATABASE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column.rstrip("*")}' AS column_name, {pos} AS position,
        {column.endswith("*")} AS required, count(*) AS row_count,
        count({column.rstrip("*")}) AS filled_count, {_LAST_IDS[table]} AS last_id
    FROM {table}"""
    for table, columns in _COLUMNS.items()
    for pos, column in enumerate(columns.split(), start=1)
)

CREATE_TABLE = "SELECT * FROM bookings"

ADD_BOOKING_COUNTER = (
    "SELECT *, CAST(0 AS BIGINT) AS booking_count FROM rental_properties"
)

RESET_AND_RELOAD = """
WITH u AS (SELECT user_id AS old_id, row_number() OVER (ORDER BY user_id) AS new_id FROM users),
p AS (
    SELECT property_id AS old_id, row_number() OVER (ORDER BY property_id) AS new_id,
        u.new_id AS new_parent_id
    FROM rental_properties JOIN u ON host_id = u.old_id
), b AS (
    SELECT booking_id AS old_id, row_number() OVER (ORDER BY booking_id) AS new_id,
        p.new_id AS new_parent_id, u.new_id AS new_guest_id
    FROM bookings JOIN p ON property_id = p.old_id JOIN u ON guest_id = u.old_id
), r AS (
    SELECT review_id AS old_id, row_number() OVER (ORDER BY review_id) AS new_id,
        b.new_id AS new_parent_id
    FROM reviews LEFT JOIN b ON booking_id = b.old_id
    WHERE booking_id IS NULL OR b.new_id IS NOT NULL
)
SELECT 'users' AS table_name, * FROM u
UNION ALL BY NAME SELECT 'rental_properties' AS table_name, *
    FROM (SELECT property_id AS old_id FROM rental_properties) LEFT JOIN p USING (old_id)
UNION ALL BY NAME SELECT 'bookings' AS table_name, *
    FROM (SELECT booking_id AS old_id FROM bookings) LEFT JOIN b USING (old_id)
UNION ALL BY NAME SELECT 'reviews' AS table_name, *
    FROM (SELECT review_id AS old_id FROM reviews) LEFT JOIN r USING (old_id)
"""

TRUNCATE_CASCADE = " UNION ALL ".join(
    f"""SELECT '{target_table}' AS truncated, '{table}' AS table_name, count(*) AS rows_before,
        if({table_index < target_index}, count(*), 0) AS rows_after,
        if({table_index < target_index}, {_LAST_IDS[table]}, 0) + 1 AS next_id
    FROM {table}"""
    for target_index, target_table in enumerate(_COLUMNS)
    for table_index, table in enumerate(_COLUMNS)
)

DUMP_AND_RESTORE_CSV = """
SELECT r.*, check_in, total_price, status, title, description, name AS guest_name
FROM reviews r LEFT JOIN bookings b ON r.booking_id = b.booking_id
LEFT JOIN rental_properties USING (property_id) LEFT JOIN users ON guest_id = user_id
"""
