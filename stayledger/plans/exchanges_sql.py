"""DuckDB reference queries for the jobs in :mod:`stayledger.plans.exchanges`."""

WRITE_SQL_DUMP = """
SELECT 'users' AS table_name, count(*) AS row_count, max(user_id) AS highest_id FROM users
UNION ALL SELECT 'properties', count(*), max(property_id) FROM rental_properties
UNION ALL SELECT 'bookings', count(*), max(booking_id) FROM bookings
UNION ALL SELECT 'reviews', count(*), max(review_id) FROM reviews
"""
