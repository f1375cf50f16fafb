"""DuckDB SQL equivalents of the jobs in :mod:`stayledger.plans.reports`."""

from stayledger.plans.shared_sql import ROUNDED_RATINGS, mean, messages, money_sum

CITY_PROPERTY_COUNT = (
    "SELECT city, count(*) AS property_count FROM rental_properties GROUP BY city"
)

CITIES_BY_PROPERTY_COUNT = (
    f"{CITY_PROPERTY_COUNT} ORDER BY property_count DESC, city NULLS FIRST"
)

MULTI_PROPERTY_CITIES = f"""
SELECT city, property_count AS "count" FROM ({CITY_PROPERTY_COUNT}) WHERE property_count > 1
"""

CITY_AVG_PRICE = f"""
SELECT city, {mean("price_per_night")} AS avg_price FROM rental_properties GROUP BY city
"""

TOTAL_REVENUE = f"SELECT {money_sum('total_price')} AS total_revenue FROM bookings"

GUEST_BOOKINGS = """
SELECT name, booking_id, check_in, check_out FROM bookings JOIN users ON guest_id = user_id
"""

PROPERTY_HOSTS = """
SELECT property_id, title, city, price_per_night, name AS host_name
FROM rental_properties JOIN users ON host_id = user_id
"""

PROPERTY_OWNERS = f"SELECT title, host_name AS host FROM ({PROPERTY_HOSTS})"

BOOKING_REVIEWS = """
SELECT booking_id, rating, comment FROM bookings LEFT JOIN reviews USING (booking_id)
"""

PROPERTY_REVIEWS = """
SELECT property_id, title, booking_id, rating
FROM reviews JOIN bookings USING (booking_id) JOIN rental_properties USING (property_id)
"""

LATEST_BOOKING = (
    "SELECT * FROM bookings WHERE booking_id = (SELECT max(booking_id) FROM bookings)"
)

CONFIRMED_STAYS_IN_PERIOD = """
SELECT booking_id, property_id, check_in AS arrival, check_out AS departure, total_price AS amount
FROM bookings
WHERE status = 'confirmed' AND (
    check_in BETWEEN DATE '2025-06-01' AND DATE '2025-06-10'
    OR check_out BETWEEN DATE '2025-06-01' AND DATE '2025-06-10')
"""

PROPERTY_REVENUE = f"""
SELECT title, {money_sum("total_price")} AS total_income
FROM bookings JOIN rental_properties USING (property_id) GROUP BY title
"""

PROPERTY_RATINGS = f"""
SELECT title, {mean("rating")} AS avg_rating FROM ({PROPERTY_REVIEWS}) GROUP BY title
"""

TITLE_FIGURES = (
    f"SELECT * FROM ({PROPERTY_REVENUE}) LEFT JOIN ({PROPERTY_RATINGS}) USING (title)"
)

GUEST_BOOKING_COUNT = """
SELECT user_id, count(booking_id) AS booking_count
FROM users LEFT JOIN bookings ON guest_id = user_id GROUP BY user_id
"""

IS_USER_ACTIVE = """
SELECT user_id, count(booking_id) AS booking_count, count(booking_id) > 0 AS is_active
FROM (SELECT user_id FROM users UNION SELECT guest_id FROM booking_requests)
LEFT JOIN bookings ON guest_id = user_id GROUP BY user_id
"""

GET_AVG_RATING = f"""
SELECT property_id, avg_rating
FROM (SELECT property_id FROM rental_properties UNION SELECT property_id FROM booking_requests)
LEFT JOIN ({ROUNDED_RATINGS}) USING (property_id)
"""

REGISTER_FUNCTIONS = f"""
SELECT seq, guest_id, property_id,
    coalesce(guest_id IN (SELECT guest_id FROM bookings), false) AS is_active, avg_rating
FROM {messages("booking_requests")} LEFT JOIN ({ROUNDED_RATINGS}) USING (property_id)
"""
