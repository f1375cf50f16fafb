"""DuckDB reference queries for the jobs in :mod:`stayledger.plans.insights`."""

from stayledger.plans.shared_sql import mean, money_sum

PROPERTY_SCORECARD = f"""
WITH booked AS (
    SELECT property_id, count(*) AS bookings, count(DISTINCT guest_id) AS guests,
        sum(check_out - check_in) FILTER (check_in < check_out) AS nights,
        {money_sum("total_price")} AS total_income
    FROM bookings GROUP BY property_id
), reviewed AS (
    SELECT property_id, count(*) AS reviews, {mean("rating")} AS avg_rating
    FROM reviews JOIN bookings USING (booking_id) GROUP BY property_id
)
SELECT property_id, title, city, coalesce(bookings, 0) AS booking_count,
    coalesce(guests, 0) AS guest_count, CAST(coalesce(nights, 0) AS BIGINT) AS nights,
    total_income, coalesce(reviews, 0) AS review_count, avg_rating
FROM rental_properties LEFT JOIN booked USING (property_id) LEFT JOIN reviewed USING (property_id)
"""

HOST_SCORECARD = f"""
WITH hosts AS (
    SELECT host_id, count(*) AS property_count, count(DISTINCT city) AS city_count
    FROM rental_properties GROUP BY host_id
), booked AS (
    SELECT host_id, count(*) AS bookings, {money_sum("total_price")} AS total_income
    FROM bookings JOIN rental_properties USING (property_id) GROUP BY host_id
), reviewed AS (
    SELECT host_id, {mean("rating")} AS avg_rating
    FROM reviews JOIN bookings USING (booking_id) JOIN rental_properties USING (property_id)
    GROUP BY host_id
)
SELECT host_id, name AS host_name, property_count, city_count,
    coalesce(bookings, 0) AS booking_count, total_income, avg_rating,
    host_id IN (SELECT guest_id FROM bookings) AS is_active
FROM hosts LEFT JOIN booked USING (host_id) LEFT JOIN reviewed USING (host_id)
LEFT JOIN users ON host_id = user_id
"""

REVENUE_BY_CITY_AND_MONTH = f"""
SELECT ['city_month', 'city', 'month', 'total'][grouping(city, month) + 1] AS level, city, month,
    count(*) AS booking_count, {money_sum("total_price")} AS revenue
FROM (
    SELECT city, CAST(date_trunc('month', check_in) AS DATE) AS month, total_price
    FROM bookings LEFT JOIN rental_properties USING (property_id)
) GROUP BY CUBE (city, month)
"""

TOP_PROPERTIES_PER_CITY = f"""
SELECT city,
    CAST(row_number() OVER (PARTITION BY city ORDER BY total_income DESC, property_id) AS INT)
        AS position,
    property_id, title, total_income
FROM (
    SELECT city, property_id, title, {money_sum("total_price")} AS total_income
    FROM bookings JOIN rental_properties USING (property_id)
    WHERE total_price IS NOT NULL GROUP BY ALL
) QUALIFY position <= 3
"""

HOST_REVENUE_CONCENTRATION = f"""
SELECT host_id, row_number() OVER ranking AS position, total_income,
    CAST(sum(total_income) OVER ranking AS DECIMAL(20,2)) AS running_income,
    CAST(sum(total_income) OVER ranking AS DOUBLE)
        / nullif(CAST(sum(total_income) OVER () AS DOUBLE), 0) AS running_share
FROM (
    SELECT host_id, {money_sum("total_price")} AS total_income
    FROM bookings JOIN rental_properties USING (property_id)
    WHERE total_price IS NOT NULL GROUP BY host_id
) WINDOW ranking AS (ORDER BY total_income DESC, host_id)
"""

GUEST_BOOKING_HISTORY = """
SELECT booking_id, guest_id, row_number() OVER visits AS visit_no,
    CAST(check_in - lag(check_out) OVER visits AS INT) AS days_since_previous,
    CAST(sum(total_price) OVER visits AS DECIMAL(20,2)) AS spend_so_far,
    row_number() OVER (PARTITION BY guest_id, property_id ORDER BY check_in, booking_id) > 1
        AS is_return
FROM bookings WINDOW visits AS (PARTITION BY guest_id ORDER BY check_in, booking_id)
"""

SIGNUP_COHORT_ACTIVITY = """
WITH members AS (
    SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort,
        count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM users WHERE created_at IS NOT NULL
)
SELECT cohort, CAST(date_diff('month', cohort, check_in) AS INT) AS month_offset,
    count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS active_share
FROM bookings JOIN members ON guest_id = user_id GROUP BY cohort, month_offset, cohort_size
"""

ALSO_BOOKED_PROPERTIES = """
WITH visits AS (
    SELECT * FROM (SELECT DISTINCT guest_id, property_id FROM bookings)
    QUALIFY count(*) OVER (PARTITION BY guest_id) <= 100
), shared AS (
    SELECT a.property_id, b.property_id AS other_property_id, count(*) AS shared_guests
    FROM visits a JOIN visits b ON a.guest_id = b.guest_id AND a.property_id <> b.property_id
    GROUP BY ALL
)
SELECT property_id, CAST(row_number() OVER (
        PARTITION BY property_id ORDER BY shared_guests DESC, other_property_id
    ) AS INT) AS position, other_property_id, shared_guests
FROM shared QUALIFY position <= 5
"""

PROPERTY_RATING_TREND = """
WITH rated AS (
    SELECT property_id, CAST(date_trunc('month', created_at) AS DATE) AS month, rating
    FROM reviews JOIN bookings USING (booking_id)
    WHERE rating IS NOT NULL AND created_at IS NOT NULL
)
SELECT m.property_id, m.month, count(*) FILTER (r.month = m.month) AS rating_count,
    avg(rating) FILTER (r.month = m.month) AS month_avg,
    avg(rating) FILTER (r.month >= m.month - INTERVAL 2 MONTH) AS recent_avg,
    avg(rating) AS overall_avg
FROM (SELECT DISTINCT property_id, month FROM rated) m
JOIN rated r ON r.property_id = m.property_id AND r.month <= m.month
GROUP BY m.property_id, m.month
"""

_STAR_COUNTS = ", ".join(
    f"count(*) FILTER (rating = {n}) AS stars_{n}" for n in range(1, 6)
)

CITY_RATING_BREAKDOWN = f"""
SELECT city, count(DISTINCT b.booking_id) AS booking_count,
    count(DISTINCT r.booking_id) AS reviewed_count, reviewed_count / booking_count AS review_rate,
    {_STAR_COUNTS}
FROM bookings b JOIN rental_properties USING (property_id)
LEFT JOIN reviews r ON r.booking_id = b.booking_id GROUP BY city
"""

CITY_PRICE_OUTLIERS = """
WITH quartiles AS (
    SELECT city, prices[(len(prices) + 3) // 4] AS q1,
        prices[(len(prices) + 1) // 2] AS median_price, prices[(3 * len(prices) + 3) // 4] AS q3
    FROM (
        SELECT city, list(price_per_night ORDER BY price_per_night) AS prices
        FROM rental_properties GROUP BY city
    )
)
SELECT property_id, p.city, price_per_night, q1, median_price, q3,
    CASE WHEN price_per_night < q1 - 1.5 * (q3 - q1) THEN 'low'
        WHEN price_per_night > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
FROM rental_properties p JOIN quartiles q ON p.city IS NOT DISTINCT FROM q.city
WHERE side IS NOT NULL
"""

DUPLICATE_ACCOUNTS = """
WITH RECURSIVE contacts AS (
    SELECT user_id, 'email' AS kind, translate(
        trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS contact FROM users WHERE contact <> ''
    UNION ALL
    SELECT user_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM users WHERE length(digits) >= 7
), links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM contacts a JOIN contacts b USING (kind, contact)
), reach(user_id, reached) AS (
    SELECT user_id, user_id FROM users
    UNION SELECT user_id, other FROM reach JOIN links ON reached = one
)
SELECT user_id, min(reached) AS person_id, count(*) AS account_count FROM reach GROUP BY user_id
"""

MUTUAL_BOOKING_RINGS = """
WITH RECURSIVE visits AS (
    SELECT guest_id, host_id FROM bookings JOIN rental_properties USING (property_id)
    WHERE guest_id <> host_id
), partners AS (
    SELECT * FROM (SELECT guest_id AS one, host_id AS other FROM visits
        INTERSECT SELECT host_id, guest_id FROM visits)
), reach(user_id, reached) AS (
    SELECT one, one FROM partners
    UNION SELECT user_id, other FROM reach JOIN partners ON reached = one
)
SELECT user_id, min(reached) AS ring_id, count(*) AS ring_size,
    (SELECT count(*) FROM partners WHERE one = user_id) AS partner_count
FROM reach GROUP BY user_id
"""

_TRUST_ITERATIONS = "".join(f""", scores_{iteration + 1} AS MATERIALIZED (
    SELECT user_id, 0.15 / n + 0.85 * (coalesce(received, 0) + (
        SELECT coalesce(sum(score), 0) FROM scores_{iteration}
        WHERE user_id NOT IN (SELECT guest_id FROM votes)
    ) / n) AS score, n
    FROM scores_{iteration} LEFT JOIN (
        SELECT host_id, sum(score / cast_votes) AS received
        FROM votes JOIN scores_{iteration} ON guest_id = user_id GROUP BY host_id
    ) ON host_id = user_id
)""" for iteration in range(20))

HOST_TRUST_SCORES = f"""
WITH votes AS MATERIALIZED (
    SELECT guest_id, host_id, count(*) OVER (PARTITION BY guest_id) AS cast_votes
    FROM reviews JOIN bookings USING (booking_id) JOIN rental_properties USING (property_id)
    WHERE rating IN (4, 5) AND guest_id <> host_id
        AND guest_id IN (SELECT user_id FROM users) AND host_id IN (SELECT user_id FROM users)
), scores_0 AS MATERIALIZED (
    SELECT user_id, 1 / count(*) OVER () AS score, count(*) OVER () AS n FROM users
){_TRUST_ITERATIONS}
SELECT user_id, (SELECT count(*) FROM votes WHERE host_id = user_id) AS votes_received, score
FROM scores_20
"""
