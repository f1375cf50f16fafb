"""Brute-force DuckDB reference queries for the jobs in :mod:`stayledger.plans.calendars`."""

from stayledger.plans.shared_sql import (
    ACTIVE_STAYS,
    ROUNDED_CHANGES,
    VALID_REQUESTS,
    money_sum,
)


def _explode_nights(stays: str) -> str:
    return f"""(
    SELECT *, check_in + CAST(unnest(range(check_out - check_in)) AS INT) AS night FROM {stays}
)"""


_OVERLAP = "a.property_id = b.property_id AND a.check_in < b.check_out AND b.check_in < a.check_out"

_OCCUPIED_NIGHTS = f"""(
    SELECT property_id, night, count(*) AS stays FROM {_explode_nights(ACTIVE_STAYS)} GROUP BY ALL
)"""

DOUBLE_BOOKINGS = f"""
SELECT a.booking_id, a.property_id, count(*) AS overlap_count
FROM {ACTIVE_STAYS} a JOIN {ACTIVE_STAYS} b ON {_OVERLAP} AND a.booking_id <> b.booking_id GROUP BY ALL
"""

MONTHLY_OCCUPANCY = f"""
SELECT property_id, month, CAST(sum(stays) AS BIGINT) AS booked_nights,
    CAST(count(*) AS INT) AS occupied_nights, max(stays) AS peak_stays,
    count(*) / day(last_day(month)) AS occupancy
FROM (SELECT *, CAST(date_trunc('month', night) AS DATE) AS month FROM {_OCCUPIED_NIGHTS})
GROUP BY property_id, month
"""

VACANCY_GAPS = f"""
SELECT property_id, night + 1 AS gap_start,
    lead(night) OVER (PARTITION BY property_id ORDER BY night) AS gap_end,
    CAST(gap_end - gap_start AS INT) AS nights
FROM {_OCCUPIED_NIGHTS} QUALIFY nights > 0
"""

NIGHTLY_CITY_REVENUE = f"""
WITH stays AS (
    SELECT city, check_in, check_out, CAST(total_price * 100 AS BIGINT) AS cents,
        check_out - check_in AS nights
    FROM bookings JOIN rental_properties USING (property_id) WHERE check_in < check_out
)
SELECT city, night, count(*) AS stay_count,
    {money_sum("(cents // nights + if(night + 1 = check_out, cents % nights, 0)) * 0.01")}
        AS revenue
FROM {_explode_nights("stays")} GROUP BY city, night
"""

NIGHTLY_BILLS = """
WITH lines AS (
    SELECT *, CAST(total_price * 100 AS BIGINT) AS cents,
        greatest(check_out - check_in, 1) AS parts,
        CAST(unnest(generate_series(1, greatest(check_out - check_in, 1))) AS INTEGER) AS line
    FROM bookings
)
SELECT booking_id, guest_id, property_id, line,
    if(check_in < check_out, check_in + (line - 1), NULL) AS night,
    CAST((cents // parts + if(line = parts, cents % parts, 0)) * 0.01 AS DECIMAL(10,2)) AS amount
FROM lines
"""

AVAILABLE_PROPERTIES = f"""
SELECT property_id, title, city, CAST(9 * price_per_night AS DECIMAL(20,2)) AS stay_price
FROM rental_properties
WHERE max_guests >= 2 AND property_id NOT IN (
    SELECT property_id FROM {_OCCUPIED_NIGHTS}
    WHERE night BETWEEN DATE '2025-06-01' AND DATE '2025-06-09')
"""

REQUEST_CONFLICTS = f"""
WITH valid AS {VALID_REQUESTS}, conflicts AS (
    SELECT seq, a.property_id, count(b.booking_id) AS conflict_count
    FROM valid a LEFT JOIN {ACTIVE_STAYS} b ON {_OVERLAP} GROUP BY ALL
), free AS (
    SELECT seq, CAST(count(*) FILTER (stays IS NULL) AS INT) AS free_nights
    FROM {_explode_nights("valid")} LEFT JOIN {_OCCUPIED_NIGHTS} USING (property_id, night) GROUP BY seq
)
SELECT * FROM conflicts JOIN free USING (seq)
"""

PRICE_HISTORY = f"""
WITH events AS (
    SELECT property_id, CAST(NULL AS TIMESTAMP) AS valid_from, price_per_night
    FROM rental_properties
    UNION ALL
    SELECT property_id, sent_at, arg_max(price, seq)
    FROM {ROUNDED_CHANGES} JOIN rental_properties USING (property_id)
    WHERE sent_at IS NOT NULL AND price IS NOT NULL GROUP BY ALL
), starts AS (
    SELECT * FROM events QUALIFY price_per_night IS DISTINCT FROM
        lag(price_per_night) OVER (PARTITION BY property_id ORDER BY valid_from NULLS FIRST)
)
SELECT property_id, CAST(row_number() OVER periods AS INT) AS version, price_per_night, valid_from,
    lead(valid_from) OVER periods AS valid_to
FROM starts WINDOW periods AS (PARTITION BY property_id ORDER BY valid_from NULLS FIRST)
"""

QUOTE_REQUESTS = f"""
WITH changes AS (
    SELECT property_id, sent_at, arg_max(price, seq) AS price FROM {ROUNDED_CHANGES}
    WHERE sent_at IS NOT NULL AND price IS NOT NULL GROUP BY ALL
), priced AS (
    SELECT seq, q.property_id, CAST(check_out - check_in AS INT) AS nights,
        coalesce(arg_max(c.price, c.sent_at), any_value(p.price_per_night)) AS price_per_night
    FROM {VALID_REQUESTS} q JOIN rental_properties p USING (property_id)
    LEFT JOIN changes c ON c.property_id = q.property_id AND c.sent_at <= q.sent_at
    GROUP BY ALL
)
SELECT *, CAST(nights * price_per_night AS DECIMAL(20,2)) AS quote FROM priced
"""
