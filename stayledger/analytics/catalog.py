"""Register the database's tables, views and lookup functions in the Spark session catalog.

Each registration is bound to one database snapshot. To keep them current, pass these functions to
:meth:`DatabaseFolder.watch`, which calls them again after every change.
"""

from __future__ import annotations

from stayledger.analytics.billing import register_nightly_bill
from stayledger.analytics.lookups import rounded_ratings
from stayledger.analytics.reports import VIEWS
from stayledger.database import Database

# Spark rewrites these subqueries as joins. Null-safe equality lets it split skewed join keys
# (see ``lookup``) and does not affect the results, since stored ids are never null.
FUNCTIONS = (
    """
    is_user_active(id BIGINT) RETURNS BOOLEAN
    RETURN coalesce((SELECT bool_or(true) FROM bookings WHERE guest_id <=> id), false)
    """,
    """
    get_avg_rating(id BIGINT) RETURNS DECIMAL(3,2)
    RETURN (SELECT max(avg_rating) FROM rounded_ratings WHERE property_id <=> id)
    """,
)


def register_views(db: Database) -> None:
    """Register the four tables and three views as temp views, plus a ``properties`` alias."""
    for name, table in db.tables.items():
        table.rows.createOrReplaceTempView(name)
    db.properties.createOrReplaceTempView("properties")
    for view in VIEWS:
        view(db).createOrReplaceTempView(view.__name__)


def register_functions(db: Database) -> None:
    """Register ``is_user_active``, ``get_avg_rating`` and ``nightly_bill`` as SQL functions."""
    register_nightly_bill(db.bookings.sparkSession)
    db.bookings.createOrReplaceTempView("bookings")
    rounded_ratings(db).createOrReplaceTempView("rounded_ratings")
    for definition in FUNCTIONS:
        db.bookings.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}"
        )
