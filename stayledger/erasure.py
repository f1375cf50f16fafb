"""Erase users' personal data (PII) while preserving all rows, ids and metrics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.database import Database, broadcast_if_small
from stayledger.functions.logic import any_of
from stayledger.functions.text import ascii_lower
from stayledger.operators.joins import union_all
from stayledger.schema import PROPERTIES, REVIEWS, SEQ, USERS
from stayledger.session import map_concurrently
from stayledger.sources import inputs
from stayledger.sources.database_folder import DatabaseFolder
from stayledger.sources.scratch import scratch_table
from stayledger.sources.store import Append, Replace, TableStore

ERASURE_LOG_TABLE = "erasure_log"
ERASED_NAME = "Erased user"

_ERASED_USER_COLUMN = "_erased_user"


@dataclass(frozen=True)
class PiiSpec:
    """A table's PII ``columns`` and the join key (``link``) that maps its rows to a user."""

    link: str
    columns: tuple[str, ...]


ACCOUNT_PII = PiiSpec("user_id", ("name", "email", "phone"))
SIGNUP_PII = PiiSpec("email", ACCOUNT_PII.columns)
PROPERTY_PII = PiiSpec("host_id", ("address", "description"))
REVIEW_PII = PiiSpec("booking_id", ("comment",))
REVIEW_EDIT_PII = PiiSpec("review_id", ("comment",))

PII_BY_TABLE = {USERS: ACCOUNT_PII, PROPERTIES: PROPERTY_PII, REVIEWS: REVIEW_PII}
PII_BY_FEED = {
    inputs.USER_SIGNUPS: SIGNUP_PII,
    inputs.PROPERTY_SUBMISSIONS: PROPERTY_PII,
    inputs.REVIEW_SUBMISSIONS: REVIEW_PII,
    inputs.REVIEW_EDITS: REVIEW_EDIT_PII,
}


class IncompleteErasure(RuntimeError):
    """Raised when the staged output still contains PII. Nothing is published."""


class Erasure:
    """Finds and redacts the rows linked to the existing users listed in ``requests``."""

    def __init__(self, db: Database, requests: DataFrame):
        targets = db.users.join(
            requests.select("user_id").distinct(), "user_id", "left_semi"
        )
        users = _broadcast_owners_if_small(targets.select("user_id", "user_id"))
        emails = targets.groupBy(_user_join_key(SIGNUP_PII)).agg(F.min("user_id"))
        bookings = db.bookings.join(users, F.col("guest_id") == F.col("_link"))
        bookings = _broadcast_owners_if_small(
            bookings.select("booking_id", _ERASED_USER_COLUMN)
        )
        reviews = db.reviews.join(bookings, F.col("booking_id") == F.col("_link"))
        self._owners = {
            ACCOUNT_PII.link: users,
            PROPERTY_PII.link: users,
            SIGNUP_PII.link: _broadcast_owners_if_small(emails),
            REVIEW_PII.link: bookings,
            REVIEW_EDIT_PII.link: _broadcast_owners_if_small(
                reviews.select("review_id", _ERASED_USER_COLUMN)
            ),
        }
        self._email = _unique_placeholder_email(db.users)

    def cleared(self, df: DataFrame, pii: PiiSpec) -> DataFrame:
        """Return all rows, with the PII of erased users redacted."""
        is_erased = F.col(_ERASED_USER_COLUMN).isNotNull()
        masks = self._blanks(pii).items()
        redacted = {
            name: F.when(is_erased, mask).otherwise(F.col(name)) for name, mask in masks
        }
        return (
            self._with_owner(df, pii, "left").withColumns(redacted).select(df.columns)
        )

    def reached(self, df: DataFrame, pii: PiiSpec, name: str, key: str) -> DataFrame:
        """Build audit log entries for the affected rows, recording only ids and counts."""
        non_null_count = sum(
            F.col(column).isNotNull().cast("int") for column in pii.columns
        )
        entries = self._with_owner(df, pii, "inner").select(
            F.lit(name), key, _ERASED_USER_COLUMN, non_null_count
        )
        return entries.toDF("table_name", "row_id", "user_id", "values_removed")

    def leftovers(self, df: DataFrame, pii: PiiSpec) -> DataFrame:
        """Return the rows of erased users that still contain PII."""
        masks = self._blanks(pii).items()
        has_pii = any_of(~F.col(name).eqNullSafe(mask) for name, mask in masks)
        return self._with_owner(df, pii, "left_semi").where(has_pii)

    def _with_owner(self, df: DataFrame, pii: PiiSpec, how: str) -> DataFrame:
        return df.join(
            self._owners[pii.link], _user_join_key(pii) == F.col("_link"), how
        )

    def _blanks(self, pii: PiiSpec) -> dict[str, Column]:
        """Return the replacement value for each PII column.

        Accounts require a name and a unique email, so those get placeholders instead of null.
        """
        is_account = pii.link == ACCOUNT_PII.link
        placeholders = {"name": ERASED_NAME, "email": self._email} if is_account else {}
        return {
            name: F.lit(placeholders.get(name)).cast("string") for name in pii.columns
        }


def erase_users(
    folder: DatabaseFolder, requests: DataFrame, feeds: Mapping[inputs.Feed, DataFrame]
) -> None:
    """Atomically erase the PII of the users whose ``user_id`` is in ``requests``.

    A single commit contains the redacted tables, the redacted ``feeds`` (as ``feeds/<name>``,
    duplicates included), the redacted receipt and quarantine tables, and the new log entries. It is
    published only after the staged files have been checked for residual PII. Messages stored by an
    earlier run are not ingested again, so erased data is never reintroduced.
    """
    db = folder.load()
    erasure = Erasure(db, requests)
    side_tables = {
        name: (folder.read(name), pii)
        for name, pii in _find_pii_side_tables(folder).items()
    }
    log_dfs = [
        erasure.reached(db[s].rows, pii, s.name, s.key)
        for s, pii in PII_BY_TABLE.items()
    ]
    for feed, df in feeds.items():
        name, pii = f"feeds/{feed.name}", PII_BY_FEED[feed]
        for existing_df in folder.read_existing(name):
            df = existing_df.unionByName(df.join(existing_df, SEQ, "left_anti"))
        side_tables[name] = df, pii
        log_dfs.append(erasure.reached(df, pii, feed.name, SEQ).distinct())

    entries = union_all(log_dfs)
    for existing_log in folder.read_existing(ERASURE_LOG_TABLE):
        entries = entries.join(existing_log, ["table_name", "row_id"], "left_anti")
    tables = [
        db[s].with_rows(erasure.cleared(db[s].rows, pii))
        for s, pii in PII_BY_TABLE.items()
    ]
    writes = {
        name: Replace(erasure.cleared(df, pii))
        for name, (df, pii) in side_tables.items()
    }
    pii_specs = {spec.name: pii for spec, pii in PII_BY_TABLE.items()}
    pii_specs.update({name: pii for name, (_, pii) in side_tables.items()})

    def verify_erasure(staged: TableStore) -> None:
        def is_redacted(name: str) -> bool:
            return erasure.leftovers(staged.read(name), pii_specs[name]).isEmpty()

        results = zip(
            pii_specs,
            map_concurrently(folder.spark, is_redacted, pii_specs),
            strict=True,
        )
        if failed_tables := [name for name, passed in results if not passed]:
            raise IncompleteErasure(f"personal values are left in {failed_tables}")

    folder.save(
        db.with_tables(*tables),
        {**writes, ERASURE_LOG_TABLE: Append(entries)},
        check=verify_erasure,
    )


def _find_pii_side_tables(folder: DatabaseFolder) -> dict[str, PiiSpec]:
    """Find the receipt, quarantine and streaming tables with PII columns and a user join key."""
    pii_specs = {}
    for name in set(folder.table_names) - {spec.name for spec in PII_BY_TABLE}:
        columns = folder.read(name).columns
        for pii in (ACCOUNT_PII, SIGNUP_PII, PROPERTY_PII, REVIEW_PII, REVIEW_EDIT_PII):
            pii_columns = tuple(column for column in pii.columns if column in columns)
            if pii_columns and pii.link in columns:
                pii_specs.setdefault(name, replace(pii, columns=pii_columns))
    return pii_specs


def _user_join_key(pii: PiiSpec) -> Column:
    """Return the join key. Emails are hashed so that no scratch table stores them in plain text."""
    key = F.col(pii.link)
    return F.sha2(ascii_lower(F.trim(key)), 256) if pii.link == SIGNUP_PII.link else key


def _broadcast_owners_if_small(owners: DataFrame) -> DataFrame:
    """Materialise a lookup of erased users by key. Broadcast it if small to avoid a shuffle."""
    lookup = scratch_table(owners.toDF("_link", _ERASED_USER_COLUMN))
    return broadcast_if_small(lookup, lookup.count())


def _unique_placeholder_email(users: DataFrame) -> Column:
    """Build a placeholder email from the user id, in a domain with no conflicting addresses."""
    for attempt in count():
        domain = f"@erased{attempt or ''}.invalid"
        email = F.concat(F.lit("user"), F.col("user_id").cast("string"), F.lit(domain))
        if users.where(
            F.col("email").endswith(domain) & (F.col("email") != email)
        ).isEmpty():
            return email
