"""Result types and error handling for database writes."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, Row

from stayledger.database import Database

# Name of the rejection reason column, which is null for valid rows.
REASON = "reason"


class Mode(str, Enum):
    """How a write handles invalid rows."""

    STRICT = "strict"
    """The write is atomic: an invalid row raises :class:`ConstraintViolation` and aborts it."""
    QUARANTINE = "quarantine"
    """Rows are handled individually: invalid rows are quarantined and valid rows are written."""

    def __str__(self) -> str:
        return self.value


class ConstraintViolation(Exception):
    """Raised when a write is rejected. ``row`` is the first row that violates a constraint."""

    def __init__(self, table: str, reason: str, row: Row):
        super().__init__(f"{table}: {reason} at {row.__fields__[0]} {row[0]}")
        self.table = table
        self.reason = reason
        self.row = row


@dataclass(frozen=True)
class WriteResult:
    """The database after a write, the accepted rows, and the rejected rows with their reasons."""

    db: Database
    accepted: DataFrame
    rejected: DataFrame


def raise_if_strict(mode: Mode, table: str, rejected: DataFrame, order_by: str) -> None:
    """In strict mode, raise for the first rejected row when sorted by ``order_by``."""
    if Mode(mode) is Mode.QUARANTINE:
        return
    other_cols = [name for name in rejected.columns if name != order_by]
    first_violation = rejected.select(order_by, *other_cols).orderBy(order_by).first()
    if first_violation is not None:
        raise ConstraintViolation(table, first_violation[REASON], first_violation)
