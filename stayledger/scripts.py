"""Run statements against a database folder, one commit each, so that none is applied twice."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stayledger.database import Table
from stayledger.operators.statements import (
    APPLIED,
    TRUNCATE,
    Statement,
    execute,
    static_rejection_reason,
)
from stayledger.schema import BOOKINGS, MONEY_TOTAL, PROPERTIES, get_table_spec
from stayledger.session import map_concurrently
from stayledger.sources.database_folder import DatabaseFolder, quarantined
from stayledger.sources.inputs import create_literal_df
from stayledger.sources.store import Append

_PRICES = {PROPERTIES.name: "price_per_night", BOOKINGS.name: "total_price"}
_LOG_COLUMNS = {
    "step": "int",
    "table_name": "string",
    "outcome": "string",
    "matched": "long",
    "row_count": "long",
    "last_id": "long",
    "price_sum": MONEY_TOTAL,
}


class Script:
    """A resumable sequence of statements whose progress is tracked in a database folder.

    A script is identified by ``name``, or by a content hash if unnamed. A rerun resumes after the
    last committed step. The pending steps of a named script may be edited, and using a new name
    runs the same statements again from the start.
    """

    def __init__(
        self,
        folder: DatabaseFolder,
        statements: Sequence[Statement],
        name: str | None = None,
    ):
        if not statements:
            raise ValueError("a script needs at least one statement")
        if name and not re.fullmatch(r"[\w-]+", name):
            raise ValueError(
                f"name the script with letters, digits, _ and - only, not {name!r}"
            )
        self._folder = folder
        self._statements = statements
        self._stage = f"scripts/{name or _hash_statements(*statements)}"
        self._measured: dict[tuple[str, ...], Row] = {}

    def run(self) -> DataFrame:
        """Run the pending steps and return the metrics of every table after each step.

        A rejected step changes nothing, and later steps still run. Malformed SQL in any step
        raises before the first step runs.
        """
        committed_hashes = [step["digest"] for step in self._steps()]
        if committed_hashes != [
            _hash_statements(statement)
            for statement in self._statements[: len(committed_hashes)]
        ]:
            raise ValueError(
                f"{self._stage} has run other statements; give these another name"
            )
        pending = self._statements[len(committed_hashes) :]
        db = self._folder.load()
        for statement in pending:
            static_rejection_reason(db, statement)

        self._log_last_step()
        for statement in pending:
            self._commit(statement)
            self._log_last_step()
        return self._folder.receipts(self._stage)

    def quarantine(self, table_name: str) -> DataFrame:
        """Return a table's original rows that caused a rejection, with ``step`` and ``reason``."""
        return self._folder.quarantine(f"{self._stage}/{table_name}")

    def _steps(self) -> list[dict]:
        return self._folder.note(self._stage, [])

    def _commit(self, statement: Statement) -> None:
        result = execute(self._folder.load(), statement)
        step = {
            "digest": _hash_statements(statement),
            "outcome": result.outcome,
            "matched": result.matched,
        }
        steps, writes = [*self._steps(), step], {}
        if result.offending is not None:
            violations_df = result.offending.withColumn("step", F.lit(len(steps)))
            writes = quarantined(f"{self._stage}/{statement.target}", violations_df)
        if statement.action == TRUNCATE and result.outcome == APPLIED:
            truncated_specs = [get_table_spec(name) for name in result.matched]
            self._folder.save_truncation(
                result.db, truncated_specs, {self._stage: steps}
            )
        else:
            self._folder.save(result.db, writes, {self._stage: steps})

    def _log_last_step(self) -> None:
        """Log table metrics for the last committed step, unless they are already logged."""
        steps = self._steps()
        log_table = f"receipts/{self._stage}"
        if self._folder.write_count(log_table) == len(steps):
            return
        spark = self._folder.spark
        tables = self._folder.load().tables
        rows = [
            {
                "step": len(steps),
                "table_name": name,
                "outcome": steps[-1]["outcome"],
                "matched": steps[-1]["matched"].get(name, 0),
                "last_id": tables[name].last_id,
                **metrics.asDict(),
            }
            for name, metrics in zip(
                tables, map_concurrently(spark, self._measure, tables.values())
            )
        ]
        metrics_df = create_literal_df(spark, rows).select(
            [F.col(name).cast(dtype) for name, dtype in _LOG_COLUMNS.items()]
        )
        self._folder.commit({log_table: Append(metrics_df.coalesce(1))})

    def _measure(self, table: Table) -> Row:
        """Return the row count and price sum, cached until a step writes to the table."""
        name = table.spec.name
        cache_key = (name, *self._folder.parts(name))
        if cache_key not in self._measured:
            price_sum = F.sum(_PRICES[name]) if name in _PRICES else F.lit(None)
            metrics_df = table.rows.agg(
                F.count("*").alias("row_count"), price_sum.alias("price_sum")
            )
            self._measured[cache_key] = metrics_df.first()
        return self._measured[cache_key]


def _hash_statements(*statements: Statement) -> str:
    content = json.dumps(
        [asdict(statement) for statement in statements], sort_keys=True
    )
    return hashlib.sha256(content.encode()).hexdigest()[:16]
