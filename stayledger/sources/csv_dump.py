"""Portable, lossless CSV dump and restore.

The dialect is RFC 4180 in UTF-8: a header, commas, doubled quotes and line breaks inside quotes.
Null is written as an empty field and the empty string as ``""``.
"""

from __future__ import annotations

import json
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayledger.database import Database, Table, spec_from_description
from stayledger.schema import TABLES, TableSpec
from stayledger.session import map_concurrently
from stayledger.sources.files import Files

# Sidecar file that records each table's last id and added columns.
METADATA_FILE = "tables.json"

DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # If unset, the parser defaults to NUL and drops NUL characters next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable, so file size determines task size on restore.
ROWS_PER_FILE = 1_000_000


def dump_table(df: DataFrame, folder: str) -> None:
    writer = df.write.options(**DIALECT, maxRecordsPerFile=ROWS_PER_FILE)
    writer.options(nullValue="", emptyValue='""').csv(folder)


def restore_table(spark: SparkSession, spec: TableSpec, folder: str) -> DataFrame:
    """Read a dumped table. A header mismatch or malformed record fails the job that reads it."""
    # Spark reads any field that equals nullValue as null, quoted or not. With a sentinel that
    # never occurs in the data, only empty, unquoted fields become null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(spec.schema).options(
        **DIALECT, multiLine=True, nullValue=null_sentinel
    )
    strict_reader = reader.options(
        mode="FAILFAST", enforceSchema=False, unescapedQuoteHandling="RAISE_ERROR"
    )
    return strict_reader.csv(folder)


def dump_database(db: Database, dump_dir: str) -> None:
    """Write each table to a new folder named after it, then write the metadata file."""
    spark = db.users.sparkSession

    def dump(table: Table) -> tuple[str, dict]:
        dump_table(
            table.rows.select(table.spec.columns), f"{dump_dir}/{table.spec.name}"
        )
        return table.spec.name, table.description()

    metadata = dict(map_concurrently(spark, dump, db.tables.values()))
    Files(spark, dump_dir).publish_text(METADATA_FILE, json.dumps(metadata, indent=2))


def restore_database(spark: SparkSession, dump_dir: str) -> Database:
    """Read a dump. Without metadata, use the declared columns and the maximum id as ``last_id``."""
    fs = Files(spark, dump_dir)
    metadata = (
        json.loads(fs.read_text(METADATA_FILE)) if fs.exists(METADATA_FILE) else {}
    )

    def restore(spec: TableSpec) -> Table:
        table_metadata = metadata.get(spec.name, {"added_columns": [], "last_id": None})
        spec = spec_from_description(spec, table_metadata)
        read = partial(restore_table, spark, spec, f"{dump_dir}/{spec.name}")
        return Table.open(spec, read, table_metadata["last_id"])

    return Database({spec.name: restore(spec) for spec in TABLES})
