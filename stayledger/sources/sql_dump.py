r"""Read and write plain-text SQL dumps with table rows between ``COPY`` and ``\.`` lines.

A dump is a file or folder of any size. An initial scan finds the section markers. Each table is
then read from its own byte ranges, with parallelism proportional to their size. Dumps that are
compressed or accessible only to Spark's built-in readers are first staged in a scratch table.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stayledger import reasons
from stayledger.database import Database, Table
from stayledger.functions.conversions import parse_exactly
from stayledger.functions.copy_text import NULL, format_copy_line, unescape_field
from stayledger.functions.logic import any_of, first_matching_label
from stayledger.operators.joins import union_all
from stayledger.operators.results import REASON
from stayledger.schema import (
    BOOKING_COUNT,
    ID,
    SQL_NAMES,
    TABLES,
    TEXT,
    Field,
    TableSpec,
)
from stayledger.session import map_concurrently
from stayledger.sources.database_folder import DatabaseFolder, quarantined
from stayledger.sources.files import Files
from stayledger.sources.line_ranges import (
    SPLIT_BYTES,
    ByteRange,
    can_read_ranges,
    read_lines,
)
from stayledger.sources.scratch import scratch_table
from stayledger.sources.unpacked_lines import DecompressedLines

STAGE = "sql_dump"
COPY_TERMINATOR = "\\."

_IDENTIFIER_PATTERN = r'(?:"(?:[^"]|"")+"|[^\s".,()]+)'
_COPY_HEADER_PATTERN = re.compile(
    rf"COPY (?:(?P<schema>{_IDENTIFIER_PATTERN})\.)?(?P<table>{_IDENTIFIER_PATTERN}) *(?:\((?P<columns>.*)\))? FROM stdin;"
)
_SETVAL_PATTERN = re.compile(
    r"SELECT pg_catalog\.setval\('public\.(?P<name>\w+)', (?P<value>\d+), (?P<used>true|false)\);"
)
# Only matching lines are collected to the driver. Data rows contain tabs, so they never match.
_MARKER_PATTERN = r"^(\xEF\xBB\xBF)?(\\\.|(COPY |SELECT pg_catalog\.setval)[^\t]*)$"


class MalformedDumpError(ValueError):
    """Raised when a dump's sections cannot be parsed, making all of its rows unreliable."""


@dataclass(frozen=True)
class Section:
    """A table's COPY section. Empty ``columns`` means the table's declared columns."""

    table: str
    columns: tuple[str, ...]
    rows: ByteRange


@dataclass(frozen=True)
class Dump:
    """A SQL dump's COPY sections and the last value of each ID sequence."""

    spark: SparkSession
    sections: Sequence[Section]
    sequences: Mapping[str, int]
    lines_in: Callable[[Sequence[ByteRange]], DataFrame]

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
    ) -> Dump:
        """Index the sections, raising if one is unterminated at the next header or end of file."""
        file_sizes = Files(spark, path).sizes()
        if can_read_ranges(list(file_sizes)):
            read_ranges = partial(read_lines, spark, split_bytes=split_bytes)
            file_ranges = [
                ByteRange(file, 0, size) for file, size in file_sizes.items()
            ]
            markers_df = read_ranges(file_ranges, matching=_MARKER_PATTERN)
        else:
            decompressed = DecompressedLines(spark, list(file_sizes))
            read_ranges = decompressed.read
            markers_df = decompressed.matching(_MARKER_PATTERN)
        markers = sorted(markers_df.collect())
        markers_by_file = groupby(markers, key=lambda marker: marker.file)
        sections = [
            section
            for _, group in markers_by_file
            for section in _parse_sections(group)
        ]
        if not sections:
            raise MalformedDumpError(f"{path} has no COPY section")
        setval_matches = filter(
            None,
            (_SETVAL_PATTERN.fullmatch(_decode_marker(marker)) for marker in markers),
        )
        sequences = {
            m["name"]: int(m["value"]) - (m["used"] == "false") for m in setval_matches
        }
        return cls(spark, sections, sequences, read_ranges)

    def spec_of(self, spec: TableSpec) -> TableSpec:
        """Return ``spec`` extended with any columns found only in the dump."""
        for columns in self._layouts(spec):
            for name in columns:
                if name not in spec.columns:
                    is_counter = name == BOOKING_COUNT.name
                    spec = spec.with_field(
                        BOOKING_COUNT if is_counter else Field(name, TEXT)
                    )
        return spec

    def read(self, spec: TableSpec) -> DataFrame:
        """Parse each table line into a typed ``row``, or ``raw_text`` and ``reason`` if malformed.

        Columns missing from a section are null. Sections of other tables are never read.
        """
        full_spec = self.spec_of(spec)
        layouts = self._layouts(spec) or {tuple(spec.columns): []}
        return union_all(
            _parse_lines(self.lines_in(ranges), full_spec, columns)
            for columns, ranges in layouts.items()
        )

    def _layouts(self, spec: TableSpec) -> dict[tuple[str, ...], list[ByteRange]]:
        layouts = defaultdict(list)
        for section in self.sections:
            if section.table in (
                f"public.{spec.name}",
                f"public.{SQL_NAMES[spec.name]}",
            ):
                layouts[section.columns or tuple(spec.columns)].append(section.rows)
        return layouts


def restore_dump(dump: Dump, folder: DatabaseFolder) -> None:
    """Atomically commit the four tables, their last IDs and the quarantined malformed lines.

    Values are stored as is, and foreign keys are not enforced. A null in a required column or a
    duplicate ID raises and leaves the folder empty. Each table's last ID is the greater of its
    maximum restored ID and the dump's sequence value.
    """
    parsed_dfs = map_concurrently(
        dump.spark, scratch_table, [dump.read(spec) for spec in TABLES]
    )
    tables, malformed_dfs = {}, []
    for spec, parsed_df in zip(TABLES, parsed_dfs, strict=True):
        valid_df = parsed_df.where(F.col(REASON).isNull()).select("row.*")
        last_id = dump.sequences.get(_sequence_name(spec), 0)
        tables[spec.name] = Table.open(
            dump.spec_of(spec), lambda df=valid_df: df, last_id
        )
        malformed_dfs.append(parsed_df.where(F.col(REASON).isNotNull()).drop("row"))
    folder.create_tables(
        Database(tables), also=quarantined(STAGE, union_all(malformed_dfs))
    )


def write_dump(db: Database, dump_dir: str, compression: str = "none") -> None:
    """Write SQL files that can be run in filename order: parent tables first, sequences last.

    ``compression`` is any codec supported by Spark's text sink, such as gzip or bzip2.
    """
    filesystem = Files(db.users.sparkSession, dump_dir)

    def dump_table(spec: TableSpec) -> str:
        table = db[spec]
        lines_df = table.rows.select(format_copy_line(map(F.col, table.spec.columns)))
        folder = filesystem.location(f"{TABLES.index(spec)}-{spec.name}")
        write_sections(lines_df, table.spec, folder, compression)
        setval_args = f"{table.last_id}, true" if table.last_id > 0 else "1, false"
        return f"SELECT pg_catalog.setval('public.{_sequence_name(spec)}', {setval_args});\n"

    setval_statements = map_concurrently(db.users.sparkSession, dump_table, TABLES)
    filesystem.publish_text("sequences.sql", "".join(setval_statements))


def write_sections(
    lines_df: DataFrame, spec: TableSpec, folder: str, compression: str = "none"
) -> None:
    """Write a column of lines to a new folder, with one complete COPY section per file."""
    copy_header = (
        f"COPY public.{SQL_NAMES[spec.name]} ({', '.join(spec.columns)}) FROM stdin;"
    )
    header, footer = (
        pa.record_batch({"line": [marker]}) for marker in (copy_header, COPY_TERMINATOR)
    )

    def add_copy_markers(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        yield header
        yield from (batch.cast(header.schema) for batch in batches)
        yield footer

    sections_df = lines_df.toDF("line").mapInArrow(add_copy_markers, "line string")
    sections_df.write.option("maxRecordsPerFile", 0).text(folder, compression)


def _sequence_name(spec: TableSpec) -> str:
    return f"{SQL_NAMES[spec.name]}_{spec.key}_seq"


def _decode_marker(marker: Row) -> str:
    return marker.line.decode("utf-8-sig", errors="replace")


def _parse_identifier(written: str) -> str:
    return (
        written[1:-1].replace('""', '"') if written.startswith('"') else written.lower()
    )


def _parse_sections(markers: Iterable[Row]) -> list[Section]:
    """Build one file's sections by pairing COPY headers with their terminators."""
    sections, header = [], None
    for marker in markers:
        text = _decode_marker(marker)
        if _COPY_HEADER_PATTERN.fullmatch(text):
            if header:
                break
            header = marker
        elif text == COPY_TERMINATOR and header:
            sections.append(_parse_section(header, end=marker.offset))
            header = None
        elif text == COPY_TERMINATOR:
            raise MalformedDumpError(
                f"{marker.file} closes a section at byte {marker.offset} that never opens"
            )
    if header:
        raise MalformedDumpError(
            f"{header.file} has an unclosed section at byte {header.offset}"
        )
    return sections


def _parse_section(header: Row, end: int) -> Section:
    match = _COPY_HEADER_PATTERN.fullmatch(_decode_marker(header))
    table = f"{_parse_identifier(match['schema'] or 'public')}.{_parse_identifier(match['table'])}"
    columns = tuple(
        map(_parse_identifier, re.findall(_IDENTIFIER_PATTERN, match["columns"] or ""))
    )
    if len(set(columns)) < len(columns):
        raise MalformedDumpError(
            f"{header.file} names a column twice at byte {header.offset}"
        )
    return Section(table, columns, ByteRange(header.file, header.offset + 1, end))


def _parse_lines(
    lines_df: DataFrame, spec: TableSpec, columns: Sequence[str]
) -> DataFrame:
    text = F.col("line").cast("string")
    fields_df = lines_df.withColumn("fields", F.split(F.try_validate_utf8(text), "\t"))
    raw_fields = {name: F.get("fields", index) for index, name in enumerate(columns)}

    def parse_field(field: Field) -> Column:
        raw = raw_fields.get(field.name, F.lit(NULL))
        typed = (
            unescape_field(raw)
            if field.dtype == TEXT
            else parse_exactly(raw, field.dtype)
        )
        return F.when(raw != NULL, typed).alias(field.name)

    row = F.col("row")
    reason = first_matching_label(
        {
            reasons.INVALID_ENCODING: F.col("fields").isNull(),
            reasons.WRONG_FIELD_COUNT: F.size("fields") != len(columns),
            reasons.INVALID_VALUE: any_of(
                (raw != NULL) & row[name].isNull() for name, raw in raw_fields.items()
            ),
        }
    )
    typed_df = fields_df.withColumn("row", F.struct(*map(parse_field, spec.fields)))
    return typed_df.withColumn(REASON, reason).select(
        F.lit(SQL_NAMES[spec.name]).alias("table_name"),
        row[spec.key].cast(ID).alias("row_id"),
        *("file", "offset", REASON),
        F.when(F.col(REASON).isNull(), row).alias("row"),
        F.when(F.col(REASON).isNotNull(), F.make_valid_utf8(text)).alias("raw_text"),
    )
