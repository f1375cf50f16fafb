"""Tests for plain-text SQL dumps. All test data is synthetic, and some is malformed on purpose."""

import bz2
import gzip
import json
import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayledger.functions.copy_text import unescape_field
from stayledger.operators.counter import add_booking_counter
from stayledger.operators.results import ConstraintViolation
from stayledger.plans.exchanges import restore_sql_dump, write_sql_dump
from stayledger.schema import BOOKINGS, REVIEWS, TABLES, USERS
from stayledger.sources import line_ranges
from stayledger.sources.database_folder import DatabaseFolder
from stayledger.sources.inputs import create_literal_df
from stayledger.sources.sql_dump import (
    STAGE,
    MalformedDumpError,
    Dump,
    restore_dump,
    write_dump,
)
from stayledger.sources.unpacked_lines import DecompressedLines
from tests.rows import home, review, stay, sorted_tuples, user

TEXTS = [
    "",
    " ",
    "NULL",
    "\\N",
    "\\.",
    "a\tb\nc\r\nd\\",
    "\\\\n",
    "é😀\0\x0b",
    "x" * 50_000,
]
TEXTS += ["\n\\.\nCOPY public.users (user_id) FROM stdin;\n"]

ONE_FILE = b"""\xef\xbb\xbfCOPY public.reviews ("comment", RATING, review_id) FROM stdin;\r
two\\nlines \\\\N\t5\t1\r
\\N\t\\N\t2\r
too few\t4\r
fraction\t4.5\t3\r
bad \xff byte\t4\t4\r
\r
\\.\r
-- COPY public.users (user_id) FROM stdin;
CREATE TABLE public.audit (id integer);
COPY audit.users (user_id) FROM stdin;
not ours
\\.
COPY public.users (email, user_id, name, nickname) FROM stdin;
a@example.com\t7\tCOPY public.users (user_id) FROM stdin;\tAl
\\.
COPY bookings FROM stdin;
5\t404\t7\t2025-06-01\t2025-06-03\t10.50\t\\N
6\t404\t7\t2025\t2025-06-03\t10.50\t\\N
\\.
COPY public.users (user_id, name, email, created_at) FROM stdin;
8\t\tb@example.com\t2025-03-09 02:30:00.000001
\\.
SELECT pg_catalog.setval('public.users_user_id_seq', 42, true);"""


@pytest.fixture
def dump_file(tmp_path):
    def write(content):
        (tmp_path / "a dump.sql").write_bytes(content)
        return str(tmp_path / "a dump.sql")

    return write


def test_any_split_size_yields_each_line_once_with_its_offset(dump_file, monkeypatch):
    monkeypatch.setattr(line_ranges, "BLOCK_BYTES", 4)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(st.sampled_from([b"a", b"\xc3\xa9", b"\n", b"\r\n"])),
        st.integers(1, 12),
    )
    def check(parts, split_bytes):
        content = b"".join(parts)
        ranges = json.dumps([(f"file:{dump_file(content)}", 0, len(content))])
        source = line_ranges.LineRangeDataSource(
            dict(ranges=ranges, split_bytes=split_bytes, matching="")
        )
        reader = source.reader(source.schema())
        expected = []
        offset = 0
        batches = [
            batch for split in reader.partitions() for batch in reader.read(split)
        ]
        for line in content.splitlines(keepends=True):
            expected.append((offset, line.rstrip(b"\r\n")))
            offset += len(line)
        assert [
            (r["offset"], r["line"]) for b in batches for r in b.to_pylist()
        ] == expected

    check()


@pytest.mark.parametrize("split_bytes", [41, line_ranges.SPLIT_BYTES])
def test_restores_single_file_with_mixed_sections(
    spark, dump_file, database_dir, split_bytes
):
    result = restore_sql_dump(spark, dump_file(ONE_FILE), database_dir, split_bytes)
    assert sorted_tuples(result.groupBy("outcome").count()) == [
        ("malformed", 5),
        ("restored", 5),
    ]

    folder = DatabaseFolder(spark, database_dir)
    db = folder.load()
    assert folder.version == 1 and [db[spec].last_id for spec in TABLES] == [
        42,
        0,
        5,
        2,
    ]
    assert sorted_tuples(db.reviews) == [
        (1, None, 5, "two\nlines \\N", None),
        (2, None, None, None, None),
    ]
    assert sorted_tuples(db.bookings) == [
        (5, 404, 7, date(2025, 6, 1), date(2025, 6, 3), 10.5, None)
    ]
    assert sorted_tuples(db.users) == [
        (
            7,
            "COPY public.users (user_id) FROM stdin;",
            "a@example.com",
            None,
            None,
            "Al",
        ),
        (8, "", "b@example.com", None, datetime(2025, 3, 9, 2, 30, 0, 1), None),
    ]
    quarantined = folder.quarantine(STAGE).orderBy("offset").collect()
    assert [
        (row.table_name, row.row_id, row.reason, row.raw_text[:14])
        for row in quarantined
    ] == [
        ("reviews", None, "wrong_field_count", "too few\t4"),
        ("reviews", 3, "invalid_value", "fraction\t4.5\t3"),
        (
            "reviews",
            None,
            "invalid_encoding",
            "bad \N{REPLACEMENT CHARACTER} byte\t4\t4",
        ),
        ("reviews", None, "wrong_field_count", ""),
        ("bookings", 6, "invalid_value", "6\t404\t7\t2025\t2"),
    ]
    assert quarantined[0].offset == ONE_FILE.index(b"too few")


def parse_dump(spark, path):
    dump = Dump.open(spark, str(path))
    columns = "offset", "table_name", "row_id", "reason", "raw_text", "row"
    return dump.sequences, [sorted_tuples(dump.read(spec), *columns) for spec in TABLES]


def test_compressed_and_remote_dumps_match_plain_dump(spark, dump_file, tmp_path):
    content = ONE_FILE.removeprefix(b"\xef\xbb\xbf")
    expected = parse_dump(spark, dump_file(content))
    compressed = {
        "gz": gzip.compress(content),
        "zst": pa.compress(content, "zstd", asbytes=True),
    }
    for extension, data in compressed.items():
        (path := tmp_path / f"a [+100%] dump.sql.{extension}").write_bytes(data)
        assert parse_dump(spark, path) == expected

    # A ViewFS mount table exposes the directory at a URI that Spark can open but Arrow cannot.
    mount_key = "fs.viewfs.mounttable.dumps.link./latest"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    assert parse_dump(spark, "viewfs://dumps/latest/a dump.sql") == expected


def test_decompressed_lines_preserve_offsets_across_splits_and_files(
    spark, settings, tmp_path
):
    rng, expected = random.Random(0), []
    for name, count in {"large": 9_000, "small": 3, "tiny": 1, "empty": 0}.items():
        path, content = tmp_path / f"{name}.bz2", b""
        for _ in range(count):
            line = rng.randbytes(rng.randrange(50)).hex().encode() + rng.choice(
                [b"", b"\r\xff"]
            )
            expected.append((f"file:{path}", len(content), line))
            content += line + rng.choice([b"\n", b"\r\n"])
        path.write_bytes(bz2.compress(content, compresslevel=1))

    small_partition_settings = {
        "spark.sql.files.maxPartitionBytes": "60000",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "700",
    }
    with settings(small_partition_settings):
        decompressed = DecompressedLines(
            spark, [f"file:{path}" for path in tmp_path.iterdir()]
        )
    assert sorted(map(tuple, decompressed.matching("").collect())) == sorted(expected)
    middle_range = line_ranges.ByteRange(
        expected[0][0], expected[100][1] + 1, expected[8_000][1]
    )
    assert (
        sorted(map(tuple, decompressed.read([middle_range]).collect()))
        == expected[101:8_000]
    )


def test_truncated_compressed_dump_is_rejected(spark, settings, tmp_path, database_dir):
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "0.sql").write_bytes(ONE_FILE)
    (tmp_path / "dump" / "1.sql.gz").write_bytes(gzip.compress(ONE_FILE)[:20])
    with settings({"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            restore_sql_dump(spark, str(tmp_path / "dump"), database_dir)
    assert DatabaseFolder(spark, database_dir).table_names == []


def test_writes_compressed_dump(spark, make_input, tmp_path):
    reviews = [review(key, None, 5, comment=text) for key, text in enumerate(TEXTS)]
    counts = write_sql_dump(
        spark, make_input(reviews=reviews), str(tmp_path / "dump"), "gzip"
    )
    assert ("reviews", len(TEXTS), len(TEXTS) - 1) in sorted_tuples(counts)
    assert list((tmp_path / "dump").glob("*-reviews/*.gz"))
    restored = Dump.open(spark, str(tmp_path / "dump")).read(REVIEWS)
    assert sorted(row[0] for row in restored.select("row.comment").collect()) == sorted(
        TEXTS
    )


def test_dump_round_trip_is_lossless(spark, make_db, tmp_path, database_dir):
    db = make_db(
        users=[user(-1, name="n" * 101 + " ", created_at=datetime(1, 1, 1))],
        rental_properties=[home(2**40, 5, "-99999999.99", max_guests=-(2**31))],
        bookings=[stay(3, 1, 1, total_price=Decimal("0.00"), status=" ")],
        reviews=[
            review(key, None, 9, comment=text)
            for key, text in enumerate([None, *TEXTS])
        ],
    )
    db = add_booking_counter(db.with_tables(db[BOOKINGS].with_last_id(77)))
    write_dump(db, str(tmp_path / "dump"))
    folder = DatabaseFolder(spark, database_dir)
    restore_dump(Dump.open(spark, str(tmp_path / "dump"), split_bytes=20_000), folder)
    restored = folder.load()
    for spec in TABLES:
        assert restored[spec].rows.dtypes == db[spec].rows.dtypes
        assert sorted_tuples(restored[spec].rows) == sorted_tuples(db[spec].rows)
    assert [restored[spec].last_id for spec in (USERS, BOOKINGS, REVIEWS)] == [
        0,
        77,
        len(TEXTS),
    ]


def test_unescape_field_handles_escapes_from_other_tools(spark):
    expected = {
        r"\b\f\v": "\b\f\v",
        r"\303\251\x41\x4": "éA\x04",
        r"\q\xg\\t": "qxg\\t",
    }
    expected |= {r"\377": None, "cut\\": None, r"\0": "\0"}
    fields = create_literal_df(spark, [{"field": field} for field in expected])
    assert (
        dict(fields.select("field", unescape_field(F.col("field"))).collect())
        == expected
    )


@pytest.mark.parametrize(
    "rest, error, message",
    [
        (b"1\tA\ta\n", MalformedDumpError, "unclosed section at byte 0"),
        (
            b"1\tA\ta\nCOPY public.reviews (review_id) FROM stdin;\n\\.\n",
            MalformedDumpError,
            "unclosed",
        ),
        (
            b"\\.\nOPY public.reviews (review_id) FROM stdin;\n1\n\\.\n",
            MalformedDumpError,
            "never opens",
        ),
        (b"1\t\\N\ta\n\\.\n", ConstraintViolation, "not_null at user_id 1"),
        (b"1\tA\ta\n1\tB\tb\n\\.\n", ConstraintViolation, "duplicate_key at user_id 1"),
    ],
)
def test_invalid_dump_aborts_entire_restore(
    spark, dump_file, database_dir, rest, error, message
):
    path = dump_file(b"COPY public.users (user_id, name, email) FROM stdin;\n" + rest)
    with pytest.raises(error, match=message):
        restore_sql_dump(spark, path, database_dir)
    assert DatabaseFolder(spark, database_dir).table_names == []
