import pyarrow.parquet as pq
import pytest

from stayledger import cli
from stayledger.jobs import JOBS
from stayledger.schema import PROPERTIES
from stayledger.sources.database_folder import read_database
from tests.rows import home, stay, sorted_tuples, user


def test_parser_requires_only_input_dir_for_every_job():
    parser = cli.build_parser()
    assert [parser.parse_args([name, "tables"]).job for name in JOBS] == list(JOBS)
    assert "full_database_run" in parser.format_help()


def test_cli_passes_options_to_job_and_writes_output(spark, make_input, tmp_path):
    input_dir = make_input(
        rental_properties=[home(key, 1, max_guests=key) for key in (2, 3, 4)],
        bookings=[stay(1, 4, 1, 30, 31)],
    )
    search_args = [
        "--guests",
        "3",
        "--arrival",
        "2025-07-01",
        "--departure",
        "2025-07-03",
    ]
    cli.main(
        [
            "available_properties",
            input_dir,
            *search_args,
            "--output",
            str(tmp_path / "free"),
        ]
    )
    available = pq.read_table(tmp_path / "free", columns=["property_id", "stay_price"])
    assert available.to_pylist() == [{"property_id": 3, "stay_price": 160}]


def test_cli_runs_update_delete_and_truncate(spark, make_input, capsys):
    properties = [
        home(1, 1, 80, city="Berlin"),
        home(2, 1, 60, city="Berlin"),
        home(3, 1, 150),
    ]
    input_dir = make_input(
        users=[user(1)], rental_properties=properties, bookings=[stay(1, 1, 1)]
    )
    table_args = ["--table", PROPERTIES.name]

    update_args = [
        "--condition",
        "property_id = 1",
        "--values",
        "90 AS price_per_night",
    ]
    cli.main(["update_where", input_dir, *table_args, *update_args])
    database_dir = capsys.readouterr().err.split()[-1]
    assert sorted_tuples(JOBS["city_avg_price"](spark, database_dir)) == [
        (None, 150),
        ("Berlin", 75),
    ]

    path_args = [input_dir, "--database-dir", database_dir]
    cli.main(
        ["delete_where", *path_args, *table_args, "--condition", "price_per_night > 70"]
    )
    assert sorted_tuples(
        read_database(spark, database_dir).properties, "property_id"
    ) == [(1,), (2,)]

    with pytest.raises(ValueError, match="name the table"):
        cli.main(["truncate_cascade", *path_args])
    cli.main(["truncate_cascade", *path_args, *table_args])
    db = read_database(spark, database_dir)
    assert [df.count() for df in (db.users, db.properties, db.bookings)] == [1, 0, 0]
    assert db[PROPERTIES].last_id == 0
