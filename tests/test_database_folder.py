"""What is written, and what is left when a job stops half-way or runs twice."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stayledger import stages
from stayledger.analytics import catalog
from stayledger.analytics.reports import STANDARD_REPORTS
from stayledger.operators.inserts import insert_rows
from stayledger.operators.results import ConstraintViolation, Mode
from stayledger.operators.updates import add_column
from stayledger.plans import audits, edits, intake, lifecycle, reports, workflows
from stayledger.schema import BOOKINGS, REVIEWS, TABLES, USERS
from stayledger.sources import database_folder, scratch
from stayledger.sources.database_folder import DatabaseFolder, open_database
from stayledger.sources.files import Files
from stayledger.sources.inputs import create_literal_df
from stayledger.sources.store import Append, Replace, TableStore
from tests.comparison import assert_same_table, run_sql, get_reference_sql
from tests.rows import home, request, review, stay, sorted_tuples, user

INITIAL_TABLES = {
    "users": [user(1), user(2)],
    "rental_properties": [home(1, 1), home(2, 1, "99999999.99", max_guests=4)],
    "bookings": [stay(5, 1, 2)],
    "reviews": [review(3, 5, 1)],
}


def test_a_failed_write_changes_no_table(spark, database_dir):
    store = TableStore(spark, database_dir)
    store.commit({"a": Replace(spark.range(1)), "b": Replace(spark.range(2))})
    failing = spark.range(1).select(F.raise_error("disk full").cast("long").alias("id"))
    with pytest.raises(Exception, match="disk full"):
        store.commit(
            {"a": Append(spark.range(9)), "b": Replace(failing)}, {"done": True}
        )

    for reader in (store, TableStore(spark, database_dir)):
        assert (reader.read("a").count(), reader.read("b").count()) == (1, 2)
        assert reader.note("done") is None


def test_a_table_can_be_replaced_by_a_function_of_itself(spark, database_dir):
    store = TableStore(spark, database_dir)
    store.commit({"a": Replace(spark.range(3))})
    before = store.read("a")
    store.commit({"a": Replace(before.where("id > 0"))})
    assert (before.count(), store.read("a").count()) == (3, 2)


def test_small_appends_are_merged_and_the_loaded_table_is_not(
    spark, database_dir, monkeypatch
):
    monkeypatch.setattr("stayledger.sources.store.MERGE_FACTOR", 3)
    store = TableStore(spark, database_dir)
    store.commit({"a": Replace(spark.range(100))})
    loaded, folders = store.parts("a"), []
    for value in range(100, 110):
        store.commit({"a": Append(spark.range(value, value + 1))})
        folders.append(len(store.parts("a")) - 1)
    assert folders == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert store.parts("a")[:1] == loaded
    assert sorted_tuples(store.read("a")) == [(value,) for value in range(110)]


def test_a_writer_that_missed_a_commit_fails(spark, database_dir):
    first = TableStore(spark, database_dir)
    second = TableStore(spark, database_dir)
    first.commit({}, {"by": "first"})
    with pytest.raises(FileExistsError):
        second.commit({}, {"by": "second"})
    assert TableStore(spark, database_dir).note("by") == "first"


def test_rows_of_another_shape_are_not_appended(spark, database_dir):
    store = TableStore(spark, database_dir)
    store.commit({"a": Append(spark.range(1))})
    with pytest.raises(ValueError, match="cannot append"):
        store.commit({"a": Append(spark.range(1).toDF("other"))})


@pytest.mark.parametrize(
    "users, reason",
    [
        ([user(1), user(1)], "duplicate_key"),
        ([user(1), user(2, name=None)], "not_null"),
    ],
)
def test_a_broken_export_creates_nothing(
    spark, make_input, database_dir, users, reason
):
    with pytest.raises(ConstraintViolation, match=reason):
        lifecycle.create_database(spark, make_input(users=users), database_dir)
    assert DatabaseFolder(spark, database_dir).table_names == []


def test_an_existing_database_is_left_alone(spark, make_input, database_dir):
    described = sorted_tuples(
        lifecycle.create_database(spark, make_input(**INITIAL_TABLES), database_dir)
    )
    assert (
        sorted_tuples(lifecycle.create_database(spark, make_input(), database_dir))
        == described
    )
    assert DatabaseFolder(spark, database_dir).version == 1


def test_a_rerun_books_only_what_is_new_and_writes_only_that(
    spark, make_input, database_dir
):
    first = [request(10, 2, 1), request(11, 99, 1)]
    input_dir = make_input(**INITIAL_TABLES, booking_requests=first)
    outcomes = sorted_tuples(intake.booking_intake(spark, input_dir, database_dir))
    before = DatabaseFolder(spark, database_dir)
    assert (
        sorted_tuples(intake.booking_intake(spark, input_dir, database_dir)) == outcomes
    )
    assert DatabaseFolder(spark, database_dir).version == before.version

    more = make_input(booking_requests=[*first, request(4, 2, 1), request(12, 2, 2)])
    intake.booking_intake(spark, more, database_dir)
    folder = DatabaseFolder(spark, database_dir)
    db = folder.load()
    assert sorted_tuples(db.bookings, "booking_id", "property_id") == [
        (5, 1),
        (6, 1),
        (7, 1),
        (8, 2),
    ]
    assert sorted_tuples(db.properties, "property_id", "booking_count") == [
        (1, 2),
        (2, 1),
    ]
    assert db[BOOKINGS].last_id == 8
    rejected = sorted_tuples(
        folder.quarantine("new_bookings"), "seq", "guest_id", "reason", "stage"
    )
    assert rejected == [(11, 99, "user_not_found", "new_bookings")]
    assert folder.parts("bookings")[:-1] == before.parts("bookings")
    assert folder.parts("rental_properties") == before.parts("rental_properties")
    assert reports.latest_booking(spark, database_dir).first().booking_id == 8


def test_counters_survive_being_folded_into_their_table(
    spark, make_input, make_feed, database_dir, monkeypatch
):
    monkeypatch.setattr(database_folder, "MAX_PENDING_INCREMENTS", 1)
    folder = open_database(spark, make_input(**INITIAL_TABLES), database_dir)
    pending = []
    for seq in range(4):
        stages.NEW_BOOKINGS.apply(
            folder, make_feed("booking_requests", [request(seq, 2, 1)])
        )
        pending.append(len(folder.parts("increments/rental_properties")))
    assert pending == [0, 1, 0, 1]

    stages.NEW_PRICES.apply(
        folder, make_feed("price_changes", [{"seq": 1, "property_id": 1}])
    )
    assert sorted_tuples(folder.load().properties, "property_id", "booking_count") == [
        (1, 4),
        (2, 0),
    ]


def test_an_added_column_keeps_its_default_in_the_folder(
    spark, make_input, database_dir
):
    folder = open_database(spark, make_input(**INITIAL_TABLES), database_dir)
    folder.save(add_column(folder.load(), USERS, "language", StringType(), "en"))
    db = DatabaseFolder(spark, database_dir).load()
    result = insert_rows(
        db, USERS, create_literal_df(spark, [{"name": "A", "email": "a"}])
    )
    assert sorted_tuples(result.accepted, "user_id", "language") == [(3, "en")]


def test_a_change_cannot_be_saved_twice(spark, make_input):
    folder = open_database(spark, make_input(**INITIAL_TABLES))
    db = insert_rows(
        folder.load(), USERS, create_literal_df(spark, [{"name": "A", "email": "a"}])
    ).db
    folder.commit({"unrelated": Replace(spark.range(1))})
    folder.save(db)
    with pytest.raises(ValueError, match="load it again"):
        folder.save(db)


def test_a_restore_never_replaces_stored_tables(spark, make_input, database_dir):
    lifecycle.create_table(spark, make_input(**INITIAL_TABLES), database_dir)
    with pytest.raises(FileExistsError, match="bookings"):
        lifecycle.dump_and_restore_csv(spark, make_input(), database_dir)


def test_feeds_apply_anew_after_a_reload(spark, make_input, database_dir):
    input_dir = make_input(**INITIAL_TABLES, booking_requests=[request(1, 2, 1)])
    assert sorted_tuples(
        intake.booking_intake(spark, input_dir, database_dir), "booking_id"
    ) == [(6,)]
    lifecycle.reset_and_reload(spark, input_dir, database_dir)
    assert sorted_tuples(
        intake.booking_intake(spark, input_dir, database_dir), "booking_id"
    ) == [(2,)]


@pytest.mark.parametrize(
    "job", [edits.delete_rows_cascading, edits.merge_duplicate_accounts]
)
def test_removing_parents_leaves_no_new_orphans(spark, awkward_dir, database_dir, job):
    assert (
        job(spark, awkward_dir, database_dir)
        .where("table_name = 'users'")
        .first()
        .deleted
        > 0
    )
    before, after = (
        set(sorted_tuples(audits.foreign_key_violations(spark, folder)))
        for folder in (awkward_dir, database_dir)
    )
    assert after <= before


def test_a_purge_keeps_the_last_id(spark, make_input, database_dir):
    input_dir = make_input(**INITIAL_TABLES)
    for _ in range(2):
        assert edits.purge_reviews_where(spark, input_dir, database_dir).isEmpty()
        assert DatabaseFolder(spark, database_dir).load()[REVIEWS].last_id == 3


def test_a_strict_raise_that_fails_writes_nothing(spark, make_input, database_dir):
    with pytest.raises(ConstraintViolation):
        edits.raise_prices_where(
            spark, make_input(**INITIAL_TABLES), database_dir, mode=Mode.STRICT
        )
    assert DatabaseFolder(spark, database_dir).version == 0


def test_reloading_twice_gives_the_same_database(spark, awkward_dir, database_dir):
    def contents():
        lifecycle.reset_and_reload(spark, awkward_dir, database_dir)
        folder = DatabaseFolder(spark, database_dir)
        return {name: sorted_tuples(folder.read(name)) for name in folder.table_names}

    first = contents()
    assert contents() == first
    db = DatabaseFolder(spark, database_dir).load()
    for spec in TABLES:
        assert [row[0] for row in first[spec.name]] == list(
            range(1, db[spec].last_id + 1)
        )


def test_views_follow_a_watched_folder(spark, make_input, make_feed):
    folder = open_database(spark, make_input(**INITIAL_TABLES))
    folder.watch(catalog.register_views)
    assert sorted_tuples(spark.table("property_ratings")) == [("Home 1", 1)]
    edit = {"seq": 1, "review_id": 3, "rating": 4}
    stages.EDITED_REVIEWS.apply(folder, make_feed("review_edits", [edit]))
    assert sorted_tuples(spark.table("property_ratings")) == [("Home 1", 4)]


def test_the_full_run_survives_a_stop_before_every_commit(
    spark, small_dir, database_dir, monkeypatch
):
    publish, interrupted = Files.publish_text, []

    def stop_at_first_attempt(files, path, text):
        if path not in interrupted:
            interrupted.append(path)
            raise InterruptedError
        publish(files, path, text)

    monkeypatch.setattr(Files, "publish_text", stop_at_first_attempt)
    for _ in range(7):
        with pytest.raises(InterruptedError):
            workflows.full_database_run(spark, small_dir, database_dir)

    expected = run_sql(get_reference_sql("full_database_run"), small_dir)
    for _ in range(2):
        result = workflows.full_database_run(spark, small_dir, database_dir)
        assert_same_table(result.toArrow(), expected)
    folder = DatabaseFolder(spark, database_dir)
    assert folder.version == 7
    assert all(folder.has(f"reports/{report.__name__}") for report in STANDARD_REPORTS)


def test_the_full_run_refuses_a_half_made_database(spark, make_input, database_dir):
    input_dir = make_input(**INITIAL_TABLES)
    lifecycle.add_booking_counter(spark, input_dir, database_dir)
    with pytest.raises(ValueError, match="not created as a whole"):
        workflows.full_database_run(spark, input_dir, database_dir)


def test_scratch_space_is_the_configured_folder(spark):
    shared = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    table = scratch.scratch_table(spark.range(3))
    places = [*table.inputFiles(), spark.sparkContext.getCheckpointDir()]
    assert len(places) > 1 and all(shared in place for place in places)


def test_a_local_session_gets_a_temporary_folder():
    chosen = []
    context = SimpleNamespace(
        master="local[2]", getCheckpointDir=lambda: None, setCheckpointDir=chosen.append
    )
    assert [
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    ] == chosen


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_a_cluster_must_name_its_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
