"""Test that streaming jobs converge to the batch result regardless of input batching, failures and restarts."""

import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from reelscope.queries.inputs import raw_movies
from reelscope.sources.tables import MOVIE_UPDATE_SCHEMA, stream_table
from reelscope.storage.frames import create_local_df
from reelscope.streaming.aggregates import (
    CountryGenreLift,
    GenreLeaderboard,
    YearTotals,
)
from reelscope.streaming.catalog import CleanCatalog, CsvIngest, UpsertedCatalog
from reelscope.streaming.fetches import DailyMissingProfile, WeightedScores
from reelscope.streaming.job import STATE_STORE_CONF
from reelscope.streaming.tables import (
    RETAINED_VERSIONS,
    MAX_PARTS,
    KeyedTable,
    RunningTotals,
)
from reelscope.streaming.traffic import HourlyVisits, RequestCounts, VisitCounter
from tests import helpers
from tests.helpers import assert_matches_sql, plan_metric, collect_tuples, write_parquet

JOBS = {
    "upsert_movie_updates": (UpsertedCatalog, "movie_updates"),
    "refresh_year_totals": (YearTotals, "movie_updates"),
    "stream_clean_catalog": (CleanCatalog, "movie_updates"),
    "stream_tag_leaderboard": (GenreLeaderboard, "movie_updates"),
    "stream_tag_pair_lift": (CountryGenreLift, "movie_updates"),
    "stream_weighted_scores": (WeightedScores, "movie_updates"),
    "stream_missing_profile": (DailyMissingProfile, "movie_updates"),
    "visit_counter_job": (VisitCounter, "visits"),
    "running_count": (RequestCounts, "visits"),
    "stream_hourly_visits": (HourlyVisits, "visits"),
}
ONE_FILE_PER_BATCH = 1


def crash_before_checkpoint_commit(job, stream_df, crash_in_batch):
    """Run the job and fail after the given batch is written but before Spark commits it to the checkpoint."""
    original_store = job.store

    def store_then_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        if batch_id == crash_in_batch:
            raise OSError("simulated crash")

    job.store = store_then_crash
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        job.run(stream_df)


def updates(spark, *overrides):
    rows = [
        {"movie_id": 1, "year": 2000.0, "rating_score": 7.0, **override}
        for override in overrides
    ]
    rows = [{"fetched_at": datetime(2025, 1, row["update_id"]), **row} for row in rows]
    return create_local_df(
        spark,
        [[row.get(name) for name in MOVIE_UPDATE_SCHEMA.names] for row in rows],
        MOVIE_UPDATE_SCHEMA,
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_crash_with_late_and_duplicate_rows(
    spark, configure, odd_tables, odd_dir, tmp_path, name
):
    configure({"spark.sql.shuffle.partitions": "2"})
    job_class, table = JOBS[name]

    def write_input_part(part):
        write_parquet(
            tmp_path / f"{table}.parquet" / f"{part}.parquet",
            table,
            odd_tables[table][part::3],
        )

    write_input_part(0)
    write_input_part(1)
    stream_df = stream_table(spark, tmp_path, table, ONE_FILE_PER_BATCH)
    job = job_class(spark, tmp_path / "job")
    if job.needs_export():
        job.load_export(raw_movies(spark, odd_dir))
    crash_before_checkpoint_commit(job, stream_df, crash_in_batch=1)
    assert not job.read().isEmpty()

    write_input_part(2)
    assert_matches_sql(job_class(spark, tmp_path / "job").run(stream_df), name, odd_dir)


def test_csv_ingest_recovers_from_crash_and_reads_files_of_any_age(
    spark, odd_tables, odd_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    contents = [row["content"].encode() for row in odd_tables["movie_files"]]
    for i in (0, 1):
        (landing_dir / f"{i}.csv").write_bytes(contents[i])
    job = CsvIngest(spark, tmp_path / "job")
    crash_before_checkpoint_commit(
        job, job.watch(landing_dir, ONE_FILE_PER_BATCH), crash_in_batch=1
    )

    for i in range(2, len(contents)):
        (landing_dir / f"{i}.csv").write_bytes(contents[i])
        os.utime(landing_dir / f"{i}.csv", (10**9, 10**9))
    job = CsvIngest(spark, tmp_path / "job")
    assert_matches_sql(job.run(job.watch(landing_dir)), "stream_csv_ingest", odd_dir)


def test_request_counts_publish_totals_and_per_batch_changes(spark, tmp_path):
    def write_visits(file_name, *visits):
        rows = [
            {"visit_id": visit_id, "ts": datetime(2025, 1, 1), "route": route}
            for visit_id, route in visits
        ]
        write_parquet(tmp_path / "visits.parquet" / file_name, "visits", rows)

    job = RequestCounts(spark, tmp_path / "job")
    write_visits("first", (1, "/a"), (2, "/b"))
    job.run(stream_table(spark, tmp_path, "visits"))
    write_visits("second", (1, "/a"), (3, "/b"))
    counts_df = job.run(stream_table(spark, tmp_path, "visits"))
    assert sorted(collect_tuples(counts_df.select("route", "request_count"))) == [
        ("/a", 1),
        ("/b", 2),
    ]
    assert collect_tuples(
        job.totals.changed_since(0).select("route", "request_count")
    ) == [("/b", 2)]


def test_stale_update_does_not_restore_removed_movie(spark, tmp_path):
    catalog = CleanCatalog(spark, tmp_path)
    visible_update_ids = []
    for update in [
        {"update_id": 1},
        {"update_id": 3, "year": None},
        {"update_id": 2},
        {"update_id": 4},
    ]:
        catalog.merge(updates(spark, update))
        visible_update_ids.append([row.update_id for row in catalog.read().collect()])
    assert visible_update_ids == [[1], [], [], [4]]


def test_year_correction_retracts_movie_from_old_year_totals(spark, tmp_path):
    totals = YearTotals(spark, tmp_path)
    totals.load_export(
        helpers.raw_movies(
            spark, {"year": 1990.0, "rating_score": 0.1, "rating_count": 5}
        )
    )
    totals.merge(updates(spark, {"update_id": 1, "year": 1995.0, "rating_count": 9}))
    for _ in range(2):
        totals.merge(updates(spark, {"update_id": 2, "rating_score": 0.3}))
        assert sorted(collect_tuples(totals.read())) == [
            (1990, 1, 0, None, None),
            (2000, 0, 1, 0.3, None),
        ]


@pytest.mark.parametrize("compacted", [False, True])
def test_totals_recover_from_failure_between_movie_and_totals_writes(
    spark, tmp_path, compacted
):
    job = GenreLeaderboard(spark, tmp_path, min_count=1)
    job.merge(updates(spark, {"update_id": 1, "genres": "Old"}))
    job.movies.merge(updates(spark, {"update_id": 2, "genres": "New"}))
    if compacted:
        job.movies.max_parts = 1
        job.movies.compact_if_due()
    job.merge(
        updates(
            spark, {"update_id": 3, "movie_id": 2, "genres": "New", "rating_score": 8.0}
        )
    )
    assert collect_tuples(job.read()) == [("New", 2, 7.5, 1)]


def test_compaction_preserves_rows_and_limits_part_count(spark, tmp_path):
    schema = create_local_df(spark, [], "key int, age int").schema
    table = KeyedTable(spark, tmp_path, schema, "key", ["age"], max_parts=2)
    for batch in [[(1, 5), (1, 6)], [(2, 5)], [(1, 4)], [(2, 9)], [(3, 1)], [(1, 7)]]:
        table.merge(create_local_df(spark, batch, schema))
        table.compact_if_due()
        assert len(table.files.live()) <= 2
    assert sorted(collect_tuples(table.read())) == [(1, 4), (2, 5), (3, 1)]


def test_small_batches_do_not_rewrite_large_table(spark, tmp_path):
    def make_df(num_rows, age):
        return spark.range(num_rows, numPartitions=1).selectExpr(
            "id AS key", f"{age} AS age"
        )

    table = KeyedTable(
        spark, tmp_path, make_df(0, 0).schema, "key", ["age"], max_parts=2
    )
    table.load(make_df(50_000, age=99))
    initial_version = table.files.live()[0]
    for age in range(14, 0, -1):
        table.merge(make_df(3, age))
        table.compact_if_due()

    assert table.files.live()[0] == initial_version and len(table.files.live()) == 2
    assert table.files.obsolete(RETAINED_VERSIONS) == []
    assert dict(table.read().groupBy("age").count().collect()) == {1: 3, 99: 49_997}


def test_small_batch_avoids_shuffle_and_full_scan_of_stored_table(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    initial_df = spark.range(1_000_000).selectExpr(
        "id * 7919 % 1000000 AS key", "9 AS age"
    )
    table = KeyedTable(spark, tmp_path, initial_df.schema, "key", ["age"])
    table.load(initial_df)
    table.merge(
        create_local_df(spark, [(5, 1), (900_000, 1), (-1, 1)], initial_df.schema)
    )

    changes_df = table.changes(since=1)
    assert sorted(collect_tuples(changes_df)) == [
        (-1, 1, 1),
        (5, 1, 1),
        (5, 9, -1),
        (900_000, 1, 1),
        (900_000, 9, -1),
    ]
    assert max(plan_metric(changes_df, "Exchange", "shuffleRecordsWritten")) <= 5
    assert max(plan_metric(changes_df, "Scan parquet", "numOutputRows")) <= 50_000


def test_upsert_does_not_read_existing_data(spark, tmp_path, monkeypatch):
    catalog = UpsertedCatalog(spark, tmp_path)
    catalog.load_export(helpers.raw_movies(spark, {}, {}))
    with monkeypatch.context() as patch:
        patch.delattr(type(catalog.export), "read_versions")
        catalog.merge(updates(spark, {"update_id": 1}, {"update_id": 2, "movie_id": 3}))
        catalog.merge(updates(spark, {"update_id": 3, "movie_id": 3}))
    actions_df = catalog.read().select("movie_id", "update_id", "action")
    assert sorted(collect_tuples(actions_df)) == [
        (1, 1, "updated"),
        (2, None, "kept"),
        (3, 3, "inserted"),
    ]


def test_weighted_scores_limit_part_count_and_store_rows_exactly_once(spark, tmp_path):
    job = WeightedScores(spark, tmp_path)
    job.load_export(helpers.raw_movies(spark, {"rating_count": 5}))
    # Replay the batch that triggers the first compaction.
    for batch_id in sorted([*range(100), MAX_PARTS]):
        update = {
            "update_id": batch_id,
            "fetched_at": datetime(2025, 1, 1),
            "rating_score": 7.0,
            "rating_count": 5,
        }
        job.store(
            create_local_df(
                spark,
                [[update.get(name) for name in MOVIE_UPDATE_SCHEMA.names]],
                MOVIE_UPDATE_SCHEMA,
            ),
            batch_id,
        )
    assert (
        len(job.scores.live()) <= MAX_PARTS
        and len(job.scores.versions()) <= 2 * MAX_PARTS
    )
    assert sorted(row.update_id for row in job.read().collect()) == list(range(100))


def test_job_uses_rocksdb_state_store_and_leaves_session_conf_unchanged(
    spark, tmp_path
):
    write_parquet(
        tmp_path / "visits.parquet",
        "visits",
        [{"visit_id": 1, "ts": datetime(2025, 1, 1)}],
    )
    query = RequestCounts(spark, tmp_path / "job").start(
        stream_table(spark, tmp_path, "visits"), availableNow=True
    )
    query.awaitTermination()
    assert "rocksdbPutCount" in query.recentProgress[0].stateOperators[0].customMetrics
    assert not any(spark.conf.get(key, None) for key in STATE_STORE_CONF)


def test_csv_ingest_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "day [1].csv").write_text("movie_id,row_no\n1,2\n")
    job = CsvIngest(spark, tmp_path / "job")
    with pytest.raises(StreamingQueryException, match="Headers differ"):
        job.run(job.watch(tmp_path / "landing"))
    assert job.read().isEmpty()


def test_totals_reject_batch_older_than_latest_version(spark, tmp_path):
    totals = RunningTotals(spark, tmp_path, "id bigint", keys=[])
    totals.add(spark.range(3), version=5)
    with pytest.raises(ValueError, match="already past version 0"):
        totals.add(spark.range(3), version=0)


def test_job_fails_to_start_without_required_export(spark, odd_dir, tmp_path):
    with pytest.raises(RuntimeError, match="load_export"):
        WeightedScores(spark, tmp_path).run(
            stream_table(spark, odd_dir, "movie_updates")
        )
