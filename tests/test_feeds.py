"""Streams and merges produce the same table regardless of event batching, order or duplicates."""

import os
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from halfstar.models.additive import fit_effects
from halfstar.models.effects import TWO_FACTORS
from halfstar.models.refresh import RefreshableModel
from halfstar.plans import feeds
from halfstar.plans.definitions import load_query_sql
from halfstar.plans.inputs import DataFolder
from halfstar.sources import filesystem
from halfstar.sources.archive import read_catalogue
from halfstar.sources.rating_store import RatingStore
from halfstar.sources.schemas import FEED
from halfstar.sources.tables import table_path
from halfstar.streaming.feed import STATE_SETTINGS, read_feed
from halfstar.streaming.ingest import CurrentRatings, LineIngest, read_line_stream
from halfstar.streaming.scoring import ErrorMonitor, EventPredictions, score_events
from halfstar.streaming.summaries import MovieEffects, WeeklyMeans
from tests import folders
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    connect_duckdb,
    create_df,
    create_ratings_df,
    settings,
)

RECEIVED_AT = datetime(2009, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def deliveries() -> list[list[tuple]]:
    """Return the edge-case feed, shuffled and split into three overlapping batches."""
    events = folders.make_edge_case_tables()["rating_feed"]
    random.Random(5).shuffle(events)
    return [events[:200], events[150:300], events[300:] + events[:20]]


@pytest.fixture(scope="module")
def model_and_movies(spark, awkward_dir):
    data = DataFolder(spark, awkward_dir)
    return data.saved_model(), data.movies()


@pytest.fixture
def large_store(spark, tmp_path) -> RatingStore:
    """Return a store with 20,000 ratings of 3.0, much larger than the batches merged into it."""
    store = RatingStore(spark, str(tmp_path))
    columns = "id AS user_id", "id AS movie_id", "3D AS rating", "id AS epoch_s"
    store.upsert(spark.range(20_000).selectExpr(*columns))
    return store


def get_expected_rows(data_dir: str, query_name: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(load_query_sql(query_name)).fetchall()


def delete_last_commit(output_dir) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    for commit_file in (output_dir / "checkpoint/commits").iterdir():
        commit_file.unlink()


@pytest.mark.parametrize(
    ("job_class", "name"),
    [
        (WeeklyMeans, "stream_weekly_means"),
        (MovieEffects, "stream_movie_effects"),
        (CurrentRatings, "stream_latest_ratings"),
        (EventPredictions, "stream_score_ratings"),
        (ErrorMonitor, "stream_error_monitor"),
    ],
)
def test_restarted_stream_processes_events_exactly_once(
    spark, awkward_dir, deliveries, model_and_movies, tmp_path, job_class, name
):
    extra_args = (
        model_and_movies if job_class in (EventPredictions, ErrorMonitor) else ()
    )

    def run_stream():
        feed_df = read_feed(spark, f"{tmp_path}/inbox", bytes_per_batch=1)
        return job_class(spark, f"{tmp_path}/out", *extra_args).catch_up(feed_df)

    folders.write_rows(tmp_path / "inbox/0.parquet", deliveries[0], FEED)
    assert not run_stream().isEmpty()
    delete_last_commit(tmp_path / "out")
    for batch_index in 1, 2:
        folders.write_rows(
            tmp_path / f"inbox/{batch_index}.parquet", deliveries[batch_index], FEED
        )
    os.utime(tmp_path / "inbox/2.parquet", (RECEIVED_AT.timestamp(),) * 2)

    assert_same_rows(run_stream(), get_expected_rows(awkward_dir, name))


def test_reads_feed_table_from_directory_of_part_files(
    spark, awkward_dir, deliveries, tmp_path
):
    for batch_index, events in enumerate(deliveries):
        folders.write_rows(
            tmp_path / f"rating_feed.parquet/part-{batch_index}.parquet", events, FEED
        )
    result_df = feeds.stream_weekly_means(spark, str(tmp_path))
    assert_same_rows(result_df, get_expected_rows(awkward_dir, "stream_weekly_means"))


def test_summary_is_readable_while_stream_runs(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = MovieEffects(spark, f"{tmp_path}/out", penalty=1)
    query = job.start(
        read_feed(spark, f"{tmp_path}/inbox"), interval="100 milliseconds"
    )
    try:
        snapshots = []
        for i, rating in enumerate([5.0, 1.0]):
            event = (i, 1, i, rating, None, RECEIVED_AT)
            folders.write_rows(tmp_path / "arriving", [event], FEED)
            (tmp_path / "arriving").rename(tmp_path / f"inbox/{i}.parquet")
            query.processAllAvailable()
            snapshots.append({row.movie_id: row.effect for row in job.read().collect()})
    finally:
        query.stop()
    assert snapshots == [{0: 0.0}, {0: 1.0, 1: -1.0}]


def test_failed_batch_is_reprocessed_on_restart(
    spark, awkward_dir, deliveries, tmp_path
):
    class FailingWeeklyMeans(WeeklyMeans):
        def _publish(self, summary_df):
            summary_df.collect()
            raise ConnectionError("made up for the test")

    for batch_index, events in enumerate(deliveries):
        folders.write_rows(tmp_path / f"inbox/{batch_index}.parquet", events, FEED)
    feed_df = read_feed(spark, f"{tmp_path}/inbox")
    with pytest.raises(StreamingQueryException):
        FailingWeeklyMeans(spark, f"{tmp_path}/out").catch_up(feed_df)
    result_df = WeeklyMeans(spark, f"{tmp_path}/out").catch_up(feed_df)
    assert_same_rows(result_df, get_expected_rows(awkward_dir, "stream_weekly_means"))


def test_incoming_lines_are_ingested_or_rejected_exactly_once(
    spark, awkward_dir, tmp_path
):
    lines = [line for _, line in folders.make_edge_case_tables()["rating_lines"]]
    movies_df = read_catalogue(
        spark, table_path(awkward_dir, "movie_lines"), str(tmp_path)
    )
    job = LineIngest(spark, f"{tmp_path}/out", movies_df)
    (tmp_path / "inbox").mkdir()

    def write_and_ingest(filename: str, batch_lines: list[str]):
        (tmp_path / "inbox" / filename).write_bytes(
            "".join(f"{line}\n" for line in batch_lines).encode()
        )
        return job.catch_up(read_line_stream(spark, f"{tmp_path}/inbox"))

    write_and_ingest("first.txt", lines[::2])
    delete_last_commit(tmp_path / "out")
    ingested_df = write_and_ingest("second.txt", lines[1::2])
    assert_same_rows(ingested_df, get_expected_rows(awkward_dir, "archive_model_input"))
    expected_rejected = [
        row[1:] for row in get_expected_rows(awkward_dir, "rejected_rating_lines")
    ]
    assert_same_rows(job.rejected().drop("file"), expected_rejected)


def test_merge_reports_action_per_key_and_is_idempotent(spark, tmp_path):
    store = RatingStore(spark, str(tmp_path))
    existing_rows = [
        (1, 1, 2.0, 50),
        (1, 2, 2.0, 50),
        (1, 3, 2.0, -5),
        (1, 4, 1.0, 9),
        (1, 4, 3.0, 9),
    ]
    store.upsert(create_ratings_df(spark, existing_rows))
    events = [
        (-1, 1, 1, 1.0, 50),
        (2, 1, 2, 5.0, 49),
        (3, 1, 3, 5.0, 10**12),
        (4, 1, 5, 5.0, None),
    ]
    batch_df = create_df(
        spark, FEED, [(*event, RECEIVED_AT) for event in events + [(5, 1, 6, 9.0, 1)]]
    )
    expected = [
        (1, 1.0, "updated"),
        (2, 2.0, "kept"),
        (3, 2.0, "kept"),
        (4, 3.0, "kept"),
    ]
    expected.append((5, 5.0, "inserted"))

    assert_same_rows(
        store.merge(batch_df).select("movie_id", "rating", "action"), expected
    )
    replayed_df = store.merge(batch_df).select("movie_id", "rating", "action")
    assert_same_rows(
        replayed_df, [(movie, rating, "kept") for movie, rating, _ in expected]
    )


def test_upsert_is_idempotent_when_batches_are_replayed_out_of_order(
    spark, awkward_dir, deliveries, tmp_path
):
    store = RatingStore(spark, str(tmp_path))
    for events in deliveries + deliveries[::-1]:
        store.upsert(create_df(spark, FEED, events))
    assert_same_rows(
        store.read(), get_expected_rows(awkward_dir, "stream_latest_ratings")
    )


def test_merge_appends_only_changes_without_rewriting_files(
    spark, large_store, tmp_path
):
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")
    }
    for event_id in 0, 1, 2, 1:
        large_store.merge(
            create_df(
                spark, FEED, [(event_id, 7, 7, float(event_id), 10**9, RECEIVED_AT)]
            )
        )

    assert (
        len(list(tmp_path.iterdir())) == 4
        and spark.read.parquet(f"{tmp_path}/*").count() == 20_003
    )
    assert original_mtimes == {
        file: file.stat().st_mtime_ns for file in original_mtimes
    }
    assert_same_rows(
        large_store.read().groupBy("rating").count(), [(2.0, 1), (3.0, 19_999)]
    )


def test_failed_merge_leaves_table_unchanged(spark, large_store, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError("made up for the test")

    batch_df = create_df(spark, FEED, [(1, 7, 7, 5.0, 10**9, RECEIVED_AT)])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(filesystem, "create_empty", raise_connection_error)
        large_store.merge(batch_df)
    assert_same_rows(large_store.read().groupBy("rating").count(), [(3.0, 20_000)])
    assert large_store.merge(batch_df).where("action = 'updated'").count() == 1


def test_stream_uses_rocksdb_state_store_without_leaking_session_config(
    spark, deliveries, tmp_path
):
    folders.write_rows(tmp_path / "inbox/0.parquet", deliveries[0], FEED)
    WeeklyMeans(spark, f"{tmp_path}/out").catch_up(
        read_feed(spark, f"{tmp_path}/inbox")
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "out/checkpoint/offsets/0").read_text()
    )
    assert not any(spark.conf.get(key, None) for key in STATE_SETTINGS)


def test_scoring_spreads_hot_user_key_across_partitions(spark, awkward_dir):
    data = DataFolder(spark, awkward_dir)
    model = fit_effects(data.ratings(), TWO_FACTORS)
    events_df = spark.range(0, 12_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 1, id + 1) AS user_id",
        "id % 400 AS movie_id",
        "3D AS rating",
        "id AS epoch_s",
    )
    with settings(
        spark, NO_BROADCAST | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        scored_df = score_events(events_df, model, data.movies())
        scored_pdf = scored_df.select(
            "user_id", "prediction", spark_partition_id().alias("task")
        ).toPandas()
    hot_user_pdf = scored_pdf[scored_pdf.user_id == 1]
    assert len(hot_user_pdf) == 4000 and hot_user_pdf.task.value_counts().max() <= 2000


def test_incremental_refresh_matches_full_refit(
    spark, awkward_dir, deliveries, tmp_path
):
    RefreshableModel(spark, str(tmp_path)).create(
        DataFolder(spark, awkward_dir).ratings()
    )
    for events in [*deliveries, deliveries[0]]:
        refreshed_df = RefreshableModel(spark, str(tmp_path)).refresh(
            create_df(spark, FEED, events)
        )
    refit_rows = get_expected_rows(awkward_dir, "refresh_effects_from_feed")
    expected = [
        (factor, key, n, effect, effect) for factor, key, n, _, effect in refit_rows
    ]
    assert_same_rows(refreshed_df, expected)
