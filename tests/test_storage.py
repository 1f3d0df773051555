import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from halfstar.plans import neighborhoods
from halfstar.sources import scratch, versions
from halfstar.sources.filesystem import ManagedFolders
from halfstar.sources.tables import write_table
from halfstar.sources.versions import SnapshotTable
from tests.support import assert_same_rows, create_df


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    materialized_df, totals = scratch.materialize_with_totals(
        spark.range(5), total=F.sum("id")
    )
    assert totals == {"rows": 5, "total": 10}
    assert get_table_dir(materialized_df).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(cluster_session, "table")


def test_release_deletes_only_managed_intermediate_tables(spark, tmp_path):
    scratch_df = scratch.materialize(spark.range(3))
    output_df = write_table(spark.range(3), str(tmp_path), "result")
    table_dirs = get_table_dir(scratch_df), get_table_dir(output_df)
    scratch.release(scratch_df, output_df)
    assert [table_dir.exists() for table_dir in table_dirs] == [False, True]


def test_short_lived_shuffle_files_are_deleted_after_materialization(spark):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jsc.env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    baseline_df = spark.range(100).repartition(2)
    baseline_df.collect()
    files_before = list_shuffle_files()
    with scratch.short_lived_shuffles(spark):
        materialized_df = scratch.materialize(spark.range(100).repartition(3))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)

    assert files_before and not list_shuffle_files() - files_before
    assert (
        materialized_df.count() == 100
        and spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING) == "false"
    )


def test_query_retains_only_intermediate_tables_backing_its_result(spark, small_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    tables_before = set(checkpoint_dir.glob("*/table-*"))
    result = neighborhoods.user_neighbors(spark, small_dir)
    assert set(checkpoint_dir.glob("*/table-*")) - tables_before == {
        get_table_dir(result)
    }
    assert not result.isEmpty()


def test_preexisting_folder_cannot_be_managed_or_removed(spark, tmp_path):
    managed_folders = ManagedFolders()
    with pytest.raises(FileExistsError):
        managed_folders.create(spark, str(tmp_path))
    managed_folders.remove(spark, str(tmp_path))
    assert tmp_path.exists()


def test_table_overwrite_removes_stale_partitions(spark, tmp_path):
    for rows in [(1, "train"), (2, "test")], [(3, "train")], []:
        df = create_df(spark, "id INT, split STRING", rows)
        assert_same_rows(write_table(df, str(tmp_path), "sets", ["split"]), rows)


@pytest.mark.parametrize("name", ["", ".", "../elsewhere"])
def test_write_table_rejects_output_root_and_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError):
        write_table(spark.range(1), str(tmp_path), name)


def test_failed_publish_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id BIGINT")
    assert table.read().isEmpty()
    table.publish(spark.range(2))
    with pytest.raises(PySparkException):
        table.publish(spark.range(9).filter("assert_true(id < 8) IS NULL"))
    assert table.read().count() == 2
    table.publish(spark.range(3))
    assert table.read().count() == 3


def test_old_snapshots_expire_unless_written_by_previous_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "SNAPSHOTS_KEPT", 1)
    SnapshotTable(spark, str(tmp_path), "id BIGINT").publish(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), "id BIGINT")
    for n_rows in range(4):
        table.publish(spark.range(n_rows))
    assert sorted(
        int(snapshot_dir.name[1:11]) for snapshot_dir in tmp_path.iterdir()
    ) == [1, 4, 5]
