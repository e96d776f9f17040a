import pytest
from pyspark.sql import functions as F

from logkiln.storage import files, scratch, versioned
from logkiln.storage.versioned import VersionedTable
from tests.builders import Crash, crash_once, values

COLUMNS = {"id": "bigint"}


def test_new_table_is_empty_or_contains_initial_rows(spark, tmp_path):
    assert values(VersionedTable(spark, str(tmp_path), COLUMNS).read()) == []
    table = VersionedTable(spark, str(tmp_path), COLUMNS, initial=spark.range(2))
    table.annotate({"seen": True})
    reopened = VersionedTable(spark, str(tmp_path), COLUMNS)
    assert values(reopened.read()) == [0, 1] and reopened.note == {"seen": True}


def test_reopening_loads_latest_version_after_each_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), COLUMNS)
    for version in range(1, 19):
        table.annotate({"version": version})
        reopened = VersionedTable(spark, str(tmp_path), COLUMNS)
        assert (reopened.version, reopened.note) == (version, {"version": version})


def test_missing_commits_do_not_reset_table_to_empty(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), COLUMNS)
    for row_count in (1, 2, 3):
        table.replace(spark.range(row_count))
    (tmp_path / "_commits/0000000001.json").rename(tmp_path / "expired")
    assert VersionedTable(spark, str(tmp_path), COLUMNS).read().count() == 3
    (tmp_path / "_commits").rename(tmp_path / "lost")
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path), COLUMNS)


def test_reads_are_snapshot_isolated_and_commits_are_atomic(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path / "odd [name]"), COLUMNS)
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(3))
    crash_once(monkeypatch, files, "rename")
    with pytest.raises(Crash):
        table.replace(spark.range(4))
    assert values(snapshot_df) == [0, 1]
    assert values(VersionedTable(spark, table.root, COLUMNS).read()) == [0, 1, 2]


def test_partitions_are_replaced_independently(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), COLUMNS)
    partition_expr = F.floor(F.col("id") / 10)
    table.replace_parts([], spark.range(5, 30, 10), partition_expr)
    table.replace_parts(["1", "2"], spark.range(11, 12), partition_expr)
    assert table.parts == ["0", "1"]
    assert values(table.read()) == [5, 11] and values(table.read(["1", "7"])) == [11]
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_parts([], spark.range(1), partition_expr)


def test_writer_deletes_only_its_own_expired_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "VERSIONS_KEPT", 1)
    partition_expr = F.floor(F.col("id") / 10)
    VersionedTable(spark, str(tmp_path), COLUMNS).replace_parts(
        [], spark.range(1), partition_expr
    )
    table = VersionedTable(spark, str(tmp_path), COLUMNS)
    table.replace_parts(["0"], spark.range(1, 12, 10), partition_expr)
    for row_id in range(2, 6):
        table.replace_parts(["0"], spark.range(row_id, row_id + 1), partition_expr)

    versions = sorted(
        int(folder.name.split("-")[0]) for folder in (tmp_path / "data").iterdir()
    )
    assert versions == [1, 2, 5, 6] and values(table.read()) == [5, 11]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer, second_writer = (
        VersionedTable(spark, str(tmp_path), COLUMNS) for _ in range(2)
    )
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))


def test_intermediate_results_are_stored_in_checkpoint_dir(spark):
    stored = scratch.store(spark.range(5), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert stored.folder.startswith(files.qualify_path(spark, checkpoint_dir))
    assert stored.row_count == 5 and values(stored.rows) == [0, 1, 2, 3, 4]


def test_scratch_folder_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.logkiln.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.create_scratch_folder(spark, "anything")
