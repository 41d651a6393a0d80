"""Tests for table snapshots and scratch storage."""

from types import SimpleNamespace

import pytest

from starmart.operators.filtering import build_range_filter
from starmart.session import create_local_dataframe
from starmart.storage import files
from starmart.storage.scratch import materialize, scratch_scope, get_shared_folder
from starmart.storage.snapshot import Snapshot, read_result, save_result
from tests.rows import collect_sorted_rows


def pairs(spark, *rows):
    return create_local_dataframe(spark, rows, "key int, value string").coalesce(1)


def test_changes_are_invisible_until_published(spark, tmp_path):
    path = str(tmp_path / "with [brackets] and spaces")
    writer = Snapshot(spark, path)
    writer.replace("first", pairs(spark, (1, "a")))
    with pytest.raises(FileNotFoundError, match="first"):
        Snapshot(spark, path).read("first")

    writer.notes["loaded"] = True
    writer.publish()
    reader = Snapshot(spark, path)
    writer.replace("first", pairs(spark, (2, "b")))
    writer.publish()
    assert collect_sorted_rows(reader.read("first")) == [(1, "a")]
    assert collect_sorted_rows(Snapshot(spark, path).read("first")) == [(2, "b")]
    assert collect_sorted_rows(Snapshot(spark, path, version=1).read("first")) == [
        (1, "a")
    ]
    assert Snapshot(spark, path).notes == {"loaded": True}


def test_snapshot_opens_latest_version(spark, tmp_path):
    writer = Snapshot(spark, str(tmp_path))
    for version in range(10):
        assert Snapshot(spark, str(tmp_path)).version == version
        writer.publish()


def test_stale_writer_cannot_publish(spark, tmp_path):
    first_writer = Snapshot(spark, str(tmp_path))
    stale_writer = Snapshot(spark, str(tmp_path))
    first_writer.publish()
    with pytest.raises(RuntimeError, match="Another writer"):
        stale_writer.publish()


def test_merge_rewrites_only_files_with_updated_or_deleted_keys(spread_spark, tmp_path):
    snapshot = Snapshot(spread_spark, str(tmp_path))
    (untouched_file,) = snapshot.replace(
        "t", pairs(spread_spark, (1, "a"), (2, "b"))
    ).inputFiles()
    snapshot.append("t", pairs(spread_spark, (3, "c"), (4, "d"), (5, "e")))
    snapshot.merge(
        "t",
        pairs(spread_spark, (3, "C"), (6, "f")),
        ["key"],
        retire=pairs(spread_spark, (3, ""), (4, "")),
    )
    assert collect_sorted_rows(snapshot.read("t")) == [
        (1, "a"),
        (2, "b"),
        (3, "C"),
        (5, "e"),
        (6, "f"),
    ]
    assert untouched_file in snapshot.read("t").inputFiles()


def test_compaction_preserves_rows_and_reduces_file_count(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    for key in (3, 1, 2):
        snapshot.append("t", pairs(spark, (key, "x")))
    snapshot.compact("t", ["key"])
    assert len(snapshot.read("t").inputFiles()) == 1
    assert [row.key for row in snapshot.read("t").collect()] == [1, 2, 3]


def test_small_batch_scans_and_rewrites_only_matching_files(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    target_df = snapshot.replace(
        "t", spark.range(0, 4000, 1, 40).selectExpr("int(id) AS key", "'old' AS value")
    )
    batch_df = pairs(spark, (5, "new"), (2050, "new"), (9000, "new"))
    filtered_df = target_df.filter(build_range_filter(batch_df, "key"))
    assert len(filtered_df.collect()) == 2
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 200

    snapshot.merge("t", batch_df, ["key"])
    assert len(set(target_df.inputFiles()) - set(snapshot.read("t").inputFiles())) == 2
    assert collect_sorted_rows(snapshot.read("t").groupBy("value").count()) == [
        ("new", 3),
        ("old", 3998),
    ]


def test_table_is_compacted_after_write_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("starmart.storage.snapshot._WRITES_PER_COMPACTION", 3)
    snapshot = Snapshot(spark, str(tmp_path))
    file_counts = []
    for key in range(5):
        snapshot.append("t", pairs(spark, (key, "x")))
        snapshot.compact_when_due()
        file_counts.append(len(snapshot.data_files("t")))
    assert file_counts == [1, 2, 3, 1, 2] and snapshot.read("t").count() == 5


def test_rejects_path_traversal_in_table_name(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot name a folder"):
        Snapshot(spark, str(tmp_path)).replace("../outside", pairs(spark))


def test_scratch_scope_deletes_files_on_exit(spark):
    with scratch_scope(spark):
        (scratch_file,) = materialize(pairs(spark, (1, "a"))).inputFiles()
        assert files.to_uri_path(spark, scratch_file).startswith(
            files.to_uri_path(spark, get_shared_folder(spark))
        )
    assert not files.exists(spark, scratch_file)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
    assert (
        get_shared_folder(
            SimpleNamespace(conf={"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


def test_local_session_gets_default_shared_folder_without_config_changes(spark):
    local_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert files.exists(
        spark, get_shared_folder(SimpleNamespace(conf={}, sparkContext=local_context))
    )


def test_save_result_publishes_new_version_without_overwriting_previous(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    first_df = save_result(pairs(spark, (1, "a")), path)
    assert (
        collect_sorted_rows(save_result(pairs(spark, (2, "b")), path))
        == collect_sorted_rows(read_result(spark, path))
        == [(2, "b")]
    )
    assert collect_sorted_rows(first_df) == [(1, "a")]
