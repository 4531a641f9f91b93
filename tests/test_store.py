"""Tests for the table store: atomic commits, failure recovery and data file retention."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import unquote

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flightmart.sources.files import FileSystemClient
from flightmart.sources.scratch import materialize, get_checkpoint_folder, scratch_scope
from flightmart.sources.store import TARGET, ConflictError, Store
from tests.compare import rows


def ids(df):
    return [value for (value,) in rows(df, "id")]


def test_table_can_be_replaced_with_rows_read_from_itself(spark, store):
    store.replace("numbers", spark.range(3))
    snapshot_df = store.read("numbers")
    store.replace("numbers", snapshot_df.filter("id > 0"))
    assert ids(Store(spark, store.root).read("numbers")) == [1, 2]
    assert ids(snapshot_df) == [0, 1, 2]


def test_transaction_is_not_visible_until_commit(spark, store):
    with store.edit() as txn:
        txn.append("one", spark.range(1))
        txn.append("two", txn.read("one"))
        txn.set_bookmark("job", 7)
        assert store.tables() == []
    assert (store.tables(), store.bookmark("job")) == (["one", "two"], 7)


def test_failed_transaction_leaves_table_unchanged(spark, store):
    store.replace("numbers", spark.range(2))
    with pytest.raises(PySparkException), store.edit() as txn:
        txn.replace("numbers", spark.range(5))
        txn.append(
            "numbers",
            spark.range(1).select(F.raise_error("stopped").cast("bigint").alias("id")),
        )
    assert ids(store.read("numbers")) == [0, 1]


def test_concurrent_writes_to_same_table_reject_later_commit(spark, store):
    with pytest.raises(ConflictError, match="numbers"), store.edit() as txn:
        txn.append("numbers", spark.range(5))
        txn.append("other", spark.range(5))
        store.append("numbers", spark.range(1))
    assert (store.tables(), ids(store.read("numbers"))) == (["numbers"], [0])


def test_concurrent_writes_to_different_tables_do_not_conflict(spark, store):
    store.append("old", spark.range(1))
    with store.edit() as txn:
        txn.append("mine", spark.range(1))
        txn.forget("old")
        store.append("theirs", spark.range(1))
    assert store.tables() == ["mine", "theirs"]


def test_append_enforces_table_schema(spark, store):
    store.append("numbers", spark.range(1))
    with pytest.raises(ValueError, match="id:bigint"):
        store.append("numbers", spark.range(1).select(F.col("id").cast("string")))
    assert store.append(
        "numbers", spark.range(1).withColumn("extra", F.lit(1))
    ).columns == ["id", "extra"]
    assert store.read("numbers").columns == ["id"]


def test_missing_table_error_includes_table_name(store):
    assert store.get("absent") is None
    with pytest.raises(LookupError, match="absent"):
        store.read("absent")


def test_append_each_routes_rows_to_multiple_tables(spark, store):
    target_col = F.when(F.col("id") < 2, "low").otherwise("neither")
    written_df = store.append_each(
        spark.range(3), target_col, {"low": ["id"], "high": ["id"]}
    )
    assert (ids(store.read("low")), ids(store.read("high"))) == ([0, 1], [])
    assert rows(written_df, "id", TARGET) == [(0, "low"), (1, "low"), (2, "neither")]


def test_extract_rewrites_only_affected_partitions(spark, store):
    numbers_df = spark.range(30).select(
        "id", F.nullif(F.floor(F.col("id") / 10), F.lit(2)).alias("tens")
    )
    store.replace("numbers", numbers_df, partition_by=["tens"])
    unaffected_files = {
        path for path in store.read("numbers").inputFiles() if "tens=0" not in path
    }
    for limit, expected in [(3, [0, 1, 2]), (3, []), (5, [3, 4])]:
        assert (
            ids(store.extract("numbers", F.col("id") < F.col("tens") + limit))
            == expected
        )
    assert ids(store.read("numbers")) == list(range(5, 30))
    assert unaffected_files < set(store.read("numbers").inputFiles())
    unused_files = {
        path.as_uri()
        for folder in store.unused_folders()
        for path in Path(folder).rglob("*.parquet")
    }
    all_files = {path.as_uri() for path in Path(store.root).rglob("*.parquet")}
    assert set(map(unquote, all_files - unused_files)) == set(
        store.read("numbers").inputFiles()
    )


def test_extract_handles_escaped_partition_values(spark, store):
    store.replace(
        "numbers",
        spark.range(3).withColumn("name", F.lit("a b/c%")),
        partition_by=["name"],
    )
    assert ids(store.extract("numbers", F.col("id") == 1)) == [1]
    assert rows(store.read("numbers")) == [(0, "a b/c%"), (2, "a b/c%")]


def test_replaced_folders_are_listed_as_unused_but_not_deleted(spark, store):
    store.replace("numbers", spark.range(1))
    (original_folder,) = store.folders("numbers")
    store.replace("numbers", spark.range(2))
    assert store.unused_folders() == [f"{store.root}/{original_folder}"]
    assert Path(store.root, original_folder).is_dir()


def test_root_path_can_contain_glob_characters(spark, tmp_path):
    store = Store(spark, f"file://{tmp_path}/my [new] warehouse{{1}}")
    for _ in range(2):
        store.append(
            "numbers",
            spark.range(2).withColumn("part", F.col("id")),
            partition_by=["part"],
        )
    assert rows(store.read("numbers")) == [(0, 0), (0, 0), (1, 1), (1, 1)]


def test_materialize_writes_to_checkpoint_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert ids(materialized_df) == [0, 1, 2]
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def create_scratch_file():
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))

    existing_file = create_scratch_file()
    with scratch_scope():
        scoped_file = create_scratch_file()
        assert scoped_file.exists()
    assert (
        existing_file.exists(),
        scoped_file.exists(),
        create_scratch_file().exists(),
    ) == (True, False, True)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_folder_raises(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_spark)


def test_latest_version_lookup_uses_few_existence_checks(spark, store):
    for position in range(150):
        store.set_bookmark("job", position)
    with patch.object(
        FileSystemClient, "exists", autospec=True, side_effect=FileSystemClient.exists
    ) as mock_exists:
        assert Store(spark, store.root).bookmark("job") == 149
    assert mock_exists.call_count <= 16
