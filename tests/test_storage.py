"""Test intermediate storage locations, cleanup and idempotency under task retries."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from playlake.sources import landing, storage
from playlake.sources.lake import temporary_table, write_table
from tests.helpers import (
    read_data_files,
    make_df,
    fail_first_task_attempt,
    make_raw_file,
)


def make_mock_session(master, shared_dir):
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get = {storage.SHARED_FOLDER_SETTING: shared_dir}.get
    return spark


def test_cluster_uses_configured_shared_dir():
    spark = make_mock_session("yarn", "hdfs:///shared")
    storage.get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://localhost:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER_SETTING):
        storage.get_shared_folder(make_mock_session(master, None))


def test_temporary_table_uses_shared_dir_and_is_deleted_on_error(spark):
    sibling_dir = storage.create_work_dir(spark, "numbers")
    with pytest.raises(ZeroDivisionError), temporary_table(
        spark.range(3), "numbers"
    ) as numbers_df:
        path = numbers_df.inputFiles()[0]
        assert storage.get_shared_folder(spark).removeprefix("file:") in path
        assert numbers_df.count() == 3
        raise ZeroDivisionError
    assert not storage.exists(spark, path)
    assert storage.exists(spark, sibling_dir)


def test_task_retry_does_not_double_count_rows(spark, lake):
    numbers_df = fail_first_task_attempt(spark.range(100, numPartitions=2))
    total = F.sum("id")
    write_metrics = write_table(
        numbers_df, lake.path("numbers"), tallies={"total": total}
    )
    assert write_metrics == {"rows": 100, "total": 4950}
    assert spark.read.parquet(lake.path("numbers")).count() == 100
    checkpointed_df, aggregates = storage.checkpoint_with_aggregates(
        numbers_df, total=total
    )
    assert (checkpointed_df.count(), aggregates) == (100, {"total": 4950})


def test_task_retry_lands_each_file_once(spark, lake):
    files = [make_raw_file([i], f"Team {i}") for i in range(20)]
    landing.land_files(
        fail_first_task_attempt(make_df(spark, "raw_files", files).coalesce(2)), lake
    )
    expected = {file["object_key"]: file["content"].encode() for file in files}
    assert read_data_files(lake.root, "*.json") == expected
