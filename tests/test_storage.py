"""Tests for the data lake, versioned tables and scratch directories."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwise import scratch
from shelfwise.session import object_store_settings
from shelfwise.sources import files
from shelfwise.sources.frames import repartition_scan
from shelfwise.sources.lake import CLEAN_REVIEWS, Lake, read_category
from shelfwise.sources.parquet import write_chunked
from tests.builders import parquet_files
from tests.helpers import assert_rows, get_physical_plan, table

SCHEMA = "category string, key string, value int"
ROWS = [("A", "x", 1), ("A", "x", 1), ("A", None, 2), ("NaN", "y", 3)]


@pytest.fixture
def lake(spark, tmp_path):
    lake = Lake(spark, tmp_path.as_uri())
    lake.write(CLEAN_REVIEWS, table(spark, ROWS, SCHEMA))
    return lake


def with_task_failure(df):
    """Return a DataFrame that raises an error inside a Spark task when evaluated."""
    return df.repartition(2).withColumn(
        "value", F.raise_error(F.lit("lost")).cast("int")
    )


def test_read_category_scans_only_its_partition(spark, lake):
    df = read_category(spark, lake.root, "clean", "review", "NaN")
    assert_rows(df, ROWS[3:])
    assert all("category=NaN" in path for path in df.inputFiles())
    assert_rows(read_category(spark, lake.root, "clean", "review", "a"), [])


def test_partition_overwrite_preserves_other_categories(spark, lake):
    lake.write(
        CLEAN_REVIEWS,
        table(spark, [("B", "z", 4), ("A", "z", 5)], SCHEMA),
        ["B", "NaN"],
    )
    assert_rows(lake.read(CLEAN_REVIEWS), [*ROWS[:3], ("B", "z", 4)])


def test_failed_overwrite_preserves_existing_rows(spark, lake):
    with pytest.raises(Exception, match="lost"):
        lake.write(CLEAN_REVIEWS, with_task_failure(table(spark, ROWS, SCHEMA)), ["A"])
    assert_rows(lake.read(CLEAN_REVIEWS), ROWS)


def test_empty_dataset_is_readable(spark, lake):
    lake.write(CLEAN_REVIEWS, table(spark, [], SCHEMA))
    assert lake.read(CLEAN_REVIEWS).columns == ["category", "key", "value"]
    assert_rows(lake.read(CLEAN_REVIEWS), [])


def test_rejects_path_traversal_in_category(spark, lake):
    with pytest.raises(ValueError, match="not a category"):
        lake.write(CLEAN_REVIEWS, table(spark, [], SCHEMA), ["A/../.."])


def test_write_chunked_caps_rows_per_file_and_overwrites(spark, tmp_path):
    write_chunked(spark.range(100, numPartitions=1), str(tmp_path), max_rows=10)
    assert (
        write_chunked(
            spark.range(25, numPartitions=1), str(tmp_path), max_rows=10
        ).count()
        == 25
    )
    row_counts = [pq.read_metadata(path).num_rows for path in parquet_files(tmp_path)]
    assert sorted(row_counts) == [5, 10, 10]


def test_write_chunked_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_chunked(spark.range(3), str(tmp_path))


def test_scan_with_enough_partitions_is_not_shuffled(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_physical_plan(
        repartition_scan(write_chunked(spark.range(parallelism), str(tmp_path), 1))
    )


def test_scratch_scope_removes_only_its_own_directories(spark):
    outer_dir = scratch.create_scratch_dir(spark, "test")
    with scratch.scratch_scope():
        scoped_dir = scratch.create_scratch_dir(spark, "test")
        assert files.exists(spark, scoped_dir)
    assert files.filter_existing_paths(spark, [outer_dir, scoped_dir]) == [outer_dir]
    assert outer_dir.startswith(spark.sparkContext.getCheckpointDir())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_object_store_settings_are_read_from_environment():
    # The endpoint and secret are dummy test values.
    environ = {
        "AWS_ENDPOINT_URL": "https://store.invalid",
        "AWS_SECRET_ACCESS_KEY": "made-up",
    }
    assert object_store_settings(environ) == {
        "spark.hadoop.fs.s3a.endpoint": "https://store.invalid",
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }
    assert object_store_settings({}) == {}
