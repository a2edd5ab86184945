"""Test shared scratch storage and concurrent job execution."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.rows import values
from tillhouse.runtime.filesystem import Folder
from tillhouse.runtime.scratch import (
    materialize,
    materialize_and_clean_up,
    scratch_folder,
    scratch_scope,
)
from tillhouse.runtime.session import setting, run_concurrently
from tillhouse.sources.buckets import BucketSpec


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert values(df) == [0, 1, 2]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    before = scratch_folder(spark, "test")
    with scratch_scope():
        within = scratch_folder(spark, "test")
    after = scratch_folder(spark, "test")
    assert [Path(folder).exists() for folder in (before, within, after)] == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        conf={"spark.master": master}, sparkContext=context
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "rows")


def test_job_failure_does_not_stop_concurrent_jobs(spark):
    results = []

    def job(divisor: int) -> None:
        results.append(1 // divisor)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, job, [0, 1, 1])
    assert results == [1, 1]


def test_setting_restores_config_on_exit(spark):
    with setting(spark, "spark.sql.shuffle.partitions", "2"), setting(
        spark, "spark.other", "x"
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.other", None) is None


def test_marker_file_cannot_be_overwritten(spark, root):
    folder = Folder(spark, f"{root}/odd [name]")
    folder.create_text("marker", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("marker", "second")
    assert folder.read_text("marker") == "first"
    assert folder.find("m*r") == ["marker"]


def test_materialize_and_clean_up_removes_intermediate_files(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert values(materialize_and_clean_up(spark, build)) == [1, 2]
    assert not any(
        Path(file.removeprefix("file://")).exists()
        for file in intermediate_dfs[0].inputFiles()
    )


def test_bucketed_read_aggregates_without_shuffle_and_leaves_no_catalog_entry(
    spark, root
):
    bucket_spec = BucketSpec("id", 3)
    folder = f"{root}/it's odd"
    for name in "ab":
        bucket_spec.write(spark.range(2), f"{folder}/{name}")
    counts = (
        bucket_spec.read(spark, "id bigint", folder, ["a", "b"]).groupBy("id").count()
    )
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert (values(counts), "Exchange" in plan) == ([(0, 2), (1, 2)], False)
    assert not spark.catalog.tableExists(re.search(r"tillhouse_buckets_\w+", plan)[0])
