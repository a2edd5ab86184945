"""Test that writes to stored tables are atomic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.rows import day, table, values
from tillhouse.sources.sorted_files import read_with_position, write_sorted
from tillhouse.sources.stored import KeyedTable, StoredTable


@pytest.fixture
def numbers(spark, root):
    return StoredTable(spark, f"{root}/numbers", "id bigint")


def test_new_table_is_empty_with_declared_schema(numbers):
    assert numbers.read().dtypes == [("id", "bigint")]
    assert values(numbers.read()) == []
    assert numbers.lacks([day(1)]) == [day(1)]


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(spark, numbers):
    numbers.publish(spark.range(2), [day(1)])
    snapshot_df = numbers.read()
    numbers.overwrite(snapshot_df.selectExpr("id + 10 AS id"), [day(2)])
    assert values(snapshot_df) == values(numbers.read_batch(day(1))) == [0, 1]
    assert values(numbers.read()) == [10, 11]
    assert numbers.lacks([day(1), day(2), day(3)]) == [day(3)]


def test_failed_write_commits_nothing(spark, numbers):
    numbers.publish(spark.range(1))
    failing_df = spark.range(8).selectExpr(
        "if(id = 7, raise_error('made to fail'), id) AS id"
    )
    with pytest.raises(Exception, match="made to fail"):
        numbers.overwrite(failing_df, [day(1)])
    assert values(numbers.read()) == [0]
    assert numbers.batches() == set()


def test_staged_write_is_invisible_and_commit_fails_on_conflict(spark, numbers):
    staged_write = numbers.draft(spark.range(5))
    numbers.publish(spark.range(1))
    with pytest.raises(FileExistsError):
        numbers.commit(staged_write)
    assert values(numbers.read()) == [0]


def test_sections_are_committed_together_and_cleared_independently(spark, numbers):
    numbers.publish(
        table(spark, "id int, section string", [(1, "rows"), (2, "refused")]), ["a"]
    )
    numbers.clear()
    numbers.create()
    assert values(numbers.read_with_section("rows", "refused")) == [(2, "refused")]
    assert numbers.batches() == {"a"}


def test_compaction_preserves_sections_and_batches(spark, numbers):
    numbers.publish(
        table(spark, "id int, section string", [(1, "rows"), (2, "refused")]), ["a"]
    )
    numbers.publish(spark.range(1), ["b"])
    numbers.compact()
    assert len(numbers.folders()) == 1
    assert (values(numbers.read()), values(numbers.read("refused"))) == ([0, 1], [2])
    assert numbers.batches() == {"a", "b"}


def test_expire_removes_only_superseded_folders_from_current_application(
    spark, numbers
):
    for size in (1, 2):
        numbers.overwrite(spark.range(size))
    other_app_folder = Path(numbers.path, "load=v00000000-earlier", "section=rows")
    other_app_folder.mkdir(parents=True)
    assert numbers.expire() == [str(other_app_folder)]
    remaining = sorted(map(str, Path(numbers.path).glob("load=*/*")))
    assert remaining == [str(other_app_folder), *numbers.folders()]
    assert values(numbers.read()) == [0, 1]


def test_null_partitions_and_empty_loads_can_be_read(spark, root):
    partitioned_table = StoredTable(
        spark, root, "year int, id int", partition_by=["year"]
    )
    for rows in ([(None, 1)], [], [(2025, 2)]):
        partitioned_table.publish(table(spark, "year int, id int", rows))
    assert values(partitioned_table.read()) == [(2025, 2), (None, 1)]


def test_keyed_table_returns_latest_rows_and_compacts_upserts(spark, root):
    schema = "id int, value string"
    keyed_table = KeyedTable(spark, root, schema, ["id"], max_loads=3)
    keyed_table.upsert(table(spark, schema, [(1, "a"), (2, "a")]))
    keyed_table.upsert(table(spark, schema, [(2, None), (3, "b")]))
    assert values(keyed_table.current(near=table(spark, "id int", [(2,), (2,)]))) == [
        (2, None)
    ]
    keyed_table.upsert(table(spark, schema, [(3, "c")]))
    assert len(keyed_table.folders()) == 1
    assert values(keyed_table.current()) == [(1, "a"), (2, None), (3, "c")]


def test_sorted_export_is_globally_ordered_when_read_by_file_name(spread_spark, root):
    path = f"{root}/export"
    write_sorted(spread_spark.range(100).repartition(4), [F.desc("id")], path)
    files = sorted(Path(path).glob("*.parquet"))
    exported_ids = [
        key for file in files for key in pq.read_table(file)["id"].to_pylist()
    ]
    assert len(files) > 1
    assert exported_ids == list(range(99, -1, -1))
    assert values(read_with_position(spread_spark, path, "n")) == list(
        enumerate(exported_ids, start=1)
    )
