"""Test upper bounds on shuffle volume, rows written and rows per task."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.compare import assert_same_table
from tests.support.rows import day, values
from tests.support.shuffles import (
    bytes_shuffled,
    max_task_shuffle_read_rows,
    rows_shuffled,
    rows_written_per_task,
)
from tillhouse import policy
from tillhouse.models.recommendations import product_recommendations
from tillhouse.operators.columns import conform_to_schema, union_by_name
from tillhouse.operators.dedupe import split_duplicate_candidates
from tillhouse.operators.joins import (
    TASK_ROWS_SETTING,
    join_repartitioned,
    estimate_join_tasks,
)
from tillhouse.operators.sequences import HOT_KEY_SETTING
from tillhouse.plans import marts
from tillhouse.plans.initial import build_initial_batch
from tillhouse.quality.losses import orphan_references
from tillhouse.runtime.session import setting
from tillhouse.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDERS,
    ORDER_DETAILS,
    PRODUCTS,
    Feed,
)
from tillhouse.sources.shop import Shop
from tillhouse.sources.stored import StoredTable
from tillhouse.streaming.matching import OrderLineJoinStream

NUM_ORDER_LINES = 20_000


def make_synthetic_feed(spark: SparkSession, feed: Feed) -> DataFrame:
    """Generate a feed with long IDs. Half the order lines reference one product with two versions."""
    id_specs = {
        CUSTOMERS: (200, {"customerid": "n"}),
        PRODUCTS: (200, {"productid": "n"}),
        ORDERS: (NUM_ORDER_LINES // 2, {"orderid": "n", "customerid": "n % 200"}),
        ORDER_DETAILS: (
            NUM_ORDER_LINES,
            {
                "orderdetailid": "n",
                "orderid": f"n % {NUM_ORDER_LINES // 2}",
                "productid": "n % 2 * n % 199",
            },
        ),
    }
    num_keys, id_exprs = id_specs[feed]
    # The last row is an update to the first ID, loaded on day 2.
    is_update = F.col("id") == num_keys
    columns = {
        **{
            name: F.expr(f"sha2(string({id_expr}), 256)")
            for name, id_expr in id_exprs.items()
        },
        "seq": F.col("id"),
        "op": F.when(is_update, "U").otherwise("I"),
        "quantity": F.when(is_update, 2).otherwise(1),
        "orderdate": F.lit(day(1)),
        "updated_at": F.lit(day(1)),
        "batch_id": F.lit("first"),
        "process_date": F.when(is_update, day(2)).otherwise(day(1)),
    }
    df = spark.range(num_keys + 1, numPartitions=2).withColumn(
        "n", F.col("id") % num_keys
    )
    return conform_to_schema(
        df.withColumns(columns), f"{feed.schema}, process_date date"
    )


@pytest.fixture(scope="module")
def shop(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Shop:
    """Return a shop of synthetic feeds in a session configured to plan them as large tables."""
    session = spark.newSession()
    data_dir = tmp_path_factory.mktemp("shop")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(HOT_KEY_SETTING, "500")
    for feed in FEEDS:
        make_synthetic_feed(session, feed).write.parquet(
            f"{data_dir}/bronze_{feed.name}.parquet"
        )
    return Shop(session, str(data_dir))


def test_duplicate_and_null_keys_are_never_classified_as_unique(shop):
    df = shop.spark.range(3_000).selectExpr("nullif(id % 2900, 0) AS key")
    unique_keys, duplicate_candidates = map(
        values, split_duplicate_candidates(df, ["key"])
    )
    assert len(unique_keys) + len(duplicate_candidates) == 3_000
    assert len(unique_keys) > 2_700
    assert set(unique_keys) <= set(range(100, 2_900))


def test_initial_batch_shuffles_only_facts_with_duplicate_keys(shop, tmp_path):
    def build_batch() -> None:
        batch = build_initial_batch(
            ORDER_DETAILS, shop.raw(ORDER_DETAILS), day(1)
        ).toArrow()
        assert batch["quantity"].to_pylist() == [1] * NUM_ORDER_LINES

    assert (
        bytes_shuffled(shop.spark, build_batch, tmp_path / "log") < 30 * NUM_ORDER_LINES
    )


def test_incremental_refresh_distributes_hot_product_rows_across_tasks(shop):
    added_df = marts.mart_incremental_refresh(shop.spark, shop.data_dir)
    rows_per_file = values(
        added_df.withColumn("file", F.input_file_name()).groupBy("file").count(),
        "count",
    )
    assert max(rows_per_file) < NUM_ORDER_LINES / 8 < sum(rows_per_file) / 4


@pytest.mark.parametrize("job", [marts.sales_mart, marts.sales_mart_as_of])
def test_mart_write_distributes_hot_product_rows_across_tasks(shop, job, tmp_path):
    rows_per_task = rows_written_per_task(
        shop.spark, lambda: job(shop.spark, shop.data_dir), tmp_path / "log"
    )
    assert max(rows_per_task) < sum(rows_per_task) / 3


@pytest.mark.parametrize("job", [marts.sales_mart, marts.sales_mart_as_of])
def test_large_mart_scales_tasks_beyond_session_shuffle_partitions(shop, job, tmp_path):
    with setting(shop.spark, TASK_ROWS_SETTING, "800"):
        rows_per_task = rows_written_per_task(
            shop.spark, lambda: job(shop.spark, shop.data_dir), tmp_path / "log"
        )
    assert sum(rows_per_task) >= NUM_ORDER_LINES
    assert max(rows_per_task) < 2_400


@pytest.mark.parametrize("job", [marts.sales_mart, marts.sales_mart_as_of])
def test_mart_output_is_independent_of_task_count(shop, awkward_shop, job):
    expected = job(shop.spark, awkward_shop.data_dir).toArrow()
    with setting(shop.spark, TASK_ROWS_SETTING, "100"), setting(
        shop.spark, HOT_KEY_SETTING, "5"
    ):
        assert estimate_join_tasks(Shop(shop.spark, awkward_shop.data_dir).lines())
        assert_same_table(job(shop.spark, awkward_shop.data_dir).toArrow(), expected)


def test_join_task_estimate_scales_with_output_rows(shop):
    df = shop.spark.range(1_000).selectExpr("id % 2 AS key")
    versions = shop.spark.range(9).selectExpr("id * 0 AS key")
    assert estimate_join_tasks(df, (df, versions, "key")) is None
    with setting(shop.spark, TASK_ROWS_SETTING, "100"):
        assert estimate_join_tasks(df, (df, versions, "key")) == 50
        assert estimate_join_tasks(df, (df.limit(0), versions, "key")) == 10


def test_repartitioned_join_splits_hot_key_across_tasks(shop, tmp_path):
    def run_join() -> None:
        joined_df = join_repartitioned(
            df, shop.spark.range(8_000).toDF("key"), "key", "id", tasks=16
        )
        assert values(joined_df, "id") == list(range(8_000))

    df = shop.spark.range(8_000).selectExpr("id % 2 * id AS key", "id")
    assert max_task_shuffle_read_rows(shop.spark, run_join, tmp_path / "log") < 2_500


def test_recommendations_shuffle_numeric_indices_instead_of_string_ids(
    shop, tmp_path, monkeypatch
):
    def run_recommendations() -> None:
        assert (
            product_recommendations(shop.spark, shop.data_dir).toArrow().num_rows
            == 200 * 10
        )

    monkeypatch.setattr(policy, "LAUNCH_DATE", day(2))
    assert (
        bytes_shuffled(shop.spark, run_recommendations, tmp_path / "log")
        < 450 * NUM_ORDER_LINES
    )


def test_compaction_merges_files_without_shuffle(spark, tmp_path):
    stored_table = StoredTable(
        spark, str(tmp_path / "table"), "id bigint, part int", ["part"]
    )
    for start in (0, 100, 200):
        stored_table.publish(
            spark.range(start, start + 100).withColumn("part", F.col("id") % 2)
        )
    assert rows_shuffled(spark, stored_table.compact, tmp_path / "log") == 0
    assert len(stored_table.read().inputFiles()) == 2
    assert values(stored_table.read()) == [
        (row_id, row_id % 2) for row_id in range(300)
    ]


def test_as_of_mart_shuffles_order_lines_only_for_joins(shop, tmp_path):
    def build_mart() -> None:
        assert (
            marts.sales_mart_as_of(shop.spark, shop.data_dir).count() == NUM_ORDER_LINES
        )

    assert (
        bytes_shuffled(shop.spark, build_mart, tmp_path / "log") < 470 * NUM_ORDER_LINES
    )


def test_stream_join_writes_each_input_record_once(shop, tmp_path):
    def merge_batch() -> None:
        feeds = shop.sent(ORDERS), shop.sent(ORDER_DETAILS)
        sides = [df.withColumn("is_order", F.lit(n == 0)) for n, df in enumerate(feeds)]
        job.merge(
            conform_to_schema(
                union_by_name(*sides).withColumn("stamp", F.lit(0)), job.table.schema
            ),
            "first",
        )

    job = OrderLineJoinStream(shop.spark, str(tmp_path / "join"))
    rows_written = sum(rows_written_per_task(shop.spark, merge_batch, tmp_path / "log"))
    record_count = job.table.read().count()
    match_count = job.result().count()
    assert (record_count, match_count) == (
        NUM_ORDER_LINES + NUM_ORDER_LINES // 2 + 2,
        NUM_ORDER_LINES + 4,
    )
    assert rows_written == record_count + match_count


def test_current_mart_shuffles_order_lines_only_for_joins(shop, tmp_path):
    def build_mart() -> None:
        assert (
            marts.sales_mart_current(shop.spark, shop.data_dir).count()
            == NUM_ORDER_LINES
        )

    assert (
        bytes_shuffled(shop.spark, build_mart, tmp_path / "log") < 440 * NUM_ORDER_LINES
    )


def test_orphan_check_shuffles_ids_instead_of_full_rows(shop, tmp_path):
    def check_orphans() -> None:
        assert orphan_references(shop.spark, shop.data_dir).collect() == []

    assert (
        bytes_shuffled(shop.spark, check_orphans, tmp_path / "log")
        < 300 * NUM_ORDER_LINES
    )
