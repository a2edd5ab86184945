"""Check that a daily load's shuffle volume scales with the batch size, not the history size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import day
from tests.support.shuffles import max_task_shuffle_read_rows
from tillhouse.operators.columns import conform_to_schema
from tillhouse.operators.sequences import HOT_KEY_SETTING
from tillhouse.sources.feeds import Feed
from tillhouse.warehouse.history import HistoryTable
from tillhouse.warehouse.silver import SILVER_TABLES

HISTORY, NEWS = 50_000, 50


def make_silver_feed(spark: SparkSession, feed: Feed) -> DataFrame:
    """Build a silver feed with many ids on day 1, and a few existing and new ids on day 2."""
    id_columns = {
        field.raw: F.col("id") for field in feed.own_fields if field.raw.endswith("id")
    }
    day1_df = spark.range(HISTORY).withColumn("process_date", F.lit(day(1)))
    day2_df = spark.range(HISTORY - NEWS, HISTORY + NEWS).withColumn(
        "process_date", F.lit(day(2))
    )
    raw_df = day1_df.union(day2_df).withColumns(
        {**id_columns, "seq": F.col("id"), "op": F.lit("U")}
    )
    return SILVER_TABLES[feed].transform(
        conform_to_schema(raw_df, f"{feed.schema}, process_date date")
    )


def test_hot_key_history_is_distributed_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(HOT_KEY_SETTING, "1000")
    changes_df = session.range(10_001).selectExpr(
        "'hot' AS key",
        "id AS seq",
        "'U' AS cdc_operation",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2025-01-01') AS updated_at",
    )
    history = HistoryTable(
        session, str(tmp_path / "history"), "key", {"city": "string"}
    )
    history.apply(changes_df.filter("seq <> 5000"))
    late_df = changes_df.filter("seq = 5000")
    assert (
        max_task_shuffle_read_rows(
            session, lambda: history.apply(late_df), tmp_path / "log"
        )
        < 6_000
    )
    assert history.versions().select("version_no").distinct().count() == 10_001
