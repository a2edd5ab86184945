"""Erase deleted customers' PII from every storage layer.

All rows, IDs, cities, countries, keys and validity timestamps are kept, so sales totals are unchanged.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import name_part
from tillhouse.operators.changes import CHANGE_ORDER, filter_valid_changes
from tillhouse.operators.columns import union_by_name
from tillhouse.operators.dedupe import latest_per_key
from tillhouse.operators.joins import join_skewed, might_match
from tillhouse.plans.landing import scratch_lake
from tillhouse.plans.silver import run_silver
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.sources.admissions import Admissions
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.feeds import CUSTOMERS
from tillhouse.sources.shop import Shop
from tillhouse.sources.silver import Silver
from tillhouse.sources.stored import StoredTable
from tillhouse.warehouse.namespace import Warehouse
from tillhouse.warehouse.silver import SILVER_TABLES

PII_COLUMNS = (
    "cust_name",
    "cust_first_name",
    "cust_last_name",
    "cust_email",
    "cust_phone",
    "cust_address",
    "zipcode",
    "hash_value",
    "record",
)
_REPORT_COLUMNS = ("email", "phone", "address", "city", "country")
_ERASURE_LOG_SCHEMA = "customer_id string, layer string, row_count bigint"


class DeletedCustomers(NamedTuple):
    """Customer IDs whose latest valid change is a delete, with a cheap prefilter for their rows."""

    ids: DataFrame
    suspect: Column

    @classmethod
    def of(cls, changes: DataFrame) -> "DeletedCustomers":
        """Find deleted customers as merges do: use each day's latest row if its operation is valid."""
        daily_latest = latest_per_key(
            changes, ["customer_id", "process_date"], CHANGE_ORDER
        )
        valid_changes = filter_valid_changes(daily_latest, "customer_id")
        latest_changes = latest_per_key(
            valid_changes, ["customer_id"], ["process_date"]
        )
        ids = materialize(
            latest_changes.filter(F.col("cdc_operation") == "D").select("customer_id")
        )
        return cls(ids, might_match(ids))

    def marked(self, df: DataFrame) -> DataFrame:
        """Add an ``erased`` flag for deleted customers, shuffling only rows that pass the prefilter."""
        flags = self.ids.withColumn("erased", F.lit(True))
        flagged_candidates = join_skewed(
            df.filter(self.suspect), flags, "customer_id", "left"
        )
        return union_by_name(df.filter(~self.suspect), flagged_candidates).fillna(
            {"erased": False}
        )

    def exposed(self, df: DataFrame) -> DataFrame:
        """Return deleted customers' rows that still contain PII."""
        return self.marked(df).filter(
            F.col("erased") & F.coalesce(*_get_pii_columns(df)).isNotNull()
        )

    def blanked(self, df: DataFrame) -> DataFrame:
        """Return all rows, with PII columns set to null for deleted customers."""
        redacted_columns = {
            name: F.when(~F.col("erased"), F.col(name)) for name in _get_pii_columns(df)
        }
        return self.marked(df).withColumns(redacted_columns).drop("erased")


def read_customer_layers(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read customer rows from Bronze, Silver and the dimension, with standardized column names."""
    bronze = Bronze(spark, root)
    return {
        "bronze": CUSTOMERS.standardize(
            bronze.read_days(CUSTOMERS, bronze.days(CUSTOMERS))
        ),
        "silver": Silver(spark, root).read(SILVER_TABLES[CUSTOMERS]),
        "dimension": Warehouse(spark, root).dimensions[CUSTOMERS].versions(),
    }


def get_erasure_log(spark: SparkSession, root: str) -> StoredTable:
    """Return the audit table of erased customer IDs and their row counts per layer at first erasure."""
    return StoredTable(spark, f"{root}/Erasures", _ERASURE_LOG_SCHEMA)


def erase_deleted_customers(spark: SparkSession, root: str) -> list[str]:
    """Redact deleted customers' PII in all three layers. The staging table must be empty.

    Only Bronze batches and Silver partitions that still contain this PII are rewritten, so reruns
    are idempotent and complete an interrupted run. Copies in the admissions store are also
    redacted, including rejected records. Returns the superseded directories written by other
    applications; erasure is complete once they are deleted. Files owned by external systems and
    rejected records with an unparseable ID are left unchanged and need a retention policy.
    """
    bronze = Bronze(spark, root)
    dimension = Warehouse(spark, root).dimensions[CUSTOMERS]
    admissions = Admissions(spark, root)
    admissions.land_pending()
    dimension.empty_stage()
    with scratch_scope():
        layers = read_customer_layers(spark, root)
        deleted = DeletedCustomers.of(layers["bronze"])
        _append_erasure_log(
            get_erasure_log(spark, root), _union_and_flag_layers(deleted, layers)
        )

        batches = CUSTOMERS.standardize(bronze.read_batches(CUSTOMERS))
        partition_key = F.concat_ws("/", "process_date", "batch")
        if partitions := _collect_distinct_folders(
            deleted.exposed(batches), partition_key
        ):
            redacted_df = deleted.blanked(
                batches.filter(partition_key.isin(partitions))
            )
            bronze.land(CUSTOMERS, redacted_df, F.col("batch"))
        if load_dates := _collect_distinct_folders(
            deleted.exposed(layers["silver"]), F.col("ingestion_date")
        ):
            silver = Silver(spark, root)
            table = SILVER_TABLES[CUSTOMERS]
            silver.write_days(
                table, deleted.blanked(silver.read(table, load_dates)), load_dates
            )
        if not deleted.exposed(layers["dimension"]).isEmpty():
            dimension.compact(deleted.blanked)
        if not deleted.exposed(admissions.all_records()).isEmpty():
            admissions.rewrite(deleted.blanked)
    Warehouse(spark, root).refresh_schema()
    return [*dimension.stage.expire(), *dimension.table.expire(), *admissions.expire()]


def deleted_customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers into all layers, erase deleted customers' PII and return every stored row."""
    root = scratch_lake(Shop(spark, data_dir), [CUSTOMERS])
    load_dates = Bronze(spark, root).days(CUSTOMERS)
    run_silver(spark, root, *load_dates, feeds=[CUSTOMERS])
    silver_df = Silver(spark, root).read(SILVER_TABLES[CUSTOMERS])
    Warehouse(spark, root).dimensions[CUSTOMERS].load(silver_df, load_dates)
    erase_deleted_customers(spark, root)
    layers = read_customer_layers(spark, root)
    return _union_and_flag_layers(DeletedCustomers.of(layers["bronze"]), layers).select(
        "layer",
        "customer_id",
        F.coalesce("process_date", F.to_date("record_start_ts")).alias("load_date"),
        "erased",
        F.coalesce("cust_first_name", name_part(F.col("cust_name"), 1)).alias(
            "first_name"
        ),
        *[F.col(f"cust_{name}").alias(name) for name in _REPORT_COLUMNS],
    )


def _get_pii_columns(df: DataFrame) -> list[str]:
    return [name for name in PII_COLUMNS if name in df.columns]


def _union_and_flag_layers(
    deleted: DeletedCustomers, layers: dict[str, DataFrame]
) -> DataFrame:
    layer_dfs = [df.withColumn("layer", F.lit(name)) for name, df in layers.items()]
    return deleted.marked(union_by_name(*layer_dfs))


def _append_erasure_log(erasure_log: StoredTable, flagged_df: DataFrame) -> None:
    counts = (
        flagged_df.filter("erased")
        .groupBy("customer_id", "layer")
        .count()
        .toDF(*erasure_log.columns)
    )
    new_entries = materialize(
        counts.join(erasure_log.read(), ["customer_id", "layer"], "left_anti")
    )
    if not new_entries.isEmpty():
        erasure_log.publish(new_entries)


def _collect_distinct_folders(df: DataFrame, partition_key: Column) -> list:
    """Collect distinct partition values to the driver; there are only a few per calendar day."""
    return df.agg(F.collect_set(partition_key)).first()[0]
