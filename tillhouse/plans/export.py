"""Export the warehouse to a relational database for serving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import union_by_name
from tillhouse.plans.facts import load_checked
from tillhouse.runtime.scratch import is_local_mode, scratch_folder
from tillhouse.runtime.session import run_concurrently
from tillhouse.sources.database import Database, Export, embedded_database
from tillhouse.sources.shop import Shop
from tillhouse.warehouse.dimension import Dimension
from tillhouse.warehouse.mart import rebuild_mart
from tillhouse.warehouse.namespace import Warehouse
from tillhouse.warehouse.tables import SALES_MART, TOO_LONG, TableSpec

DATABASE_SETTING = "spark.tillhouse.jdbc.url"
CONNECTIONS_SETTING = "spark.tillhouse.jdbc.connections"


def get_warehouse_exports(warehouse: Warehouse) -> list[Export]:
    """Return exports of the currently published dimensions, facts and mart, with any primary keys."""

    def build_export(spec: TableSpec, primary_key: str | None, df: DataFrame) -> Export:
        columns = {name: spec.columns[name] for name in df.columns}
        return Export(spec.name, columns, primary_key, df)

    dimensions = warehouse.dimensions.values()
    facts = warehouse.facts.values()
    return [
        *[
            build_export(dim.spec, dim.spec.surrogate_key, dim.versions())
            for dim in dimensions
        ],
        *[build_export(fact.spec, fact.spec.key, fact.rows()) for fact in facts],
        build_export(SALES_MART, None, warehouse.mart.read()),
    ]


def export_warehouse(warehouse: Warehouse, database: Database) -> DataFrame:
    """Overwrite the database's warehouse tables and return source and target row counts for each.

    The warehouse must have been loaded with ``check_lengths``, or the database may reject rows.
    ``too_long_rows`` counts rows quarantined for length violations, which both row counts exclude.
    """
    exports = get_warehouse_exports(warehouse)
    database.publish(exports)
    counts = []
    for export in exports:
        target_count = database.query(
            f"SELECT count(*) AS n FROM {database.schema}.{export.name}"
        )
        source_count = export.rows.agg(F.count("*").alias("warehouse_rows"))
        database_rows = target_count.scalar().cast("bigint").alias("database_rows")
        counts.append(
            source_count.select(
                F.lit(export.name).alias("table_name"), "*", database_rows
            )
        )
    return (
        union_by_name(*counts)
        .join(count_length_violations(warehouse), "table_name", "left")
        .fillna(0)
    )


def count_length_violations(warehouse: Warehouse) -> DataFrame:
    """Count the rows quarantined for exceeding a column length limit, per dimension and fact table."""
    tables = {dim.spec.name: dim.stage for dim in warehouse.dimensions.values()}
    tables |= {fact.spec.name: fact.table for fact in warehouse.facts.values()}
    counts = [
        table.read(TOO_LONG).agg(F.lit(name), F.count("*"))
        for name, table in tables.items()
    ]
    return union_by_name(
        *[count.toDF("table_name", "too_long_rows") for count in counts]
    )


def get_configured_database(spark: SparkSession, url: str | None = None) -> Database:
    """Return the database at ``url`` or ``spark.tillhouse.jdbc.url``.

    If neither is set, local mode falls back to a new embedded database.
    ``spark.tillhouse.jdbc.connections`` limits the number of concurrent write tasks per table.
    """
    if url := url or spark.conf.get(DATABASE_SETTING, None):
        max_connections = int(
            spark.conf.get(CONNECTIONS_SETTING, str(Database.connections))
        )
        return Database(spark, url, connections=max_connections)
    if not is_local_mode(spark):
        raise ValueError(
            f"Set {DATABASE_SETTING} to a database that all executors can reach"
        )
    return embedded_database(spark)


def warehouse_database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse with the database's constraints enforced, export it and reconcile row counts."""
    database = get_configured_database(spark)
    warehouse = load_checked(Shop(spark, data_dir), scratch_folder(spark, "lake"))
    run_concurrently(spark, Dimension.merge, warehouse.dimensions.values())
    run_concurrently(spark, Dimension.empty_stage, warehouse.dimensions.values())
    rebuild_mart(warehouse.mart, warehouse.star())
    return export_warehouse(warehouse, database)
