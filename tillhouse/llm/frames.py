"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import unique_column_name
from tillhouse.operators.dedupe import latest_per_key

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, such as ``documents`` or ``pages``, from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches to 4 MB in the DataFrame's session, unless a limit is already set.

    Spark's default suits narrow rows. With documents, each task would hold several copies of a
    64 MB batch off-heap, where no executor memory setting accounts for them.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, "4m")
    return df


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as bigint and ``text`` as string, and limit the Arrow batch size."""
    typed_docs = docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )
    return limit_arrow_batch_size(typed_docs)


def deduplicate_by_id(df: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """Drop rows with a null id, and keep the row with the greatest ``order_column`` for each id.

    Ids are checked for uniqueness first, so full rows are shuffled only if there are duplicates.
    """
    df = df.filter(F.col(id_column).isNotNull())
    has_unique_ids = df.groupBy(id_column).count().filter("count > 1").count() == 0
    return df if has_unique_ids else latest_per_key(df, [id_column], [order_column])


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_column = unique_column_name("_fields", df)
    with_struct = df.withColumn(temp_column, struct)
    fields = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]
