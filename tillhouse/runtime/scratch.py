"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime.filesystem import TemporaryFolder
from tillhouse.runtime.session import setting

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM rather than on remote executors."""
    return re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master")) is not None


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below ``spark.checkpoint.dir``, which lasts until the application ends.

    Only a local session may leave the setting out; it then gets the machine's temporary folder.
    """
    base_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        base_dir = f"file:{tempfile.gettempdir()}"
    temp_dir = TemporaryFolder(spark, base_dir, f"tillhouse-{purpose}")
    if scope := _scope.get():
        scope.callback(temp_dir.discard)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write ``rows`` to shared Parquet files and return a DataFrame that reads them back.

    The copy survives executor loss, truncates lineage in iterative jobs, and gives the planner
    accurate size statistics for choosing a join strategy. ``codec`` defaults to the session's.
    """
    return _write_and_reload(rows, scratch_folder(rows.sparkSession, "rows"), codec)


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete intermediate scratch and shuffle files."""
    path = scratch_folder(spark, "rows")
    with scratch_scope(), setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        return _write_and_reload(build_fn(), path)


def _write_and_reload(
    rows: DataFrame, path: str, codec: str | None = None
) -> DataFrame:
    rows.write.mode("append").parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
