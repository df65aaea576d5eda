"""Materialization of intermediate tables in the cluster's shared folder.

A materialized table truncates lineage, survives executor loss and gives the planner accurate sizes.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cinelake.filesystem import CreatedFolderTracker, join_path, qualify_path
from cinelake.session import is_local, shuffle_partitions

_active_scope: ContextVar[CreatedFolderTracker | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may go without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinelake-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return join_path(get_shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder that is deleted when the active scope exits."""
    return _reserve_scratch_path(spark, _active_scope.get())


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once by writing them to the shared folder and reading them back."""
    return _store(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def materialized_by(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Materialize `rows` as a table bucketed by `key`, so that joins on that key do not shuffle it.

    Bucketing metadata lives in the session catalog, so the table stays registered until exit.
    `rows` should already be partitioned by `key`; otherwise every task writes a file per bucket.
    """
    spark = rows.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(shuffle_partitions(spark), key)
    writer.saveAsTable(
        table_name, format="parquet", path=qualify_path(spark, new_scratch_path(spark))
    )
    try:
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block on exit.

    Results that depend on them must be written or collected within the block, or passed to the
    yielded function, which materializes them in a table that outlives this scope.
    """
    parent_scope = _active_scope.get()
    scope = CreatedFolderTracker(spark)
    token = _active_scope.set(scope)
    try:
        yield lambda rows: _store(rows, _reserve_scratch_path(spark, parent_scope))
    finally:
        _active_scope.reset(token)
        scope.remove()


class IterationState:
    """State of an iterative algorithm. Each step is materialized and replaces the previous one."""

    def __init__(self, spark: SparkSession):
        self._steps = CreatedFolderTracker(spark)

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, which may depend on the previous step, then delete that step."""
        path = new_scratch_path(rows.sparkSession)
        self._steps.claim(path)
        materialized_df = _store(rows, path)
        self._steps.remove(keep=(path,))
        return materialized_df


def _reserve_scratch_path(
    spark: SparkSession, scope: CreatedFolderTracker | None
) -> str:
    path = new_folder_path(spark, "scratch")
    if scope:
        scope.claim(path)
    return path


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
