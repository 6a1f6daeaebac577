"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from nightporter.sources.folders import Folder, OwnedFolder

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; only a one-machine session may lack it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


@cache
def _get_session_folder(spark: SparkSession, parent: str) -> str:
    folder = OwnedFolder(Folder(spark, parent), prefix="nightporter-")
    folder.remove_at_exit()
    return folder.path


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, scoped to the session by default."""
    parent = _temporary_folder.get() or _get_session_folder(
        spark, get_shared_folder(spark)
    )
    return f"{parent}/{uuid.uuid4().hex}"


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete results materialized within the block on exit. Intended for long-running jobs."""
    folder = OwnedFolder(
        Folder(spark, _get_session_folder(spark, get_shared_folder(spark)))
    )
    token = _temporary_folder.set(folder.path)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        folder.remove()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block ends, instead of at garbage collection."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, computing it once and truncating lineage.

    Unlike a checkpoint, a Parquet table gives the optimizer accurate size statistics, so it is
    broadcast only when it is small. It also supports column pruning.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate results."""
    path = new_scratch_path(spark)
    with temporary_results(spark):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
