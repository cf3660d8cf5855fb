"""Shared scratch space for intermediate results."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kinfold.storage import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def create_scratch_folder(
    spark: SparkSession, purpose: str, *, lasting: bool = False
) -> str:
    """Create a scratch folder accessible to all executors.

    The folder is deleted when the enclosing `scratch_scope` exits. If there is no scope or
    `lasting` is set, it is deleted when the application exits.

    It is created under the cluster's `spark.checkpoint.dir`. Only local sessions may omit that
    setting and fall back to the system temporary folder.
    """
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    folder = files.create_temporary_folder(spark, base_dir, f"kinfold-{purpose}")
    if not lasting:
        _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit. They must not be read afterwards."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            files.remove_temporary_folder(spark, folder)


def stage(rows: DataFrame, purpose: str = "stage", **write_options: str) -> DataFrame:
    """Materialize a DataFrame to scratch space and read it back.

    Unlike a cache, the files survive executor loss. Staging also truncates the lineage and gives
    the optimizer accurate size statistics for broadcast join decisions.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, purpose)
    rows.write.mode("append").options(**write_options).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
