"""Spark runtime helpers for the corpus operators."""

import io
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

import kinfold
from kinfold.llm.arrays import ROW_BYTES
from kinfold.storage import files
from kinfold.storage.scratch import create_scratch_folder, stage

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_code(spark: SparkSession) -> None:
    """Distribute this package to executors so Python workers can import it without installation."""
    sc = spark.sparkContext
    if sc in _shipped_contexts:
        return
    package_dir = Path(kinfold.__file__).parent
    if (
        package_dir.is_dir()
    ):  # Otherwise it is in an archive that Spark has already distributed.
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = (
            f"{create_scratch_folder(spark, 'code', lasting=True)}/kinfold-modules.zip"
        )
        files.create_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
    _shipped_contexts.add(sc)


def estimate_partition_count(df: DataFrame, target_bytes: int) -> int:
    """Estimate the partition count for a target size, with default parallelism as the minimum."""
    total_bytes = (
        df.agg(F.sum(octet_length("text").cast("long") + ROW_BYTES)).first()[0] or 0
    )
    return max(
        total_bytes // target_bytes + 1, df.sparkSession.sparkContext.defaultParallelism
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Stage a DataFrame in shared scratch storage and release its upstream shuffle files."""
    staged_df = stage(df, label)
    clean_up_shuffles(df.sparkSession)
    return staged_df


def clean_up_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC to free unused shuffle files ahead of Spark's 30-minute periodic GC."""
    spark._jvm.System.gc()
