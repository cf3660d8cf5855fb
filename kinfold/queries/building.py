"""Default dates and model-building helpers shared by the queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinfold.models import wide
from kinfold.plans.run import PipelineRun
from kinfold.plans.warehouse import Warehouse
from kinfold.sources.tables import read_table
from kinfold.storage.scratch import create_scratch_folder

# Default reporting date for the queries.
AS_OF = date(2026, 6, 15)

# Incremental jobs run twice: first on data that arrived before this cutoff, then on the rest.
SECOND_RUN_START = datetime(2026, 1, 1, tzinfo=UTC)


def get_or_create_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Return the warehouse at `output_dir` if given, otherwise an empty one in scratch space."""
    return Warehouse(spark, output_dir or create_scratch_folder(spark, "warehouse"))


def new_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> PipelineRun:
    """Create a new pipeline run over the raw tables."""
    return PipelineRun(get_or_create_warehouse(spark, output_dir), input_dir, as_of)


def models(
    spark: SparkSession, input_dir: str, *names: str, as_of: date = AS_OF
) -> list[DataFrame]:
    """Compute the named models, evaluating shared dependencies once."""
    return new_run(spark, input_dir, as_of=as_of).compute(*names)


def model(
    spark: SparkSession, input_dir: str, name: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute a single model."""
    return models(spark, input_dir, name, as_of=as_of)[0]


def stored(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    *names: str,
    as_of: date = AS_OF
) -> DataFrame:
    """Build and persist the named models, and return the last one as a DataFrame."""
    return new_run(spark, input_dir, output_dir, as_of).store(*names)[-1]


def contact_view(
    spark: SparkSession, input_dir: str, *sections: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the wide contact table with only the given sections."""
    return wide.contact_360(
        *models(spark, input_dir, "dim_contact", *sections, as_of=as_of)
    )


def payloads_per_run(spark: SparkSession, input_dir: str) -> dict[int, DataFrame]:
    """Split the API payloads into two incremental batches, keyed by run number."""
    payloads = read_table(spark, input_dir, "api_payloads")
    is_first_run = col("fetched_at") < SECOND_RUN_START
    return {1: payloads.filter(is_first_run), 2: payloads.filter(~is_first_run)}
