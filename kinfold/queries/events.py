"""Event and program queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kinfold.insights import revenue
from kinfold.models import events, guests
from kinfold.queries.building import AS_OF, model, models, stored


def fact_event_attendance(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the form submissions that are event or program registrations."""
    return stored(spark, input_dir, output_dir, "fact_event_attendance").drop("reg_day")


def event_participation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write registrations and tickets as one row per contact, franchise, year and role."""
    return stored(spark, input_dir, output_dir, "event_participation")


def event_pass_tiers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write event participation and the highest pass tier ordered per contact and edition."""
    return stored(
        spark, input_dir, output_dir, "event_participation", "event_pass_tiers"
    )


def event_registration_lifecycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write each guest's status per event: attended, cancelled, no-show or still expected."""
    return stored(
        spark, input_dir, output_dir, "event_registration_lifecycle", as_of=as_of
    )


def event_attendance_rates(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return cancellation, attendance and no-show rates and cancellation lead time per event."""
    return guests.attendance_rates(
        model(spark, input_dir, "guest_outcomes", as_of), as_of
    )


def franchise_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each paid edition of a franchise with its date and the next edition's date."""
    return events.franchise_calendar(model(spark, input_dir, "event_participation"))


def event_conversion_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return attendance, payments, cancellations and 30-day membership conversions per edition."""
    return revenue.event_conversion_funnel(
        *models(spark, input_dir, "event_participation", "fact_orders")
    )
