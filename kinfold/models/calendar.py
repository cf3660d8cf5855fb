"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofweek,
    dayofyear,
    lit,
    month,
    quarter,
    year,
)

from kinfold.functions.dates import date_key, fiscal_quarter, fiscal_year

FIRST_DAY = date(2014, 1, 1)
LAST_DAY = date(2030, 12, 31)


def dim_date(
    spark: SparkSession, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension: one row per day, with calendar and fiscal attributes.

    Weeks start on Sunday. Days before the first Sunday of the year fall in week 0.
    """
    days = spark.range((last - first).days + 1, numPartitions=1).select(
        date_add(lit(first), col("id").cast("int")).alias("calendar_date")
    )
    day = col("calendar_date")
    return days.select(
        date_key(day).alias("date_key"),
        day,
        year(day).alias("calendar_year"),
        quarter(day).alias("calendar_quarter"),
        month(day).alias("calendar_month"),
        date_format(day, "MMMM").alias("month_name"),
        ((dayofyear(day) + 7 - dayofweek(day)) / 7).cast("int").alias("week_of_year"),
        F.day(day).alias("day_of_month"),
        dayofweek(day).alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        dayofweek(day).isin(1, 7).alias("is_weekend"),
        fiscal_year(day).alias("fiscal_year"),
        fiscal_quarter(day).alias("fiscal_quarter"),
    )
