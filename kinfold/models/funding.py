"""Funding aggregates by category and by investor."""

import csv
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    year,
)

from kinfold.functions.lists import sorted_set
from kinfold.operators.frames import create_local_dataframe
from kinfold.operators.joins import lookup
from kinfold.operators.ranking import top_rows_per_group

TOP_SECTORS = 3


def funding_taxonomy(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Load the taxonomy from a CSV with `funding_type` and `category` headers.

    Uses the bundled file if no path is given.
    """
    if path is None:
        bundled_csv = (
            resources.files(__package__)
            .joinpath("funding_types.csv")
            .read_text("utf-8")
        )
        _, *rows = csv.reader(bundled_csv.splitlines())
        return create_local_dataframe(
            spark, rows, "funding_type string, category string"
        )
    raw_taxonomy = spark.read.csv(path, header=True, escape='"')
    return raw_taxonomy.groupBy("funding_type").agg(F.min("category").alias("category"))


def funding_by_category(company_master: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Aggregate round counts, company counts and USD raised by category and year."""
    funding_rounds = company_master.select("company_uuid", inline("funding_rounds"))
    return (
        lookup(funding_rounds, taxonomy, "funding_type")
        .groupBy(
            coalesce("category", lit("Unmapped")).alias("category"),
            year("funding_date").alias("funding_year"),
        )
        .agg(
            count("*").alias("rounds"),
            count_distinct("company_uuid").alias("companies"),
            coalesce(F.sum("amount_raised_in_usd"), lit(0)).alias("total_usd"),
        )
    )


def investments(company_master: DataFrame) -> DataFrame:
    """Return one row per funding round and investor, deduplicating investors within a round."""
    funding_rounds = company_master.select(
        "company_uuid",
        col("name").alias("company_name"),
        sorted_set("sector_tags.sector").alias("sectors"),
        inline("funding_rounds"),
    )
    investor_name = expr(
        "array_max(filter(investors, i -> i.investor_uuid = investor_uuid).name)"
    )
    return (
        funding_rounds.withColumn(
            "investor_uuid", explode(sorted_set("investors.investor_uuid"))
        )
        .withColumn("investor_name", investor_name)
        .drop("investors")
    )


def investment_facts(company_master: DataFrame) -> DataFrame:
    """Build the investment fact table, with one row per investor, company and funding round."""
    return investments(company_master).select(
        "investor_uuid",
        "investor_name",
        "company_uuid",
        "company_name",
        "funding_uuid",
        "funding_date",
        "funding_stage",
        "funding_type",
        "amount_raised_in_usd",
    )


def investor_portfolios(company_master: DataFrame) -> DataFrame:
    """Summarize each investor's deal count, capital, portfolio companies and top sectors."""
    deals = investments(company_master)
    holdings = deals.groupBy("investor_uuid", "company_uuid", "company_name").agg(
        F.max("investor_name").alias("investor_name"),
        count("*").alias("deals"),
        F.sum("amount_raised_in_usd").alias("capital"),
    )
    portfolios = holdings.groupBy("investor_uuid").agg(
        F.max("investor_name").alias("investor_name"),
        F.sum("deals").alias("total_investments"),
        coalesce(F.sum("capital"), lit(0)).alias("total_capital_usd"),
        count("*").alias("portfolio_size"),
        sort_array(collect_set("company_name")).alias("portfolio_companies"),
    )
    return portfolios.join(top_sectors(deals), "investor_uuid", "left").withColumn(
        "top_sectors", coalesce("top_sectors", array())
    )


def top_sectors(deals: DataFrame) -> DataFrame:
    """Return each investor's top sectors in descending order of investment count."""
    sector_counts = (
        deals.select("investor_uuid", explode("sectors").alias("sector"))
        .groupBy("investor_uuid", "sector")
        .count()
    )
    sort_keys = [desc("count"), "sector"]
    top_ranked = top_rows_per_group(
        sector_counts, "investor_uuid", sort_keys, TOP_SECTORS, "place"
    )
    sorted_sectors = expr(
        "sort_array(collect_list(struct(place, sector))).sector AS top_sectors"
    )
    return top_ranked.groupBy("investor_uuid").agg(sorted_sectors)
