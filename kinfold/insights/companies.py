"""Company KPIs and rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, lit

from kinfold.functions.lists import split_list_string
from kinfold.operators.frames import union_all
from kinfold.operators.ranking import top_rows


def company_kpis(companies: DataFrame) -> DataFrame:
    """Aggregate the company KPIs into a single row."""
    return companies.agg(
        F.count("*").alias("companies"),
        count_if(col("total_funding_usd") > 0).alias("funded"),
        count_if("is_profitable").alias("profitable"),
        count_if("is_unicorn").alias("unicorns"),
        count_if("is_soonicorn").alias("soonicorns"),
        count_if("is_launchpad_winner").alias("launchpad_winners"),
    )


def rankings(company_360: DataFrame, count: int = 15) -> DataFrame:
    """Return the top `count` sectors by total funding and companies by contact count."""
    sector_funding = (
        company_360.withColumn("label", explode(split_list_string("sectors")))
        .groupBy("label")
        .agg(
            lit("sector_funding").alias("ranking"),
            F.sum("total_funding_usd").alias("amount"),
        )
    )
    company_contacts = company_360.filter("contacts_in_warehouse > 0").selectExpr(
        "'company_contacts' AS ranking",
        "company_name AS label",
        "company_key",
        "contacts_in_warehouse AS amount",
    )
    return union_all(
        [
            top_rows(sector_funding, [desc("amount"), "label"], count, "place"),
            top_rows(company_contacts, [desc("amount"), "company_key"], count, "place"),
        ]
    ).select("ranking", "place", "label", "company_key", "amount")
