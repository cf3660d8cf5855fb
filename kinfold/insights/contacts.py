"""Contact KPIs, distributions, top spenders and newsletter conversion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    try_divide,
    when,
)

from kinfold.functions.lists import split_list_string
from kinfold.functions.numbers import round_to_rupees
from kinfold.functions.rules import bucketize
from kinfold.models.mail_people import NEWSLETTER_TOPICS
from kinfold.operators.frames import explode_breakdowns
from kinfold.operators.ranking import top_rows, top_rows_per_group
from kinfold.storage.scratch import stage

# Exclusive upper bounds of the score histogram buckets.
SCORE_BANDS = {"1-9 Low": 10, "10-49 Medium": 50, "50-99 High": 100}


def executive_kpis(contact_360: DataFrame) -> DataFrame:
    """Aggregate the contact KPIs into a single row."""
    # Scores have one decimal place; a decimal sum keeps the mean independent of row order.
    mean_score = try_divide(
        F.sum(col("combined_score").cast("decimal(18,1)")), F.count("*")
    )
    return contact_360.agg(
        F.count("*").alias("total_contacts"),
        count_if(col("total_orders") > 0).alias("paying_contacts"),
        count_if(col("newsletters_subscribed") > 0).alias("newsletter_subscribers"),
        round_to_rupees(F.sum("total_revenue")).alias("total_revenue"),
        F.round(mean_score, 1).cast("double").alias("avg_engagement"),
        count_if(col("email_reachability") == "reachable").alias("reachable"),
        count_if("company_is_unicorn").alias("unicorn_contacts"),
        count_if("company_is_soonicorn").alias("soonicorn_contacts"),
        count_if("company_is_launchpad_winner").alias("launchpad_contacts"),
        count_if("is_premier_alumni").alias("premier_alumni"),
        count_if("is_investor").alias("investors"),
    )


def distributions(contact_360: DataFrame, bars: int = 15) -> DataFrame:
    """Count contacts per overview chart and label, limiting city and sector to the top `bars`."""
    score_band = when(col("combined_score") == 0, "0 Inactive").otherwise(
        bucketize("combined_score", SCORE_BANDS, top="100+ Super")
    )
    charts = {
        "source_count": col("source_count"),
        "email_reachability": col("email_reachability"),
        "newsletters_subscribed": col("newsletters_subscribed"),
        "score": score_band,
        "city": col("city"),
        "sector": col("company_sectors"),
    }
    labels = when(col("chart") == "sector", split_list_string("label")).otherwise(
        array("label")
    )
    counts = stage(
        explode_breakdowns(contact_360, "chart", charts)
        .filter("label IS NOT NULL")
        .withColumn("label", explode(labels))
        .groupBy("chart", "label")
        .agg(F.count("*").alias("contacts")),
        "charts",
    )
    is_high_cardinality = col("chart").isin("city", "sector")
    order = [desc("contacts"), "label"]
    top_labels = top_rows_per_group(
        counts.filter(is_high_cardinality), "chart", order, bars, "place"
    )
    return counts.filter(~is_high_cardinality).union(top_labels.drop("place"))


def top_spenders(contact_360: DataFrame, count: int = 20) -> DataFrame:
    """Return the top `count` paying contacts by total revenue."""
    paying_contacts = contact_360.filter("total_revenue > 0")
    return top_rows(
        paying_contacts, [desc("total_revenue"), "email"], count, "spend_rank"
    ).select(
        "spend_rank",
        "email",
        concat("first_name", lit(" "), "last_name").alias("contact_name"),
        "company_name",
        "total_orders",
        round_to_rupees("total_revenue").alias("total_revenue"),
        "company_sectors",
    )


def newsletter_conversion(contact_360: DataFrame) -> DataFrame:
    """Compute total subscribers, paying subscribers and conversion rate per newsletter."""
    count_exprs = [
        expr(
            f"""struct(
                '{name}' AS newsletter,
                count_if({name}_newsletter = 'subscribed') AS subscribers,
                count_if({name}_newsletter = 'subscribed' AND total_orders > 0) AS paying)"""
        )
        for name in NEWSLETTER_TOPICS
    ]
    conversion_pct = try_divide(
        (100 * col("paying")).cast("decimal(20,0)"), "subscribers"
    )
    return (
        contact_360.agg(array(*count_exprs).alias("newsletters"))
        .select(inline("newsletters"))
        .withColumn("conversion_pct", F.round(conversion_pct, 1).cast("double"))
    )
