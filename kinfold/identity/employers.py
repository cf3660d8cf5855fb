"""Match contacts to companies in the research database."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, posexplode

from kinfold.functions.company import host, name_stem
from kinfold.functions.contact import email_domain
from kinfold.functions.rules import to_sql_literals
from kinfold.functions.text import fold
from kinfold.operators.dedup import dedup_by_latest
from kinfold.operators.joins import lookup

# Match types in priority order, strictest first.
MATCH_TYPES = ("name", "stem", "domain")


def resolve_companies(dim_contact: DataFrame, company_master: DataFrame) -> DataFrame:
    """Match each contact to a company by name, then name without legal suffix, then email domain.

    Both sides are exploded to one join key per match type, so a single join covers all three.
    """
    company_keys_df = company_master.select(
        "company_uuid",
        "last_modified_date",
        _explode_match_keys("name", host("website")),
    ).filter("match_key != ''")
    companies_df = dedup_by_latest(
        company_keys_df, ["kind", "match_key"], "last_modified_date", "company_uuid"
    )

    contact_keys_df = dim_contact.select(
        "contact_key", _explode_match_keys("company_name", email_domain("email"))
    )
    candidates_df = lookup(
        contact_keys_df.filter("match_key IS NOT NULL"),
        companies_df,
        "kind",
        "match_key",
    )
    best_match = expr(
        "min(IF(company_uuid IS NULL, NULL, struct(kind, company_uuid))) AS best"
    )
    return (
        candidates_df.groupBy("contact_key")
        .agg(best_match)
        .selectExpr(
            "contact_key",
            "best.company_uuid",
            f"coalesce(get(array({to_sql_literals(MATCH_TYPES)}), best.kind), 'none') AS matched_by",
        )
    )


def _explode_match_keys(name: str, domain: Column) -> Column:
    return posexplode(array(fold(name), name_stem(name), domain)).alias(
        "kind", "match_key"
    )
