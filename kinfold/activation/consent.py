"""Shared suppression rule for all exports: exclude staff and anyone who opted out in any system."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from kinfold.functions.contact import is_staff_email
from kinfold.operators.frames import union_all
from kinfold.operators.joins import lookup


def logged_activities(
    sales_activities: DataFrame, crm_contacts: DataFrame
) -> DataFrame:
    """Join sales activities to their CRM contacts to add `email`."""
    contact_emails = crm_contacts.select("crm_contact_id", "email")
    return lookup(sales_activities, contact_emails, "crm_contact_id", how="inner")


def opt_outs(
    contact_keys: DataFrame,
    subscriptions: DataFrame,
    app_profiles: DataFrame,
    activities: DataFrame,
) -> DataFrame:
    """Return excluded contacts, each with their alphabetically first `opt_out_reason`."""

    def match_contacts_by_email(df: DataFrame) -> DataFrame:
        return lookup(
            contact_keys, df.select("email").distinct(), "email", how="left_semi"
        )

    contacts_by_reason = {
        "app_unsubscribed": match_contacts_by_email(
            app_profiles.filter("lower(unsubscribe) = 'true'")
        ),
        "do_not_contact": match_contacts_by_email(
            activities.filter("outcome = 'do_not_contact'")
        ),
        "mail_unsubscribed": subscriptions.filter(
            "email_reachability = 'unsubscribed'"
        ),
        "staff": contact_keys.filter(is_staff_email("email")),
    }
    excluded = union_all(
        df.select("contact_key", lit(reason).alias("reason"))
        for reason, df in contacts_by_reason.items()
    )
    return excluded.groupBy("contact_key").agg(F.min("reason").alias("opt_out_reason"))


def contactable(contact_keys: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the keys, IDs and emails of contacts that are not excluded."""
    return contact_keys.join(excluded, "contact_key", "left_anti")
