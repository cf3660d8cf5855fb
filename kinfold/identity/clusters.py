"""Cluster identities that belong to the same person, using shared phones and LinkedIn URLs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, explode, when

from kinfold.functions.contact import is_fake_phone, usable_slug
from kinfold.operators.components import connected_components
from kinfold.operators.joins import lookup
from kinfold.storage.scratch import stage


def identity_clusters(resolved: DataFrame) -> DataFrame:
    """Return each identity with the minimum ID and the size of its connected component."""
    phone = when(~is_fake_phone(col("phone")), col("phone"))
    # Phones start with a plus sign and slugs never do, so they share a column without collisions.
    link_col = explode(array(phone, usable_slug("linkedin_url"))).alias("link")
    node_links_df = stage(
        resolved.select(col("unified_contact_id").alias("node"), link_col).distinct(),
        "links",
    )

    non_root_nodes_df = connected_components(node_links_df.filter("link IS NOT NULL"))
    sizes_df = non_root_nodes_df.groupBy("component").agg(
        (count("*") + 1).alias("size")
    )
    clustered_df = (
        node_links_df.select("node")
        .distinct()
        .join(non_root_nodes_df, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    return lookup(clustered_df, sizes_df, "component").selectExpr(
        "node AS unified_contact_id",
        "component AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )
