"""Identity resolution: approximate households by clustering customers that share IP addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    collect_list,
    count,
    explode,
    lit,
    size,
)

from tillworks.operators.components import connected_components
from tillworks.operators.keyed import top_per_key
from tillworks.operators.skew import salted_join
from tillworks.plans.cleaning import read_clean_history
from tillworks.schemas import WEBLOGS
from tillworks.sources.workspace import materialize

# An IP address with more customers than this is treated as a public gateway and creates no edges.
MAX_CUSTOMERS_PER_ADDRESS = 10


def build_identity_clusters(
    hits_df: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_ADDRESS
) -> DataFrame:
    """Return each customer's cluster id (the smallest customer id in the cluster) and size."""
    customer_ips_df = materialize(
        hits_df.select("customer_id", "ip_address").distinct()
    )
    members_df = materialize(
        connected_components(_links(customer_ips_df, max_customers))
    )
    clusters_df = members_df.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    linked_df = salted_join(members_df, clusters_df, ["component"]).withColumnRenamed(
        "node", "customer_id"
    )
    return (
        customer_ips_df.select("customer_id")
        .distinct()
        .join(linked_df, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("cluster_id", "customer_id").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def _links(customer_ips_df: DataFrame, max_customers: int) -> DataFrame:
    """Build edges from the smallest customer id on each non-gateway IP to its other customers.

    Collects at most ``max_customers + 1`` customers per IP, which is enough to detect a gateway.
    """
    shared_ips_df = (
        top_per_key(
            customer_ips_df.dropna(), ["ip_address"], ["customer_id"], max_customers + 1
        )
        .groupBy("ip_address")
        .agg(collect_list("customer_id").alias("customers"))
        .filter(size("customers").between(2, max_customers))
    )
    edges_df = shared_ips_df.select(
        array_min("customers").alias("node"), explode("customers").alias("neighbour")
    )
    return edges_df.filter("node != neighbour")


def run_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers linked directly or transitively by shared non-gateway IP addresses."""
    return build_identity_clusters(read_clean_history(spark, data_dir, WEBLOGS))
