"""Group records that are transitively linked by shared values, using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.measures import has_multiple_values
from feedloom.functions.text import is_non_empty
from feedloom.model import UNKNOWN_ORDER
from feedloom.operators.components import with_component
from feedloom.operators.joins import lookup


def build_identity_clusters(deliveries: DataFrame) -> DataFrame:
    """Assign each customer key to a cluster of keys linked by any current or past email address, ignoring case."""
    edges = deliveries.select(
        "customer_key", F.lower("email").alias("email"), "client_source"
    ).distinct()
    components = with_component(edges, "customer_key", "email", "cluster_key")
    cluster_stats = components.groupBy("cluster_key").agg(
        F.count_distinct("customer_key").alias("cluster_size"),
        F.count_distinct("email").alias("n_emails"),
        has_multiple_values("client_source").alias("cross_client"),
    )
    return lookup(
        components.select("customer_key", "cluster_key").distinct(),
        cluster_stats,
        ["cluster_key"],
    )


def settlement_groups(headers: DataFrame) -> DataFrame:
    """Assign each transaction to a group of transactions and orders linked by references within the same source.

    A group is flagged `tangled` if it is many-to-many and therefore cannot be reconciled order by order.
    """
    has_order_id = ~F.col("order_id").isin("", UNKNOWN_ORDER)
    edges = headers.where(is_non_empty("transaction_id")).select(
        F.struct("client_source", "transaction_id").alias("transaction"),
        F.when(has_order_id, F.struct("client_source", "order_id")).alias("order"),
    )
    components = with_component(edges.distinct(), "transaction", "order", "least")
    group_stats = components.groupBy("least").agg(
        F.count_distinct("transaction").alias("n_transactions"),
        F.count_distinct("order").alias("n_orders"),
    )
    return lookup(
        components.select("transaction", "least").distinct(), group_stats, ["least"]
    ).selectExpr(
        "transaction.*",
        "least.transaction_id AS group_id",
        "n_transactions",
        "n_orders",
        "n_transactions > 1 AND n_orders > 1 AS tangled",
    )
