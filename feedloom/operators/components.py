"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and paths shrink geometrically. Each step is a per-node minimum, partially aggregated
before the shuffle, and a `lookup`, so a high-degree node's neighbours are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.joins import lookup
from feedloom.runtime import materialize, materialize_to_scratch


def with_component(
    df: DataFrame, node_col: str, link_col: str, component_col: str
) -> DataFrame:
    """Add `component_col`: the minimum `node_col` transitively reachable through shared `link_col` values.

    A null `link_col` value creates no edge. Both columns may be of any orderable type, including structs.
    Nodes that share a value are connected to their minimum node rather than pairwise, so a value shared
    by n nodes produces n edges.
    """
    df = materialize(df)
    links = df.where(F.col(link_col).isNotNull()).select(
        F.col(node_col).alias("high"), link_col
    )
    min_nodes = links.groupBy(link_col).agg(F.min("high").alias("low"))
    roots = find_connected_components(
        lookup(links, min_nodes, [link_col]).select("high", "low")
    ).toDF(node_col, component_col)
    return lookup(df, roots, [node_col]).withColumn(
        component_col, F.coalesce(component_col, node_col)
    )


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to `least`, the root (minimum node) of its component."""
    ordered = pairs.toDF("a", "b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize_to_scratch(ordered.where("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize_to_scratch(_small_star(_large_star(edges)))
    return edges.toDF("node", "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, ["low"]).select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum of those neighbours."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup(edges, _min_neighbours(edges), ["high"])
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.where("is_high = 1 AND degree > 1").isEmpty()
