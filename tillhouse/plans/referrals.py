"""Plans for building and analysing the customer referral graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.lake import Lake
from tillhouse.operators import graph
from tillhouse.operators.joins import with_group_totals
from tillhouse.plans import inputs
from tillhouse.sinks.tables import publish_table


def referral_graph_build(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the graph's edges and its vertices with their degrees; return the vertices.

    Vertices are registered customers, and edges are referrals between them.
    """
    lake = lake or Lake.scratch(spark)
    vertices, edges = _graph(spark, data_dir)
    published_edges = publish_table(edges, lake.curated("referral_edges"))
    vertices_with_degrees = graph.with_degrees(vertices, published_edges)
    return publish_table(vertices_with_degrees, lake.curated("referral_vertices"))


def referral_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Compute each customer's PageRank in the referral graph.

    Rank flows from the referrer to the referred customer. Customers with no referrer score 0.15.
    """
    return graph.pagerank(*_graph(spark, data_dir), iterations)


def referral_communities(
    spark: SparkSession, data_dir: str, iterations: int = 5
) -> DataFrame:
    """Find each customer's community and its size using label propagation.

    Each community is labelled with a customer ID. Edges are treated as undirected.
    """
    members = storage.checkpoint(
        graph.propagate_labels(*_graph(spark, data_dir), iterations)
    )
    return with_group_totals(members, ["community"], community_size=F.count("*"))


def referral_community_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and influence by referral community.

    Revenue comes from valid sales and influence from PageRank. A customer without referrals forms
    a singleton community.
    """
    vertices, edges = _graph(spark, data_dir)
    edges = storage.checkpoint(edges.select("src", "dst"))
    return graph.community_value(
        graph.propagate_labels(vertices, edges),
        graph.pagerank(vertices, edges),
        inputs.kept_sales(spark, data_dir),
    )


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    vertices = graph.build_vertices(inputs.table(spark, data_dir, "customer_profiles"))
    return vertices, graph.build_edges(
        inputs.table(spark, data_dir, "referrals"), vertices
    )
