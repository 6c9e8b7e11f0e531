"""The referral graph: customers are vertices (``customer_id``), referrals edges (``src``, ``dst``).

The algorithms use message passing, with one join and one aggregation per iteration. Duplicate
edges are first aggregated into weighted edges, which are shuffled and sorted only once. Skew is
handled by partial aggregation for vertices with high in-degree and by salting for vertices with
high out-degree.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.functions import money
from tillhouse.functions.dates import strict_date
from tillhouse.operators import joins
from tillhouse.operators.partitioning import core_count, compute_task_count
from tillhouse.session import bind_to_session, with_settings

# Minimum edges to justify a task's overhead, and maximum edges a single task should cache.
_EDGES_PER_TASK = (10_000, 2_000_000)

# Takes the edges joined to their source vertex's ``value`` and the 1-based iteration number,
# and returns the new ``value`` for each ``dst``.
_Step = Callable[[DataFrame, int], DataFrame]


def build_vertices(profiles: DataFrame) -> DataFrame:
    """Build one vertex per registered customer, with their country and signup date."""
    return profiles.select(
        "customer_id", "country", strict_date("signup_date").alias("join_date")
    )


def build_edges(referrals: DataFrame, vertices: DataFrame) -> DataFrame:
    """Build referral edges between registered customers, keeping duplicates and self-referrals."""
    candidates = referrals.select(
        F.col("referrer_id").alias("src"),
        F.col("referred_id").alias("dst"),
        strict_date("referral_date").alias("referral_date"),
    )
    edges = candidates
    for endpoint in ("src", "dst"):
        vertex_ids = vertices.select(F.col("customer_id").alias(endpoint))
        edges = joins.lookup_join(
            edges, vertex_ids, [endpoint], "left_semi", keys_like=candidates
        )
    return edges


def with_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``out_degree``, ``in_degree`` and the date of each vertex's first outgoing referral."""
    endpoints = edges.selectExpr(
        "stack(2, src, true, dst, false) AS (customer_id, is_referrer)", "referral_date"
    )
    is_referrer = F.col("is_referrer")
    degrees = endpoints.groupBy("customer_id").agg(
        F.count_if(is_referrer).alias("out_degree"),
        F.count_if(~is_referrer).alias("in_degree"),
        F.min(F.when(is_referrer, F.col("referral_date"))).alias("first_referral_date"),
    )
    return vertices.join(degrees, "customer_id", "left").fillna(
        0, ["out_degree", "in_degree"]
    )


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    iterations: int = 10,
    reset_probability: float = 0.15,
) -> DataFrame:
    """Compute each vertex's ``pagerank`` over a fixed number of iterations, starting from 1.

    Rank from dangling vertices is not redistributed, and ranks are not normalized. Only vertices
    with incoming edges are tracked between iterations; all others get the reset probability.
    """
    weighted_edges = storage.checkpoint(
        edges.groupBy("src", "dst").agg(F.count("*").alias("weight"))
    )
    edges_with_degree = joins.with_group_totals(
        weighted_edges, ["src"], out_degree=F.sum("weight")
    )
    normalized_edges = edges_with_degree.selectExpr(
        "src", "dst", "weight / out_degree AS share"
    )

    def get_rank_after(iteration: int) -> Column:
        return F.coalesce(
            "value", F.lit(float(reset_probability) if iteration else 1.0)
        )

    def update_ranks(messages: DataFrame, iteration: int) -> DataFrame:
        contribution_sum = F.sum(F.col("share") * get_rank_after(iteration - 1))
        rank = reset_probability + (1 - reset_probability) * contribution_sum
        return messages.groupBy("dst").agg(rank.alias("value"))

    ranked = _iterate(vertices, normalized_edges, update_ranks, iterations)
    return ranked.select("customer_id", get_rank_after(iterations).alias("pagerank"))


def propagate_labels(
    vertices: DataFrame, edges: DataFrame, iterations: int = 5
) -> DataFrame:
    """Assign each vertex a ``community`` by synchronous label propagation on the undirected graph.

    Each vertex starts with its own ID as its label. In each iteration it adopts the most frequent
    neighbor label, weighted by edge count. Ties are broken by the smallest label for determinism.
    """
    undirected_edges = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
    weighted_edges = undirected_edges.groupBy("src", "dst").agg(
        F.count("*").alias("weight")
    )

    def update_labels(messages: DataFrame, _iteration: int) -> DataFrame:
        return (
            messages.groupBy("dst", F.coalesce("value", "src").alias("label"))
            .agg(F.sum("weight").alias("votes"))
            .groupBy("dst")
            .agg(F.min(F.struct(-F.col("votes"), "label"))["label"].alias("value"))
        )

    labelled = _iterate(vertices, weighted_edges, update_labels, iterations)
    return labelled.select(
        "customer_id", F.coalesce("value", "customer_id").alias("community")
    )


def community_value(
    communities: DataFrame, ranks: DataFrame, sales: DataFrame
) -> DataFrame:
    """Aggregate member count, buyer count, revenue and PageRank by community."""
    spending = sales.groupBy("customer_id").agg(money.total().alias("spent"))
    return (
        communities.join(ranks, "customer_id")
        .join(spending, "customer_id", "left")
        .groupBy("community")
        .agg(
            F.count("*").alias("member_count"),
            F.count("spent").alias("buyer_count"),
            F.zeroifnull(money.total("spent")).alias("revenue"),
            F.sum("pagerank").alias("total_pagerank"),
            F.max("pagerank").alias("max_pagerank"),
        )
    )


def _iterate(
    vertices: DataFrame, edges: DataFrame, step: _Step, iterations: int
) -> DataFrame:
    """Iterate ``step`` and add each vertex's final ``value``, null if it has no incoming edges."""
    if iterations < 1:
        return vertices.withColumn("value", F.lit(None))
    edges = storage.checkpoint(edges)
    num_partitions = str(
        compute_task_count(edges.count(), core_count(edges), *_EDGES_PER_TASK)
    )
    # A fixed partition count keeps vertex values co-partitioned with their edges.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.enabled": "false",
    }
    values = _run_iterations(with_settings(edges, shuffle_conf), step, iterations)
    vertex_values = bind_to_session(values, vertices.sparkSession).withColumnRenamed(
        "dst", "customer_id"
    )
    return vertices.join(vertex_values, "customer_id", "left")


def _run_iterations(edges: DataFrame, step: _Step, iterations: int) -> DataFrame:
    hot_keys = joins.find_hot_keys(edges, ["src"])
    join_keys = ["src"] if hot_keys is None else ["src", joins.SALT]
    salted = edges if hot_keys is None else joins.salt(edges, ["src"], hot_keys)
    partitioned_edges = (
        salted.repartition(*join_keys).sortWithinPartitions(*join_keys).persist()
    )
    try:
        messages = partitioned_edges.withColumn("value", F.lit(None))
        for iteration in range(1, iterations + 1):
            # Truncate lineage to keep the plan small and redo at most one iteration on executor loss.
            values = storage.checkpoint(step(messages, iteration))
            src_values = values.withColumnRenamed("dst", "src")
            if hot_keys is not None:
                src_values = joins.replicate_per_salt(src_values, ["src"], hot_keys)
            messages = partitioned_edges.join(
                src_values.hint("merge"), join_keys, "left"
            )
        return values
    finally:
        partitioned_edges.unpersist()
