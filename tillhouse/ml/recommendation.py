"""Recommend the products that each customer is most likely to buy next.

A customer's next purchase is modelled as a draw from their purchase history, smoothed towards
their segment's product distribution (a Dirichlet-multinomial). The segment's top products
dominate for infrequent buyers, and personal history dominates for frequent buyers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.functions import money
from tillhouse.operators.joins import lookup_join, with_group_totals
from tillhouse.operators.partitioning import core_count, compute_task_count
from tillhouse.session import bind_to_session, clone_small_task_session

# Pseudo-count, in purchases, that smooths each segment's product shares towards the overall shares.
_SEGMENT_SMOOTHING = 1_000
# Lower and upper bounds on the estimated prior strength.
_PRIOR_LIMITS = (1.0, 10_000.0)
# Minimum candidates to justify a task, and the maximum it should group and rank in memory.
_CANDIDATES_PER_TASK = (20_000, 500_000)


def recommend(
    history: DataFrame,
    segment_labels: DataFrame,
    top_n: int = 5,
    prior: float | None = None,
) -> DataFrame:
    """Return ``top_n`` products per customer in ``history``, with ``item_rank`` and ``score``.

    The score is the probability that the product is the customer's next purchase. Products the
    customer has not bought are ranked by segment share alone, so the only candidates are their
    past purchases and the segment's ``top_n`` products. This gives exact results without scoring
    every customer-product pair.

    ``prior`` is the pseudo-count, in purchases, that smooths a customer's product shares towards
    their segment's. By default it is estimated from the history.
    """
    purchase_counts = history.groupBy("customer_id", "product_id").agg(
        F.count("*").alias("bought")
    )
    # Aggregating first limits skew: each customer has at most one row per product.
    labelled = purchase_counts.join(segment_labels, "customer_id", "left")
    checkpointed = storage.checkpoint(
        bind_to_session(labelled, clone_small_task_session(history.sparkSession))
    )
    purchases = bind_to_session(checkpointed, history.sparkSession)
    customers = storage.checkpoint(
        purchases.groupBy("customer_id", "segment_label").agg(
            F.sum("bought").alias("purchases"),
            F.sum(F.col("bought").cast("double") * (F.col("bought") - 1)).alias(
                "repeat_pairs"
            ),
        )
    )
    totals = purchases.groupBy("product_id").agg(F.sum("bought").alias("sold"))
    overall_shares = with_group_totals(
        storage.checkpoint(totals), (), all_sold=F.sum("sold")
    ).selectExpr("product_id", "sold / all_sold AS overall_share")
    segment_shares = storage.checkpoint(
        _segment_product_shares(purchases, overall_shares, top_n)
    )
    prior = prior or _estimate_prior_strength(customers, overall_shares)

    history_candidates = lookup_join(
        purchases,
        segment_shares,
        ["segment_label", "product_id"],
        "inner",
        null_safe=True,
    )
    top_products = storage.checkpoint(
        _top_n_per_group(segment_shares, "segment_label", F.col("share"), top_n)
    )
    segment_candidates = lookup_join(
        customers, top_products, ["segment_label"], "inner", null_safe=True
    )

    weight = F.zeroifnull("bought") + prior * F.col("share")
    all_candidates = _top_n_per_group(
        history_candidates, "customer_id", weight, top_n
    ).unionByName(segment_candidates, allowMissingColumns=True)
    num_tasks = compute_task_count(
        2 * top_n * customers.count(), core_count(history), *_CANDIDATES_PER_TASK
    )
    candidates = (
        all_candidates.repartition(num_tasks, "customer_id")
        .groupBy("customer_id", "product_id")
        .agg(F.max(weight).alias("weight"), F.max("purchases").alias("purchases"))
    )
    total_weight = F.max("purchases").over(Window.partitionBy("customer_id")) + prior
    scored = candidates.withColumn("score", F.col("weight") / total_weight)
    recommendations = _top_n_per_group(scored, "customer_id", F.col("score"), top_n)
    return recommendations.select("customer_id", "item_rank", "product_id", "score")


def compute_hit_rates(
    recommendations: DataFrame, holdout_sales: DataFrame
) -> DataFrame:
    """Compute the hit rate per rank: the percentage of customers who later bought the product."""
    actuals = holdout_sales.select(
        "customer_id", "product_id", F.lit(True).alias("hit")
    ).distinct()
    return (
        recommendations.join(actuals, ["customer_id", "product_id"], "left")
        .groupBy("item_rank")
        .agg(F.count("*").alias("customers"), F.count("hit").alias("hits"))
        .withColumn("hit_pct", money.percentage("hits", "customers"))
        .orderBy("item_rank")
    )


def _segment_product_shares(
    purchases: DataFrame, overall_shares: DataFrame, top_n: int
) -> DataFrame:
    """Compute each product's ``share`` of segment purchases, smoothed towards its overall share.

    Every segment is padded with the overall best sellers, so even small ones have enough products.
    """
    top_products = (
        overall_shares.orderBy(F.desc("overall_share"), "product_id")
        .limit(top_n)
        .collect()
    )
    top_product_ids = F.lit([row["product_id"] for row in top_products]).cast(
        "array<string>"
    )
    keys = ["segment_label", "product_id"]
    counts = purchases.groupBy(*keys).agg(F.sum("bought").alias("sold"))
    segments = counts.select("segment_label").distinct()
    padding = segments.select("segment_label", F.explode(top_product_ids), F.lit(0))
    padded = storage.checkpoint(
        counts.union(padding).groupBy(*keys).agg(F.sum("sold").alias("sold"))
    )

    smoothed = F.col("sold") + _SEGMENT_SMOOTHING * F.col("overall_share")
    return (
        with_group_totals(padded, ["segment_label"], segment_sold=F.sum("sold"))
        .join(overall_shares, "product_id")
        .select(
            *keys,
            (smoothed / (F.col("segment_sold") + _SEGMENT_SMOOTHING)).alias("share"),
        )
    )


def _estimate_prior_strength(customers: DataFrame, overall_shares: DataFrame) -> float:
    """Estimate the prior strength by the method of moments.

    Compares how often two purchases are of the same product within a customer and between
    customers. A higher within-customer rate gives a weaker prior, so personal history counts more.
    """
    pair_count = F.col("purchases").cast("double") * (F.col("purchases") - 1)
    within_rate = (
        customers.agg(F.avg(F.try_divide("repeat_pairs", pair_count))).first()[0] or 0.0
    )
    between_rate = (
        overall_shares.agg(F.sum(F.col("overall_share") ** 2)).first()[0] or 0.0
    )
    min_prior, max_prior = _PRIOR_LIMITS
    if within_rate <= between_rate:
        return max_prior
    return min(
        max_prior, max(min_prior, (1 - within_rate) / (within_rate - between_rate))
    )


def _top_n_per_group(
    df: DataFrame, group_col: str, score: Column, top_n: int
) -> DataFrame:
    """Return the ``top_n`` products per group. Spark applies the group limit before the shuffle."""
    rank_window = Window.partitionBy(group_col).orderBy(score.desc(), "product_id")
    ranked = df.withColumn("item_rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("item_rank") <= top_n)
