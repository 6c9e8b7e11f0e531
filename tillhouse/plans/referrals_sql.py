"""DuckDB reference queries for the referral plans, with the iterations unrolled."""

from tillhouse.plans.inputs_sql import KEPT, strict_date_sql

_EDGES_CTE = f"""edges AS MATERIALIZED (
    SELECT referrer_id AS src, referred_id AS dst, {strict_date_sql("referral_date")} AS made_on,
        count(*) OVER (PARTITION BY referrer_id) AS out_degree
    FROM referrals
    WHERE referrer_id IN (SELECT customer_id FROM customer_profiles)
        AND referred_id IN (SELECT customer_id FROM customer_profiles)
)"""

_PAGERANK_CTE = (
    "ranks_0 AS (SELECT customer_id, 1::DOUBLE AS pagerank FROM customer_profiles)"
    + "".join(f""",
    ranks_{step + 1} AS MATERIALIZED (
        SELECT vertex.customer_id, 0.15 + 0.85 * coalesce(sum(pagerank / out_degree), 0) AS pagerank
        FROM customer_profiles AS vertex
        LEFT JOIN edges ON dst = vertex.customer_id
        LEFT JOIN ranks_{step} AS earlier ON earlier.customer_id = src
        GROUP BY vertex.customer_id
    )""" for step in range(10))
)

_LABEL_PROPAGATION_CTE = """votes AS (SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges),
labels_0 AS (SELECT customer_id, customer_id AS community FROM customer_profiles)""" + "".join(
    f""",
    labels_{step + 1} AS MATERIALIZED (
        SELECT customer_id, first(label ORDER BY tally DESC, label) AS community
        FROM (
            SELECT vertex.customer_id, coalesce(community, vertex.customer_id) AS label,
                count(*) AS tally
            FROM customer_profiles AS vertex
            LEFT JOIN votes ON dst = vertex.customer_id
            LEFT JOIN labels_{step} AS earlier ON earlier.customer_id = src
            GROUP BY ALL
        )
        GROUP BY customer_id
    )""" for step in range(5)
)

REFERRAL_GRAPH_BUILD = f"""
WITH {_EDGES_CTE}
SELECT customer_id, country, {strict_date_sql("signup_date")} AS join_date,
    (SELECT count(*) FROM edges WHERE src = customer_id) AS out_degree,
    (SELECT count(*) FROM edges WHERE dst = customer_id) AS in_degree,
    (SELECT min(made_on) FROM edges WHERE src = customer_id) AS first_referral_date
FROM customer_profiles
"""

REFERRAL_PAGERANK = f"WITH {_EDGES_CTE}, {_PAGERANK_CTE} FROM ranks_10"

REFERRAL_COMMUNITIES = f"""
WITH {_EDGES_CTE}, {_LABEL_PROPAGATION_CTE}
SELECT *, count(*) OVER (PARTITION BY community) AS community_size FROM labels_5
"""

REFERRAL_COMMUNITY_REVENUE = f"""
WITH {KEPT}, {_EDGES_CTE}, {_PAGERANK_CTE}, {_LABEL_PROPAGATION_CTE},
spending AS (SELECT customer_id, sum(amount) AS spent FROM kept GROUP BY customer_id)
SELECT community, count(*) AS member_count, count(spent) AS buyer_count,
    coalesce(sum(spent), 0)::DOUBLE AS revenue, sum(pagerank) AS total_pagerank,
    max(pagerank) AS max_pagerank
FROM labels_5 JOIN ranks_10 USING (customer_id) LEFT JOIN spending USING (customer_id)
GROUP BY community
"""
