"""DuckDB reference queries for the customer plans."""

from itertools import product

from tillhouse.plans.inputs_sql import CLEAN_SALES_CTE, KEPT, SEGMENT_LABELS_CTE

_RFM_COLUMNS = ("total_spent", "purchase_count", "days_since_purchase")


def _most_frequent(column: str, alias: str) -> str:
    return f"""(
        SELECT customer_id, {column} AS {alias} FROM clean WHERE {column} IS NOT NULL
        GROUP BY customer_id, {column}
        QUALIFY 1 = row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, {column})
    )"""


def _z_score(column: str) -> str:
    stddev = f"nullif(stddev_samp({column}) OVER (), 0)"
    return f"coalesce(({column} - avg({column}) OVER ()) / {stddev}, 0)"


def _correlation(column_a: str, column_b: str) -> str:
    return f"nullif(corr({column_a}, {column_b}), 'NaN'::DOUBLE)"


_BUYERS_CTE = f"""{CLEAN_SALES_CTE},
buyers AS (
    SELECT * FROM (
        SELECT customer_id, sum(amount)::DOUBLE AS total_spent, count(*) AS purchase_count,
            avg(quantity) AS avg_basket_size, avg(amount)::DOUBLE AS avg_transaction_value,
            max(sale_date) AS last_purchase_date,
            (DATE '2025-12-01' - last_purchase_date)::INT AS days_since_purchase,
            days_since_purchase / purchase_count AS avg_days_between_purchases
        FROM clean GROUP BY customer_id
    )
    LEFT JOIN {_most_frequent("region", "primary_region")} USING (customer_id)
    LEFT JOIN {_most_frequent("payment_method", "preferred_payment")} USING (customer_id)
)"""

_CUSTOMERS_CTE = f"""{_BUYERS_CTE}, {SEGMENT_LABELS_CTE},
customers AS (
    SELECT *, least(uncapped_clv, quantile_cont(uncapped_clv, 0.95) OVER ()) AS clv_12_months
    FROM (
        SELECT *, greatest(days_since_purchase, 1) AS days_active,
            (365 * total_spent::DECIMAL(24, 6))::DOUBLE / days_active AS uncapped_clv
        FROM buyers LEFT JOIN labels USING (customer_id) WHERE last_purchase_date IS NOT NULL
    )
)"""

CUSTOMER_FEED_UPSERT = """
WITH winners AS (
    FROM customer_feed WHERE customer_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id
        ORDER BY created_at DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST,
            country DESC NULLS LAST, signup_date DESC NULLS LAST
    )
)
SELECT winners.* EXCLUDE (created_at), customer_tier, created_at,
    if(known.customer_id IS NULL, 'inserted', 'updated') AS merge_action
FROM winners LEFT JOIN customer_profiles AS known USING (customer_id)
UNION ALL
SELECT *, NULL, 'untouched' FROM customer_profiles ANTI JOIN winners USING (customer_id)
"""

CUSTOMER_RFM_FEATURES = f"WITH {_BUYERS_CTE} FROM buyers"

CUSTOMER_REGION_FEATURES = f"""
WITH {KEPT}
SELECT customer_id, region, sum(amount)::DOUBLE AS lifetime_value, count(*) AS purchase_frequency,
    avg(quantity) AS avg_basket_size, stddev_samp(total_amount) AS spend_volatility
FROM kept SEMI JOIN customer_profiles USING (customer_id) GROUP BY ALL
"""

CUSTOMER_FEATURES_STANDARDIZED = f"""
WITH {_CUSTOMERS_CTE}
SELECT customer_id, {_z_score("total_spent")} AS z_spent, {_z_score("purchase_count")} AS z_count,
    {_z_score("avg_basket_size")} AS z_basket, {_z_score("days_since_purchase")} AS z_recency
FROM customers
"""

CUSTOMER_ENGAGEMENT_SCORES = f"""
WITH {_CUSTOMERS_CTE}
SELECT *, 0.3 * recency_score + 0.3 * frequency_score + 0.4 * monetary_score AS engagement_score
FROM (
    SELECT customer_id, total_spent, purchase_count, days_since_purchase,
        total_spent / purchase_count AS avg_order_value,
        1 - days_since_purchase / nullif(max(days_since_purchase) OVER (), 0) AS recency_score,
        purchase_count / max(purchase_count) OVER () AS frequency_score,
        total_spent / max(total_spent) OVER () AS monetary_score
    FROM customers
)
"""

CUSTOMER_CATEGORY_ENCODING = f"""
WITH {_CUSTOMERS_CTE}
SELECT customer_id, primary_region, preferred_payment, segment_label,
    [(value IS NOT DISTINCT FROM primary_region)::INT FOR value IN regions] AS region_flags,
    [(value IS NOT DISTINCT FROM preferred_payment)::INT FOR value IN payments] AS payment_flags,
    coalesce(list_position(segments, segment_label), 0) - 1 AS segment_encoded
FROM (
    SELECT *,
        (SELECT list_sort(list_distinct(list(primary_region))) FROM customers) AS regions,
        (SELECT list_sort(list_distinct(list(preferred_payment))) FROM customers) AS payments,
        (SELECT list_sort(list_distinct(list(segment_label))) FROM customers) AS segments
    FROM customers
)
"""

CLV_PROXY_TARGET = f"""
WITH {_CUSTOMERS_CTE}
SELECT customer_id, total_spent, purchase_count, days_since_purchase, days_active, uncapped_clv,
    clv_12_months
FROM customers
"""

CLV_RULE_RECOMMENDATIONS = f"""
WITH {_CUSTOMERS_CTE}
SELECT customer_id, segment_label, clv_12_months, avg(clv_12_months) OVER peers AS segment_avg_clv,
    clv_12_months / avg(clv_12_months) OVER peers AS clv_vs_segment_avg,
    CASE WHEN clv_12_months > 500 THEN 'VIP Treatment' WHEN clv_12_months > 300 THEN 'Premium Care'
         WHEN clv_12_months > 150 THEN 'Growth Potential'
         WHEN segment_label = 'At-Risk' THEN 'Retention Focus' ELSE 'Standard Care' END
        AS recommendation
FROM customers WINDOW peers AS (PARTITION BY segment_label)
"""

CLV_HISTOGRAM = f"""
WITH {_CUSTOMERS_CTE},
span AS (
    SELECT if(min(clv_12_months) = max(clv_12_months), 0.5, 0) AS widening,
        min(clv_12_months) - widening AS low, max(clv_12_months) + widening AS high
    FROM customers HAVING count(*) > 0
),
bins AS (
    SELECT bin_no, low + (high - low) * (bin_no - 1) / 10 AS bin_low,
        low + (high - low) * bin_no / 10 AS bin_high
    FROM (SELECT *, unnest(range(1, 11))::INT AS bin_no FROM span)
)
SELECT bins.*, count(clv_12_months) AS customer_count
FROM bins
LEFT JOIN customers ON clv_12_months >= bin_low AND (clv_12_months < bin_high OR bin_no = 10)
GROUP BY ALL
"""

CLV_BOX_BY_SEGMENT = f"""
WITH {_CUSTOMERS_CTE},
fenced AS (
    SELECT *, value BETWEEN box[1] - 1.5 * (box[3] - box[1]) AND box[3] + 1.5 * (box[3] - box[1])
        AS inside
    FROM (
        SELECT segment_label, clv_12_months AS value,
            quantile_cont(clv_12_months, [0.25, 0.5, 0.75]) OVER (PARTITION BY segment_label) AS box
        FROM customers
    )
)
SELECT segment_label, count(*) AS customer_count, box[1] AS q1_clv, box[2] AS median_clv,
    box[3] AS q3_clv, min(value) FILTER (inside) AS whisker_low,
    max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM fenced GROUP BY segment_label, box
"""

_CANDIDATE_FEATURE_STATS = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, var_samp({name}) AS feature_variance,
        {_correlation(name, "clv_12_months")} AS correlation FROM customers"""
    for name in (
        *_RFM_COLUMNS,
        "avg_basket_size",
        "avg_transaction_value",
        "avg_days_between_purchases",
    )
)

CLV_FEATURE_SELECTION = f"""
WITH {_CUSTOMERS_CTE}
SELECT *, feature_rank <= 3 AND correlation IS NOT NULL AS is_selected
FROM (
    SELECT *, (row_number() OVER strongest)::INT AS feature_rank FROM ({_CANDIDATE_FEATURE_STATS})
    WINDOW strongest AS (ORDER BY round(abs(correlation), 12) DESC NULLS LAST, feature)
)
"""

CUSTOMER_NUMERIC_PROFILE = f"WITH {_CUSTOMERS_CTE}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(*) AS value_count, avg(value) AS mean_value,
        stddev_samp(value) AS std_value, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
        quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
    FROM (SELECT {name}::DOUBLE AS value FROM customers)
    """ for name in (*_RFM_COLUMNS, "clv_12_months"))

CUSTOMER_FEATURE_CORRELATION = f"""
WITH {_CUSTOMERS_CTE},
numbered AS (
    SELECT *, list_position(
        ['High-Value Frequent', 'At-Risk', 'New/Low-Spend', 'Moderate'], segment_label
    ) - 1 AS segment
    FROM customers
)
""" + " UNION ALL ".join(
    f"""
    SELECT '{feature_a}' AS feature_a, '{feature_b}' AS feature_b, count({feature_a} + {feature_b}) AS pair_count,
        {_correlation(feature_a, feature_b)} AS correlation
    FROM numbered
    """ for feature_a, feature_b in product((*_RFM_COLUMNS, "segment"), repeat=2)
)

REVENUE_BY_SEGMENT = f"""
WITH {CLEAN_SALES_CTE}, {SEGMENT_LABELS_CTE}
SELECT segment_label, count(*) AS transaction_count, count(DISTINCT customer_id) AS customer_count,
    sum(amount)::DOUBLE AS revenue,
    100 * sum(amount)::DOUBLE / sum(sum(amount)) OVER () AS revenue_pct
FROM clean LEFT JOIN labels USING (customer_id) GROUP BY segment_label ORDER BY revenue DESC
"""

SEGMENT_DISTRIBUTION = """
SELECT snapshot_date, segment_label, count(*) AS customer_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS customer_pct,
    segment_label = 'At-Risk' AS is_at_risk
FROM segment_snapshots GROUP BY snapshot_date, segment_label
"""

SEGMENT_MIGRATION = """
WITH pairs AS (
    SELECT snapshot_date AS from_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS to_date
    FROM (SELECT DISTINCT snapshot_date FROM segment_snapshots) QUALIFY to_date IS NOT NULL
),
starts AS (
    SELECT pairs.*, customer_id, segment_label AS from_label
    FROM pairs JOIN segment_snapshots ON snapshot_date = from_date
),
ends AS (
    SELECT pairs.*, customer_id, segment_label AS to_label
    FROM pairs JOIN segment_snapshots ON snapshot_date = to_date
)
SELECT from_date, to_date, from_label, to_label, count(*) AS customer_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY from_date, from_label) AS pct_of_from
FROM (FROM starts FULL JOIN ends USING (from_date, to_date, customer_id))
GROUP BY from_date, to_date, from_label, to_label
"""

CUSTOMER_GROWTH_RATE = f"""
WITH {CLEAN_SALES_CTE},
firsts AS (
    SELECT customer_id, date_trunc('month', min(sale_date))::TIMESTAMP AS start
    FROM clean WHERE sale_date IS NOT NULL GROUP BY customer_id
),
months AS (
    SELECT start, count(customer_id) AS new_customers
    FROM (
        SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start
        FROM firsts
    )
    LEFT JOIN firsts USING (start) GROUP BY start
)
SELECT strftime(start, '%Y-%m') AS month_year, new_customers,
    (sum(new_customers) OVER in_time)::BIGINT AS total_customers,
    100 * (new_customers / nullif(lag(new_customers) OVER in_time, 0) - 1) AS growth_pct
FROM months WINDOW in_time AS (ORDER BY start)
"""

COHORT_RETENTION = f"""
WITH {CLEAN_SALES_CTE},
members AS (
    SELECT *, date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id)) AS start
    FROM clean WHERE sale_date IS NOT NULL
),
sizes AS (SELECT start, count(DISTINCT customer_id) AS cohort_size FROM members GROUP BY start)
SELECT strftime(start, '%Y-%m') AS cohort_month,
    date_diff('month', start, sale_date)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    100 * active_customers / cohort_size AS retention_pct, sum(amount)::DOUBLE AS revenue
FROM members JOIN sizes USING (start) GROUP BY cohort_month, months_since, cohort_size
"""

CUSTOMER_SURVIVAL_CURVE = f"""
WITH {CLEAN_SALES_CTE},
lives AS (
    SELECT (max(sale_date) - min(sale_date))::INT AS lifetime_days,
        DATE '2025-12-01' - max(sale_date) > 90 AS has_lapsed
    FROM clean WHERE sale_date IS NOT NULL GROUP BY customer_id
),
life_table AS (
    SELECT lifetime_days, (sum(count(*)) OVER (ORDER BY lifetime_days DESC))::BIGINT AS at_risk,
        count(*) FILTER (has_lapsed) AS lapsed, count(*) FILTER (NOT has_lapsed) AS still_active
    FROM lives GROUP BY lifetime_days
)
SELECT *, product(1 - lapsed / at_risk) OVER (ORDER BY lifetime_days) AS survival FROM life_table
"""
