"""DuckDB reference queries for the expected output of the dashboard plans."""

from tillhouse.plans.inputs_sql import (
    CLEAN_SALES_CTE,
    CLICKS_CTE,
    ENRICHED_SALES_CTE,
    KEPT,
    SEGMENT_LABELS_CTE,
    strict_date_sql,
)

DASHBOARD_DATASET = f"""
WITH {ENRICHED_SALES_CTE}, {SEGMENT_LABELS_CTE}
SELECT transaction_id, customer_id, total_amount, strftime(sale_date, '%Y-%m') AS month_year,
    (DATE '2025-12-01' - sale_date)::INT AS days_since_sale,
    CASE revenue_category WHEN 'low' THEN 'Low Revenue (<$50)'
        WHEN 'medium' THEN 'Medium Revenue ($50-200)' WHEN 'high' THEN 'High Revenue ($200+)'
        ELSE 'Premium Revenue ($500+)' END AS revenue_label,
    upper(order_size[1]) || order_size[2:] || ' Order' AS order_size_label,
    100 * (2 * amount - list_total)::DOUBLE / total_amount AS profit_margin_pct,
    if(count(*) OVER (PARTITION BY customer_id) > 1, 'Repeat', 'New') AS customer_type,
    segment_label
FROM enriched LEFT JOIN labels USING (customer_id)
"""

DASHBOARD_PREAGGREGATE = f"""
WITH {ENRICHED_SALES_CTE}
SELECT sale_date, region, payment_method, revenue_category, count(*) AS order_count,
    sum(quantity)::BIGINT AS total_units, sum(amount)::DOUBLE AS revenue
FROM enriched GROUP BY ALL
"""

DASHBOARD_KPIS = f"""
WITH {CLEAN_SALES_CTE}
SELECT sum(amount)::DOUBLE AS total_revenue, count(DISTINCT customer_id) AS total_customers,
    count(*) AS order_count, total_revenue / order_count AS avg_order_value,
    total_revenue / total_customers AS revenue_per_customer, avg(quantity) AS avg_basket_size
FROM clean
"""

RELATIVE_PERIOD_KPIS = f"""
WITH {CLEAN_SALES_CTE},
periods (period, region, first_day, last_day) AS (VALUES
    ('last_7_days', 'US-EAST', DATE '2025-11-24', DATE '2025-11-30'),
    ('last_30_days', 'US-EAST', DATE '2025-11-01', DATE '2025-11-30'),
    ('last_quarter', 'US-EAST', DATE '2025-07-01', DATE '2025-09-30')
)
SELECT periods.*, coalesce(sum(amount), 0)::DOUBLE AS revenue, count(amount) AS order_count,
    count(DISTINCT customer_id) AS customer_count, avg(amount)::DOUBLE AS avg_order_value
FROM periods
LEFT JOIN clean ON clean.region = periods.region AND sale_date BETWEEN first_day AND last_day
GROUP BY ALL
"""

REVENUE_TREND = f"""
WITH {CLEAN_SALES_CTE}
SELECT grain, date_trunc(grain, sale_date)::DATE AS period_start, sum(amount)::DOUBLE AS revenue,
    count(*) AS order_count
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM clean WHERE sale_date IS NOT NULL)
GROUP BY ALL
"""

MONTHLY_REVENUE_VS_TARGET = f"""
WITH {CLEAN_SALES_CTE},
sold AS (
    SELECT strftime(sale_date, '%Y-%m') AS month_year, sum(amount) AS earned
    FROM clean WHERE sale_date IS NOT NULL GROUP BY ALL
),
planned AS (
    SELECT target_month AS month_year, sum(target_amount::DECIMAL(24, 6)) AS goal
    FROM revenue_targets WHERE {strict_date_sql("(target_month || '-01')")} IS NOT NULL GROUP BY ALL
)
SELECT month_year, coalesce(earned, 0)::DOUBLE AS revenue, goal::DOUBLE AS target,
    (coalesce(earned, 0) - goal)::DOUBLE AS gap, 100 * revenue / nullif(target, 0) AS attainment_pct
FROM sold FULL JOIN planned USING (month_year)
"""

TOP_PRODUCTS = f"""
WITH {CLEAN_SALES_CTE}
SELECT product_id, (row_number() OVER (ORDER BY sum(amount) DESC, product_id))::INT AS revenue_rank,
    sum(amount)::DOUBLE AS revenue, name AS product_name, category
FROM clean LEFT JOIN product_catalog USING (product_id)
GROUP BY product_id, name, category ORDER BY revenue_rank LIMIT 10
"""

PRODUCT_CATEGORY_DISTRIBUTION = f"""
WITH {CLEAN_SALES_CTE}
SELECT category, count(*) AS order_count, sum(quantity)::BIGINT AS total_units,
    sum(amount)::DOUBLE AS revenue,
    100 * sum(amount)::DOUBLE / sum(sum(amount)) OVER () AS revenue_pct
FROM clean LEFT JOIN product_catalog USING (product_id) GROUP BY category
"""

PAYMENT_METHOD_MIX = f"""
WITH {CLEAN_SALES_CTE}
SELECT period, payment_method, count(*) AS order_count, sum(amount)::DOUBLE AS revenue,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY period) AS order_pct
FROM (SELECT *, unnest(['all', strftime(sale_date, '%Y-%m')]) AS period FROM clean)
WHERE period IS NOT NULL GROUP BY period, payment_method
"""

DISCOUNT_TIER_ANALYSIS = f"""
WITH {ENRICHED_SALES_CTE}
SELECT CASE WHEN discount_pct <= 0 THEN 'none' WHEN discount_pct <= 10 THEN 'low'
            WHEN discount_pct <= 20 THEN 'medium' ELSE 'high' END AS discount_tier,
    count(*) AS order_count, avg(discount)::DOUBLE AS avg_discount
FROM enriched GROUP BY ALL
"""

CHECKOUT_CONVERSION = f"""
WITH {CLEAN_SALES_CTE}, {CLICKS_CTE}
SELECT event_time::DATE AS event_date, count(DISTINCT user_id) AS visitors,
    count(DISTINCT user_id) FILTER (page = 'checkout') AS checkout_users,
    count(DISTINCT customer_id) FILTER (page = 'checkout') AS buyers,
    100 * buyers / nullif(checkout_users, 0) AS conversion_pct
FROM clicks
LEFT JOIN (SELECT DISTINCT customer_id, sale_date FROM clean)
    ON customer_id = user_id AND sale_date = event_time::DATE
WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY event_date
"""

ROLLING_30D_REGION_SALES = f"""
WITH {KEPT}
SELECT transaction_id, region, sale_date, total_amount,
    (sum(amount) OVER recent)::DOUBLE AS rolling_sum_30d,
    (avg(amount) OVER recent)::DOUBLE AS rolling_avg_30d
FROM kept
WINDOW recent AS (PARTITION BY region ORDER BY sale_date RANGE INTERVAL 30 DAYS PRECEDING)
"""

CUSTOMER_JOURNEY_MAP = f"""
WITH {CLICKS_CTE},
firsts AS (
    FROM clicks
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND page IS NOT NULL
        AND event_time IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY event_id ORDER BY sequence_no)
),
paused AS (
    SELECT *, lag(page) OVER history AS previous_page,
        epoch(event_time) - lag(epoch(event_time)) OVER history AS since,
        lead(epoch(event_time)) OVER history - epoch(event_time) AS until
    FROM firsts WINDOW history AS (PARTITION BY user_id ORDER BY event_time, sequence_no)
),
visits AS (
    SELECT *, count(*) FILTER (since > 1800) OVER (
        PARTITION BY user_id ORDER BY event_time, sequence_no
    ) AS visit
    FROM paused
),
moves AS (
    SELECT user_id, visit, if(since <= 1800, previous_page, NULL) AS from_page, page AS to_page,
        if(since <= 1800, since, NULL) AS pause
    FROM visits
    UNION ALL
    SELECT user_id, visit, page, NULL, NULL FROM visits WHERE until IS NULL OR until > 1800
)
SELECT from_page, to_page, count(*) AS move_count, count(DISTINCT (user_id, visit)) AS visit_count,
    count(DISTINCT user_id) AS user_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS pct_of_from,
    avg(pause) AS mean_seconds
FROM moves GROUP BY from_page, to_page
"""
