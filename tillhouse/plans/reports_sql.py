"""DuckDB reference queries for the report plans."""

from tillhouse.plans.inputs_sql import (
    CLEAN_SALES_CTE,
    ENRICHED_SALES_CTE,
    rounded_quotient_sql,
)

_MEAN_AMOUNT = rounded_quotient_sql("sum(amount)", "count(*)")

REPORT_REGION_PAYMENT_REVENUE = f"""
WITH {CLEAN_SALES_CTE}
SELECT region, payment_method, count(*) AS transaction_count, sum(amount)::DOUBLE AS total_revenue,
    {_MEAN_AMOUNT} AS avg_transaction_value,
    min(total_amount) AS min_transaction, max(total_amount) AS max_transaction
FROM clean GROUP BY region, payment_method ORDER BY total_revenue DESC
"""

REPORT_WEEKEND_VS_WEEKDAY = f"""
WITH {ENRICHED_SALES_CTE}
SELECT is_weekend, if(is_weekend, 'Weekend', 'Weekday') AS day_type, count(*) AS transactions,
    sum(amount)::DOUBLE AS revenue, {_MEAN_AMOUNT} AS avg_value
FROM enriched GROUP BY is_weekend ORDER BY is_weekend
"""

REPORT_REVENUE_CATEGORIES = f"""
WITH {ENRICHED_SALES_CTE}
SELECT revenue_category, count(*) AS transaction_count, sum(amount)::DOUBLE AS total_revenue,
    {_MEAN_AMOUNT} AS avg_transaction,
    {rounded_quotient_sql("100 * sum(amount)", "sum(sum(amount)) OVER ()")} AS revenue_percentage
FROM enriched GROUP BY revenue_category ORDER BY total_revenue DESC
"""

REPORT_ORDER_SIZES = f"""
WITH {ENRICHED_SALES_CTE}
SELECT order_size, count(*) AS order_count, sum(quantity)::BIGINT AS total_units_sold,
    sum(amount)::DOUBLE AS total_revenue,
    {rounded_quotient_sql("sum(quantity)", "count(*)")} AS avg_quantity_per_order,
    {_MEAN_AMOUNT} AS avg_revenue_per_order
FROM enriched GROUP BY order_size ORDER BY min(quantity)
"""

REPORT_DISCOUNT_SUMMARY = f"""
WITH {ENRICHED_SALES_CTE}
SELECT count(*) AS total_transactions, count(*) FILTER (discount > 0) AS discounted_transactions,
    {rounded_quotient_sql("100 * discounted_transactions", "count(*)")} AS discount_rate_pct,
    {rounded_quotient_sql("sum(discount)", "count(*)")} AS avg_discount,
    {rounded_quotient_sql("sum(discount_pct)", "count(*)")} AS avg_discount_pct,
    sum(discount)::DOUBLE AS total_discounts_given
FROM enriched
"""

REPORT_TOP_CUSTOMERS = f"""
WITH {ENRICHED_SALES_CTE}
SELECT customer_id, count(*) AS purchase_count, sum(amount)::DOUBLE AS total_spent,
    {_MEAN_AMOUNT} AS avg_order_value, sum(quantity)::BIGINT AS total_items_purchased,
    max(day_of_week) AS last_purchase_day, max(sale_date) AS last_purchase_date
FROM enriched GROUP BY customer_id ORDER BY sum(amount) DESC, customer_id LIMIT 5
"""

REPORT_PRODUCT_PERFORMANCE = f"""
WITH {CLEAN_SALES_CTE}
SELECT product_id, count(*) AS times_sold, sum(quantity)::BIGINT AS total_units,
    sum(amount)::DOUBLE AS total_revenue,
    {rounded_quotient_sql("sum(unit_price::DECIMAL(24, 6))", "count(*)")} AS avg_unit_price,
    {_MEAN_AMOUNT} AS avg_transaction_value
FROM clean GROUP BY product_id ORDER BY total_revenue DESC
"""

REPORT_AMOUNT_VALIDATION = f"""
WITH {ENRICHED_SALES_CTE}
SELECT amount_validation, count(*) AS transaction_count,
    {rounded_quotient_sql("100 * count(*)", "sum(count(*)) OVER ()")} AS percentage
FROM enriched GROUP BY amount_validation
"""

REPORT_DAY_OF_WEEK = f"""
WITH {ENRICHED_SALES_CTE}
SELECT day_of_week, count(*) AS transactions, sum(amount)::DOUBLE AS revenue,
    {_MEAN_AMOUNT} AS avg_transaction_value, sum(quantity)::BIGINT AS total_units_sold
FROM enriched GROUP BY day_of_week ORDER BY revenue DESC
"""

REPORT_PAYMENT_SHARE_BY_REGION = f"""
WITH {CLEAN_SALES_CTE}
SELECT region, payment_method, count(*) AS usage_count,
    {rounded_quotient_sql("100 * count(*)", "sum(count(*)) OVER (PARTITION BY region)")} AS pct_in_region
FROM clean GROUP BY region, payment_method ORDER BY region NULLS LAST, usage_count DESC
"""
