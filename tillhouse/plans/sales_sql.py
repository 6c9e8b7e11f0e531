"""DuckDB reference queries for the sales plans."""

from tillhouse.plans.inputs_sql import (
    CLEAN_SALES_CTE,
    ENRICHED_SALES_CTE,
    KEPT,
    VALID_SALE_PREDICATE,
    SALE_COLUMNS,
    rounded_quotient_sql,
)
from tillhouse.schemas import RAW_SALES_SCHEMA

SALES_BASIC_ETL = f"""
WITH {KEPT}
SELECT {SALE_COLUMNS}, date AS date_str, '2025-12-01' AS processed_date,
    'raw_sales_parquet' AS data_source,
    CASE WHEN amount < 100 THEN 'low' WHEN amount < 500 THEN 'medium' ELSE 'high' END
        AS revenue_category,
    total_amount / nullif(quantity, 0) AS avg_unit_price,
    year AS processing_year, month AS processing_month, day AS processing_day
FROM kept
"""

SALES_DAY_REPROCESS = f"""
WITH {KEPT}
SELECT year, month, day,
    if((year, month, day) = (2025, 11, 16), '2025-12-02', '2025-12-01') AS processed_date,
    count(*) AS record_count, sum(amount)::DOUBLE AS total_revenue
FROM kept GROUP BY ALL
"""

SALES_ENRICH_ETL = f"""
WITH {ENRICHED_SALES_CTE}
SELECT {SALE_COLUMNS}, '2025-12-01 03:00:00' AS processing_timestamp,
    '2025-12-01' AS processing_date, sale_date AS transaction_date, day_of_week, is_weekend,
    monthname(sale_date) AS month_name, list_total::DOUBLE AS calculated_total, amount_validation,
    revenue_category, order_size, discount::DOUBLE AS discount_amount,
    discount_pct::DOUBLE AS discount_percentage, year, month, day
FROM enriched
"""

SALES_DAILY_SUMMARY = f"""
WITH {ENRICHED_SALES_CTE}
SELECT year, month, day, region, count(*) AS total_transactions,
    sum(amount)::DOUBLE AS total_revenue, avg(amount)::DOUBLE AS avg_transaction_value,
    min(total_amount) AS min_transaction, max(total_amount) AS max_transaction,
    sum(quantity)::BIGINT AS total_units_sold, count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT product_id) AS unique_products,
    count(*) FILTER (is_weekend) AS weekend_transactions,
    count(*) FILTER (payment_method = 'credit_card') AS credit_card_count,
    count(*) FILTER (payment_method = 'paypal') AS paypal_count,
    count(*) FILTER (payment_method = 'debit_card') AS debit_card_count,
    DATE '2025-12-01' AS processing_date
FROM enriched GROUP BY year, month, day, region
"""

SALES_ETL_RUN_REPORT = f"""
WITH {CLEAN_SALES_CTE},
measures AS (
    SELECT count(*) AS total_records,
        count(*) FILTER (transaction_id IS NULL) AS null_transaction_ids,
        count(*) FILTER (total_amount IS NULL) AS null_amounts,
        count(*) FILTER (total_amount < 0) AS negative_amounts,
        count(*) FILTER (quantity <= 0) AS zero_quantities,
        count(*) FILTER ({VALID_SALE_PREDICATE}) AS accepted_records,
        total_records - accepted_records AS rejected_records
    FROM raw_sales
)
SELECT *, {rounded_quotient_sql("100 * accepted_records", "total_records")} AS accepted_pct,
    {rounded_quotient_sql("100 * rejected_records", "total_records")} AS rejected_pct,
    (SELECT count(*) FROM clean) AS output_records,
    accepted_records - (SELECT count(*) FROM clean) AS duplicates_removed,
    (SELECT count(DISTINCT (year, month, day, region)) FROM clean) AS summary_records
FROM measures
"""

SALES_INCREMENTAL_ETL = f"""
WITH {CLEAN_SALES_CTE} SELECT {SALE_COLUMNS}, sale_date AS transaction_date, year, month, day FROM clean
"""

SALES_WIDE_FACT = f"""
WITH {CLEAN_SALES_CTE}
SELECT transaction_id, sale_date AS transaction_date, customer_id, product_id, quantity, unit_price,
    total_amount, region, payment_method, buyer.name AS customer_name, country, customer_tier,
    listed.name AS product_name, category, manufacturer, price AS list_price,
    buyer.customer_id IS NOT NULL AS customer_found, listed.product_id IS NOT NULL AS product_found,
    year, month, day
FROM clean
LEFT JOIN customer_profiles AS buyer USING (customer_id)
LEFT JOIN product_catalog AS listed USING (product_id)
"""

CURATED_SALES_BY_REGION = f"""
WITH {CLEAN_SALES_CTE}
SELECT region, sum(amount)::DOUBLE AS total_revenue, count(*) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    (row_number() OVER (ORDER BY sum(amount) DESC, region NULLS FIRST))::INT AS revenue_rank
FROM clean GROUP BY region
"""

SALES_REJECT_QUARANTINE = f"""
SELECT *, concat_ws(',',
    if(transaction_id IS NULL, 'transaction_id', NULL),
    if(customer_id IS NULL, 'customer_id', NULL),
    if(product_id IS NULL, 'product_id', NULL),
    if(quantity > 0, NULL, 'quantity'),
    if(unit_price > 0, NULL, 'unit_price'),
    if(total_amount > 0, NULL, 'total_amount')
) AS failed_columns
FROM raw_sales WHERE ({VALID_SALE_PREDICATE}) IS NOT TRUE
"""

SALES_NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, {position} AS column_position,
        '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
        count(*) - count({field.name}) AS null_count,
        100 * null_count / nullif(row_count, 0) AS null_pct
    FROM raw_sales
    """ for position, field in enumerate(RAW_SALES_SCHEMA, start=1))

SALES_ARRIVAL_DELAY = f"""
WITH {KEPT}
SELECT region, count(*) AS order_count, count(*) FILTER (delay > 0) AS late_count,
    avg(delay) AS avg_delay_days, quantile_disc(delay, 0.5) AS p50_delay_days,
    quantile_disc(delay, 0.95) AS p95_delay_days, quantile_disc(delay, 0.99) AS p99_delay_days,
    max(delay) AS max_delay_days
FROM (SELECT region, (make_date(year, month, day) - sale_date)::INT AS delay FROM kept)
WHERE delay IS NOT NULL GROUP BY region
"""

SALES_REPEAT_CAUSES = f"""
SELECT cause, count(*) AS transaction_count, sum(copies - 1)::BIGINT AS surplus_rows,
    max(copies) AS most_rows
FROM (
    SELECT count(*) AS copies,
        CASE WHEN count(DISTINCT (customer_id, product_id)) > 1 THEN 'reused'
             WHEN count(DISTINCT ({SALE_COLUMNS})) > 1 THEN 'corrected'
             WHEN count(DISTINCT (year, month, day)) > 1 THEN 'redelivered'
             ELSE 'copied' END AS cause
    FROM raw_sales WHERE {VALID_SALE_PREDICATE} GROUP BY transaction_id HAVING copies > 1
) GROUP BY cause
"""

SALES_UNKNOWN_IDS = f"""
WITH {CLEAN_SALES_CTE}
SELECT dimension, missing_id, count(*) AS order_count, sum(amount)::DOUBLE AS revenue,
    min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
FROM (
    SELECT 'customer' AS dimension, customer_id AS missing_id, amount, sale_date
    FROM clean ANTI JOIN customer_profiles USING (customer_id)
    UNION ALL
    SELECT 'product', product_id, amount, sale_date
    FROM clean ANTI JOIN product_catalog USING (product_id)
) GROUP BY ALL
"""

SALES_SCHEMA_MERGE = f"""
SELECT {SALE_COLUMNS}, NULL::INT AS till_no, year, month, day FROM raw_sales
UNION ALL BY NAME
SELECT * REPLACE (strftime(date, '%Y-%m-%d') AS date) FROM legacy_sales
"""

PARQUET_TIMESTAMP_REPAIR = """
SELECT * REPLACE (strftime(date, '%Y-%m-%d') AS date, till_no::VARCHAR AS till_no) FROM legacy_sales
"""

EXTERNAL_TABLE_QUERY = f"""
WITH {KEPT}
SELECT transaction_id, sale_date AS date, customer_id, total_amount, year, month, day
FROM kept WHERE year = 2025 AND month = 11 AND sale_date >= DATE '2025-11-01'
"""
