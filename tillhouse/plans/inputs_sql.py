"""Shared DuckDB expressions and CTEs for the reference queries used to test the plans."""


def strict_date_sql(expr: str) -> str:
    """Build SQL that parses a strict yyyy-MM-dd string as a date, or returns NULL if invalid."""
    format_check = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'"
    )
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS DATE) END"


def rounded_quotient_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a quotient rounded half away from zero to two decimal places.

    Rounding uses integer arithmetic and assumes a positive denominator.
    """
    dividend = f"(abs({numerator}) * 1000000)::HUGEINT"
    divisor = f"nullif((({denominator}) * 1000000)::HUGEINT, 0)"
    return f"(sign({numerator}) * ((200 * {dividend} + {divisor}) // (2 * {divisor})) / 100.0)::DOUBLE"


def utc_timestamp_sql(expr: str) -> str:
    """Build SQL that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({expr}))"


SALE_COLUMNS = """transaction_id, date, customer_id, product_id, quantity, unit_price,
    total_amount, region, payment_method"""

VALID_SALE_PREDICATE = """transaction_id IS NOT NULL AND customer_id IS NOT NULL
    AND product_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND total_amount > 0"""

DEDUP_ORDER_BY = """date NULLS FIRST, customer_id, product_id, quantity, unit_price,
    total_amount, region NULLS FIRST, payment_method NULLS FIRST, year, month, day"""

_TYPED_SALES = f"""(
    SELECT *, {strict_date_sql("date")} AS sale_date, total_amount::DECIMAL(24, 6) AS amount
    FROM raw_sales
)"""

KEPT = f"kept AS (FROM {_TYPED_SALES} WHERE transaction_id IS NOT NULL AND total_amount > 0)"

CLEAN_SALES_CTE = f"""clean AS (
    FROM {_TYPED_SALES} WHERE {VALID_SALE_PREDICATE}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id ORDER BY sale_date NULLS FIRST, {DEDUP_ORDER_BY}
    )
)"""

ENRICHED_SALES_CTE = f"""{CLEAN_SALES_CTE},
enriched AS (
    SELECT *,
        dayname(sale_date) AS day_of_week,
        coalesce(isodow(sale_date) >= 6, false) AS is_weekend,
        round(quantity * unit_price::VARCHAR::DECIMAL(24, 12), 2) AS list_total,
        if(abs(amount - list_total) < 0.01, 'VALID', 'MISMATCH') AS amount_validation,
        CASE WHEN amount < 50 THEN 'low' WHEN amount < 200 THEN 'medium'
             WHEN amount < 500 THEN 'high' ELSE 'premium' END AS revenue_category,
        CASE WHEN quantity = 1 THEN 'single' WHEN quantity <= 3 THEN 'small'
             WHEN quantity <= 5 THEN 'medium' ELSE 'bulk' END AS order_size,
        round(list_total - amount, 2) AS discount,
        coalesce({rounded_quotient_sql("100 * discount", "list_total")}, 0)::DECIMAL(24, 2) AS discount_pct
    FROM clean
)"""

SEGMENT_LABELS_CTE = """labels AS (
    SELECT customer_id, segment_label FROM segment_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM segment_snapshots)
)"""

_EVENT_TIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ"

CLICKS_CTE = f"""clicks AS (
    SELECT sequence_no, payload, {utc_timestamp_sql("arrival_time")} AS arrived,
        event IS NOT NULL AS is_parsed,
        event ->> 'event_id' AS event_id,
        event ->> 'user_id' AS user_id,
        event ->> 'page' AS page,
        CASE WHEN regexp_full_match(event ->> 'event_time', '{_EVENT_TIME_PATTERN}')
             THEN try_cast(event ->> 'event_time' AS TIMESTAMP) END AS event_time
    FROM (
        SELECT *,
            CASE WHEN json_valid(payload) AND regexp_matches(payload, '^[[:space:]]*[{{]')
                 THEN payload END AS event
        FROM click_records
    )
)"""
