"""DuckDB SQL for the expected output of each streaming plan after all input is processed."""

from tillhouse.plans.inputs_sql import CLICKS_CTE, KEPT
from tillhouse.plans.landing_sql import FEED_SALES, PARSED_FILES_CTE

_CHECKOUTS = f"""{CLICKS_CTE},
checkouts AS (
    SELECT *, arrived <= event_time::DATE + INTERVAL 25 HOURS AS on_time FROM clicks
    WHERE page = 'checkout' AND event_id IS NOT NULL AND event_time IS NOT NULL
)"""

CLICK_ARCHIVE_STREAM = f"""
WITH {CLICKS_CTE}
SELECT sequence_no, arrived::DATE AS arrival_date, if(is_parsed, 'parsed', 'rejected') AS status,
    event_id, user_id, page, event_time, if(is_parsed, NULL, payload) AS rejected_payload
FROM clicks
"""

CHECKOUT_COUNT_STREAM = f"""
WITH {CLICKS_CTE}
SELECT time_bucket(INTERVAL 10 SECONDS, arrived) AS batch_start, user_id, count(*) AS checkout_count
FROM clicks WHERE page = 'checkout' GROUP BY ALL
"""

CHECKOUT_DAILY_STREAM = f"""
WITH {_CHECKOUTS}
SELECT event_time::DATE AS event_date, count(DISTINCT event_id) FILTER (on_time) AS checkout_count,
    count(*) FILTER (NOT on_time) AS late_records
FROM checkouts GROUP BY ALL
"""

CHECKOUT_CLOSED_DAYS_STREAM = f"""
WITH {_CHECKOUTS}
SELECT event_time::DATE AS event_date, count(DISTINCT event_id) AS checkout_count,
    0::BIGINT AS after_close_count
FROM checkouts
WHERE on_time AND event_time::DATE + INTERVAL 25 HOURS < (SELECT max(arrived) FROM checkouts)
GROUP BY ALL
"""

LANDING_FILE_STREAM = f"""
WITH {PARSED_FILES_CTE}
SELECT year, month, day, count(DISTINCT object_key) AS file_count, count(*) AS record_count,
    sum(total_amount::DECIMAL(24, 6))::DOUBLE AS amount_sum
FROM ({FEED_SALES}) GROUP BY ALL
"""

DAILY_REVENUE_REFRESH_STREAM = f"""
WITH {KEPT}
SELECT sale_date, region, count(*) AS order_count, sum(amount)::DOUBLE AS revenue,
    min(total_amount) AS min_transaction, max(total_amount) AS max_transaction
FROM kept GROUP BY ALL
"""

REVENUE_DROP_ALERT_STREAM = f"""
WITH {KEPT},
known AS (FROM kept WHERE sale_date IS NOT NULL AND region IS NOT NULL),
calendar AS (
    SELECT region, unnest(generate_series(
        (SELECT min(sale_date) FROM known), (SELECT max(sale_date) FROM known), INTERVAL 1 DAY
    ))::DATE AS sale_date
    FROM (SELECT DISTINCT region FROM known)
),
compared AS (
    SELECT *, sum(earned) OVER week AS earlier, count(*) OVER week AS earlier_days
    FROM (
        SELECT region, sale_date, coalesce(sum(amount), 0) AS earned
        FROM calendar LEFT JOIN known USING (region, sale_date) GROUP BY ALL
    )
    WINDOW week AS (PARTITION BY region ORDER BY sale_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT region, sale_date, earned::DOUBLE AS revenue, earlier::DOUBLE / 7 AS baseline,
    100 * (baseline - revenue) / baseline AS drop_pct
FROM compared WHERE earlier_days = 7 AND 14 * earned < earlier
"""
