"""DuckDB reference queries for the expected output of the landing plans."""

from tillhouse.plans.inputs_sql import (
    DEDUP_ORDER_BY,
    VALID_SALE_PREDICATE,
    SALE_COLUMNS,
    strict_date_sql,
    utc_timestamp_sql,
)

_CSV_FIELD_PATTERN = r'("([^"]|"")*"|[^",\r]*)'
_INTEGER_PATTERN = r"[+-]?\d+"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_JSON_NUMERIC_TYPES = "'BIGINT', 'UBIGINT', 'DOUBLE'"
_PARTITION_PATH_SQL = (
    "printf('%s/year=%04d/month=%02d/day=%02d/', source, year, month, day)"
)


def _split_csv_line_sql(line: str) -> str:
    unquoted = """if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)"""
    return f"""CASE WHEN regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
        THEN [{unquoted} FOR cell IN regexp_extract_all({line} || ',', '{_CSV_FIELD_PATTERN},', 1)] END"""


def _csv_field_sql(name: str) -> str:
    return f"nullif(cells[list_position(header, '{name}')], '')"


def _csv_numeric_field_sql(name: str, pattern: str, sql_type: str) -> str:
    format_check = f"regexp_full_match({_csv_field_sql(name)}, '{pattern}')"
    return f"CASE WHEN {format_check} THEN try_cast({_csv_field_sql(name)} AS {sql_type}) END AS {name}"


def _json_string_fields_sql(*names: str) -> str:
    return ", ".join(f"""item ->> '{name}' AS "{name}\"""" for name in names)


def _json_typed_field_sql(name: str, json_types: str, sql_type: str) -> str:
    type_check = f"json_type(item, '{name}') IN ({json_types})"
    return f"CASE WHEN {type_check} THEN try_cast(item ->> '{name}' AS {sql_type}) END AS {name}"


PARSED_FILES_CTE = rf"""parsed AS (
    SELECT object_key, body, {utc_timestamp_sql("ingestion_time")} AS ingested,
        split_part(object_key, '/', 1) AS source,
        regexp_full_match(object_key, '[^/]+/year=\d+/month=\d+/day=\d+/[^/]+') AS is_dated,
        try_cast(regexp_extract(object_key, '/year=(\d+)/', 1) AS INT) AS year,
        try_cast(regexp_extract(object_key, '/month=(\d+)/', 1) AS INT) AS month,
        try_cast(regexp_extract(object_key, '/day=(\d+)/', 1) AS INT) AS day,
        ends_with(object_key, '.csv') AS is_csv,
        ends_with(object_key, '.json') AS is_json,
        ends_with(object_key, '_$folder$') AS is_marker,
        CASE WHEN is_csv THEN regexp_split_to_array(body, '\r?\n') END AS lines,
        json_extract(
            CASE WHEN is_json AND json_valid(body) AND regexp_matches(body, '^\s*\[') THEN body END,
            '$[*]'
        ) AS elements
    FROM landing_files
),
files AS (
    SELECT *, {_split_csv_line_sql("lines[1]")} AS header,
        CASE WHEN len([1 FOR element IN elements IF json_type(element) = 'OBJECT']) = len(elements)
             THEN elements END AS items
    FROM parsed
),
csv_lines AS (
    SELECT *, coalesce(len(cells) = len(header), false) AS is_good
    FROM (
        SELECT *, {_split_csv_line_sql("line")} AS cells
        FROM (
            SELECT object_key, source, is_dated, year, month, day, header,
                unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM files
        )
        WHERE line_no > 1 AND line <> ''
    )
),
json_items AS (
    SELECT object_key, source, year, month, day, unnest(items) AS item FROM files WHERE is_dated
)"""

_CSV_SALES = f"""
SELECT {_csv_field_sql("transaction_id")} AS transaction_id, {strict_date_sql(_csv_field_sql("date"))} AS date,
    {_csv_field_sql("customer_id")} AS customer_id, {_csv_field_sql("product_id")} AS product_id,
    {_csv_numeric_field_sql("quantity", _INTEGER_PATTERN, "BIGINT")},
    {_csv_numeric_field_sql("unit_price", _NUMBER_PATTERN, "DOUBLE")},
    {_csv_numeric_field_sql("total_amount", _NUMBER_PATTERN, "DOUBLE")},
    {_csv_field_sql("region")} AS region, {_csv_field_sql("payment_method")} AS payment_method, year, month, day
FROM csv_lines WHERE is_good AND is_dated AND source = 'sales'
"""

FEED_SALES = f"""
SELECT {_json_string_fields_sql("transaction_id", "date", "timestamp", "customer_id", "product_id")},
    {_json_typed_field_sql("quantity", "'BIGINT', 'UBIGINT'", "BIGINT")},
    {_json_typed_field_sql("unit_price", _JSON_NUMERIC_TYPES, "DOUBLE")},
    {_json_typed_field_sql("total_amount", _JSON_NUMERIC_TYPES, "DOUBLE")},
    {_json_string_fields_sql("region", "payment_method")}, object_key, year, month, day
FROM json_items WHERE source = 'sales_feed'
"""

SALES_LANDING_INGEST = f"""
SELECT unnest(['json', 'csv']) AS file_format, {_PARTITION_PATH_SQL} AS folder, source, record_count, amount_sum
FROM (
    SELECT 'sales' AS source, year, month, day, count(*) AS record_count,
        sum(total_amount::DECIMAL(24, 6))::DOUBLE AS amount_sum
    FROM raw_sales GROUP BY year, month, day
)
"""

CUSTOMER_FEED_LANDING = f"""
SELECT *, strftime(
    coalesce({strict_date_sql("created_at[1:10]")}, DATE '2025-12-01'),
    'customers/year=%Y/month=%m/day=%d/'
) AS folder
FROM customer_feed
"""

CONVERT_SALES_CSV = f"WITH {PARSED_FILES_CTE} {_CSV_SALES}"

CONVERT_CUSTOMERS_JSON = f"""
WITH {PARSED_FILES_CTE}
SELECT {_json_string_fields_sql("customer_id", "name", "email", "country")},
    {strict_date_sql("(item ->> 'signup_date')")} AS signup_date,
    {_json_string_fields_sql("customer_tier", "created_at")}, year, month, day
FROM json_items WHERE source = 'customers'
"""

CONVERT_PRODUCTS_JSON = f"""
WITH {PARSED_FILES_CTE}
SELECT {_json_string_fields_sql("product_id", "name", "category")},
    {_json_typed_field_sql("price", _JSON_NUMERIC_TYPES, "DOUBLE")},
    {_json_typed_field_sql("in_stock", "'BOOLEAN'", "BOOLEAN")},
    {_json_string_fields_sql("manufacturer")}, year, month, day
FROM json_items WHERE source = 'products'
"""

SALES_FEED_LOAD = f"WITH {PARSED_FILES_CTE} {FEED_SALES}"

LANDING_TO_CURATED_RUN = f"""
WITH {PARSED_FILES_CTE},
landed AS (
    {_CSV_SALES}
    UNION ALL
    SELECT {SALE_COLUMNS}, year, month, day
    FROM (SELECT * REPLACE ({strict_date_sql("date")} AS date) FROM ({FEED_SALES}))
),
clean AS (
    FROM landed WHERE {VALID_SALE_PREDICATE}
    QUALIFY 1 = row_number() OVER (PARTITION BY transaction_id ORDER BY {DEDUP_ORDER_BY})
)
SELECT region, category, count(*) AS order_count, sum(quantity)::BIGINT AS total_units,
    sum(total_amount::DECIMAL(24, 6))::DOUBLE AS total_revenue
FROM clean LEFT JOIN product_catalog USING (product_id) GROUP BY ALL
"""

CATALOG_SCHEMA_CRAWL = f"""
WITH {PARSED_FILES_CTE},
judged AS (
    SELECT source, column_name,
        CASE WHEN cell = '' THEN NULL WHEN cell IN ('true', 'false') THEN 'boolean'
             WHEN regexp_full_match(cell, '{_INTEGER_PATTERN}') THEN 'bigint'
             WHEN regexp_full_match(cell, '{_NUMBER_PATTERN}') THEN 'double' ELSE 'string' END AS kind
    FROM (
        SELECT source, unnest(header) AS column_name, unnest(cells) AS cell
        FROM csv_lines WHERE is_good AND is_dated
    )
    UNION ALL
    SELECT source, column_name,
        CASE json_type(item, '/' || column_name)
            WHEN 'NULL' THEN NULL WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DOUBLE' THEN 'double'
            WHEN 'BIGINT' THEN 'bigint' WHEN 'UBIGINT' THEN 'bigint' ELSE 'string' END
    FROM (SELECT source, item, unnest(json_keys(item)) AS column_name FROM json_items)
)
SELECT source, column_name,
    CASE WHEN bool_and(kind = 'boolean') THEN 'boolean' WHEN bool_and(kind = 'bigint') THEN 'bigint'
         WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS data_type,
    count(kind) AS filled_count
FROM judged GROUP BY source, column_name
"""

CATALOG_PARTITION_CRAWL = f"""
WITH {PARSED_FILES_CTE},
counted AS (
    SELECT source, year, month, day, count(*) AS all_files,
        count(*) FILTER (ingested < TIMESTAMP '2025-11-18 03:00:00') AS early_files
    FROM parsed WHERE is_dated AND (is_csv OR is_json) GROUP BY ALL
)
SELECT source, year, month, day, if(early_files > 0, 1, 2) AS crawl_no,
    if(early_files > 0, early_files, all_files) AS file_count
FROM counted
"""

INGEST_METRICS = f"""
WITH {PARSED_FILES_CTE},
good_lines AS (SELECT object_key, count(*) AS good FROM csv_lines WHERE is_good GROUP BY ALL)
SELECT source, if(is_csv OR items IS NOT NULL, 'Success', 'Failed') AS status,
    count(*) AS file_count, sum(coalesce(good, len(items), 0))::BIGINT AS records_ingested,
    max(ingested) AS last_ingestion_time
FROM files LEFT JOIN good_lines USING (object_key) WHERE is_dated AND NOT is_marker GROUP BY ALL
"""

LANDING_MALFORMED_QUARANTINE = f"""
WITH {PARSED_FILES_CTE}
SELECT object_key, line_no::INT AS line_no, 'bad_csv_line' AS reason, line AS raw_text
FROM csv_lines WHERE NOT is_good
UNION ALL
SELECT object_key, 0, if(is_json, 'bad_json', 'unsupported_format'), body
FROM files WHERE NOT is_marker AND NOT is_csv AND items IS NULL
"""

SCHEMA_DRIFT_REPORT = rf"""
WITH {PARSED_FILES_CTE},
declared (source, names) AS (VALUES
    ('sales', '{SALE_COLUMNS}'),
    ('sales_feed', '{SALE_COLUMNS}, timestamp'),
    ('customers', 'customer_id, name, email, country, signup_date, customer_tier'),
    ('products', 'product_id, name, category, price, in_stock, manufacturer')
),
compared AS (
    SELECT source, ingested, regexp_split_to_array(names, ',\s*') AS expected,
        if(is_csv, header, flatten([json_keys(item) FOR item IN items])) AS found
    FROM files JOIN declared USING (source)
    WHERE is_dated AND (header IS NOT NULL AND body <> '' OR len(items) > 0)
)
SELECT source, field_name, if(list_contains(found, field_name), 'added', 'missing') AS drift,
    count(*) AS file_count, min(ingested) AS first_seen, max(ingested) AS last_seen
FROM (SELECT *, unnest(list_distinct(expected || found)) AS field_name FROM compared)
WHERE list_contains(found, field_name) <> list_contains(expected, field_name) GROUP BY ALL
"""

LANDING_FILE_INVENTORY = """
SELECT *, count(*) OVER whole AS source_files, (sum(size_bytes) OVER whole)::BIGINT AS source_bytes,
    sum(size_bytes) OVER whole / 1048576 AS source_mb
FROM (
    SELECT object_key, split_part(object_key, '/', 1) AS source, strlen(body) AS size_bytes
    FROM landing_files
)
WINDOW whole AS (PARTITION BY source)
"""

PARTITION_CALENDAR_GAPS = f"""
WITH {PARSED_FILES_CTE},
delivered AS (FROM parsed WHERE is_dated AND NOT is_marker),
expected AS (
    SELECT *, year(landing_date) AS year, month(landing_date) AS month, day(landing_date) AS day
    FROM (
        SELECT source, DATE '2024-12-01' + unnest(range(365))::INT AS landing_date
        FROM (SELECT DISTINCT source FROM delivered)
    )
)
SELECT source, landing_date, {_PARTITION_PATH_SQL} AS folder, count(object_key) AS file_count,
    count(object_key) = 0 AS is_missing
FROM expected LEFT JOIN delivered USING (source, year, month, day) GROUP BY ALL
"""
