"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

import string

_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS = f"regexp_extract_all({_LOWERED}, '[^{_SEPARATORS}]+')"

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS size, words[place:place + 9] AS run
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place FROM items)
    WHERE len(words) > 0
),
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS} AS words,
        regexp_extract_all({_LOWERED}, '[{_SEPARATORS}]*[^{_SEPARATORS}]+') AS steps
    FROM documents
),
located AS MATERIALIZED (
    SELECT row_no, place, length(word) AS width, sum(length(step)) OVER in_text AS stop,
        list(word) OVER (in_text ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT row_no, unnest(words) AS word, unnest(steps) AS step,
            generate_subscripts(words, 1) AS place
        FROM docs
    )
    WINDOW in_text AS (PARTITION BY row_no ORDER BY place)
),
runs AS (
    SELECT row_no, place, size, ahead[1:size] AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM located)
),
hits AS MATERIALIZED (FROM runs JOIN windows USING (size, run)),
hit_words AS (
    SELECT *, place - row_number() OVER (PARTITION BY row_no ORDER BY place) AS passage
    FROM (SELECT DISTINCT row_no, unnest(range(place, place + size)) AS place FROM hits)
    JOIN located USING (row_no, place)
),
covered AS (
    SELECT row_no, sum(n)::BIGINT AS n_hit,
        string_agg(start || ':' || stop, ',' ORDER BY start) AS passages
    FROM (
        SELECT row_no, count(*) AS n, min(stop - width) AS start, max(stop) AS stop
        FROM hit_words GROUP BY row_no, passage
    )
    GROUP BY row_no
),
named AS (
    SELECT row_no, count(item_id) AS n_items, string_agg(item_id, ',' ORDER BY item_id) AS ids
    FROM (SELECT DISTINCT row_no, item_id FROM hits) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(ids, '')) AS items_sha256, covered.n_hit IS NOT NULL AS contaminated,
    coalesce(passages, '') AS passages
FROM docs LEFT JOIN covered USING (row_no) LEFT JOIN named USING (row_no)
"""

# Reads from a ``turns`` table. Markers and newlines add 24 characters per turn. Escaping adds
# one for each control string and two for each percent sign or newline in the role.
SUMMARY_OF_TURNS = r"""
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(lines, '' ORDER BY turn NULLS LAST, role, text)) AS turns_sha256,
    sum(length(loss))::BIGINT AS loss_chars,
    sha256(string_agg(loss, '' ORDER BY turn NULLS LAST, role, text)) AS loss_sha256,
    sum(
        24 + length(role || text) + len(regexp_extract_all(lines, '<\\*\|'))
        + 2 * len(regexp_extract_all(role, '[%\n]'))
    )::BIGINT AS formatted_chars
FROM (
    SELECT *, role || chr(10) || text || chr(10) AS lines, if(role = 'assistant', text, '') AS loss
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM turns)
)
GROUP BY conv_id
"""

CHAT_ROUND_TRIP = f"WITH turns AS (FROM conversations) {SUMMARY_OF_TURNS}"
