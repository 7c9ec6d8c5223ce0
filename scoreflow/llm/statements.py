"""Reference DuckDB SQL queries that the tests use to validate the document reports."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT side, id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), numbered AS (
    SELECT side, id, row_no, len(words) AS n_words, generate_subscripts(words, 1) AS first_word, unnest(words) AS word
    FROM split
), ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY first_word ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING) AS run
    FROM numbered
), windows AS (
    SELECT id, len(run) AS width, run AS passage
    FROM ahead WHERE side = 'item' AND len(run) = least(n_words, 13)
), passages AS (
    SELECT row_no, width, first_word, run[:width] AS passage
    FROM ahead, (SELECT DISTINCT width FROM windows) WHERE side = 'document'
), hit_words AS (
    SELECT row_no, id::VARCHAR AS item, unnest(range(first_word, first_word + width)) AS word_no
    FROM passages JOIN windows USING (passage, width)
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, coalesce(20 * hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (row_no) WHERE side = 'document'
"""
