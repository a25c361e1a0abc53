"""DuckDB equivalents for the parts of the corpus queries that can be expressed in SQL."""

NAMED_LICENSES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), phrases AS (
    SELECT row_no, place,
        concat_ws(' ', word, lead(word, 1) OVER w) AS two,
        concat_ws(' ', two, lead(word, 2) OVER w, lead(word, 3) OVER w) AS four
    FROM words WINDOW w AS (PARTITION BY row_no ORDER BY place)
), names AS (
    SELECT row_no, place, CASE
        WHEN four = 'gnu general public license' THEN 'gpl'
        WHEN two = 'apache license' THEN 'apache'
        WHEN two = 'cc by' THEN 'cc-by'
        WHEN two = 'mit license' THEN 'mit' END AS label
    FROM phrases WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN names USING (row_no)
GROUP BY row_no, doc_id
"""
