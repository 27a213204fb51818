"""DuckDB SQL reference queries for the exactly specified parts of the corpus reports, used as an independent test oracle."""

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_NUMBERED_WORDS_SQL = "SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start, len(words) AS n FROM texts"

WORD_COUNTS_SQL = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD_PATTERN}) AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN})) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, start, word || ' ' || lead(word) OVER line || ' ' || lead(word, 2) OVER line AS content
    FROM ({_NUMBERED_WORDS_SQL}) WINDOW line AS (PARTITION BY doc_id ORDER BY start)
), covered AS (
    SELECT doc_id, unnest([start, start + 1, start + 2]) AS place
    FROM (FROM windows QUALIFY count(content) OVER (PARTITION BY doc_id, content) > 1)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n FROM covered GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

LISTED_URLS_SQL = f"""
WITH entries(suffix, prefix, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parts AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, suffix || prefix AS rule, verdict
FROM parts LEFT JOIN entries ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(suffix || prefix) DESC) = 1
"""

SHINGLE_COMPONENTS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), {_WORD_PATTERN}) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER line, lead(word, 2) OVER line) AS shingle
    FROM ({_NUMBERED_WORDS_SQL}) WINDOW line AS (PARTITION BY doc_id ORDER BY start) QUALIFY start = 0 OR start < n - 2
), entries AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reachable(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON target = one
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(target) AS component_id
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM entries) USING (doc_id) GROUP BY ALL
"""

TOP_DOCUMENTS_SQL = rf"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
), occurrences AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, {_LOWERCASE_TRANSLATE_ARGS}), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS size,
        count(*) OVER (PARTITION BY term) AS df
    FROM occurrences WHERE NOT is_item GROUP BY id, term
), totals AS (
    SELECT count(DISTINCT doc_id) AS n, sum(tf) AS all_terms FROM postings
), scores AS (
    SELECT id AS item_id, doc_id, sum(floor(1000 * ln((2 * n + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * size * n // all_terms))))::BIGINT AS score
    FROM occurrences JOIN postings USING (term), totals WHERE is_item GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS digest FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
    digest AS text_sha256
FROM digests WINDOW equal AS (PARTITION BY digest)
"""
