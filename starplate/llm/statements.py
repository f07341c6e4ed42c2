"""DuckDB reference implementations of the corpus queries, written for clarity and used in tests."""

DOCUMENT_QUALITY_SQL = r"""
WITH split AS (
    SELECT doc_id, source AS host, ifnull(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split
), windows AS (
    SELECT doc_id, start,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM placed QUALIFY start + 7 <= size
), repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, host, len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, ifnull(n_repeat_words, 0) AS n_repeat_words
    FROM split LEFT JOIN repeated USING (doc_id)
), judged AS (
    SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        list_filter([
            if(n_words < 20, 'too_short', NULL),
            if(100 * n_repeat_words > 30 * n_words, 'repetitive', NULL),
            if(10 * n_symbols > n_words, 'symbol_heavy', NULL),
            if(n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines, 'repeated_lines', NULL),
            if(word_chars < 3 * n_words OR word_chars > 12 * n_words, 'odd_word_length', NULL)
        ], lambda rule: rule IS NOT NULL) AS failed_rules
    FROM measured
), hosts AS (
    SELECT host, count(*) AS n, count_if(len(failed_rules) > 0) AS bad,
        (sum(bad) OVER () + 0.5) / (sum(n) OVER () + 1) AS mean
    FROM judged WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT sum(pow(bad - n * mean, 2) / (n * mean * (1 - mean)) - 1) / sum(n - 1) AS correlation,
        round(greatest(2, 1 / greatest(correlation, 1 / 201) - 1), 6) AS weight
    FROM hosts WHERE n > 1
), rates AS (
    SELECT host, (bad + weight * mean) / (n + weight) AS rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    CASE WHEN rate > 0.5 THEN false WHEN rate < 0.05 THEN NOT base_failed ELSE failed_rules = [] END AS kept,
    host, n_lines, failed_rules, rate AS host_failure_rate,
    CASE WHEN rate > 0.5 THEN 'blocked' WHEN rate < 0.05 THEN 'trusted' ELSE 'ordinary' END AS host_verdict
FROM judged LEFT JOIN rates USING (host)
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split
), shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM placed QUALIFY start + 4 <= size OR start = 1
), sizes AS (
    SELECT doc_id, count(run) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (run) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""
