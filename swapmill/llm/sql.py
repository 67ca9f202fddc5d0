"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS size
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (
        SELECT doc_id, unnest(range(place, place + 8)) AS covered
        FROM (SELECT * FROM windows WHERE size = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    )
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) AS filled, count(DISTINCT line) AS different
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
), measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(filled - different, 0) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words,
           len(list_filter(list_zip(words, words[2:]), lambda pair: pair[1] = pair[2])) AS n_echoes,
           coalesce(filled, 0) AS n_lines,
           length(regexp_replace(body, '[\x00-\x40\x5B-\x60\x7B-\x7F]', '', 'g')) AS n_letters,
           len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
           len(regexp_extract_all(body, '[0-9]')) AS n_digits,
           len(regexp_extract_all(body, '[\x00-\x08\x0E-\x1F\x7F]')) AS n_controls
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
), judged AS (
    SELECT *, [
        n_words < 20,
        100 * n_repeat_words > 30 * n_words,
        4 * n_symbols > n_words,
        2 * n_dup_lines > n_lines,
        2 * n_capitals > n_letters,
        2 * n_letters < word_chars,
        word_chars NOT BETWEEN 2 * n_words AND 20 * n_words,
        100 * n_controls > word_chars,
        100 * n_echoes > 40 * n_words,
        100 * n_digits > 15 * word_chars,
        n_words < 50,
        n_words > 100000
    ] AS failed
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failed[1] OR failed[2] AS base_failed,
       NOT list_contains(failed[1:9], true) AS kept,
       list_sum(list_transform(failed, lambda fails, place: fails::BIGINT << (place - 1)))::BIGINT
           AS failures,
       coalesce(array_to_string(list_where(
           ['too_short', 'repeated_passages', 'symbol_heavy', 'repeated_lines', 'shouting',
            'few_letters', 'odd_word_length', 'control_characters', 'stuttering'],
           failed[1:9]), ','), '') AS rejected_by
FROM judged
"""

URL_VERDICTS_SQL = """
WITH rules (domain, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM located
LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""
