WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
phrases AS (
    SELECT doc_id, position,
        word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS position FROM texts)
    WINDOW text AS (PARTITION BY doc_id ORDER BY position)
),
repeats AS (
    SELECT doc_id, count(DISTINCT position + step) AS repeated
    FROM (
        FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
    ), range(3) AS steps(step)
    GROUP BY doc_id
),
lines AS (
    SELECT *, lower(regexp_replace(
        trim(regexp_replace(line, '[\x20\x09-\x0D]+', ' ', 'g'), ' '), '[0-9]+', '0', 'g'
    )) AS normalised
    FROM (SELECT doc_id, source, unnest(string_split(content, chr(10))) AS line FROM texts)
    WHERE normalised != ''
),
judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalised)
        > greatest(3, least(100, 0.01 * count(DISTINCT doc_id) OVER (PARTITION BY source))) AS frequent
    FROM lines
),
by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS copied, count(*) FILTER (frequent) AS removed,
        sum(length(line)) FILTER (frequent) AS lost
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
    coalesce(copied, 0) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND coalesce(lost, 0) <= least(length(content) / 2, length(content) - 100) AS kept,
    coalesce(removed, 0) AS removed_lines,
    coalesce(lost, 0)::BIGINT AS removed_chars
FROM texts
LEFT JOIN repeats USING (doc_id)
LEFT JOIN by_lines USING (doc_id)
