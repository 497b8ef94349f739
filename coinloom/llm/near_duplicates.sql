WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)),
        lambda start: array_to_string(words[start + 1:start + 5], ' ')
    )) AS shingle
    FROM split
    WHERE len(words) > 0
),
postings AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM postings AS one
    JOIN postings AS other USING (shingle)
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = reached
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id
FROM reachable
LEFT JOIN (SELECT DISTINCT doc_id, size FROM postings) USING (doc_id)
GROUP BY ALL
