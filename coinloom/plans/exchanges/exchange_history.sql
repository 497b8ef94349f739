WITH effective AS (
    SELECT *
    FROM exchange_revisions
    QUALIFY row_number() OVER (PARTITION BY exchange, valid_from ORDER BY revision_id DESC) = 1
),
openings AS (
    SELECT *
    FROM effective
    WINDOW revisions AS (PARTITION BY exchange ORDER BY valid_from)
    QUALIFY row_number() OVER revisions = 1
        OR hq IS DISTINCT FROM lag(hq) OVER revisions
        OR regulated IS DISTINCT FROM lag(regulated) OVER revisions
)
SELECT
    exchange,
    (row_number() OVER versions)::INT AS version,
    hq, regulated, valid_from,
    lead(valid_from) OVER versions AS valid_to
FROM openings
WINDOW versions AS (PARTITION BY exchange ORDER BY valid_from)
