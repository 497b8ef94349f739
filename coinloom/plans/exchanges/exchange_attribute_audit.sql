SELECT
    exchange,
    count(e.hq) > 0 AS listed,
    count(record_id) AS record_count,
    if(listed, count(record_id) FILTER (r.founded_year IS DISTINCT FROM e.founded_year), NULL)
        AS wrong_founded_year,
    if(listed, count(record_id) FILTER (r.hq IS DISTINCT FROM e.hq), NULL) AS wrong_hq,
    if(listed, count(record_id) FILTER (r.regulated IS DISTINCT FROM e.regulated), NULL)
        AS wrong_regulated,
    count(DISTINCT (r.founded_year, r.hq, r.regulated)) FILTER (record_id IS NOT NULL) AS variants
FROM market_records AS r
FULL JOIN exchanges AS e USING (exchange)
GROUP BY exchange
