WITH classes AS (
    SELECT
        exchange,
        length(ltrim(printf('%.0f', floor(volume_usd)), '0'))::INT AS size_class,
        count(*) AS record_count,
        sum(volume_usd) AS volume_usd
    FROM market_records
    WHERE isfinite(volume_usd) AND volume_usd > 0
    GROUP BY ALL
)
SELECT
    *,
    sum(record_count) OVER (venue ORDER BY size_class) / sum(record_count) OVER venue
        AS cumulative_record_share,
    sum(volume_usd) OVER (venue ORDER BY size_class) / sum(volume_usd) OVER venue
        AS cumulative_volume_share
FROM classes
WINDOW venue AS (PARTITION BY exchange)
