-- Going through text rounds the shortest decimal that denotes a double, not its binary value.
SELECT
    coalesce(round(TRY_CAST(COLUMNS(*)::VARCHAR AS DECIMAL(38, 18)), 2)::DOUBLE, COLUMNS(*))
FROM (
    SELECT
        avg(energy_consumption_kw) AS avg_energy_kw,
        avg(blockchain_fees_usd) AS avg_fees_usd,
        sum(blockchain_fees_usd) AS total_fees_usd
    FROM market_records
)
