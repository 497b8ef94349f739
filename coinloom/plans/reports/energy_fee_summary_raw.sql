SELECT
    avg(energy_consumption_kw) AS avg_energy_kw,
    avg(blockchain_fees_usd) AS avg_fees_usd,
    sum(blockchain_fees_usd) AS total_fees_usd
FROM market_records
