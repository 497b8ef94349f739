SELECT record_id, r.exchange, timestamp, revision_id, v.hq, v.regulated
FROM market_records AS r
LEFT JOIN exchange_revisions AS v ON v.exchange = r.exchange AND valid_from <= timestamp
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY valid_from DESC, revision_id DESC) = 1
