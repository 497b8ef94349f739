"""Schema inference, auditing and ingestion of CSV uploads stored as a table of raw lines."""
