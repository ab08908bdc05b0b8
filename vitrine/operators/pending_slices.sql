-- Slices with at least one ledger row still marked not loaded.
SELECT DISTINCT seller_id, table_name, process_date FROM ingest_ledger WHERE processed_to_bq = false
