-- The ledger after marking every pending row loaded at 2025-01-01 00:00 UTC.
SELECT seller_id, table_name, process_date,
       CASE WHEN processed_to_bq = false THEN true ELSE processed_to_bq END AS processed_to_bq,
       CASE WHEN processed_to_bq = false THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE last_bq_processing END
           AS last_bq_processing
FROM ingest_ledger
