-- The ledger plus 366 pending 'orders' days ending 2025-01-01 for sellers without any 'orders' row.
SELECT seller_id, table_name, process_date, processed_to_bq, last_bq_processing FROM ingest_ledger
UNION ALL
SELECT s.seller_id, 'orders', CAST(d.day AS DATE), false, CAST(NULL AS TIMESTAMPTZ)
FROM (SELECT DISTINCT seller_id FROM seller_accounts
      WHERE seller_id NOT IN (SELECT seller_id FROM ingest_ledger WHERE table_name = 'orders')) s,
     (SELECT unnest(generate_series(DATE '2024-01-02', DATE '2025-01-01', INTERVAL 1 DAY)) AS day) d
