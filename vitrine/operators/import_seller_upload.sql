-- The newest SKU cost sheet per store and file type (newest YYYY-MM-DD folder, smallest file name on a tie):
-- lines after the header split on ';', all-blank rows and repeated rows dropped, cost read with ',' as the
-- decimal mark; an all-digit SKU takes the seller's newest zero-padded listing SKU of the same integer value
-- on 2024-12-31.
WITH files AS (
    SELECT DISTINCT store_name, file_type, folder, file_name, TRY_CAST(folder AS DATE) AS folder_day
    FROM upload_lines WHERE regexp_full_match(folder, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY store_name, file_type ORDER BY folder_day DESC, file_name) AS rn
        FROM files WHERE folder_day IS NOT NULL
    ) WHERE rn = 1
),
fields AS (
    SELECT u.store_name, u.file_type, string_split(u.line, ';')[1] AS sku, string_split(u.line, ';')[2] AS description,
           string_split(u.line, ';')[3] AS cost_text
    FROM upload_lines u
    JOIN chosen c ON c.store_name = u.store_name AND c.file_type = u.file_type AND c.folder = u.folder
                 AND c.file_name = u.file_name
    WHERE u.line_no > 0
),
rows AS (
    SELECT DISTINCT * FROM fields
    WHERE NOT (coalesce(trim(sku) = '', true) AND coalesce(trim(description) = '', true)
               AND coalesce(trim(cost_text) = '', true))
),
cleaned AS (
    SELECT s.seller_id, r.file_type, r.sku, r.description,
           TRY_CAST(trim(replace(r.cost_text, ',', '.')) AS DOUBLE) AS cost,
           CASE WHEN regexp_full_match(r.sku, '[0-9]+')
                THEN CASE WHEN ltrim(r.sku, '0') = '' THEN '0' ELSE ltrim(r.sku, '0') END END AS value
    FROM rows r LEFT JOIN seller_accounts s ON s.store_name = r.store_name
),
padded AS (
    SELECT seller_id, value, seller_sku AS padded_sku FROM (
        SELECT seller_id, seller_sku,
               CASE WHEN ltrim(seller_sku, '0') = '' THEN '0' ELSE ltrim(seller_sku, '0') END AS value,
               row_number() OVER (PARTITION BY seller_id,
                                               CASE WHEN ltrim(seller_sku, '0') = '' THEN '0' ELSE ltrim(seller_sku, '0') END
                                  ORDER BY process_time DESC, seller_sku DESC) AS rn
        FROM listing_snapshots
        WHERE correspondent_date = DATE '2024-12-31' AND regexp_full_match(seller_sku, '0[0-9]*')
    ) WHERE rn = 1
)
SELECT c.seller_id, c.file_type, coalesce(p.padded_sku, c.sku) AS sku, c.description, c.cost,
       TIMESTAMP '2025-01-01 00:00:00' AS process_time
FROM cleaned c LEFT JOIN padded p ON p.seller_id = c.seller_id AND p.value = c.value
