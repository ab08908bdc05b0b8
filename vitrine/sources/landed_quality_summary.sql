-- Landed elements, files and stores per (dataset, landing day, kind of JSON).
WITH scanned AS (
    SELECT store_name, dataset, landing_day, file_name,
           CASE WHEN NOT json_valid(element) THEN 'invalid'
                WHEN json_type(element::JSON) = 'OBJECT' THEN 'object'
                WHEN json_type(element::JSON) = 'ARRAY' THEN 'list'
                WHEN json_type(element::JSON) = 'NULL' THEN 'null'
                WHEN json_type(element::JSON) = 'VARCHAR' THEN 'string'
                ELSE 'other' END AS kind
    FROM landed_pages
)
SELECT dataset, landing_day, kind, count(*) AS n_elements, count(DISTINCT file_name) AS n_files,
       count(DISTINCT store_name) AS n_stores
FROM scanned
GROUP BY 1, 2, 3
