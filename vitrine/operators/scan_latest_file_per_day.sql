-- Rows of the newest landed file per store, dataset and day, by the hh:mm in the file name, then the name.
WITH files AS (
    SELECT DISTINCT store_name, dataset, landing_day, file_name,
           regexp_extract(file_name, '_([0-9]{2}:[0-9]{2}):[0-9]{2}', 1) AS clock
    FROM landed_pages
),
newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY store_name, dataset, landing_day
                                     ORDER BY clock DESC, file_name DESC) AS rn
        FROM files
    ) WHERE rn = 1
)
SELECT l.* FROM landed_pages l
JOIN newest n USING (store_name, dataset, landing_day, file_name)
