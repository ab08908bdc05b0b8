-- Per store and file type: the sheet in the newest dated folder (smallest file name on a tie), with its line count.
WITH files AS (
    SELECT DISTINCT store_name, file_type, folder, file_name, try_strptime(folder, '%Y-%m-%d') AS folder_day
    FROM upload_lines
    WHERE regexp_full_match(folder, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY store_name, file_type ORDER BY folder_day DESC, file_name) AS rn
        FROM files WHERE folder_day IS NOT NULL
    ) WHERE rn = 1
)
SELECT c.store_name, c.file_type, c.folder, c.file_name, COUNT(*) AS n_lines
FROM chosen c JOIN upload_lines u
  ON u.store_name = c.store_name AND u.file_type = c.file_type AND u.folder = c.folder AND u.file_name = c.file_name
GROUP BY 1, 2, 3, 4
