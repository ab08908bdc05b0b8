-- Every visit entry of every landed visits object with an item_id key: the visit day, its total and the
-- visiting companies joined by ', ' in array order.
WITH good AS (
    SELECT s.seller_id, l.file_name, l.position, l.element::JSON AS v
    FROM landed_pages l JOIN seller_accounts s ON s.store_name = l.store_name
    WHERE l.dataset = 'visits' AND json_valid(l.element) AND json_type(l.element::JSON) = 'OBJECT'
      AND json_exists(l.element::JSON, '$.item_id')
),
entries AS (
    SELECT seller_id, file_name, position, v ->> '$.item_id' AS item_id,
           unnest(range(CAST(coalesce(json_array_length(v, '$.results'), 0) AS BIGINT))) AS entry, v
    FROM good
),
visits AS (
    SELECT *, json_extract(v, '$.results[' || entry || ']') AS e FROM entries
)
SELECT seller_id, item_id,
       TRY_CAST(regexp_extract(e ->> '$.date', '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS date,
       TRY_CAST(e ->> '$.total' AS BIGINT) AS total_visits,
       coalesce(array_to_string(json_extract_string(e, '$.visits_detail[*].company'), ', '), '') AS companies,
       file_name, position
FROM visits
