-- Promotion objects of every landed promotion list (channel 'Marketplace' or 'mshops'), each with the keys item_id,
-- id, status, type, name, finish_date (and target, buy_quantity for mshops); one row per (seller, day, item,
-- promotion, channel), the greatest (file_name, position, list index) winning.
WITH lists AS (
    SELECT s.seller_id, l.landing_day AS correspondent_date, l.file_name, l.position, l.element::JSON AS v,
           CASE l.dataset WHEN 'promotions_marketplace' THEN 'Marketplace' ELSE 'mshops' END AS channel
    FROM landed_pages l JOIN seller_accounts s ON s.store_name = l.store_name
    WHERE l.dataset IN ('promotions_marketplace', 'promotions_mshops') AND json_valid(l.element)
      AND json_type(l.element::JSON) = 'ARRAY'
),
entries AS (
    SELECT *, unnest(range(CAST(json_array_length(v) AS BIGINT))) AS entry FROM lists
),
objects AS (
    SELECT *, json_extract(v, '$[' || entry || ']') AS e FROM entries
),
good AS (
    SELECT * FROM objects
    WHERE json_type(e) = 'OBJECT'
      AND json_exists(e, '$.item_id') AND json_exists(e, '$.id') AND json_exists(e, '$.status')
      AND json_exists(e, '$.type') AND json_exists(e, '$.name') AND json_exists(e, '$.finish_date')
      AND (channel <> 'mshops' OR (json_exists(e, '$.target') AND json_exists(e, '$.buy_quantity')))
),
ranked AS (
    SELECT *, e ->> '$.item_id' AS item_id, e ->> '$.id' AS promotion_id,
           row_number() OVER (PARTITION BY seller_id, correspondent_date, e ->> '$.item_id', e ->> '$.id', channel
                              ORDER BY file_name DESC, position DESC, entry DESC) AS rn
    FROM good
)
SELECT item_id, promotion_id, e ->> '$.status' AS status, e ->> '$.type' AS type, e ->> '$.name' AS name,
       CASE WHEN channel = 'Marketplace' THEN TRY_CAST(e ->> '$.benefits.meli_percent' AS DOUBLE) END AS meli_percent,
       CASE WHEN channel = 'Marketplace' THEN TRY_CAST(e ->> '$.benefits.seller_percent' AS DOUBLE) END AS seller_percent,
       CASE WHEN channel = 'mshops' THEN e ->> '$.target' END AS target,
       CASE WHEN channel = 'mshops' THEN TRY_CAST(e ->> '$.buy_quantity' AS BIGINT) END AS buy_quantity,
       CASE WHEN json_exists(e, '$.start_date') THEN e ->> '$.start_date' ELSE e ->> '$.offers[0].start_date' END AS start_date,
       e ->> '$.finish_date' AS finish_date, channel, seller_id, correspondent_date,
       TIMESTAMP '2025-01-01 00:00:00' AS process_time
FROM ranked WHERE rn = 1
