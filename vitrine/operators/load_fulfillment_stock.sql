-- Fulfilment stock of every landed slice: objects with inventory_id, total, available_quantity,
-- not_available_quantity and not_available_detail keys; unavailable quantities pivoted by status, the last
-- entry of a status winning (0 when absent); one row per (seller, day, inventory), greatest (file_name, position).
WITH good AS (
    SELECT s.seller_id, l.landing_day AS correspondent_date, l.file_name, l.position, l.element::JSON AS v
    FROM landed_pages l JOIN seller_accounts s ON s.store_name = l.store_name
    WHERE l.dataset = 'fullfilment' AND json_valid(l.element) AND json_type(l.element::JSON) = 'OBJECT'
      AND json_exists(l.element::JSON, '$.inventory_id') AND json_exists(l.element::JSON, '$.total')
      AND json_exists(l.element::JSON, '$.available_quantity')
      AND json_exists(l.element::JSON, '$.not_available_quantity')
      AND json_exists(l.element::JSON, '$.not_available_detail')
),
ranked AS (
    SELECT *, v ->> '$.inventory_id' AS inventory_id, json_extract(v, '$.not_available_detail[*]') AS detail,
           row_number() OVER (PARTITION BY seller_id, correspondent_date, v ->> '$.inventory_id'
                              ORDER BY file_name DESC, position DESC) AS rn
    FROM good
)
SELECT inventory_id, TRY_CAST(v ->> '$.total' AS BIGINT) AS total,
       TRY_CAST(v ->> '$.available_quantity' AS BIGINT) AS available_quantity,
       TRY_CAST(v ->> '$.not_available_quantity' AS BIGINT) AS not_available_quantity,
       coalesce(TRY_CAST(list_extract(list_filter(detail, lambda d: d ->> '$.status' = 'transfer'), -1) ->> '$.quantity' AS BIGINT), 0) AS transfer,
       coalesce(TRY_CAST(list_extract(list_filter(detail, lambda d: d ->> '$.status' = 'lost'), -1) ->> '$.quantity' AS BIGINT), 0) AS lost,
       coalesce(TRY_CAST(list_extract(list_filter(detail, lambda d: d ->> '$.status' = 'withdrawal'), -1) ->> '$.quantity' AS BIGINT), 0) AS withdrawal,
       coalesce(TRY_CAST(list_extract(list_filter(detail, lambda d: d ->> '$.status' = 'notSupported'), -1) ->> '$.quantity' AS BIGINT), 0) AS not_supported,
       seller_id, correspondent_date, TIMESTAMP '2025-01-01 00:00:00' AS process_time
FROM ranked WHERE rn = 1
