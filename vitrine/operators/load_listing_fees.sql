-- Fee quotes of every landed slice: objects whose sale_fee_details is an object holding fixed_fee and
-- percentage_fee; item and channel from the stamped request item_id {id, channel}; one row per
-- (seller, day, item, channel), the element with the greatest (file_name, position) winning.
WITH good AS (
    SELECT s.seller_id, l.landing_day AS correspondent_date, l.file_name, l.position, l.element::JSON AS v
    FROM landed_pages l JOIN seller_accounts s ON s.store_name = l.store_name
    WHERE l.dataset = 'costs' AND json_valid(l.element) AND json_type(l.element::JSON) = 'OBJECT'
      AND coalesce(json_type(l.element::JSON, '$.sale_fee_details') = 'OBJECT', false)
      AND json_exists(l.element::JSON, '$.sale_fee_details.fixed_fee')
      AND json_exists(l.element::JSON, '$.sale_fee_details.percentage_fee')
),
ranked AS (
    SELECT *, v ->> '$.item_id.id' AS item_id, v ->> '$.item_id.channel' AS channel,
           row_number() OVER (PARTITION BY seller_id, correspondent_date, v ->> '$.item_id.id', v ->> '$.item_id.channel'
                              ORDER BY file_name DESC, position DESC) AS rn
    FROM good
)
SELECT item_id, channel, TRY_CAST(v ->> '$.free_relist' AS BOOLEAN) AS free_relist,
       v ->> '$.listing_exposure' AS listing_exposure,
       TRY_CAST(v ->> '$.listing_fee_amount' AS DOUBLE) AS listing_fee_amount,
       v ->> '$.listing_type_id' AS listing_type_id,
       TRY_CAST(v ->> '$.requires_picture' AS BOOLEAN) AS requires_picture,
       TRY_CAST(v ->> '$.sale_fee_amount' AS DOUBLE) AS sale_fee_amount,
       TRY_CAST(v ->> '$.sale_fee_details.fixed_fee' AS DOUBLE) AS fixed_fee,
       TRY_CAST(v ->> '$.sale_fee_details.percentage_fee' AS DOUBLE) AS percentage_fee,
       seller_id, correspondent_date, TIMESTAMP '2025-01-01 00:00:00' AS process_time
FROM ranked WHERE rn = 1
