-- Per price row of 2024-12-31 (channel prefix dropped): the sale fee of the same seller, item and channel,
-- the shipping cost of the same seller and item, and the price left after both.
WITH prices AS (
    WITH good AS (
        SELECT s.seller_id, l.landing_day AS correspondent_date, l.file_name, l.position,
               CASE l.dataset WHEN 'prices_marketplace' THEN 'channel_marketplace' ELSE 'channel_mshops' END AS channel,
               l.element::JSON AS v
        FROM landed_pages l JOIN seller_accounts s ON s.store_name = l.store_name
        WHERE l.dataset IN ('prices_marketplace', 'prices_mshops') AND json_valid(l.element)
          AND json_type(l.element::JSON) = 'OBJECT' AND json_exists(l.element::JSON, '$.item_id')
    ),
    ranked AS (
        SELECT *, v ->> '$.item_id' AS item_id,
               row_number() OVER (PARTITION BY seller_id, correspondent_date, v ->> '$.item_id', channel
                                  ORDER BY file_name DESC, position DESC) AS rn
        FROM good
    )
    SELECT item_id, v ->> '$.price_id' AS price_id, TRY_CAST(v ->> '$.regular_amount' AS DOUBLE) AS regular_amount,
           TRY_CAST(v ->> '$.amount' AS DOUBLE) AS price, channel, v ->> '$.last_updated' AS last_updated,
           seller_id, correspondent_date, TIMESTAMP '2025-01-01 00:00:00' AS process_time
    FROM ranked WHERE rn = 1
),
fees AS (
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
),
shipping AS (
    WITH good AS (
        SELECT s.seller_id, l.landing_day AS correspondent_date, l.file_name, l.position, l.element::JSON AS v
        FROM landed_pages l JOIN seller_accounts s ON s.store_name = l.store_name
        WHERE l.dataset = 'shipping_cost' AND json_valid(l.element) AND json_type(l.element::JSON) = 'OBJECT'
          AND json_exists(l.element::JSON, '$.coverage.all_country.list_cost')
          AND json_exists(l.element::JSON, '$.coverage.all_country.currency_id')
          AND json_exists(l.element::JSON, '$.coverage.all_country.billable_weight')
    ),
    ranked AS (
        SELECT *, v ->> '$.item_id' AS item_id,
               row_number() OVER (PARTITION BY seller_id, correspondent_date, v ->> '$.item_id'
                                  ORDER BY file_name DESC, position DESC) AS rn
        FROM good
    )
    SELECT item_id, TRY_CAST(v ->> '$.coverage.all_country.list_cost' AS DOUBLE) AS shipping_cost,
           v ->> '$.coverage.all_country.currency_id' AS currency_id,
           TRY_CAST(v ->> '$.coverage.all_country.billable_weight' AS DOUBLE) AS billable_weight,
           seller_id, correspondent_date, TIMESTAMP '2025-01-01 00:00:00' AS process_time
    FROM ranked WHERE rn = 1
),
today AS (
    SELECT seller_id, item_id, regexp_replace(channel, '^channel_', '') AS channel, price
    FROM prices WHERE correspondent_date = DATE '2024-12-31'
)
SELECT t.seller_id, t.item_id, t.channel, t.price, f.sale_fee_amount, s.shipping_cost,
       t.price - f.sale_fee_amount - s.shipping_cost AS net
FROM today t
LEFT JOIN fees f ON f.correspondent_date = DATE '2024-12-31' AND f.seller_id = t.seller_id
                AND f.item_id = t.item_id AND f.channel = t.channel
LEFT JOIN shipping s ON s.correspondent_date = DATE '2024-12-31' AND s.seller_id = t.seller_id
                    AND s.item_id = t.item_id
