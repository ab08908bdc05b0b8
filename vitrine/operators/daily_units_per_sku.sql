-- Approved units per (SKU, seller, channel) on every UTC day between its first and last sale, zero-filled.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
                                     ORDER BY process_time DESC, payment_status ASC NULLS FIRST, quantity ASC NULLS FIRST,
                                 pack_id NULLS FIRST, date_created NULLS FIRST, seller_id NULLS FIRST,
                                 buyer_id NULLS FIRST, item_id NULLS FIRST, item_variation_id NULLS FIRST,
                                 item_title NULLS FIRST, seller_sku NULLS FIRST, context_channel NULLS FIRST,
                                 unit_price NULLS FIRST, total_amount NULLS FIRST, status NULLS FIRST) AS rn
        FROM (SELECT DISTINCT * FROM order_history)
    ) WHERE rn = 1
),
daily AS (
    SELECT seller_sku, seller_id, context_channel, CAST(timezone('UTC', date_created) AS DATE) AS day,
           SUM(quantity) AS units
    FROM latest
    WHERE payment_status = 'approved' AND seller_sku IS NOT NULL AND seller_id IS NOT NULL
      AND context_channel IS NOT NULL
    GROUP BY 1, 2, 3, 4
),
spans AS (
    SELECT seller_sku, seller_id, context_channel, MIN(day) AS d0, MAX(day) AS d1 FROM daily GROUP BY 1, 2, 3
),
grid AS (
    SELECT seller_sku, seller_id, context_channel,
           CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day
    FROM spans
)
SELECT g.seller_sku, g.seller_id, g.context_channel, g.day, COALESCE(d.units, 0) AS units
FROM grid g LEFT JOIN daily d USING (seller_sku, seller_id, context_channel, day)
