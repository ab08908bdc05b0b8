-- Approved units in the 7 and 21 whole São Paulo days before 2025-01-01, per channel and over all channels.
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
recent AS (
    SELECT seller_sku, seller_id, context_channel, quantity,
           CAST(timezone('UTC', date_created) - INTERVAL 3 HOUR AS DATE) AS sp_day
    FROM latest
    WHERE payment_status = 'approved' AND seller_sku IS NOT NULL AND seller_id IS NOT NULL
)
SELECT 'channel' AS grain, seller_sku, seller_id, context_channel,
       SUM(quantity) FILTER (WHERE sp_day >= DATE '2025-01-01' - 7) AS past_7, SUM(quantity) AS past_21
FROM recent
WHERE sp_day >= DATE '2025-01-01' - 21 AND sp_day < DATE '2025-01-01' AND context_channel IS NOT NULL
GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'global', seller_sku, seller_id, NULL,
       SUM(quantity) FILTER (WHERE sp_day >= DATE '2025-01-01' - 7), SUM(quantity)
FROM recent
WHERE sp_day >= DATE '2025-01-01' - 21 AND sp_day < DATE '2025-01-01'
GROUP BY 1, 2, 3, 4
