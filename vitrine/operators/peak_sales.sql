-- Highest 7- and 21-day approved unit sums up to 2025-01-01 and the earliest end day reaching each,
-- per (SKU, seller, channel) and per (SKU, seller) over all channels.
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
      AND CAST(timezone('UTC', date_created) AS DATE) <= DATE '2025-01-01'
    GROUP BY 1, 2, 3, 4
),
keyed AS (
    SELECT 'channel' AS grain, seller_sku, seller_id, context_channel, day, units
    FROM daily WHERE context_channel IS NOT NULL
    UNION ALL
    SELECT 'global', seller_sku, seller_id, NULL, day, SUM(units) FROM daily GROUP BY seller_sku, seller_id, day
),
sums AS (
    SELECT *,
           SUM(units) OVER (PARTITION BY grain, seller_sku, seller_id, context_channel ORDER BY day
                            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS s7,
           SUM(units) OVER (PARTITION BY grain, seller_sku, seller_id, context_channel ORDER BY day
                            RANGE BETWEEN INTERVAL 20 DAY PRECEDING AND CURRENT ROW) AS s21
    FROM keyed
),
peaks AS (
    SELECT grain, seller_sku, seller_id, context_channel, MAX(s7) AS max_7, MAX(s21) AS max_21
    FROM sums GROUP BY 1, 2, 3, 4
)
SELECT p.grain, p.seller_sku, p.seller_id, p.context_channel,
       p.max_7, MIN(s.day) FILTER (WHERE s.s7 = p.max_7) AS date_7,
       p.max_21, MIN(s.day) FILTER (WHERE s.s21 = p.max_21) AS date_21
FROM peaks p JOIN sums s
  ON s.grain = p.grain AND s.seller_sku = p.seller_sku AND s.seller_id = p.seller_id
 AND s.context_channel IS NOT DISTINCT FROM p.context_channel
GROUP BY p.grain, p.seller_sku, p.seller_id, p.context_channel, p.max_7, p.max_21
