-- Days of stock left per listing of 2024-12-31 at the approved selling rate of the 21 São Paulo days ending then.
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
stock AS (
    SELECT seller_id, item_id, SUM(stock) AS stock
    FROM (SELECT DISTINCT * FROM listing_snapshots WHERE correspondent_date = DATE '2024-12-31')
    GROUP BY 1, 2
),
units AS (
    SELECT seller_id, item_id, SUM(quantity) AS units_21
    FROM latest
    WHERE payment_status = 'approved'
      AND CAST(timezone('UTC', date_created) - INTERVAL 3 HOUR AS DATE) BETWEEN DATE '2024-12-31' - 20 AND DATE '2024-12-31'
    GROUP BY 1, 2
)
SELECT s.seller_id, s.item_id, s.stock, COALESCE(u.units_21, 0) AS units_21,
       CASE WHEN COALESCE(u.units_21, 0) <> 0 THEN s.stock / (u.units_21 / 21.0) END AS cover_days
FROM stock s LEFT JOIN units u USING (seller_id, item_id)
