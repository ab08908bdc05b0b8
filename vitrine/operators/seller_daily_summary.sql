-- Orders, approved orders, units and revenue per seller and São Paulo (UTC-3) day of creation.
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
)
SELECT seller_id,
       CAST(timezone('UTC', date_created) - INTERVAL 3 HOUR AS DATE) AS day,
       COUNT(*) AS n_orders,
       COUNT(*) FILTER (WHERE payment_status = 'approved') AS approved_orders,
       COALESCE(SUM(quantity) FILTER (WHERE payment_status = 'approved'), 0) AS units,
       COALESCE(SUM(total_amount) FILTER (WHERE payment_status = 'approved'), 0.0) AS revenue
FROM latest
GROUP BY 1, 2
