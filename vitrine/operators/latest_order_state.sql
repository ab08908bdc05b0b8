-- Newest loaded state of every order (exact copies once; ties: smaller payment_status, nulls first, then quantity).
SELECT order_id, pack_id, date_created, seller_id, buyer_id, item_id, item_variation_id, item_title, seller_sku,
       context_channel, quantity, unit_price, total_amount, payment_status, status, process_time
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY process_time DESC, payment_status ASC NULLS FIRST, quantity ASC NULLS FIRST,
                                 pack_id NULLS FIRST, date_created NULLS FIRST, seller_id NULLS FIRST,
                                 buyer_id NULLS FIRST, item_id NULLS FIRST, item_variation_id NULLS FIRST,
                                 item_title NULLS FIRST, seller_sku NULLS FIRST, context_channel NULLS FIRST,
                                 unit_price NULLS FIRST, total_amount NULLS FIRST, status NULLS FIRST) AS rn
    FROM (SELECT DISTINCT * FROM order_history)
)
WHERE rn = 1
