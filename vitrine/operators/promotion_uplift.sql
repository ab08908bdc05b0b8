-- Units during each promotion and in as many days before it; load_promotions is the loaded promotions table.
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
sales AS (
    SELECT seller_id, item_id, lower(context_channel) AS channel, quantity,
           CAST(timezone('UTC', date_created) - INTERVAL 3 HOUR AS DATE) AS day
    FROM latest WHERE payment_status = 'approved'
),
newest AS (
    SELECT * FROM load_promotions WHERE correspondent_date <= DATE '2024-12-31'
    QUALIFY row_number() OVER (PARTITION BY seller_id, item_id, promotion_id, channel ORDER BY correspondent_date DESC) = 1
),
ranges AS (
    SELECT seller_id, item_id, promotion_id, channel, TRY_CAST(left(start_date, 10) AS DATE) AS start_day,
           least(coalesce(TRY_CAST(left(finish_date, 10) AS DATE), DATE '2024-12-31'), DATE '2024-12-31') AS end_day
    FROM newest
),
counted AS (
    SELECT *, CAST(end_day - start_day + 1 AS INTEGER) AS days,
           (SELECT coalesce(sum(quantity), 0) FROM sales s WHERE s.seller_id = r.seller_id AND s.item_id = r.item_id
            AND s.channel = lower(r.channel) AND s.day BETWEEN r.start_day AND r.end_day) AS units_during,
           (SELECT coalesce(sum(quantity), 0) FROM sales s WHERE s.seller_id = r.seller_id AND s.item_id = r.item_id
            AND s.channel = lower(r.channel) AND s.day < r.start_day AND s.day >= r.start_day - CAST(r.end_day - r.start_day + 1 AS INTEGER)) AS units_before
    FROM ranges r WHERE start_day <= end_day
)
SELECT seller_id, item_id, promotion_id, channel, start_day, end_day, days, CAST(units_during AS BIGINT) AS units_during,
       CAST(units_before AS BIGINT) AS units_before, units_during / nullif(units_before, 0) AS uplift
FROM counted
