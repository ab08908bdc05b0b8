-- Approved orders up to 2024-12-31 by the buyer's first month with the seller and the months since.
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
bought AS (
    SELECT seller_id, buyer_id, total_amount,
           CAST(date_trunc('month', timezone('UTC', date_created) - INTERVAL 3 HOUR) AS DATE) AS month
    FROM latest
    WHERE payment_status = 'approved' AND CAST(timezone('UTC', date_created) - INTERVAL 3 HOUR AS DATE) <= DATE '2024-12-31'
),
firsts AS (SELECT seller_id, buyer_id, min(month) AS cohort_month FROM bought GROUP BY ALL),
sizes AS (SELECT seller_id, cohort_month, count(*) AS cohort_size FROM firsts GROUP BY ALL),
active AS (
    SELECT seller_id, cohort_month, datediff('month', cohort_month, month) AS months_since,
           count(DISTINCT buyer_id) AS active_buyers, sum(total_amount) AS revenue
    FROM bought JOIN firsts USING (seller_id, buyer_id) GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(datediff('month', cohort_month, DATE '2024-12-01') + 1)) AS months_since FROM sizes
)
SELECT seller_id, cohort_month, CAST(months_since AS INTEGER) AS months_since, cohort_size,
       coalesce(active_buyers, 0) AS active_buyers, coalesce(revenue, 0.0) AS revenue,
       coalesce(active_buyers, 0) / cohort_size AS retention
FROM grid LEFT JOIN active USING (seller_id, cohort_month, months_since)
