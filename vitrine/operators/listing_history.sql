-- Runs of equal snapshots per listing; one snapshot counts per day.
WITH daily AS (
    SELECT seller_id, item_id, variation_id, correspondent_date, price, status, item_name
    FROM listing_snapshots
    QUALIFY row_number() OVER (PARTITION BY seller_id, item_id, variation_id, correspondent_date
                               ORDER BY process_time DESC NULLS LAST, price NULLS FIRST, status NULLS FIRST, item_name NULLS FIRST) = 1
),
marked AS (
    SELECT *, row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w OR status IS DISTINCT FROM lag(status) OVER w
              OR item_name IS DISTINCT FROM lag(item_name) OVER w AS starts
    FROM daily WINDOW w AS (PARTITION BY seller_id, item_id, variation_id ORDER BY correspondent_date)
),
numbered AS (
    SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY seller_id, item_id, variation_id ORDER BY correspondent_date) AS period
    FROM marked
)
SELECT seller_id, item_id, variation_id, min(correspondent_date) AS valid_from,
       CAST(lead(min(correspondent_date)) OVER (PARTITION BY seller_id, item_id, variation_id ORDER BY period) - 1 AS DATE) AS valid_to,
       any_value(item_name) AS item_name, min(price) AS price, any_value(status) AS status, count(*) AS days_seen
FROM numbered GROUP BY seller_id, item_id, variation_id, period
