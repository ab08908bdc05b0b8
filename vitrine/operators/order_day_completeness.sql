-- Per seller and landed order day: distinct pages, orders received, the largest paging total, complete or not.
WITH pages AS (
    SELECT DISTINCT s.seller_id, l.landing_day, l.element
    FROM landed_pages l JOIN seller_accounts s ON s.store_name = l.store_name
    WHERE l.dataset = 'orders' AND json_valid(l.element) AND json_type(l.element::JSON) = 'OBJECT'
      AND json_exists(l.element::JSON, '$.paging') AND json_exists(l.element::JSON, '$.results')
),
per_day AS (
    SELECT seller_id, landing_day, count(*) AS n_pages,
           sum(coalesce(json_array_length(element::JSON, '$.results'), 0)) AS received,
           max(TRY_CAST(element::JSON ->> '$.paging.total' AS BIGINT)) AS expected
    FROM pages
    GROUP BY 1, 2
)
SELECT seller_id, landing_day, n_pages, received, expected, coalesce(received >= expected, false) AS complete
FROM per_day
