-- Active shop listings of 2024-12-31 merged by normalised title, with totals and a sales-weighted price.
WITH totals AS (
    SELECT item_id, item_name, seller_id, url, AVG(price) AS price, SUM(stock) AS stock,
           SUM(sold_quantity) AS sold_quantity
    FROM (SELECT DISTINCT * FROM listing_snapshots
          WHERE correspondent_date = DATE '2024-12-31' AND status = 'active' AND fg_mshops)
    GROUP BY 1, 2, 3, 4
),
named AS (
    SELECT *, trim(regexp_replace(regexp_replace(lower(item_name), '[!-/:-@\[-`{-~]', '', 'g'), '\s+', ' ', 'g'))
              AS processed_name
    FROM totals
)
SELECT processed_name,
       list(item_id ORDER BY item_id, url) AS item_ids,
       list(url ORDER BY item_id, url) AS urls,
       COUNT(*) AS n_listings,
       SUM(stock) AS total_stock,
       SUM(sold_quantity) AS total_sold_quantity,
       CASE WHEN SUM(sold_quantity) FILTER (WHERE price IS NOT NULL AND sold_quantity IS NOT NULL) > 0
            THEN SUM(price * sold_quantity ORDER BY item_id, url, price, sold_quantity)
                     FILTER (WHERE price IS NOT NULL AND sold_quantity IS NOT NULL)
                 / SUM(sold_quantity) FILTER (WHERE price IS NOT NULL AND sold_quantity IS NOT NULL)
       END AS price
FROM named
GROUP BY 1
