-- Active shop listings of 2024-12-31: mean price, total stock and total sold per listing.
SELECT item_id, item_name, seller_id, url, AVG(price) AS price, SUM(stock) AS stock,
       SUM(sold_quantity) AS sold_quantity
FROM (SELECT DISTINCT * FROM listing_snapshots
      WHERE correspondent_date = DATE '2024-12-31' AND status = 'active' AND fg_mshops)
GROUP BY 1, 2, 3, 4
