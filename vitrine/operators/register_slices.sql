-- The ledger after registering the slices landed on 2024-12-31: every (seller, target table, day) holding landed
-- elements that day replaces all its ledger rows with one pending row stamped 2025-01-01; other rows stay as they are.
WITH registered AS (
    SELECT DISTINCT s.seller_id,
           CASE l.dataset
           WHEN 'items_details' THEN 'items_details' WHEN 'variations' THEN 'items_details'
           WHEN 'costs' THEN 'items_costs' WHEN 'catalog' THEN 'items_catalog'
           WHEN 'fullfilment' THEN 'items_fullfilment'
           WHEN 'prices_marketplace' THEN 'items_prices' WHEN 'prices_mshops' THEN 'items_prices'
           WHEN 'shipping_cost' THEN 'items_shipping_cost'
           WHEN 'competitors_prices_marketplace' THEN 'items_competitors_prices'
           WHEN 'competitors_prices_mshops' THEN 'items_competitors_prices'
           WHEN 'competitors_details' THEN 'items_competitors_details'
           WHEN 'competitors_catalog' THEN 'items_competitors_catalog'
           WHEN 'free_shipping_status' THEN 'items_free_shipping_status'
           WHEN 'visits' THEN 'items_visits'
           WHEN 'promotions_marketplace' THEN 'items_promotions' WHEN 'promotions_mshops' THEN 'items_promotions'
           WHEN 'orders' THEN 'orders'
       END AS table_name,
           l.landing_day AS process_date
    FROM landed_pages l JOIN seller_accounts s ON s.store_name = l.store_name
    WHERE l.dataset IN ('items_details', 'variations', 'costs', 'catalog', 'fullfilment', 'prices_marketplace',
                    'prices_mshops', 'shipping_cost', 'competitors_prices_marketplace', 'competitors_prices_mshops',
                    'competitors_details', 'competitors_catalog', 'free_shipping_status', 'visits',
                    'promotions_marketplace', 'promotions_mshops', 'orders')
      AND l.landing_day = DATE '2024-12-31'
)
SELECT g.seller_id, g.table_name, g.process_date, g.processed_to_bq, g.last_bq_processing
FROM ingest_ledger g
WHERE NOT EXISTS (SELECT 1 FROM registered r WHERE r.seller_id = g.seller_id AND r.table_name = g.table_name
                                               AND r.process_date = g.process_date)
UNION ALL
SELECT seller_id, table_name, process_date, false, TIMESTAMP '2025-01-01 00:00:00' FROM registered
