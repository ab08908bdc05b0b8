-- Pending ledger rows for every (seller, target table, landing day) holding landed elements.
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
       l.landing_day AS process_date,
       false AS processed_to_bq,
       CAST(NULL AS TIMESTAMPTZ) AS last_bq_processing
FROM landed_pages l JOIN seller_accounts s ON s.store_name = l.store_name
WHERE l.dataset IN ('items_details', 'variations', 'costs', 'catalog', 'fullfilment', 'prices_marketplace',
                    'prices_mshops', 'shipping_cost', 'competitors_prices_marketplace', 'competitors_prices_mshops',
                    'competitors_details', 'competitors_catalog', 'free_shipping_status', 'visits',
                    'promotions_marketplace', 'promotions_mshops', 'orders')
