-- Distinct (seller, listing id) over every landed item-id page (objects with a results list).
WITH pages AS (
    SELECT s.seller_id, l.element::JSON AS v
    FROM landed_pages l JOIN seller_accounts s ON s.store_name = l.store_name
    WHERE l.dataset = 'item_ids' AND json_valid(l.element) AND json_type(l.element::JSON) = 'OBJECT'
),
ids AS (
    SELECT seller_id, unnest(json_extract_string(v, '$.results[*]')) AS item_id FROM pages
)
SELECT DISTINCT seller_id, item_id FROM ids WHERE item_id IS NOT NULL
