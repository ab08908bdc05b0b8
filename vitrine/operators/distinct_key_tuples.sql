-- Distinct (seller, item, listing type, category) tuples without null members.
SELECT DISTINCT seller_id, item_id, listing_type, category_id
FROM listing_snapshots
WHERE seller_id IS NOT NULL AND item_id IS NOT NULL AND listing_type IS NOT NULL AND category_id IS NOT NULL
