-- Each loaded catalog position: its distance from the price to win and from the winner's price, and whether it wins.
WITH positions AS (
    WITH good AS (
        SELECT s.seller_id, l.landing_day AS correspondent_date, l.file_name, l.position, l.element::JSON AS v
        FROM landed_pages l JOIN seller_accounts s ON s.store_name = l.store_name
        WHERE l.dataset = 'catalog' AND json_valid(l.element) AND json_type(l.element::JSON) = 'OBJECT'
          AND json_exists(l.element::JSON, '$.item_id')
    ),
    ranked AS (
        SELECT *, v ->> '$.item_id' AS item_id,
               row_number() OVER (PARTITION BY seller_id, correspondent_date, v ->> '$.item_id'
                                  ORDER BY file_name DESC, position DESC) AS rn
        FROM good
    )
    SELECT item_id, TRY_CAST(v ->> '$.current_price' AS DOUBLE) AS current_price,
           TRY_CAST(v ->> '$.price_to_win' AS DOUBLE) AS price_to_win, v ->> '$.status' AS status_catalog,
           v ->> '$.catalog_product_id' AS catalog_product_id, v ->> '$.visit_share' AS visit_share,
           TRY_CAST(v ->> '$.competitors_sharing_first_place' AS BIGINT) AS competitors_sharing_first_place,
           v ->> '$.winner.item_id' AS winner_item_id, TRY_CAST(v ->> '$.winner.price' AS DOUBLE) AS winner_price,
           seller_id, correspondent_date, TIMESTAMP '2025-01-01 00:00:00' AS process_time
    FROM ranked WHERE rn = 1
)
SELECT seller_id, correspondent_date, item_id, catalog_product_id, current_price, price_to_win,
       current_price - price_to_win AS gap, coalesce(winner_item_id = item_id, false) AS winning,
       current_price - winner_price AS winner_gap
FROM positions
