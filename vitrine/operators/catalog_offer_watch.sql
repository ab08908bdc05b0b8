-- Per (seller, day, catalog product): rival offers (other sellers' or unknown), distinct rival sellers and the
-- cheapest rival price.
WITH offers AS (
    WITH good AS (
        SELECT s.seller_id, l.landing_day AS correspondent_date, l.file_name, l.position, l.element::JSON AS v
        FROM landed_pages l JOIN seller_accounts s ON s.store_name = l.store_name
        WHERE l.dataset = 'competitors_catalog' AND json_valid(l.element) AND json_type(l.element::JSON) = 'OBJECT'
          AND json_exists(l.element::JSON, '$.item_id')
    ),
    entries AS (
        SELECT seller_id, correspondent_date, file_name, position, v ->> '$.item_id' AS catalog_product_id,
               unnest(range(CAST(coalesce(json_array_length(v, '$.results'), 0) AS BIGINT))) AS entry, v
        FROM good
    ),
    offers AS (
        SELECT *, json_extract(v, '$.results[' || entry || ']') AS e FROM entries
    ),
    ranked AS (
        SELECT *, e ->> '$.item_id' AS item_id,
               row_number() OVER (PARTITION BY seller_id, correspondent_date, catalog_product_id, e ->> '$.item_id'
                                  ORDER BY file_name DESC, position DESC, entry DESC) AS rn
        FROM offers
    )
    SELECT catalog_product_id, item_id, e ->> '$.category_id' AS category_id,
           TRY_CAST(e ->> '$.official_store_id' AS BIGINT) AS official_store_id,
           TRY_CAST(e ->> '$.seller_id' AS BIGINT) AS competitor_seller_id, e ->> '$.listing_type_id' AS listing_type_id,
           e ->> '$.condition' AS condition, TRY_CAST(e ->> '$.price' AS DOUBLE) AS price, 'catalog' AS competitors_type,
           seller_id, correspondent_date, TIMESTAMP '2025-01-01 00:00:00' AS process_time
    FROM ranked WHERE rn = 1
),
marked AS (
    SELECT *, NOT coalesce(competitor_seller_id = seller_id, false) AS rival FROM offers
)
SELECT seller_id, correspondent_date, catalog_product_id,
       count(*) FILTER (WHERE rival) AS n_rival_offers,
       count(DISTINCT competitor_seller_id) FILTER (WHERE rival) AS n_rival_sellers,
       min(price) FILTER (WHERE rival) AS min_rival_price
FROM marked
GROUP BY 1, 2, 3
