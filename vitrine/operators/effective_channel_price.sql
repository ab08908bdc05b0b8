-- The price in force per item and single channel in every landed price list (objects with an id key): among
-- prices restricted to exactly one channel, the last promotion in array order, else the first price.
WITH good AS (
    SELECT s.seller_id, l.landing_day, l.file_name, l.position, l.element::JSON AS v
    FROM landed_pages l JOIN seller_accounts s ON s.store_name = l.store_name
    WHERE l.dataset = 'price_lists' AND json_valid(l.element) AND json_type(l.element::JSON) = 'OBJECT'
      AND json_exists(l.element::JSON, '$.id')
),
entries AS (
    SELECT seller_id, landing_day, file_name, position, v ->> '$.id' AS item_id,
           unnest(range(CAST(coalesce(json_array_length(v, '$.prices'), 0) AS BIGINT))) AS idx, v
    FROM good
),
prices AS (
    SELECT *, json_extract(v, '$.prices[' || idx || ']') AS p FROM entries
),
restricted AS (
    SELECT seller_id, landing_day, item_id, file_name, position, idx,
           json_extract_string(p, '$.conditions.context_restrictions[0]') AS channel,
           p ->> '$.id' AS price_id, p ->> '$.type' AS type, TRY_CAST(p ->> '$.amount' AS DOUBLE) AS amount,
           coalesce(p ->> '$.type' = 'promotion', false) AS promo
    FROM prices WHERE json_array_length(p, '$.conditions.context_restrictions') = 1
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY seller_id, landing_day, item_id, channel, file_name, position
                                 ORDER BY promo DESC, CASE WHEN promo THEN idx ELSE -idx END DESC) AS rn
    FROM restricted
)
SELECT seller_id, landing_day, item_id, channel, file_name, position, price_id, type, amount
FROM ranked WHERE rn = 1
