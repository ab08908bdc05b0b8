-- Profiles of competitor sellers (from landed competitor details and catalog offers) not yet in the dimension,
-- taken from their newest non-empty landed sellers_info object; absent texts are '' and an absent total 0.
WITH objs AS (
    SELECT dataset, element::JSON AS v FROM landed_pages
    WHERE dataset IN ('competitors_details', 'competitors_catalog') AND json_valid(element)
      AND json_type(element::JSON) = 'OBJECT'
),
ids AS (
    SELECT TRY_CAST(v ->> '$.seller_id' AS BIGINT) AS competitor_seller_id FROM objs WHERE dataset = 'competitors_details'
    UNION
    SELECT TRY_CAST(unnest(json_extract_string(v, '$.results[*].seller_id')) AS BIGINT)
    FROM objs WHERE dataset = 'competitors_catalog'
),
new_ids AS (
    SELECT competitor_seller_id FROM ids
    WHERE competitor_seller_id IS NOT NULL
      AND competitor_seller_id NOT IN (SELECT competitor_seller_id FROM competitor_profiles)
),
info AS (
    SELECT TRY_CAST(element::JSON ->> '$.id' AS BIGINT) AS competitor_seller_id, element::JSON AS v,
           row_number() OVER (PARTITION BY TRY_CAST(element::JSON ->> '$.id' AS BIGINT)
                              ORDER BY landing_day DESC, file_name DESC, position DESC) AS rn
    FROM landed_pages
    WHERE dataset = 'sellers_info' AND json_valid(element) AND json_type(element::JSON) = 'OBJECT'
      AND len(json_keys(element::JSON)) > 0 AND TRY_CAST(element::JSON ->> '$.id' AS BIGINT) IS NOT NULL
)
SELECT i.competitor_seller_id,
       coalesce(v ->> '$.nickname', '') AS competitor_seller_nickname,
       coalesce(v ->> '$.seller_reputation.level_id', '') AS competitor_seller_level_id,
       coalesce(v ->> '$.seller_reputation.power_seller_status', '') AS competitor_power_seller_status,
       coalesce(v ->> '$.seller_reputation.transactions.period', '') AS competitor_transactions_period,
       coalesce(TRY_CAST(v ->> '$.seller_reputation.transactions.total' AS BIGINT), 0) AS competitor_transactions_total,
       coalesce(v ->> '$.status.site_status', '') AS competitor_site_status,
       coalesce(v ->> '$.permalink', '') AS competitor_permalink,
       TIMESTAMP '2025-01-01 00:00:00' AS process_time
FROM info i JOIN new_ids n ON n.competitor_seller_id = i.competitor_seller_id
WHERE i.rn = 1
