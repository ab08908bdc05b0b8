-- One row per entry of body.shopping of every stored search answer, with the price text read as a number
-- (Brazilian format; a monthly instalment times 12; text after '+' or a trailing ' usado' dropped).
WITH answers AS (
    SELECT search_id, q, search_day, body::JSON AS b,
           unnest(range(CAST(coalesce(json_array_length(body::JSON, '$.shopping'), 0) AS BIGINT))) AS position
    FROM search_responses WHERE json_valid(body)
),
offers AS (
    SELECT *, json_extract(b, '$.shopping[' || position || ']') AS e FROM answers
),
texts AS (
    SELECT *, e ->> '$.price' AS price_text,
           trim(replace(replace(replace(lower(e ->> '$.price'), 'r$', ''), '.', ''), ',', '.')) AS base
    FROM offers
),
cleaned AS (
    SELECT *, base LIKE '%/mês%' AS monthly,
           CASE WHEN base LIKE '%/mês%' THEN trim(replace(base, '/mês', ''))
                WHEN base LIKE '%+%' THEN trim(split_part(base, '+', 1))
                WHEN base LIKE '% usado%' THEN trim(replace(base, ' usado', ''))
                ELSE base END AS stripped
    FROM texts
)
SELECT search_id, q, search_day, CAST(position AS INTEGER) AS position, e ->> '$.title' AS title, price_text,
       CASE WHEN regexp_full_match(stripped, '[0-9]+(\.[0-9]+)?')
            THEN CAST(stripped AS DOUBLE) * CASE WHEN monthly THEN 12.0 ELSE 1.0 END END AS price,
       e ->> '$.link' AS link, lower(e ->> '$.source') AS source_domain
FROM cleaned
