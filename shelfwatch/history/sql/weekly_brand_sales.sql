-- Units and revenue per shop, brand and week, from the rises of the sold counters.
WITH sales AS (
    SELECT *, TRY_CAST(data AS JSON) AS doc,
           bought - lag(bought) OVER (PARTITION BY product_id ORDER BY created_at, id) AS rise
    FROM product_api
    WHERE bought > 0
    QUALIFY rise > 0
)
SELECT source_name,
       CASE WHEN json_type(doc, '$.brand.name') = 'VARCHAR'
            THEN regexp_replace(lower(doc ->> '$.brand.name'),
                                '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
            ELSE '' END AS brand,
       date_trunc('week', created_at + INTERVAL 7 HOUR)::DATE AS week_start,
       sum(rise)::BIGINT AS units,
       sum(rise * coalesce(price, 0)::DECIMAL(38, 2))::DECIMAL(38, 2) AS revenue,
       count(DISTINCT product_id) AS products
FROM sales
GROUP BY ALL
