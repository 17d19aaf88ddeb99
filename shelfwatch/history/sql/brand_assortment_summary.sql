-- The current range by shop and brand, with subtotals.
WITH latest AS (
    SELECT *, TRY_CAST(data AS JSON) AS doc FROM product_api
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, id DESC) = 1
), products AS (
    SELECT source_name AS shop,
           CASE WHEN json_type(doc, '$.brand.name') = 'VARCHAR'
                THEN regexp_replace(lower(doc ->> '$.brand.name'),
                                    '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
                ELSE '' END AS maker,
           CASE WHEN json_type(doc, '$.can_buy') = 'BOOLEAN'
                THEN (doc ->> '$.can_buy')::BOOLEAN END AS can_buy,
           CASE WHEN json_type(doc, '$.discount_market_percent') LIKE '%BIGINT'
                THEN TRY_CAST(doc ->> '$.discount_market_percent' AS BIGINT) END AS discount,
           CASE WHEN price > 0 THEN price END AS price
    FROM latest
)
SELECT CASE grouping(shop, maker) WHEN 0 THEN 'brand' WHEN 1 THEN 'source' ELSE 'all' END AS grain,
       coalesce(shop, '*') AS source_name, coalesce(maker, '*') AS brand, count(*) AS products,
       count(*) FILTER (can_buy) AS buyable, count(*) FILTER (discount < 0) AS discounted,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM products
GROUP BY ROLLUP (shop, maker)
HAVING count(*) > 0
