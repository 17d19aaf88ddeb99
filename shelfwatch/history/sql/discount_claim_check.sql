-- Advertised discounts against the product's prices in the 720 hours before.
WITH priced AS (
    SELECT *, TRY_CAST(data AS JSON) AS doc FROM product_api WHERE price > 0
), compared AS (
    SELECT id AS snapshot_id, product_id, price,
           CASE WHEN json_type(doc, '$.discount_market_percent') LIKE '%BIGINT'
                THEN TRY_CAST(doc ->> '$.discount_market_percent' AS INT) END AS claimed_percent,
           min(price) OVER earlier AS prior_low, max(price) OVER earlier AS prior_high
    FROM priced
    WINDOW earlier AS (PARTITION BY product_id ORDER BY created_at
        RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT *, CASE WHEN prior_low IS NULL THEN 'no_history' WHEN price < prior_low THEN 'new_low'
               WHEN price < prior_high THEN 'reduced' ELSE 'not_reduced' END AS verdict
FROM compared
WHERE claimed_percent < 0
