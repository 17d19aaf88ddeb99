-- Snapshots at five times their product's median price or more, or at a fifth or less.
WITH medians AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM product_api
    WHERE price > 0
    GROUP BY product_id
    HAVING count(*) >= 3
)
SELECT id AS snapshot_id, product_id, price, median_price,
       CASE WHEN price >= median_price::DECIMAL(24, 2) * 5 THEN 'high'
            WHEN price::DECIMAL(24, 2) * 5 <= median_price THEN 'low' END AS direction
FROM product_api JOIN medians USING (product_id)
WHERE direction IS NOT NULL
