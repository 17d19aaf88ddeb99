-- Every snapshot with its change from the product's snapshot before.
SELECT id AS snapshot_id, product_id, price, bought, created_at,
       (price::DECIMAL(19, 2) - lag(price) OVER history)::DECIMAL(19, 2) AS price_change,
       bought::BIGINT - lag(bought) OVER history AS bought_change
FROM product_api
WINDOW history AS (PARTITION BY product_id ORDER BY created_at, id)
