-- Price changes in order of arrival, leaving out snapshots that arrive late.
WITH timely AS (
    SELECT * FROM product_api
    WHERE price > 0
    QUALIFY created_at = max(created_at) OVER (PARTITION BY product_id ORDER BY id)
)
SELECT id AS snapshot_id, product_id,
       lag(price) OVER (PARTITION BY product_id ORDER BY id) AS old_price, price AS new_price,
       (price - old_price)::DECIMAL(19, 2) AS price_change, created_at AS changed_at
FROM timely
QUALIFY price != old_price
