-- The periods during which each product's price held.
WITH marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER history AS is_start
    FROM product_api
    WHERE price > 0
    WINDOW history AS (PARTITION BY product_id ORDER BY created_at, id)
), numbered AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY product_id ORDER BY created_at, id) AS period
    FROM marked
)
SELECT first(id ORDER BY created_at, id) AS first_snapshot_id, product_id, price,
       count(*) AS snapshots, min(created_at) AS valid_from,
       lead(min(created_at)) OVER (PARTITION BY product_id ORDER BY period) AS valid_to
FROM numbered
GROUP BY product_id, period, price
