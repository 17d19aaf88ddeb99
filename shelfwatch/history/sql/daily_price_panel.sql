-- One price per product and day, carried forward from the latest snapshot.
WITH closing AS (
    SELECT product_id, (created_at + INTERVAL 7 HOUR)::DATE AS seen_on, price, id
    FROM product_api
    WHERE price > 0
    QUALIFY row_number() OVER (
        PARTITION BY product_id, seen_on ORDER BY created_at DESC, id DESC) = 1
), days AS (
    SELECT product_id,
           unnest(generate_series(min(seen_on), max(seen_on), INTERVAL 1 DAY))::DATE AS price_day
    FROM closing
    GROUP BY product_id
)
SELECT d.product_id, price_day, price, id AS snapshot_id, (price_day - seen_on)::INT AS age_days
FROM days d ASOF JOIN closing c ON d.product_id = c.product_id AND price_day >= seen_on
