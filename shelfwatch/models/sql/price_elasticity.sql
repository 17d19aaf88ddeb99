-- Per category, the slope of log daily sales on log price within products.
WITH steps AS (
    SELECT product_id, price, TRY_CAST(data AS JSON) AS doc,
           bought - lag(bought) OVER history AS rise,
           (epoch_us(created_at) - epoch_us(lag(created_at) OVER history)) / 86400e6 AS days
    FROM product_api
    WHERE price > 0 AND bought > 0
    WINDOW history AS (PARTITION BY product_id ORDER BY created_at, id)
    QUALIFY price = lag(price) OVER history AND rise > 0 AND days >= 0.5
), intervals AS (
    SELECT product_id, price, ln(price) AS x, ln(rise / days) AS y,
           CASE WHEN json_type(doc, '$.category_name') = 'VARCHAR'
                THEN doc ->> '$.category_name' END AS category
    FROM steps
    WHERE category != ''
), centred AS (
    SELECT category, product_id, x - avg(x) OVER own AS dx, y - avg(y) OVER own AS dy,
           min(price) OVER own != max(price) OVER own AS varies
    FROM intervals
    WINDOW own AS (PARTITION BY category, product_id)
)
SELECT category, count(*) AS intervals, count(DISTINCT product_id) AS products,
       sum(dx * dy) FILTER (varies) / sum(dx * dx) FILTER (varies) AS elasticity
FROM centred
GROUP BY category
