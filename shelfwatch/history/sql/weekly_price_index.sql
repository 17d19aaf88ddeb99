-- Each shop's price level, chained over the products priced in two weeks running.
WITH closing AS (
    SELECT source_name, product_id, price::DOUBLE AS price,
           date_trunc('week', created_at + INTERVAL 7 HOUR)::DATE AS week_start
    FROM product_api
    WHERE price > 0
    QUALIFY row_number() OVER (
        PARTITION BY source_name, product_id, week_start ORDER BY created_at DESC, id DESC) = 1
), ratios AS (
    SELECT now.source_name, now.week_start, count(earlier.price) AS matched_products,
           coalesce(geomean(now.price / earlier.price), 1) AS weekly_ratio
    FROM closing now LEFT JOIN closing earlier
      ON now.source_name = earlier.source_name AND now.product_id = earlier.product_id
     AND now.week_start = earlier.week_start + 7
    GROUP BY ALL
)
SELECT *, 100 * product(weekly_ratio) OVER (PARTITION BY source_name ORDER BY week_start)
          AS price_index
FROM ratios
