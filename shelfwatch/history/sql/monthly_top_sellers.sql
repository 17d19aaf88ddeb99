-- The ten best sellers of each shop and month, with their rank the month before.
WITH sales AS (
    SELECT *, TRY_CAST(data AS JSON) AS doc,
           bought - lag(bought) OVER (PARTITION BY product_id ORDER BY created_at, id) AS rise
    FROM product_api
    WHERE bought > 0
    QUALIFY rise > 0
), ranked AS (
    SELECT source_name, date_trunc('month', created_at + INTERVAL 7 HOUR)::DATE AS month_start,
           product_id, sum(rise)::BIGINT AS units,
           row_number() OVER (PARTITION BY source_name, month_start
                              ORDER BY sum(rise) DESC, product_id)::INT AS sales_rank
    FROM sales
    GROUP BY source_name, month_start, product_id
)
SELECT now.source_name, now.month_start, now.sales_rank, now.product_id, now.units,
       earlier.sales_rank AS previous_rank
FROM ranked now LEFT JOIN ranked earlier
  ON now.source_name = earlier.source_name AND now.product_id = earlier.product_id
 AND now.month_start = earlier.month_start + INTERVAL 1 MONTH
WHERE now.sales_rank <= 10
