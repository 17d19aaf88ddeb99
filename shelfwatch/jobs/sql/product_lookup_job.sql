WITH wanted AS (
    SELECT 'no-such-product' AS product_id
    UNION (SELECT product_id FROM review_api ORDER BY created_at DESC, id DESC LIMIT 1)
    UNION
    SELECT product_id
    FROM product_api
    WHERE source_name IN ('site_a', 'site_b')
    QUALIFY row_number() OVER (PARTITION BY source_name ORDER BY created_at, id)
        IN (1, count(*) OVER (PARTITION BY source_name))
)
SELECT product_id,
       count(id) OVER history AS snapshot_no,
       id AS snapshot_id,
       created_at,
       price,
       bought,
       CAST(price AS DECIMAL(19, 2)) - lag(price) OVER history AS price_change,
       CAST(bought AS BIGINT) - lag(bought) OVER history AS bought_change,
       first_value(id) OVER (PARTITION BY product_id ORDER BY created_at DESC, id DESC)
           AS latest_snapshot_id,
       listing_id,
       greatest(highest_page, 0) AS latest_page
FROM wanted
LEFT JOIN product_api USING (product_id)
LEFT JOIN (SELECT product_id, min(listing_id) AS listing_id FROM listing_api GROUP BY product_id)
    USING (product_id)
LEFT JOIN (SELECT product_id, max(pages) AS highest_page FROM review_api GROUP BY product_id)
    USING (product_id)
WINDOW history AS (PARTITION BY product_id ORDER BY created_at, id)
