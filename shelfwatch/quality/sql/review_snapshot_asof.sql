-- The snapshot that was current when each review page was stored, against the stored link.
WITH states AS (
    SELECT * FROM product_api
    QUALIFY row_number() OVER (PARTITION BY product_id, created_at ORDER BY id DESC) = 1
)
SELECT r.id AS review_id, r.product_id, s.id AS asof_snapshot_id, s.price AS asof_price,
       CASE WHEN linked.id IS NULL THEN 'missing'
            WHEN linked.product_id != r.product_id THEN 'other_product'
            WHEN linked.id = s.id THEN 'current' ELSE 'other_time' END AS link_state
FROM review_api r
ASOF LEFT JOIN states s ON r.product_id = s.product_id AND r.created_at >= s.created_at
LEFT JOIN product_api linked ON linked.id = r.product_snapshot_id
