WITH stored AS (
    SELECT 'home_api' AS table_name, home_id AS old_id, NULL AS link FROM home_api
    UNION ALL SELECT 'listing_api', listing_id, NULL FROM listing_api
    UNION ALL SELECT 'product_api', id, NULL FROM product_api
    UNION ALL SELECT 'review_api', id, product_snapshot_id FROM review_api
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY old_id) AS new_id FROM stored
)
SELECT own.table_name,
       own.old_id,
       own.new_id,
       CASE WHEN own.table_name = 'review_api' THEN coalesce(snapshot.new_id, 0) END
           AS product_snapshot_id
FROM numbered AS own
LEFT JOIN numbered AS snapshot ON snapshot.table_name = 'product_api' AND snapshot.old_id = own.link
