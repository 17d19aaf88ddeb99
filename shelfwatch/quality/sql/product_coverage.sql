-- How far each product got from listing to snapshots to reviews.
WITH listed AS (
    SELECT product_id, min(created_at) AS listed_at FROM listing_api GROUP BY product_id
), seen AS (
    SELECT product_id, count(*) AS n, max(created_at) AS last_snapshot_at
    FROM product_api
    GROUP BY product_id
), reviewed AS (
    SELECT product_id, count(DISTINCT pages) AS n FROM review_api GROUP BY product_id
)
SELECT product_id, listed_at, coalesce(seen.n, 0) AS snapshots, last_snapshot_at,
       coalesce(reviewed.n, 0) AS review_pages,
       CASE WHEN listed_at IS NULL THEN 'unlisted'
            WHEN snapshots = 0 THEN 'never_crawled'
            WHEN last_snapshot_at + INTERVAL 336 HOUR < (SELECT max(created_at) FROM product_api)
            THEN 'stale' ELSE 'fresh' END AS coverage_state
FROM listed FULL JOIN seen USING (product_id) FULL JOIN reviewed USING (product_id)
