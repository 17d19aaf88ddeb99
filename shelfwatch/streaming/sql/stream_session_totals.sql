-- Each session's listings and snapshots once all have arrived.
WITH arrivals AS (
    SELECT session_id, created_at, true AS is_listing FROM listing_api
    UNION ALL SELECT session_id, created_at, false FROM product_api
)
SELECT session_id, count(*) FILTER (is_listing) AS listings,
       count(*) FILTER (NOT is_listing) AS snapshots, count(*) AS total_products,
       max(created_at) AS last_row_at
FROM arrivals
GROUP BY session_id
