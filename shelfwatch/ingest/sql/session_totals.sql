-- For each crawl session, the rows it stored and the time it took.
WITH counted AS (
    SELECT s.*,
           (SELECT count(*) FROM listing_api WHERE session_id = s.session_id) AS listings,
           (SELECT count(*) FROM product_api WHERE session_id = s.session_id) AS snapshots,
           (SELECT count(*) FROM review_api WHERE session_id = s.session_id) AS review_pages
    FROM crawl_sessions s
)
SELECT session_id, source_name, status, listings, snapshots, review_pages,
       listings + snapshots AS total_products,
       (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_s
FROM counted
