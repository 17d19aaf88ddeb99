-- The rows that go when the failed sessions are deleted.
WITH failed AS (
    SELECT session_id FROM crawl_sessions WHERE status = 'failed'
), lost_snapshots AS (
    SELECT id FROM product_api SEMI JOIN failed USING (session_id)
)
SELECT 'crawl_sessions' AS table_name, session_id AS row_id, 'requested' AS cause FROM failed
UNION ALL
SELECT 'home_api', home_id::VARCHAR, 'session' FROM home_api SEMI JOIN failed USING (session_id)
UNION ALL
SELECT 'listing_api', listing_id::VARCHAR, 'session'
FROM listing_api SEMI JOIN failed USING (session_id)
UNION ALL
SELECT 'product_api', id::VARCHAR, 'session' FROM lost_snapshots
UNION ALL
SELECT 'review_api', id::VARCHAR,
       CASE WHEN session_id IN (FROM failed) THEN 'session' ELSE 'snapshot' END
FROM review_api
WHERE session_id IN (FROM failed) OR product_snapshot_id IN (FROM lost_snapshots)
