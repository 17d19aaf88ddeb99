-- The stored rows that break a status, length or foreign key rule.
WITH sessions AS (
    SELECT session_id,
           CASE WHEN length(source_name) > 100 THEN 'too_long'
                WHEN status NOT IN ('running', 'completed', 'failed') THEN 'bad_status' END AS reason
    FROM crawl_sessions
), children AS (
    SELECT 'home_api' AS table_name, home_id AS id, session_id, source_name FROM home_api
    UNION ALL BY NAME
    SELECT 'listing_api' AS table_name, listing_id AS id, session_id, source_name, product_id,
           brand_id
    FROM listing_api
    UNION ALL BY NAME
    SELECT 'product_api' AS table_name, id, session_id, source_name, product_id FROM product_api
    UNION ALL BY NAME
    SELECT 'review_api' AS table_name, id, session_id, product_id, product_snapshot_id
    FROM review_api
), checked AS (
    SELECT *, CASE WHEN greatest(length(source_name), length(product_id), length(brand_id)) > 100
                   THEN 'too_long'
                   WHEN session_id NOT IN (SELECT session_id FROM sessions WHERE reason IS NULL)
                   THEN 'unknown_session' END AS reason
    FROM children
)
SELECT 'crawl_sessions' AS table_name, session_id AS row_id, reason
FROM sessions
WHERE reason IS NOT NULL
UNION ALL
SELECT c.table_name, c.id::VARCHAR, coalesce(c.reason, 'bad_snapshot')
FROM checked c
LEFT JOIN (FROM checked WHERE table_name = 'product_api' AND reason IS NULL) parent
  ON parent.id = c.product_snapshot_id AND parent.product_id = c.product_id
WHERE c.reason IS NOT NULL OR (c.table_name = 'review_api' AND parent.id IS NULL)
