-- The rows per table that pass the status, length and foreign key rules.
WITH sessions AS (
    SELECT session_id FROM crawl_sessions
    WHERE length(source_name) <= 100 AND status IN ('running', 'completed', 'failed')
), home AS (
    FROM home_api SEMI JOIN sessions USING (session_id) WHERE length(source_name) <= 100
), listings AS (
    FROM listing_api SEMI JOIN sessions USING (session_id)
    WHERE greatest(length(source_name), length(product_id), length(brand_id)) <= 100
), snapshots AS (
    SELECT id AS product_snapshot_id, product_id
    FROM product_api SEMI JOIN sessions USING (session_id)
    WHERE greatest(length(source_name), length(product_id)) <= 100
), reviews AS (
    FROM review_api SEMI JOIN sessions USING (session_id)
                    SEMI JOIN snapshots USING (product_snapshot_id, product_id)
), counts (table_name, read_rows, loaded_rows) AS (
    VALUES ('crawl_sessions', (SELECT count(*) FROM crawl_sessions), (SELECT count(*) FROM sessions)),
           ('home_api', (SELECT count(*) FROM home_api), (SELECT count(*) FROM home)),
           ('listing_api', (SELECT count(*) FROM listing_api), (SELECT count(*) FROM listings)),
           ('product_api', (SELECT count(*) FROM product_api), (SELECT count(*) FROM snapshots)),
           ('review_api', (SELECT count(*) FROM review_api), (SELECT count(*) FROM reviews))
)
SELECT *, read_rows - loaded_rows AS quarantined_rows FROM counts
