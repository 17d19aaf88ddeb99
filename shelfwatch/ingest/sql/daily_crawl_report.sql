-- Per shop and day, the sessions that started and what they stored.
WITH counted AS (
    SELECT s.*,
           (SELECT count(*) FROM listing_api WHERE session_id = s.session_id) AS listings,
           (SELECT count(*) FROM product_api WHERE session_id = s.session_id) AS snapshots,
           (SELECT count(*) FROM review_api WHERE session_id = s.session_id) AS review_pages
    FROM crawl_sessions s
)
SELECT source_name, (started_at + INTERVAL 7 HOUR)::DATE AS crawl_day, count(*) AS sessions,
       count(*) FILTER (status = 'failed') AS failed_sessions,
       count(*) FILTER (finished_at IS NULL) AS open_sessions,
       sum(listings)::BIGINT AS listings, sum(snapshots)::BIGINT AS snapshots,
       sum(review_pages)::BIGINT AS review_pages,
       max(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS longest_s
FROM counted
GROUP BY source_name, crawl_day
