-- Listing calls for a product id that another shop holds.
WITH claims AS (
    SELECT DISTINCT call_id, source_name, TRY_CAST(data AS JSON) AS doc,
           CASE WHEN json_type(doc, '$.id') LIKE '%BIGINT'
                THEN TRY_CAST(doc ->> '$.id' AS BIGINT) END::VARCHAR AS claimed_id,
           CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> '$.name' END AS name
    FROM store_calls SEMI JOIN crawl_sessions USING (session_id)
    WHERE kind = 'listing' AND length(source_name) <= 100 AND claimed_id IS NOT NULL
), holders AS (
    SELECT product_id, arg_min(source_name, listing_id) AS source_name FROM listing_api GROUP BY ALL
), owned AS (
    SELECT c.*, coalesce(l.source_name, first(c.source_name) OVER arrival) AS owner_source
    FROM claims c LEFT JOIN holders l ON l.product_id = claimed_id
    WINDOW arrival AS (PARTITION BY claimed_id ORDER BY call_id)
)
SELECT claimed_id AS product_id, source_name, owner_source, count(*) AS lost_calls,
       min(call_id) AS first_call_id, first(name ORDER BY call_id) AS name
FROM owned
WHERE source_name != owner_source
GROUP BY ALL
