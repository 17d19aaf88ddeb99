-- The top-level keys and value types in each table's documents.
WITH documents AS (
    SELECT 'home_api' AS table_name, TRY_CAST(data AS JSON) AS doc, created_at FROM home_api
    UNION ALL SELECT 'listing_api', TRY_CAST(data AS JSON), created_at FROM listing_api
    UNION ALL SELECT 'product_api', TRY_CAST(data AS JSON), created_at FROM product_api
    UNION ALL SELECT 'review_api', TRY_CAST(data AS JSON), created_at FROM review_api
), members AS (
    SELECT table_name, created_at, unnest(json_keys(doc)) AS json_key,
           lower(unnest(json_type(doc, '$.*'))) AS kind
    FROM documents
    WHERE json_type(doc) = 'OBJECT'
)
SELECT table_name, json_key,
       CASE WHEN kind = 'varchar' THEN 'string'
            WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE kind END AS json_type,
       count(*) AS row_count, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM members
GROUP BY ALL
