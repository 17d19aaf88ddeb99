-- Each rating once, from the latest page that holds it.
WITH pages AS (
    SELECT *, TRY_CAST(data AS JSON) AS doc, doc -> '$.list_ratings[*]' AS items FROM review_api
), occurrences AS (
    SELECT product_id, id, created_at, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM pages
), ratings AS (
    SELECT product_id, id, item,
           CASE WHEN json_type(item, '$.id') LIKE '%BIGINT'
                THEN TRY_CAST(item ->> '$.id' AS BIGINT) END AS rating_id,
           CASE WHEN json_type(item, '$.rate') LIKE '%BIGINT'
                THEN TRY_CAST(item ->> '$.rate' AS INT) END AS stars,
           count(*) OVER (PARTITION BY product_id, rating_id) AS copies
    FROM occurrences
    WHERE rating_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, rating_id ORDER BY created_at DESC, id DESC, place) = 1
)
SELECT product_id, rating_id, id AS review_id,
       CASE WHEN stars BETWEEN 1 AND 5 THEN stars END AS rate,
       CASE WHEN json_type(item, '$.content') = 'VARCHAR' THEN item ->> '$.content' END AS content,
       CASE WHEN json_type(item, '$.author') = 'VARCHAR' THEN item ->> '$.author' END AS author,
       CASE WHEN regexp_full_match(item ->> 'created_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(item ->> 'created_at', '%Y-%m-%dT%H:%M:%SZ') END AS rated_at,
       copies
FROM ratings
