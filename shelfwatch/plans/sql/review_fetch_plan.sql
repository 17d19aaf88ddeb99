-- Every review page from a product's resume point to the end of its latest known total.
WITH latest AS (
    SELECT product_id, last(id ORDER BY created_at, id) AS product_snapshot_id
    FROM product_api
    GROUP BY product_id
), highest AS (
    SELECT product_id, max(pages) AS pages FROM review_api WHERE pages > 0 GROUP BY product_id
), points AS (
    SELECT DISTINCT product_id,
           TRY_CAST(regexp_extract(product_id, '(?:^|-)([0-9]+)$', 1) AS BIGINT) AS numeric_id,
           product_snapshot_id, coalesce(pages, 0) AS latest_page,
           latest_page::BIGINT + 1 AS next_page
    FROM listing_api JOIN latest USING (product_id) LEFT JOIN highest USING (product_id)
    WHERE source_name = 'site_b' AND numeric_id != 0
), answers AS (
    SELECT *, TRY_CAST(body AS JSON) AS doc,
           CASE WHEN json_type(doc, '$.total') LIKE '%BIGINT'
                THEN TRY_CAST(doc ->> '$.total' AS BIGINT) END AS total
    FROM review_responses
    WHERE http_status = 200 AND total IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), due AS (
    SELECT product_id, numeric_id, total,
           unnest(generate_series(next_page, coalesce((total + 9) // 10, next_page))) AS page_no
    FROM points LEFT JOIN answers USING (product_id)
)
SELECT product_id, page_no, total,
       'https://reviews.example/product_rating?org_id=7001&product_id=' || numeric_id
           || '&page=' || page_no || '&limit=10&source_cr_at=desc' AS url
FROM due
