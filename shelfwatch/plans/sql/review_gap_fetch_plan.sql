-- The pages that reviewable products lack below their highest.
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
), expected AS (
    SELECT product_id, numeric_id, unnest(generate_series(1, latest_page)) AS page_no FROM points
)
SELECT product_id, page_no,
       'https://reviews.example/product_rating?org_id=7001&product_id=' || numeric_id
           || '&page=' || page_no || '&limit=10&source_cr_at=desc' AS url
FROM expected e ANTI JOIN review_api r ON r.product_id = e.product_id AND r.pages = e.page_no
