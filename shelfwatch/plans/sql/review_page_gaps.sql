-- The runs of missing pages below each product's highest.
WITH stored AS (SELECT DISTINCT product_id, pages FROM review_api WHERE pages >= 1)
SELECT product_id, lag(pages, 1, 0) OVER (PARTITION BY product_id ORDER BY pages) + 1 AS first_page,
       pages - 1 AS last_page, pages - first_page AS missing_pages
FROM stored
QUALIFY missing_pages > 0
