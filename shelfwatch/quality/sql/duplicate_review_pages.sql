-- Review pages stored more than once for a product.
SELECT product_id, pages, count(*) AS duplicate_count,
       list(id ORDER BY created_at, id) AS review_ids
FROM review_api
GROUP BY product_id, pages
HAVING count(*) > 1
ORDER BY duplicate_count DESC
