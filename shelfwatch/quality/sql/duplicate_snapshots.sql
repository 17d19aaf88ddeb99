-- Snapshots with the same product, price and units sold, nulls counting as equal.
SELECT first(id ORDER BY created_at, id) AS first_snapshot_id, product_id, price, bought,
       count(*) AS duplicate_count, list(id ORDER BY created_at, id) AS snapshot_ids
FROM product_api
GROUP BY product_id, price, bought
HAVING count(*) > 1
ORDER BY duplicate_count DESC
