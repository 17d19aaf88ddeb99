-- Review pages whose snapshot doesn't exist.
SELECT id AS review_id, product_id, product_snapshot_id, created_at
FROM review_api
WHERE product_snapshot_id NOT IN (SELECT id FROM product_api)
ORDER BY created_at DESC
