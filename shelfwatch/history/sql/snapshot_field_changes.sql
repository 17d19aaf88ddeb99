-- Descriptive fields that differ from the product's snapshot before.
WITH fields AS (
    SELECT id, product_id, created_at, TRY_CAST(data AS JSON) AS doc,
           unnest(['name', 'brand', 'category_name', 'market_price']) AS field_name,
           unnest(['$.name', '$.brand.name', '$.category_name', '$.market_price']) AS path
    FROM product_api
), texts AS (
    SELECT *, CASE WHEN json_type(doc, path) = 'VARCHAR' THEN doc ->> path END AS new_value
    FROM fields
)
SELECT id AS snapshot_id, field_name, product_id, lag(new_value) OVER history AS old_value,
       new_value, created_at AS changed_at
FROM texts
WINDOW history AS (PARTITION BY product_id, field_name ORDER BY created_at, id)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
