-- Each product's latest snapshot.
WITH latest AS (
    SELECT *, TRY_CAST(data AS JSON) AS doc FROM product_api
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, id DESC) = 1
)
SELECT product_id, id AS snapshot_id, source_name, price, bought, created_at,
       CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> '$.name' END AS name,
       CASE WHEN json_type(doc, '$.brand.name') = 'VARCHAR'
            THEN doc ->> '$.brand.name' END AS brand_name
FROM latest
