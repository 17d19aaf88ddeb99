-- One row per variant of each product's latest snapshot; variant 0 for products without any.
WITH latest AS (
    SELECT *, TRY_CAST(data AS JSON) AS doc FROM product_api
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, id DESC) = 1
), variants AS (
    SELECT product_id, source_name, id, created_at,
           unnest(json_extract(doc, '$.variant.variants[*]')) AS item,
           generate_subscripts(json_extract(doc, '$.variant.variants[*]'), 1) AS place
    FROM latest
)
SELECT product_id, place::INT AS variant_no, source_name,
       CASE WHEN json_type(item, '$.id') LIKE '%BIGINT'
            THEN TRY_CAST(item ->> '$.id' AS BIGINT) END AS variant_id,
       CASE WHEN json_type(item, '$.title') = 'VARCHAR' THEN item ->> '$.title' END AS title,
       CASE WHEN json_type(item, '$.sku') = 'VARCHAR' THEN item ->> '$.sku' END AS sku,
       CASE WHEN json_type(item, '$.price') LIKE '%BIGINT'
            THEN TRY_CAST(item ->> '$.price' AS DECIMAL(18, 2)) END AS price,
       CASE WHEN json_type(item, '$.qty') LIKE '%BIGINT'
            THEN TRY_CAST(item ->> '$.qty' AS INT) END AS qty,
       CASE WHEN json_type(item, '$.available') = 'BOOLEAN'
            THEN (item ->> '$.available')::BOOLEAN END AS available
FROM variants
UNION ALL
SELECT product_id, 0, source_name, NULL, NULL,
       CASE WHEN json_type(doc, '$.sku') = 'VARCHAR' THEN doc ->> '$.sku' END,
       price,
       CASE WHEN json_type(doc, '$.qty') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.qty' AS INT) END,
       CASE WHEN json_type(doc, '$.can_buy') = 'BOOLEAN' THEN (doc ->> '$.can_buy')::BOOLEAN END
FROM latest ANTI JOIN variants USING (product_id)
