-- The two shops' cheapest current offers for each barcode that both have.
WITH latest AS (
    SELECT *, TRY_CAST(data AS JSON) AS doc FROM product_api
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, id DESC) = 1
), variants AS (
    SELECT product_id, source_name, id, created_at,
           unnest(json_extract(doc, '$.variant.variants[*]')) AS item,
           generate_subscripts(json_extract(doc, '$.variant.variants[*]'), 1) AS place
    FROM latest
), offers AS (
    SELECT product_id, source_name,
           CASE WHEN json_type(item, '$.barcode') = 'VARCHAR'
                THEN item ->> '$.barcode' END AS barcode,
           CASE WHEN json_type(item, '$.price') LIKE '%BIGINT'
                THEN TRY_CAST(item ->> '$.price' AS DECIMAL(18, 2)) END AS price
    FROM variants
    UNION ALL
    SELECT product_id, source_name,
           CASE WHEN json_type(doc, '$.sku') = 'VARCHAR' THEN doc ->> '$.sku' END, price
    FROM latest ANTI JOIN variants USING (product_id)
), cheapest AS (
    SELECT * FROM offers
    WHERE regexp_full_match(barcode, '[0-9]{13}') AND price > 0
    QUALIFY row_number() OVER (PARTITION BY barcode, source_name ORDER BY price, product_id) = 1
)
SELECT barcode, a.product_id AS product_a, a.price AS price_a, b.product_id AS product_b,
       b.price AS price_b, (b.price - a.price)::DECIMAL(19, 2) AS gap,
       CASE WHEN gap > 0 THEN 'site_a' WHEN gap < 0 THEN 'site_b' ELSE 'same' END AS cheaper
FROM cheapest a JOIN cheapest b USING (barcode)
WHERE a.source_name = 'site_a' AND b.source_name = 'site_b'
