-- The spells in which a variant was sold out.
WITH snapshots AS (
    SELECT *, TRY_CAST(data AS JSON) AS doc FROM product_api
), variants AS (
    SELECT product_id, source_name, id, created_at,
           unnest(json_extract(doc, '$.variant.variants[*]')) AS item,
           generate_subscripts(json_extract(doc, '$.variant.variants[*]'), 1) AS place
    FROM snapshots
), observations AS (
    SELECT product_id, id, created_at,
           CASE WHEN json_type(item, '$.id') LIKE '%BIGINT'
                THEN TRY_CAST(item ->> '$.id' AS BIGINT) END AS variant_id,
           CASE WHEN json_type(item, '$.available') = 'BOOLEAN'
                THEN (item ->> '$.available')::BOOLEAN END AS available
    FROM variants
    WHERE variant_id IS NOT NULL AND available IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, variant_id ORDER BY place) = 1
), numbered AS (
    SELECT *, sum(available::INT) OVER history AS spell, lead(created_at) OVER history AS next_at
    FROM observations
    WINDOW history AS (PARTITION BY product_id, variant_id ORDER BY created_at, id)
)
SELECT product_id, variant_id, first(id ORDER BY created_at, id) AS first_snapshot_id,
       min(created_at) AS started_at, count(*) AS observations,
       last(next_at ORDER BY created_at, id) AS restocked_at
FROM numbered
WHERE NOT available
GROUP BY product_id, variant_id, spell
