-- The brand file's distinct names in file order, with batches of five and slugs.
WITH brands AS (
    SELECT regexp_replace(line_text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS brand,
           min(line_no) AS line_no
    FROM brand_lines
    WHERE brand != '' AND NOT starts_with(brand, '#')
    GROUP BY brand
)
SELECT brand, row_number() OVER (ORDER BY line_no)::INT AS brand_no,
       ((brand_no + 4) // 5)::INT AS batch_no,
       replace(replace(lower(brand), ' ', '-'), '''', '') AS slug
FROM brands
