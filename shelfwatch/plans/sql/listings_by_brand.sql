-- Each wanted brand's listings, where either name contains the other.
WITH brands AS (
    SELECT regexp_replace(line_text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS brand,
           min(line_no) AS line_no
    FROM brand_lines
    WHERE brand != '' AND NOT starts_with(brand, '#')
    GROUP BY brand
), listings AS (
    SELECT product_id, source_name, TRY_CAST(data AS JSON) AS doc,
           if(json_type(doc, '$.brand.name') = 'VARCHAR', lower(doc ->> '$.brand.name'), '')
               AS listed_name,
           if(json_type(doc, '$.url') = 'VARCHAR', doc ->> '$.url', '') AS url,
           if(source_name = 'site_a', 'https://shop-a.example', 'https://shop-b.example') AS base
    FROM (FROM listing_api
          QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY listing_id) = 1)
    WHERE source_name IN ('site_a', 'site_b')
), addressed AS (
    SELECT *, CASE WHEN regexp_matches(url, '^https?://') THEN url
                   WHEN url = '' OR starts_with(url, '/') THEN base || url
                   ELSE base || '/' || url END AS full_url
    FROM listings
)
SELECT brand, product_id, source_name, listed_name = lower(brand) AS exact_match,
       url AS product_url, full_url
FROM addressed JOIN brands
  ON contains(listed_name, lower(brand)) OR contains(lower(brand), listed_name)
