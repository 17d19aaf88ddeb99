-- Each listing's address after filling the column from its document.
WITH synced AS (
    SELECT *, TRY_CAST(data AS JSON) AS doc,
           CASE WHEN json_type(doc, '$.url') IS NULL THEN product_url
                WHEN json_type(doc, '$.url') = 'VARCHAR' THEN nullif(doc ->> '$.url', '') END AS url
    FROM listing_api
)
SELECT listing_id, product_id, url AS product_url, url IS DISTINCT FROM s.product_url AS changed
FROM synced s
