-- Each product's ratings by stars, against the total that its latest page announces.
WITH pages AS (
    SELECT *, TRY_CAST(data AS JSON) AS doc, doc -> '$.list_ratings[*]' AS items FROM review_api
), occurrences AS (
    SELECT product_id, id, created_at, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM pages
), ratings AS (
    SELECT product_id, id, item,
           CASE WHEN json_type(item, '$.id') LIKE '%BIGINT'
                THEN TRY_CAST(item ->> '$.id' AS BIGINT) END AS rating_id,
           CASE WHEN json_type(item, '$.rate') LIKE '%BIGINT'
                THEN TRY_CAST(item ->> '$.rate' AS INT) END AS stars,
           count(*) OVER (PARTITION BY product_id, rating_id) AS copies
    FROM occurrences
    WHERE rating_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, rating_id ORDER BY created_at DESC, id DESC, place) = 1
), collected AS (
    SELECT product_id, count(*) AS ratings,
           [count(*) FILTER (stars = 1), count(*) FILTER (stars = 2), count(*) FILTER (stars = 3),
            count(*) FILTER (stars = 4), count(*) FILTER (stars = 5)] AS star_counts,
           avg(stars) FILTER (stars BETWEEN 1 AND 5) AS mean_rate
    FROM ratings
    GROUP BY product_id
), totals AS (
    SELECT product_id, created_at, id,
           CASE WHEN json_type(doc, '$.total') LIKE '%BIGINT'
                THEN TRY_CAST(doc ->> '$.total' AS BIGINT) END AS total
    FROM pages
), announcements AS (
    SELECT product_id, last(total ORDER BY created_at, id) FILTER (total IS NOT NULL) AS announced
    FROM totals
    GROUP BY product_id
)
SELECT product_id, coalesce(c.ratings, 0) AS ratings,
       coalesce(star_counts, [0, 0, 0, 0, 0]) AS star_counts, mean_rate, announced,
       CASE WHEN announced > 0 THEN coalesce(c.ratings, 0) / announced END AS coverage
FROM announcements LEFT JOIN collected c USING (product_id)
