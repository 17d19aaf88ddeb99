-- Each review response's outcome and paging.
WITH answers AS (
    SELECT DISTINCT fetch_id, product_id, page_no, TRY_CAST(body AS JSON) AS doc,
           coalesce(http_status = 200 AND body != '', false) AS is_good
    FROM review_responses
), counted AS (
    SELECT *, is_good AND json_type(doc) IS NOT DISTINCT FROM 'OBJECT' AS is_readable,
           coalesce(json_array_length(doc, '$.list_ratings'), 0)::INT AS ratings,
           CASE WHEN json_type(doc, '$.total') LIKE '%BIGINT'
                THEN TRY_CAST(doc ->> '$.total' AS BIGINT) END AS stated
    FROM answers
)
SELECT fetch_id, product_id, page_no,
       CASE WHEN NOT is_good THEN 'failed' WHEN NOT is_readable THEN 'malformed'
            WHEN ratings = 0 THEN 'empty' ELSE 'ok' END AS outcome,
       CASE WHEN is_readable THEN ratings END AS rating_count,
       CASE WHEN is_readable THEN coalesce(stated, 0) END AS total,
       ceil(total / 10)::BIGINT AS total_pages,
       rating_count = 0 OR page_no::BIGINT * 10 >= total AS is_last
FROM counted
