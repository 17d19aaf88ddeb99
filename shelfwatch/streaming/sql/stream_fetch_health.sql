-- Fetch failures per shop and hour once all fetches have arrived.
SELECT source_name, date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches,
       count(*) - count(*) FILTER (http_status = 200 AND html != '') AS failed,
       count(*) FILTER (http_status IN (403, 429)) AS blocked,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       fetches >= 10 AND failed * 5 > fetches AS alarm
FROM (SELECT DISTINCT * FROM product_pages)
GROUP BY source_name, hour_start
