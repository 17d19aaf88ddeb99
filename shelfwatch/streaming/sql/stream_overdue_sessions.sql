-- The sessions not closed within three hours, once all calls have arrived.
SELECT session_id, min(sent_at) FILTER (kind = 'create') AS started_at,
       min(sent_at) FILTER (
           kind = 'complete' AND coalesce(status, 'completed') IN ('completed', 'failed')
       ) AS closed_at
FROM session_calls
GROUP BY session_id
HAVING coalesce(closed_at, (SELECT max(sent_at) FROM session_calls)) > started_at + INTERVAL 3 HOUR
