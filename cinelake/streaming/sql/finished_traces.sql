SELECT
    trace_id,
    min(ended_at) FILTER (stage_no = 0) AS asked_at,
    max(ended_at) FILTER (stage_no = 4) AS answered_at,
    date_diff('microsecond', asked_at, answered_at) / 1e6 AS wait_seconds
FROM stage_events
GROUP BY trace_id
HAVING wait_seconds IS NOT NULL
