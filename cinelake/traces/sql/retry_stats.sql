WITH tries AS (
    SELECT DISTINCT trace_id, event_id, ended_at, regexp_matches(
        coalesce(message, ''),
        'SQL ERROR|ERROR:|Table or view not found|cannot resolve|AnalysisException|ParseException'
    ) AS failed
    FROM stage_events
    WHERE stage_no = 3
),
per_trace AS (
    SELECT
        count(*) FILTER (failed) AS retry_count,
        last(failed ORDER BY ended_at, event_id) AS last_failed
    FROM tries
    GROUP BY trace_id
)
SELECT
    retry_count,
    count(*) AS traces,
    count(*) FILTER (retry_count > 0 AND NOT last_failed) AS recovered
FROM per_trace
GROUP BY retry_count
