WITH last_events AS (
    SELECT *
    FROM stage_events
    QUALIFY row_number() OVER (
        PARTITION BY trace_id, stage_no ORDER BY ended_at DESC, event_id DESC
    ) = 1
),
failures AS (
    SELECT trace_id, count(DISTINCT event_id) AS failed
    FROM stage_events
    WHERE stage_no = 3 AND regexp_matches(
        message,
        'SQL ERROR|ERROR:|Table or view not found|cannot resolve|AnalysisException|ParseException'
    )
    GROUP BY trace_id
)
SELECT
    trace_id,
    coalesce(max(message) FILTER (stage_no = 0), '') AS question,
    coalesce(max(message) FILTER (stage_no = 2), '') AS sql_text,
    coalesce(max(message) FILTER (stage_no = 3), '') AS result,
    coalesce(max(message) FILTER (stage_no = 4), '') AS answer,
    coalesce(max(failed), 0) AS retry_count,
    retry_count > 0 AS had_initial_error,
    round(date_diff(
        'microsecond', max(ended_at) FILTER (stage_no = 0), max(ended_at) FILTER (stage_no = 4)
    ) / 10000) / 100 AS total_seconds
FROM last_events
LEFT JOIN failures USING (trace_id)
GROUP BY trace_id
