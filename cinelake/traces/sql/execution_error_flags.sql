SELECT DISTINCT
    event_id,
    trace_id,
    regexp_matches(
        coalesce(message, ''),
        'SQL ERROR|ERROR:|Table or view not found|cannot resolve|AnalysisException|ParseException'
    ) AS has_error
FROM stage_events
WHERE stage_no = 3
