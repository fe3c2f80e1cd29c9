SELECT
    date_trunc('hour', ended_at) AS hour_start,
    count(DISTINCT event_id) AS tries,
    count(DISTINCT event_id) FILTER (regexp_matches(
        message,
        'SQL ERROR|ERROR:|Table or view not found|cannot resolve|AnalysisException|ParseException'
    )) AS failures,
    failures / tries AS failure_share
FROM stage_events
WHERE stage_no = 3
GROUP BY hour_start
