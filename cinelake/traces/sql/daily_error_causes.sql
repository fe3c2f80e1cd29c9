WITH failed AS (
    SELECT *, split_part(message, chr(10), 1) AS reason
    FROM stage_events
    WHERE stage_no = 3 AND regexp_matches(
        message,
        'SQL ERROR|ERROR:|Table or view not found|cannot resolve|AnalysisException|ParseException'
    )
)
SELECT
    ended_at::DATE AS day,
    CASE
        WHEN regexp_matches(
            reason, 'only queries are accepted|starts with SELECT may run|may neither start programs'
        ) THEN 'refused'
        WHEN regexp_matches(
            reason, 'Table or view not found|no relation named|TABLE_OR_VIEW_NOT_FOUND'
        ) THEN 'unknown_table'
        WHEN regexp_matches(reason, 'data type mismatch|DATATYPE_MISMATCH') THEN 'type_mismatch'
        WHEN regexp_matches(reason, 'cannot resolve|UNRESOLVED_COLUMN') THEN 'unknown_column'
        WHEN regexp_matches(reason, 'ParseException|PARSE_SYNTAX_ERROR|SQLSTATE: 42601') THEN 'syntax'
        WHEN regexp_matches(reason, 'AnalysisException|SQLSTATE: 42') THEN 'analysis'
        WHEN regexp_matches(reason, 'SQLSTATE: 2[12]') THEN 'bad_value'
        WHEN contains(reason, 'The query took more than') THEN 'timeout'
        ELSE 'other'
    END AS cause,
    count(DISTINCT event_id) AS failures,
    count(DISTINCT trace_id) AS traces
FROM failed
GROUP BY ALL
