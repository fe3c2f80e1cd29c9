SELECT
    line_id, 'plain' AS layout, case_index, id, question, pred_sql, NULL AS is_success, is_correct,
    status, time_seconds, NULL AS retry_count, NULL AS repaired_correct
FROM run_log
WHERE is_correct IS NOT NULL AND status IS NOT NULL
UNION ALL
SELECT
    line_id, 'retry', NULL, id, question, pred_sql, is_success, is_correct,
    NULL, time_seconds, retry_count, (had_initial_error AND is_correct) IS TRUE
FROM run_log
WHERE is_correct IS NOT NULL AND status IS NULL
