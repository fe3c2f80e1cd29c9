SELECT
    line_id,
    run_id,
    lag(line_id) OVER history AS previous_line_id,
    lag(run_id) OVER history AS previous_run_id,
    pred_sql IS DISTINCT FROM lag(pred_sql) OVER history AS sql_changed
FROM run_log
WHERE question IS NOT NULL AND gold_sql IS NOT NULL AND is_correct IS NOT NULL
WINDOW history AS (PARTITION BY question, gold_sql ORDER BY logged_at, line_id)
QUALIFY lag(is_correct) OVER history AND NOT is_correct
