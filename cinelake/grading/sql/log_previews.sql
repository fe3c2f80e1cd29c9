SELECT
    line_id,
    if(length(question) > 70, left(question, 67) || '...', question) AS title,
    left(answer, 500) AS answer_preview,
    replace(pred_sql, chr(10), ' ') AS sql_line
FROM run_log
