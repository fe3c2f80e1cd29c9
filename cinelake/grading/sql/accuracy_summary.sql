SELECT
    run_id,
    count(*) AS cases,
    count(*) FILTER (
        is_success OR (is_success IS NULL AND status = 'success' AND pred_sql <> '')
    ) AS answered,
    count(*) FILTER (is_correct) AS correct,
    round(1000 * answered / cases) / 10 AS answer_rate,
    round(1000 * correct / cases) / 10 AS accuracy
FROM run_log
GROUP BY run_id
