SELECT
    run_id,
    count(*) AS cases,
    count(*) FILTER (is_correct) AS correct,
    round(1000 * correct / cases) / 10 AS accuracy,
    max(logged_at) AS last_logged_at
FROM run_log
GROUP BY run_id
