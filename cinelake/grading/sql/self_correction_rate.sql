SELECT
    run_id,
    count(*) FILTER (had_initial_error) AS initial_errors,
    count(*) FILTER (had_initial_error AND is_correct) AS repaired,
    if(initial_errors = 0, 0, round(1000 * repaired / initial_errors) / 10) AS rate
FROM run_log
GROUP BY run_id
