SELECT
    run_id,
    count(time_seconds) AS timed_cases,
    coalesce(sum(time_seconds), 0) AS total_seconds,
    coalesce(avg(time_seconds), 0) AS mean_seconds
FROM run_log
GROUP BY run_id
