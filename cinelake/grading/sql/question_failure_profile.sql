WITH classed AS (
    SELECT
        regexp_replace(question, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS question,
        CASE
            WHEN is_correct THEN 'correct'
            WHEN is_success IS FALSE OR coalesce(pred_sql, '') = '' THEN 'did_not_run'
            WHEN regexp_matches(pred_sql, '(?i)limit[\t-\r ]+20[\t-\r ;]*$')
                AND regexp_matches(gold_sql, '(?i)limit[\t-\r ]+20[\t-\r ;]*$') IS NOT TRUE
                THEN 'default_limit'
            ELSE 'other_wrong'
        END AS verdict
    FROM run_log
    WHERE is_correct IS NOT NULL
)
SELECT
    question,
    count(*) AS graded,
    count(*) FILTER (verdict = 'correct') AS correct,
    count(*) FILTER (verdict = 'did_not_run') AS did_not_run,
    count(*) FILTER (verdict = 'default_limit') AS default_limit,
    count(*) FILTER (verdict = 'other_wrong') AS other_wrong
FROM classed
WHERE question <> ''
GROUP BY question
