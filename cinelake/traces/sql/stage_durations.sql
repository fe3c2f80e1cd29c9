WITH ends AS (
    SELECT trace_id, stage_no, epoch_us(max(ended_at)) AS micros
    FROM stage_events
    WHERE stage_no BETWEEN 0 AND 4
    GROUP BY ALL
)
SELECT
    trace_id,
    stage_no,
    round((micros - lag(micros) OVER (trace ORDER BY stage_no)) / 10000) / 100 AS seconds,
    round(
        (arg_max(micros, stage_no) OVER trace - max(micros) FILTER (stage_no = 0) OVER trace)
        / 10000
    ) / 100 AS total_seconds
FROM ends
WINDOW trace AS (PARTITION BY trace_id)
QUALIFY stage_no > 0
