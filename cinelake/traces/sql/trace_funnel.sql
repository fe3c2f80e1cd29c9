WITH reached AS (
    SELECT DISTINCT trace_id, stage_no, max(stage_no) OVER (PARTITION BY trace_id) AS last_stage
    FROM stage_events
    WHERE stage_no BETWEEN 0 AND 4
)
SELECT stage_no, count(trace_id) AS traces, count(*) FILTER (stage_no = last_stage) AS ended_here
FROM (VALUES (0), (1), (2), (3), (4)) AS stages (stage_no)
LEFT JOIN reached USING (stage_no)
GROUP BY stage_no
